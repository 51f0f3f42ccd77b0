"""Forecast ranks follow what past seasons teach."""

import random

from pennant.plans.forecast import forecast_ranks, team_form
from pennant.sources.tables import SCHEMAS


def _history(spark, rows):
    return spark.createDataFrame([(k, team, label, None, rank, league) for k, (league, team, label, rank) in enumerate(rows)], SCHEMAS["rank_history"])


def test_next_rank_is_learned_from_run_differences(spark):
    # Invented seasons in which only the run difference of a season decides the next one's ranks.
    rng = random.Random(5)
    teams, ranks, seasons, order = [f"t{k}" for k in range(8)], [], [], None
    for league in ("A", "B", "C"):
        order = rng.sample(teams, 8)
        for season in range(2016, 2026):
            ranks += [(league, team, str(season), k + 1) for k, team in enumerate(order)]
            order = rng.sample(teams, 8)
            seasons += [(league, team, season, 10 * (4 - k)) for k, team in enumerate(order)]
    statistics = spark.createDataFrame(
        [(league, team, season, 700 + more, 700, 100, 0.5) for league, team, season, more in seasons],
        "league string, team string, season int, runs int, runs_allowed int, games int, wpct double")
    got = forecast_ranks(_history(spark, ranks + [("A", "t0", "2026(예측)", 1), ("A", "t1", None, 3)]), statistics, 2026).collect()
    assert [r.team for r in sorted((r for r in got if r.league == "C"), key=lambda r: r["rank"])] == order
    assert len(got) == 24 and {r.label for r in got} == {"2026(예측)"}


def test_form_and_forecast_of_short_histories(spark):
    none = spark.createDataFrame([], SCHEMAS["team_seasons"])
    rows = [("A", "x", "2023", 3), ("A", "x", "2023", 5), ("A", "x", "2025", 2), ("A", "y", "2025", 1), ("A", "z", "2025", None)]
    form = {(r.team, r.season): (r.last_rank, r.mean_rank, r.next_rank) for r in team_form(_history(spark, rows), none, 2026).collect()}
    assert form == {("x", 2023): (4.0, 4.0, None), ("x", 2025): (2.0, 3.0, None), ("y", 2025): (1.0, 1.0, None)}
    assert {r.team: r["rank"] for r in forecast_ranks(_history(spark, rows), none).collect()} == {"y": 1, "x": 2}
    assert forecast_ranks(_history(spark, []), none).count() == 0
