"""Standings, ranks, games and players followed over time, with stated rows and plain replays.

Teams, games and players here are made up for the tests.
"""

import datetime as dt
from itertools import groupby

from pennant import jobs
from pennant.plans import profiles, results
from pennant.sources.tables import read_table

DAYS = [dt.date(2026, 6, n) for n in range(1, 6)]


def test_standings_after_each_archived_day(spark):
    games = spark.createDataFrame([
        ("LX", DAYS[0], "A", 3, "B", 1, False), ("LX", DAYS[0], "A", 2, "B", 2, False), ("LX", DAYS[2], "B", 5, "A", 0, False),
        ("LX", DAYS[2], "C", 1, "D", 1, False), ("LX", DAYS[3], "A", None, "B", None, True), ("LY", DAYS[0], "A", 0, "Z", 1, False),
    ], "league string, game_date date, team1 string, score1 int, team2 string, score2 int, rainout boolean")
    ledger = spark.createDataFrame([("LX", d) for d in DAYS[:4]] + [("LY", DAYS[0])], "league string, game_date date")
    got = {(r.league, r.game_date, r.team): tuple(r)[3:] for r in results.standings_by_day(ledger, games).collect()}
    first = {"A": (1, 2, 1, 0, 1, 0.0, 1.0), "B": (2, 2, 0, 1, 1, 1.0, 0.0)}
    later = {
        "A": (1, 3, 1, 1, 1, 0.0, 0.5), "B": (1, 3, 1, 1, 1, 0.0, 0.5),
        "C": (3, 1, 0, 0, 1, 0.0, None), "D": (3, 1, 0, 0, 1, 0.0, None),
    }
    want = {("LX", d, t): row for days, rows in ((DAYS[:2], first), (DAYS[2:4], later)) for d in days for t, row in rows.items()}
    assert got == want | {("LY", DAYS[0], "Z"): (1, 1, 1, 0, 0, 0.0, 1.0), ("LY", DAYS[0], "A"): (2, 1, 0, 1, 0, 1.0, 0.0)}


def test_place_of_each_season(spark):
    def profile(*seasons):
        rows = [("LX", "T", name, season, axis, m, 0.5) for name, season in seasons for axis, m in ((1, "x"), (2, "y"))]
        return spark.createDataFrame(rows, "league string, team string, name string, season int, axis int, metric string, value double")

    got = profiles.player_trend(profile(("a", 2019), ("a", 2023), ("b", 2023)), profile(("a", 2023)), profile(("a", 2021))).collect()
    assert {(r.role, r.name, r.season, r.season_ord) for r in got} == {
        ("pitcher", "a", 2019, 1), ("pitcher", "a", 2023, 2), ("pitcher", "b", 2023, 1), ("hitter", "a", 2023, 1), ("fielder", "a", 2021, 1)}
    assert len(got) == 10


def test_ranking_page_shows_the_views_over_all_pages(spark, data_root, tmp_path):
    source, data, root = f"{data_root}/odd", str(tmp_path / "data"), str(tmp_path / "pages")
    pages = read_table(spark, source, "fetched_pages")
    read_table(spark, source, "rank_history").write.parquet(f"{data}/rank_history.parquet")
    for part in ("page_id % 3 = 0", "page_id % 3 = 1", "page_id % 3 = 2"):  # in any order, over several runs
        pages.where(part).write.mode("append").parquet(f"{data}/fetched_pages.parquet")
        got = jobs.ranking_page(spark, data, root)
    shown = {r.league: r for r in got.collect()}
    at = {r.league: r.fetched_at for r in jobs.standings_latest(spark, source).collect()}
    views = {
        "history": (jobs.rank_history_series, ("team", "label_ord")), "compared": (jobs.rank_predicted_vs_current, ("team_ord", "label_ord")),
        "shifts": (jobs.rank_shift, ("team",)),
    }
    for name, (view, order) in views.items():
        rows = {league: [] for league in shown}
        for r in view(spark, source).collect():
            rows[r.league].append({k: v for k, v in r.asDict().items() if k != "league"})
        for league, page in shown.items():
            assert [r.asDict() for r in page[name]] == sorted(rows[league], key=lambda r: tuple(r[c] for c in order))
            assert page.standings_at == at.get(league)
