"""Scaled performance profiles of every team, pitcher, hitter and fielder.

A profile is the data behind a radar chart: each metric turned so that higher
is better, min-max scaled against the whole population of the league over all
seasons, and unpivoted into ordered ``(axis, metric, value)`` rows.  All
entities are computed at once; looking one up is a filter on the result.

Two orderings matter and are written explicitly: pitchers are qualified
*before* the bounds are fitted, and the first row per entity is taken *after*
them, so repeated exports and namesakes shape the bounds but appear once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.columns import (
    expand_season, nan_to_null, negate, reciprocal, strip_ws,
)
from pennant.operators.scaling import (
    apply_bounds, first_match, fit_bounds, metrics_long,
)

# Team axes in chart order: batting average, win percentage, OPS, saves,
# and the reciprocals of ERA and WHIP (lower is better for both).
TEAM_AXES = ("avg", "wpct", "ops", "sv", "inv_era", "inv_whip")
# Pitcher axes in chart order; the first three are negated.
PITCHER_AXES = ("era", "fip", "whip", "k_per_9", "bb_per_9", "war")
PITCHER_NEGATED = ("era", "fip", "whip")
# Hitter axes in chart order; the double-play rate is negated.
HITTER_AXES = ("pa", "avg", "obp", "slg", "ops", "hr", "bb_rate", "so_rate", "gidp_rate", "war")
HITTER_NEGATED = ("gidp_rate",)
# Fielding metrics: six for every position, two more for catchers, one more
# for outfielders.
DEFENSE_COMMON = ("games", "innings", "putouts", "assists", "errors", "fpct")
DEFENSE_CATCHER = ("cs_rate", "passed_balls")
DEFENSE_OUTFIELD = ("of_assists",)
OUTFIELD_POSITIONS = ("LF", "CF", "RF")
DEFENSE_METRICS = DEFENSE_COMMON + DEFENSE_CATCHER + DEFENSE_OUTFIELD

MIN_QUALIFYING_INNINGS = 43.0


def team_metrics(team_seasons: DataFrame) -> DataFrame:
    """Team rows with the six axes turned so that higher is better."""
    return team_seasons.select(
        "row_id", "league", "team", "season",
        nan_to_null("avg").alias("avg"),
        nan_to_null("wpct").alias("wpct"),
        nan_to_null("ops").alias("ops"),
        nan_to_null("sv").alias("sv"),
        reciprocal("era").alias("inv_era"),
        reciprocal("whip").alias("inv_whip"),
    )


def _season_means(metrics: DataFrame, axes: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Scaled unweighted mean of each axis per (league, season)."""
    means = metrics.groupBy("league", "season").agg(*[F.avg(a).alias(a) for a in axes])
    return apply_bounds(means, bounds, axes, ["league"])


def season_baseline(team_seasons: DataFrame) -> DataFrame:
    """League average per season on the six scaled team axes."""
    m = team_metrics(team_seasons)
    bounds = fit_bounds(m, TEAM_AXES, ["league"])
    means = _season_means(m, TEAM_AXES, bounds)
    return metrics_long(means, ["league", "season"], TEAM_AXES).withColumnRenamed(
        "value", "league_value"
    )


def team_profile(team_seasons: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Every team-season's scaled axes beside its league's season average.

    ``bounds`` may pass bounds already fitted with :func:`team_bounds`.
    """
    m = team_metrics(team_seasons)
    bounds = bounds if bounds is not None else fit_bounds(m, TEAM_AXES, ["league"])
    league_cols = {a: f"league_{a}" for a in TEAM_AXES}
    means = _season_means(m, TEAM_AXES, bounds).withColumnsRenamed(league_cols)
    first = first_match(m, ["league", "team", "season"]).drop("row_id")
    teams = apply_bounds(first, bounds, TEAM_AXES, ["league"])
    wide = teams.join(means, ["league", "season"], "left")
    return metrics_long(
        wide, ["league", "team", "season"], TEAM_AXES,
        extra={"league_value": [league_cols[a] for a in TEAM_AXES]},
    )


def _player_profile(
    rows: DataFrame, axes: Sequence[str], negated: Sequence[str], keys: Sequence[str],
    bounds: DataFrame | None = None,
) -> DataFrame:
    turned = rows.withColumns(
        {a: (negate(a) if a in negated else nan_to_null(a)) for a in axes}
    )
    bounds = bounds if bounds is not None else fit_bounds(turned, axes, ["league"])
    first = first_match(turned.select("row_id", *keys, *axes), keys)
    return apply_bounds(first, bounds, axes, ["league"])


def qualified_pitchers(pitcher_seasons: DataFrame, min_innings: float = MIN_QUALIFYING_INNINGS
                       ) -> DataFrame:
    """Pitcher seasons with strictly more than ``min_innings`` innings."""
    return pitcher_seasons.where(F.col("innings") > F.lit(min_innings))


PLAYER_KEYS = ("league", "team", "name", "season")


def pitcher_profile(pitcher_seasons: DataFrame, min_innings: float = MIN_QUALIFYING_INNINGS,
                    bounds: DataFrame | None = None) -> DataFrame:
    """Scaled profile of every qualified pitcher season."""
    q = qualified_pitchers(pitcher_seasons, min_innings)
    wide = _player_profile(q, PITCHER_AXES, PITCHER_NEGATED, PLAYER_KEYS, bounds)
    return metrics_long(wide, PLAYER_KEYS, PITCHER_AXES)


def hitter_profile(hitter_seasons: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Scaled profile of every hitter season, two-digit seasons expanded."""
    rows = hitter_seasons.withColumn("season", expand_season("season"))
    wide = _player_profile(rows, HITTER_AXES, HITTER_NEGATED, PLAYER_KEYS, bounds)
    return metrics_long(wide, PLAYER_KEYS, HITTER_AXES)


def defense_profile(fielder_seasons: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Scaled fielding profile with axes picked by the primary position.

    Bounds span every row of the league, all positions included; the primary
    row of a player-season (lowest row_id) chooses the axes.
    """
    rows = fielder_seasons.withColumns({m: nan_to_null(m) for m in DEFENSE_METRICS})
    bounds = bounds if bounds is not None else fit_bounds(rows, DEFENSE_METRICS, ["league"])
    primary = first_match(
        rows.select("row_id", *PLAYER_KEYS, "position", *DEFENSE_METRICS), PLAYER_KEYS
    )
    scaled = apply_bounds(primary, bounds, DEFENSE_METRICS, ["league"])

    def entry(axis: int, metric: str):
        return F.struct(
            F.lit(axis).alias("axis"), F.lit(metric).alias("metric"),
            F.col(metric).cast("double").alias("value"),
        )

    common = F.array(*[entry(i + 1, m) for i, m in enumerate(DEFENSE_COMMON)])
    catcher = F.array(*[entry(7 + i, m) for i, m in enumerate(DEFENSE_CATCHER)])
    outfield = F.array(*[entry(7 + i, m) for i, m in enumerate(DEFENSE_OUTFIELD)])
    picked = F.concat(
        common,
        F.when(F.col("position") == "C", catcher)
        .when(F.col("position").isin(*OUTFIELD_POSITIONS), outfield)
        .otherwise(F.array().cast(_AXIS_ARRAY)),
    )
    return scaled.select(*PLAYER_KEYS, "position", F.inline(picked))


_AXIS_ARRAY = "array<struct<axis:int,metric:string,value:double>>"

ROLES = (("pitcher", 1), ("hitter", 2), ("fielder", 3))


def _axes_by_key(profile: DataFrame, role: str) -> DataFrame:
    """One row per profile key with its axes as an ordered array (at most 10)."""
    item = F.struct("axis", "metric", "value")
    return profile.groupBy(*PLAYER_KEYS).agg(
        F.array_sort(F.collect_list(item)).alias("axes")
    ).withColumn("role", F.lit(role))


def player_profile_lookup(
    players: DataFrame, teams: DataFrame, pitcher: DataFrame, hitter: DataFrame,
    defense: DataFrame, seasons: Sequence[int] = tuple(range(2019, 2026)),
) -> DataFrame:
    """Resolve every (roster player, season, role) to profile axes and a status.

    status is 1, 2 or 3 for a pitcher, hitter or fielder profile, and -1 when
    the role's profile has no rows for the player's (league, team, name,
    season), including players whose team is unknown.
    """
    league_of = teams.select("team", "league")
    roster = players.select("team", "number", strip_ws("name").alias("name")).join(
        league_of, "team", "left"
    )
    grid = F.inline(
        F.array(*[
            F.struct(F.lit(s).alias("season"), F.lit(r).alias("role"))
            for s in seasons for r, _ in ROLES
        ])
    )
    requests = roster.select("team", "number", "name", "league", grid)
    axes = (
        _axes_by_key(pitcher, "pitcher")
        .unionByName(_axes_by_key(hitter, "hitter"))
        .unionByName(_axes_by_key(defense.drop("position"), "fielder"))
    )
    joined = requests.join(axes, ["league", "team", "name", "season", "role"], "left")
    code = F.when(F.col("role") == "pitcher", 1).when(F.col("role") == "hitter", 2).otherwise(3)
    status = F.when(F.col("axes").isNull(), F.lit(-1)).otherwise(code)
    return joined.select(
        "team", "number", "season", "role", "name", "league", status.alias("status"), "axes"
    )


def player_trend(pitcher: DataFrame, hitter: DataFrame, defense: DataFrame) -> DataFrame:
    """Each player's profile values with the place of their season among the player's seasons in that role."""
    columns = ["league", "team", "name", "role", "metric", "season", "axis", "value"]
    rows = None
    for role, profile in (("pitcher", pitcher), ("hitter", hitter), ("fielder", defense)):
        own = profile.withColumn("role", F.lit(role)).select(*columns)
        rows = own if rows is None else rows.unionByName(own)
    seasons = Window.partitionBy("league", "team", "name", "role").orderBy("season")
    return rows.select(*columns[:7], F.dense_rank().over(seasons).alias("season_ord"), "value")


# --- bounds, for stores that must notice when they move -------------------------

def team_bounds(team_seasons: DataFrame) -> DataFrame:
    return fit_bounds(team_metrics(team_seasons), TEAM_AXES, ["league"])


def _turned_bounds(rows: DataFrame, axes: Sequence[str], negated: Sequence[str]) -> DataFrame:
    turned = rows.withColumns({a: (negate(a) if a in negated else nan_to_null(a)) for a in axes})
    return fit_bounds(turned, axes, ["league"])


def pitcher_bounds(pitcher_seasons: DataFrame, min_innings: float = MIN_QUALIFYING_INNINGS
                   ) -> DataFrame:
    return _turned_bounds(qualified_pitchers(pitcher_seasons, min_innings), PITCHER_AXES,
                          PITCHER_NEGATED)


def hitter_bounds(hitter_seasons: DataFrame) -> DataFrame:
    return _turned_bounds(hitter_seasons, HITTER_AXES, HITTER_NEGATED)


def defense_bounds(fielder_seasons: DataFrame) -> DataFrame:
    return _turned_bounds(fielder_seasons, DEFENSE_METRICS, ())


def bounds_fingerprint(bounds: DataFrame) -> DataFrame:
    """One row per league: a SHA-256 of all its fitted bounds."""
    values = [c for c in bounds.columns if c != "league"]
    return bounds.select(
        "league", F.sha2(F.to_json(F.struct(*sorted(values))), 256).alias("bounds_fp")
    )
