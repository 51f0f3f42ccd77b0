"""Checks of exported season statistics before other jobs use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import expand_season

#: What tells the rows of each statistics table apart.
SEASON_KEYS = {
    "team_seasons": ("league", "team", "season"),
    "pitcher_seasons": ("league", "team", "season", "name"),
    "hitter_seasons": ("league", "team", "season", "name"),
    "fielder_seasons": ("league", "team", "season", "name", "position"),
}
CLEAN, QUARANTINE = "clean", "quarantine"


def check_seasons(rows: DataFrame, teams: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``rows`` with their first ``problem`` and a ``status``, clean or quarantine.

    ``unknown_team``: no such team in the league.  ``repeat``: equal to a row
    with a lower ``row_id``.  ``clash``: same key as a row with a lower
    ``row_id``, but other values.  Null equals null and NaN equals NaN.

    Groups of equal rows are reduced to their lowest ``row_id``, and rows are
    joined with those by ``row_id``; a row exported very often thus never
    gathers in one task.
    """
    content = [c for c in rows.columns if c != "row_id"]
    firsts = rows.groupBy(*content).agg(F.min("row_id").alias("row_id"))
    holders = firsts.groupBy(*keys).agg(F.min("row_id").alias("row_id"))
    known = teams.select("league", "team", F.lit(True).alias("known")).distinct()
    problem = (
        F.when(F.col("known").isNull(), "unknown_team")
        .when(F.col("first").isNull(), "repeat")
        .when(F.col("holder").isNull(), "clash")
    )
    checked = (
        rows.join(firsts.select("row_id", F.lit(True).alias("first")), "row_id", "left")
        .join(holders.select("row_id", F.lit(True).alias("holder")), "row_id", "left")
        .join(known, ["league", "team"], "left")
        .select(*rows.columns, problem.alias("problem"))
    )
    return checked.withColumn("status", F.when(F.col("problem").isNull(), CLEAN).otherwise(QUARANTINE))


def check_all_seasons(tables: dict[str, DataFrame], teams: DataFrame) -> dict[str, DataFrame]:
    """Each statistics table checked; hitter seasons get four digits first."""
    hitters = tables["hitter_seasons"].withColumn("season", expand_season("season"))
    return {name: check_seasons(rows, teams, SEASON_KEYS[name]) for name, rows in {**tables, "hitter_seasons": hitters}.items()}
