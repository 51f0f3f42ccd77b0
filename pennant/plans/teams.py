"""Team and roster pages: lookups, trends and enrichment with team facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.columns import is_blank_or_filler, strip_ws
from pennant.operators.scaling import first_match

DEFAULT_COLOR = "gray"

PLAYER_COLUMNS = (
    "team", "number", "name", "birth_date", "position", "height_weight", "career",
    "signing_bonus", "salary", "draft", "debut_year", "image_url",
)


def team_trend(team_seasons: DataFrame) -> DataFrame:
    """Win percentage per (league, team, season) with the season's 1-based place.

    The first row of a season (lowest row_id) counts.  The window is keyed by
    team, so each task sorts one team's handful of seasons.
    """
    first = first_match(
        team_seasons.select("row_id", "league", "team", "season", "wpct"),
        ["league", "team", "season"],
    )
    order = Window.partitionBy("league", "team").orderBy("season")
    return first.select(
        "league", "team", "season", "wpct", F.row_number().over(order).alias("season_ord")
    )


def enrich_team(team_seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Add English name and chart colour; an unknown or missing colour is gray."""
    dim = teams.select("team", "team_en", "color")
    return team_seasons.select("row_id", "league", "team", "season").join(dim, "team", "left").select(
        "row_id", "league", "team", "season", "team_en",
        F.coalesce("color", F.lit(DEFAULT_COLOR)).alias("color"),
    )


def team_page(teams: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Every team's page record with its season win-percentage trend."""
    point = F.struct(F.col("season"), F.col("wpct"))
    trends = team_trend(team_seasons).groupBy("league", "team").agg(
        F.array_sort(F.collect_list(point)).alias("trend")
    )
    empty = F.array().cast("array<struct<season:int,wpct:double>>")
    return teams.join(trends, ["league", "team"], "left").select(
        "team", "league", "team_fullname", "team_en", "start_year",
        F.when(~is_blank_or_filler("location"), F.col("location")).alias("location"),
        "winning_year", "detail",
        F.coalesce("color", F.lit(DEFAULT_COLOR)).alias("color"),
        F.coalesce("trend", empty).alias("trend"),
    )


def player_lookup(players: DataFrame) -> DataFrame:
    """Every roster player keyed by (team, number) with the name stripped."""
    return players.withColumn("name", strip_ws("name")).select(*PLAYER_COLUMNS)


def player_card(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Player biography joined with the record of the player's team."""
    facts = teams.select("team", "league", "team_fullname", "team_en", "location", "winning_year")
    return player_lookup(players).join(facts, "team", "inner").select(
        "team", "number", "name", "position", "birth_date", "height_weight", "career",
        "draft", "debut_year", "image_url", "league", "team_fullname", "team_en",
        "location", "winning_year",
    )


def team_lookup(teams: DataFrame, team: str) -> DataFrame:
    """Full name, founding year, city and title count of one team (empty if unknown)."""
    return teams.where(F.col("team") == team).select(
        "team", "league", "team_fullname", "start_year", "location", "winning_year"
    )


def team_roster(players: DataFrame) -> DataFrame:
    """Every team's roster with each player's place in it.

    Players are listed by jersey number (numerically, then as text, so '0'
    and '00' stay apart); the window is keyed by team, one roster per task.
    """
    number_value = F.col("number").try_cast("int")
    order = Window.partitionBy("team").orderBy(number_value.asc_nulls_last(), F.col("number"))
    return player_lookup(players).select(
        "team", F.row_number().over(order).alias("roster_pos"), "number", "name", "position"
    )
