"""Final ranks of the coming season, forecast from past ranks and team statistics."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.columns import nan_to_null, strict_int
from pennant.plans.rankings import CURRENT_SEASON, predicted_label

#: What is known of a team after a season: its rank, its mean rank so far, its share of wins and its run difference a game.
FORM = ["last_rank", "mean_rank", "wins", "run_difference"]


def team_form(rank_history: DataFrame, team_seasons: DataFrame, before: int) -> DataFrame:
    """``league, team, season``, the columns of FORM and ``next_rank``, for each season with a final rank.

    Seasons from ``before`` on and labels other than a year are left out.
    Repeated rows of a season count by their mean.  Missing statistics are
    those of an average team.
    """
    ranks = (
        rank_history.withColumn("season", strict_int("label")).where(F.col("season") < before)
        .groupBy("league", "team", "season").agg(F.avg("rank").alias("last_rank")).where("last_rank is not null")
    )
    statistics = team_seasons.groupBy("league", "team", "season").agg(
        F.avg(nan_to_null("wpct")).alias("wins"), F.avg(F.try_divide(F.col("runs") - F.col("runs_allowed"), F.col("games"))).alias("run_difference"))
    seasons = Window.partitionBy("league", "team").orderBy("season")
    follows = F.lead("season").over(seasons) == F.col("season") + 1
    return ranks.join(statistics, ["league", "team", "season"], "left").select(
        "league", "team", "season", "last_rank", F.avg("last_rank").over(seasons).alias("mean_rank"),
        F.coalesce("wins", F.lit(0.5)).alias("wins"), F.coalesce("run_difference", F.lit(0.0)).alias("run_difference"),
        F.when(follows, F.lead("last_rank").over(seasons)).alias("next_rank"))


def forecast_ranks(rank_history: DataFrame, team_seasons: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Each team's forecast rank in its league, labelled as the rank series labels predictions.

    A linear model learns from all leagues how a team's form leads to its next
    rank; applied to each team's newest form it orders the league.  Equal
    forecasts are ordered by team.  Before any team has two seasons in a row,
    the mean of past ranks decides.
    """
    form = team_form(rank_history, team_seasons, season)
    newest = form.groupBy("league", "team").agg(*(F.max_by(c, "season").alias(c) for c in FORM))
    pairs = form.where("next_rank is not null")
    if pairs.isEmpty():
        expected = newest.withColumn("expected", F.col("mean_rank"))
    else:
        columns = VectorAssembler(inputCols=FORM, outputCol="form")
        model = LinearRegression(featuresCol="form", labelCol="next_rank", predictionCol="expected", regParam=0.01, solver="normal").fit(columns.transform(pairs))
        expected = model.transform(columns.transform(newest))
    place = F.row_number().over(Window.partitionBy("league").orderBy("expected", "team"))
    return expected.select("league", "team", F.lit(predicted_label(season)).alias("label"), place.alias("rank"), "expected")
