"""The game archive: games partitioned by date, plus a ledger of archived days.

The ledger is the archive's commit log.  A run appends the games of the days
it archives, tagged with its run id, and only then appends those days to the
ledger with the same run id.  Readers take a day's games from the run the
ledger names, so a run that stopped midway leaves nothing visible: its days
stay out of the ledger, the next run archives them again, and the orphaned
files of the stopped run are never read.  Nothing is overwritten or renamed,
which keeps the commit cheap on object stores.

Pages that did not parse cleanly are noted by id, so that no run parses a page
twice: a failed day is tried again when a new page of it has arrived.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.plans.boxscores import ARCHIVE_COLUMNS, archived_games, decode_pages, newest_clean_pages, page_records
from pennant.plans.pages import boxscore_pages
from pennant.sources import sinks, storage

LEDGER_SCHEMA = T.StructType([
    T.StructField("league", T.StringType()), T.StructField("game_date", T.DateType()),
    T.StructField("run_id", T.StringType()),
])
REJECTED_SCHEMA = T.StructType([T.StructField("page_id", T.LongType())])


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived day.  Where runs archived a day at the same time, one of them counts."""
    path = f"{root}/ledger"
    if storage.exists(spark, path):
        entries = spark.read.schema(LEDGER_SCHEMA).parquet(path)
        return entries.groupBy("league", "game_date").agg(F.min("run_id").alias("run_id"))
    return spark.createDataFrame([], LEDGER_SCHEMA)


def read_games(spark: SparkSession, root: str) -> DataFrame:
    """Archived games of committed days only."""
    ledger = read_ledger(spark, root)
    path = f"{root}/games"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], archived_games_schema())
    games = spark.read.parquet(path)
    return games.join(ledger, ["league", "game_date", "run_id"], "left_semi").select(*ARCHIVE_COLUMNS)


def archived_games_schema() -> T.StructType:
    return T.StructType([
        T.StructField("league", T.StringType()), T.StructField("game_date", T.DateType()),
        T.StructField("pos", T.IntegerType()), T.StructField("stadium", T.StringType()),
        T.StructField("team1", T.StringType()), T.StructField("score1", T.IntegerType()),
        T.StructField("team2", T.StringType()), T.StructField("score2", T.IntegerType()),
        T.StructField("pitcher1", T.StringType()), T.StructField("pitcher2", T.StringType()),
        T.StructField("rainout", T.BooleanType()), T.StructField("repaired", T.BooleanType()),
        T.StructField("page_id", T.LongType()),
    ])


def _pages_to_parse(spark: SparkSession, fetched_pages: DataFrame, root: str, days: DataFrame | None) -> DataFrame | None:
    """Ids of the pages of ``days`` (or all) that are not archived or rejected yet; None for all pages.

    Decided from page ids and URLs alone, so no page text moves.
    """
    ledger, rejected = f"{root}/ledger", f"{root}/rejected"
    keys = boxscore_pages(fetched_pages).where("game_date is not null").select("page_id", "league", "game_date")
    known = [storage.exists(spark, path) for path in (ledger, rejected)]
    if days is None and not any(known):
        return None
    if days is not None:
        keys = keys.join(days, ["league", "game_date"], "left_semi")
    if known[0]:
        keys = keys.join(read_ledger(spark, root), ["league", "game_date"], "left_anti")
    if known[1]:
        keys = keys.join(spark.read.schema(REJECTED_SCHEMA).parquet(rejected), "page_id", "left_anti")
    return sinks.materialize(keys.select("page_id"), "archive_pages")


def update_archive(spark: SparkSession, fetched_pages: DataFrame, root: str, days: DataFrame | None = None) -> DataFrame:
    """Archive every league day missing from the ledger; return the games added.

    ``days`` (``league, game_date``) limits the run to those days.  A page is
    parsed in one run only.  The parsed pages are checkpointed once so that the
    games written, the ledger entries and the returned rows all come from the
    same evaluation.
    """
    run_id = uuid.uuid4().hex
    wanted = _pages_to_parse(spark, fetched_pages, root, days)
    if wanted is not None:
        if wanted.isEmpty():
            return spark.createDataFrame([], archived_games_schema())
        fetched_pages = fetched_pages.join(wanted, "page_id", "left_semi")
    decoded = decode_pages(page_records(fetched_pages).where("game_date is not null")).checkpoint()
    chosen = newest_clean_pages(decoded).checkpoint()
    games = archived_games(chosen)
    if not games.isEmpty():
        # One file per day and run, whatever the number of tasks upstream.
        tagged = games.withColumn("run_id", F.lit(run_id)).repartition("game_date")
        sinks.append(tagged, f"{root}/games", ("game_date",))
    rejected = decoded.where("not ok").select("page_id")
    if not rejected.isEmpty():
        sinks.append(rejected, f"{root}/rejected")
    archived = chosen.select("league", "game_date", F.lit(run_id).alias("run_id"))
    if not archived.isEmpty():
        sinks.append(archived, f"{root}/ledger")
    return games.select(*ARCHIVE_COLUMNS)
