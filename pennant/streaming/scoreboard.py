"""Latest state of every scoreboard game, maintained while pages arrive.

There are two streams over pages in arrival order, which end with the same rows:

* :func:`start_scoreboard_stream` keeps each game's newest state in Spark's
  state store.  A watermark drops finished days from it, so pages may arrive
  up to four days late.
* :func:`start_relayed_stream` keeps no state but the table itself.  However
  late a page arrives, it counts.

Both keep, per game, the state from the newest snapshot (greatest
``fetched_at``, ties to the greater ``page_id``), so a page that arrives late
never replaces a newer one.

The table is a log.  Each micro-batch appends the games that it updated, and
readers keep the newest state per game, so replaying a batch after a failure is
harmless.  After every few batches the newest states are published as one
compacted table.  Readers start from it and read only what was appended since,
so reading costs the same however long the stream has run.  Nothing is
overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pennant.functions.columns import local_game_date
from pennant.plans.scoreboard import LATEST_COLUMNS, cards_to_rows, good_cards, latest_states
from pennant.sources import storage
from pennant.sources.tables import SCHEMAS

LATENESS = "4 days"
# Local midnight is 15:00 UTC the day before.
_DAY_START = "15 hours"
_KEYS = ("league", "game_date", "pos")
_PAYLOAD = [c for c in LATEST_COLUMNS if c not in _KEYS]
_TYPES = {
    "game_date": T.DateType(), "pos": T.IntegerType(), "page_id": T.LongType(), "fetched_at": T.TimestampType(),
    "away_score": T.IntegerType(), "home_score": T.IntegerType(),
}
LATEST_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in LATEST_COLUMNS])
RELAYED_SCHEMA = T.StructType([*LATEST_SCHEMA, T.StructField("late", T.BooleanType())])
#: Micro-batches appended before the table is compacted.
COMPACT_EVERY = 20


def latest_state_stream(pages: DataFrame) -> DataFrame:
    rows = cards_to_rows(good_cards(pages))
    newest = F.max_by(F.struct(*_PAYLOAD), F.struct("fetched_at", "page_id")).alias("s")
    return (
        rows.withWatermark("fetched_at", LATENESS)
        .groupBy("league", "pos", F.window("fetched_at", "1 day", "1 day", _DAY_START).alias("day"))
        .agg(newest)
        .select(
            "league", local_game_date(F.col("day.start")).alias("game_date"), "pos",
            *[F.col(f"s.{c}").alias(c) for c in _PAYLOAD],
        )
    )


def latest_relayed_states(pages: DataFrame) -> DataFrame:
    """Newest state per game of some relayed pages; ``late`` if its page took over four days."""
    late = pages.select("page_id", F.expr(f"arrived_at > fetched_at + interval {LATENESS}").alias("late"))
    return latest_states(cards_to_rows(good_cards(pages))).join(late, "page_id").select(*RELAYED_SCHEMA.names)


# --- the table: appended updates and compacted versions ----------------------

def _updates(table: str, after: str | None) -> str:
    """Folder of the updates appended since the compacted version ``after``."""
    return f"{table}/updates/since-{storage.batch_of(after) if after else 'start'}"


def append_updates(updates: DataFrame, table: str, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Append one micro-batch's updated games; compact the table when it is time.

    A batch replayed after a failure appends the same rows again, which
    changes nothing a reader sees.
    """
    after = storage.latest_batch(updates.sparkSession, f"{table}/compacted", before=batch_id)
    updates.write.mode("append").partitionBy("game_date").parquet(_updates(table, after))
    if batch_id - (storage.batch_of(after) if after else -1) >= compact_every:
        _compact(updates.sparkSession, table, after, batch_id, updates.schema)


def _compact(spark: SparkSession, table: str, after: str | None, batch_id: int, schema: T.StructType) -> None:
    """Publish the newest state of every game up to ``batch_id`` as one table."""
    version = f"{table}/compacted/{storage.batch_version(batch_id)}"
    _newest(spark, table, after, schema).hint("rebalance", "game_date").write.partitionBy("game_date").parquet(f"{version}/games")
    storage.commit(spark, version)


def _newest(spark: SparkSession, table: str, after: str | None, schema: T.StructType) -> DataFrame:
    folders = [_updates(table, after), *([f"{table}/compacted/{after}/games"] if after else [])]
    logs = [spark.read.schema(schema).parquet(f) for f in folders if storage.exists(spark, f)]
    rows = logs[0] if len(logs) == 1 else logs[0].unionByName(logs[1]) if logs else spark.createDataFrame([], schema)
    payload = [c for c in schema.names if c not in _KEYS]
    newest = F.max_by(F.struct(*payload), F.struct("fetched_at", "page_id")).alias("s")
    return rows.groupBy(*_KEYS).agg(newest).select(*_KEYS, *[F.col(f"s.{c}").alias(c) for c in payload])


def read_latest(spark: SparkSession, table: str, schema: T.StructType = LATEST_SCHEMA) -> DataFrame:
    """Newest state per game: the compacted table and what was appended since.

    ``schema`` is :data:`RELAYED_SCHEMA` for a table of relayed pages.
    """
    return _newest(spark, table, storage.latest_batch(spark, f"{table}/compacted"), schema)


# --- the streams ------------------------------------------------------------------

def _pages(spark: SparkSession, name: str, source: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _start(stream: DataFrame, mode: str, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_scoreboard_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the query over Parquet page files arriving in ``source``."""
    latest = latest_state_stream(_pages(spark, "fetched_pages", source, files_per_batch))
    return _start(latest, "update", lambda df, batch_id: append_updates(
        df.select(*LATEST_COLUMNS), table, batch_id, compact_every), checkpoint, available_now)


def start_relayed_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the query over relayed page files in ``source``; no page is too late for it."""
    pages = _pages(spark, "relayed_pages", source, files_per_batch)
    return _start(pages, "append", lambda df, batch_id: append_updates(
        latest_relayed_states(df), table, batch_id, compact_every), checkpoint, available_now)
