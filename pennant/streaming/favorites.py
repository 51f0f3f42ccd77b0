"""The favourites snapshot, kept current while favourite commands stream in.

Commands may arrive out of ``seq`` order and may be redelivered, also in a
later micro-batch.  The stream therefore keeps, per (user, item), a summary
that makes the final list independent of arrival order:

* ``last_remove``: the greatest ``seq`` of a removal seen so far;
* ``adds``: the distinct add ``seq`` values above ``last_remove``.

An item is in the list exactly when ``adds`` is not empty, at the place of
its smallest add; adds at or below ``last_remove`` can never matter again and
are dropped.  When commands are known to arrive at most ``seq_lateness``
below the greatest seq seen, adds below that horizon are reduced to their
minimum, which bounds the state by the lateness window.  Merging is a max and a set union, so a redelivered command
changes nothing.

State and snapshot are split into parts by a hash of the user.  A micro-batch
reads and writes only the parts of users whose commands it holds, into a new
folder named after its batch id, and ends with a manifest that names the
folder of every current part, its own and those it left alone.  A retried
batch starts again from the previous batch's manifest, so it is harmless, and
the checkpoint lets a restarted query continue without losing or repeating a
command.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pennant.operators.favorites import ADD, REMOVE, apply_favorites, item_keys
from pennant.operators.favorites import KEYS as ITEM_KEYS
from pennant.plans.accounts import ACCOUNT_COLUMNS
from pennant.sources import storage
from pennant.sources.tables import SCHEMAS

KEYS = ("user_id", "team", "number")
SUMMARY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("number", T.StringType()), T.StructField("last_remove", T.LongType()),
    T.StructField("adds", T.ArrayType(T.LongType())),
])


def batch_summary(commands: DataFrame) -> DataFrame:
    """Summary of one batch of commands, keyed by (user_id, team, number)."""
    eff = commands.where(F.col("op").isin(ADD, REMOVE))
    is_add = F.col("op") == ADD
    return eff.groupBy(*KEYS).agg(
        F.max(F.when(~is_add, F.col("seq"))).alias("last_remove"),
        F.collect_set(F.when(is_add, F.col("seq"))).alias("adds"),
    )


def merge_summaries(previous: DataFrame, update: DataFrame, horizon=None) -> DataFrame:
    """Merge two summaries; idempotent, so redelivered commands change nothing.

    ``horizon`` (a Column or None) is a seq below which no command can still
    arrive.  Adds at or below it can only matter through their minimum: a later
    removal would come above the horizon and drop them all.  Keeping just that
    minimum bounds the state by the adds of the lateness window.
    """
    both = previous.unionByName(update)
    merged = both.groupBy(*KEYS).agg(
        F.max("last_remove").alias("last_remove"),
        F.array_distinct(F.flatten(F.collect_list("adds"))).alias("adds"),
    )
    lr = F.col("last_remove")
    live = F.filter("adds", lambda a: lr.isNull() | (a > lr))
    if horizon is not None:
        settled = F.array_min(F.filter(live, lambda a: a <= horizon))
        live = F.filter(live, lambda a: (a > horizon) | (a == settled))
    return merged.select(*KEYS, "last_remove", live.alias("adds"))


def as_command_summary(summary: DataFrame) -> DataFrame:
    """The per-item form the batch fold takes: last removal, last add, first add after."""
    has_adds = F.size("adds") > 0
    return item_keys(summary).select(
        *ITEM_KEYS, "last_remove",
        F.when(has_adds, F.array_max("adds")).alias("last_add"),
        F.when(has_adds, F.array_min("adds")).alias("first_add_after"),
    )


def snapshot_from_summary(accounts: DataFrame, summary: DataFrame) -> DataFrame:
    return apply_favorites(accounts, None, summary=as_command_summary(summary)).select(
        *ACCOUNT_COLUMNS
    )


#: Parts that state and snapshot are split into.  Each should fit a task or two; more parts than
#: users in a micro-batch leave most of them alone.
PARTS = 32
_PART = "part"
_MANIFEST = "manifest.json"
#: What each part consists of: the accounts it began with, the commands' summary, the snapshot.
_KINDS = {"accounts": SCHEMAS["account_docs"], "summary": SUMMARY_SCHEMA, "snapshot": SCHEMAS["account_docs"]}


def user_part(parts: int):
    return F.pmod(F.hash("user_id"), F.lit(parts)).alias(_PART)


def read_manifest(spark: SparkSession, root: str, version: str) -> dict:
    """``parts``, ``max_seq`` and, for each kind of data, the version that holds each part."""
    return json.loads(storage.read_text(spark, f"{root}/{version}/{_MANIFEST}"))


def _read_parts(spark: SparkSession, root: str, held: dict, kind: str, only: Collection[int] | None = None) -> DataFrame:
    paths = [
        f"{root}/{version}/{kind}/{_PART}={part}" for part, version in held[kind].items() if only is None or int(part) in only
    ]
    return spark.read.schema(_KINDS[kind]).parquet(*paths) if paths else spark.createDataFrame([], _KINDS[kind])


def _write_parts(df: DataFrame, parts: int, root: str, version: str, kind: str, held: dict) -> None:
    """Write ``df`` split by user and note in ``held`` which version holds the parts written."""
    df.select("*", user_part(parts)).hint("rebalance", _PART).write.partitionBy(_PART).parquet(f"{root}/{version}/{kind}")
    for name in storage.list_names(df.sparkSession, f"{root}/{version}/{kind}"):
        if name.startswith(f"{_PART}="):
            held[kind][name.split("=")[1]] = version


def process_batch(spark: SparkSession, accounts: DataFrame, root: str, commands: DataFrame,
                  batch_id: int, seq_lateness: int | None = None, parts: int = PARTS) -> None:
    """Merge one micro-batch into the parts of its users and publish the new manifest.

    ``accounts`` is read by the first batch only, which splits it into
    ``parts`` parts; later batches keep that split.  With ``seq_lateness`` (no
    command arrives more than that many seq units below the greatest seq seen
    before it) the summary is compacted.
    """
    before = storage.latest_batch(spark, root, before=batch_id)
    version = storage.batch_version(batch_id)
    if before:
        state = read_manifest(spark, root, before)
    else:
        state = {"parts": parts, "max_seq": None, "held": {kind: {} for kind in _KINDS}}
        _write_parts(accounts.select(*ACCOUNT_COLUMNS), parts, root, version, "accounts", state["held"])
    parts, held = state["parts"], state["held"]
    update = batch_summary(commands).checkpoint()
    # One row for each part with commands: at most as many as there are parts.
    newest = F.max(F.greatest("last_remove", F.array_max("adds")))
    touched = {r[0]: r[1] for r in update.groupBy(user_part(parts)).agg(newest).collect()}
    seen = [seq for seq in (state["max_seq"], *touched.values()) if seq is not None]
    state["max_seq"] = max(seen, default=None)
    if touched or not before:
        changed = set(touched) if before else set(range(parts))
        horizon = F.lit(state["max_seq"] - seq_lateness) if seq_lateness is not None and seen else None
        summary = merge_summaries(_read_parts(spark, root, held, "summary", changed), update, horizon)
        _write_parts(summary, parts, root, version, "summary", held)
        snapshot = snapshot_from_summary(
            _read_parts(spark, root, held, "accounts", changed), _read_parts(spark, root, held, "summary", changed))
        _write_parts(snapshot, parts, root, version, "snapshot", held)
    storage.write_text(spark, f"{root}/{version}/{_MANIFEST}", json.dumps(state))
    storage.commit(spark, f"{root}/{version}")


def start_favorites_stream(
    spark: SparkSession, accounts: DataFrame, source: str, root: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True, seq_lateness: int | None = None, parts: int = PARTS,
) -> StreamingQuery:
    commands = (
        spark.readStream.schema(SCHEMAS["fav_commands"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    writer = (
        commands.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda df, batch_id: process_batch(spark, accounts, root, df, batch_id, seq_lateness, parts)
        )
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot that the newest committed micro-batch's manifest names."""
    version = storage.latest_batch(spark, root)
    if version is None:
        raise FileNotFoundError(f"no snapshot written under {root}")
    return _read_parts(spark, root, read_manifest(spark, root, version)["held"], "snapshot")
