"""A stored table of profiles that is refreshed incrementally, append-only.

Rows are stored partitioned by league, each tagged with the fingerprint of its
league's bounds and the id of the run that wrote it.  Every run ends by
writing its commit: the fingerprint of every league it saw, under a run name
that sorts after all earlier ones.  Readers take, per league, the fingerprint
of the newest commit and only rows of committed runs with that fingerprint,
written since the run that stored the league under it; of rows with equal keys
(every column but the value) the newest counts.  So a refresh

* appends, where a league's bounds are unchanged, the rows that are new or
  whose value was corrected, and a mark for each row that is gone;
* appends all of a league's rows under the new fingerprint when its bounds
  moved (every scaled value changes with them); the old rows stop being
  visible the moment the run commits, so they are never seen beside new ones;
* appends nothing when nothing changed, so a rerun stores nothing.

A run that stops before its commit leaves only rows that no reader sees.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant.sources import sinks, storage

FINGERPRINT = "bounds_fp"
RUN = "run"
VALUE, REMOVED = "value", "removed"
#: A league's means move with every new row, so each commit holds them once, apart from the rows.
MEAN_KEYS, MEAN = ["league", "season", "metric"], "league_value"
COMMIT_SCHEMA = T.StructType([
    T.StructField("league", T.StringType()), T.StructField(FINGERPRINT, T.StringType()),
    T.StructField("since_run", T.StringType()),
])


def _committed_runs(spark: SparkSession, path: str) -> list[str]:
    return storage.committed_versions(spark, f"{path}/commits", prefix=RUN)


def _current(spark: SparkSession, path: str, runs: list[str]) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits/{runs[-1]}/fingerprints")


def _means(spark: SparkSession, path: str, runs: list[str]) -> DataFrame | None:
    """The league means of the newest commit, where the store has them."""
    folder = f"{path}/commits/{runs[-1]}/means"
    return spark.read.parquet(folder) if runs and storage.exists(spark, folder) else None


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """Visible rows: committed runs since each league's current bounds were stored."""
    runs = _committed_runs(spark, path)
    if not runs or not storage.exists(spark, f"{path}/rows"):
        return None
    # League names are folder names and would else be read as numbers where they look like some.
    found = spark.read.parquet(f"{path}/rows").schema
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "league" else f for f in found])
    rows = spark.read.schema(schema).parquet(f"{path}/rows").where(F.col("run_id").isin(*runs))
    current = (
        rows.join(_current(spark, path, runs), ["league", FINGERPRINT])
        .where(F.col("run_id") >= F.col("since_run"))
    )
    keys = [c for c in found.names if c not in (VALUE, REMOVED, "run_id")]
    newest = current.groupBy(*keys).agg(F.max_by(F.struct(VALUE, REMOVED), "run_id").alias("row"))
    visible = newest.where(~F.col(f"row.{REMOVED}")).select(*keys, f"row.{VALUE}")
    means = _means(spark, path, runs)
    return visible if means is None else visible.join(means, MEAN_KEYS, "left")


def _changes(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Rows of ``computed`` that ``stored`` lacks or has with another value, and marks for those only it has."""
    keys = [c for c in computed.columns if c != VALUE]
    sides = stored.select(*keys, VALUE, F.lit("old").alias("side")).unionByName(computed.select(*keys, VALUE, F.lit("new").alias("side")))
    held = {side: F.max(F.when(F.col("side") == side, F.struct(VALUE))).alias(side) for side in ("old", "new")}
    return sides.groupBy(*keys).agg(*held.values()).where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, F.col(f"new.{VALUE}").alias(VALUE), F.col("new").isNull().alias(REMOVED))


def refresh_store(
    spark: SparkSession, profiles: DataFrame, fingerprints: DataFrame, path: str,
) -> tuple[dict[str, int], DataFrame]:
    """Bring the store at ``path`` up to date with ``profiles``.

    ``fingerprints`` has one row per league (``league, bounds_fp``).  Returns
    the number of rows stored for leagues whose bounds moved and of changed
    rows and removal marks of the others, and the profiles as computed in this
    run (materialised once, so returning them costs no second computation).
    """
    run = storage.new_version(RUN)
    fingerprints = fingerprints.checkpoint()
    profiles = profiles.join(fingerprints, "league").checkpoint()
    means = profiles.select(*MEAN_KEYS, MEAN).distinct().checkpoint() if MEAN in profiles.columns else None
    tagged = profiles.drop(MEAN)
    runs, stored = _committed_runs(spark, path), read_store(spark, path)
    previous = _current(spark, path, runs) if runs else None
    if stored is None:
        moved, changed = tagged, None
    else:
        # A league's rows are compared with the stored ones only under the same bounds.
        moved = tagged.join(previous, ["league", FINGERPRINT], "left_anti")
        same = fingerprints.join(previous, ["league", FINGERPRINT], "left_semi")
        changed = _changes(*(df.join(same, ["league", FINGERPRINT], "left_semi") for df in (stored, tagged)))
    # Both sets are materialised before anything is appended to the store.
    moved = moved.withColumn(REMOVED, F.lit(False)).withColumn("run_id", F.lit(run)).checkpoint()
    changed = changed.withColumn("run_id", F.lit(run)).checkpoint() if changed is not None else None
    counts = {"replaced": moved.count(), "appended": changed.count() if changed is not None else 0}
    if counts["replaced"]:
        sinks.append(moved, f"{path}/rows", ("league",))
    if counts["appended"]:
        sinks.append(changed.select(moved.columns), f"{path}/rows", ("league",))
    before = _means(spark, path, runs) if runs and means is not None else None
    moved_means = before is not None and not means.exceptAll(before.select(means.columns)).isEmpty()
    gone = previous is not None and not previous.join(fingerprints, "league", "left_anti").isEmpty()
    if counts["replaced"] or counts["appended"] or moved_means or gone or not runs:
        since = F.lit(run)
        commit_rows = fingerprints.select("league", FINGERPRINT, since.alias("since_run"))
        if runs:
            # Leagues whose bounds did not move keep the run that stored them.
            commit_rows = fingerprints.join(previous.withColumnRenamed("since_run", "previous"), ["league", FINGERPRINT], "left").select(
                "league", FINGERPRINT, F.coalesce("previous", since).alias("since_run")
            )
        commit_dir = f"{path}/commits/{run}"
        sinks.write_new(commit_rows, f"{commit_dir}/fingerprints")
        if means is not None:
            sinks.write_new(means, f"{commit_dir}/means")
        storage.commit(spark, commit_dir)
    return counts, profiles.drop(FINGERPRINT)
