"""Writers for snapshots and result tables.

Nothing here overwrites or deletes: snapshots go to a folder that must not
exist yet (so a job can never overwrite the table it is reading), logs are
appended, and tables that are replaced as a whole are published as new
committed versions.  Spark's commit protocol makes each write appear complete
or not at all, whatever tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_new(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(spark, root: str, outputs: dict[str, DataFrame], partition_by: tuple[str, ...] = ()) -> str:
    """Write ``outputs`` together as a new committed version under ``root``.

    Each output goes to ``<root>/<version>/<name>``; the version becomes
    visible only when its commit marker is written after all of them, so a
    reader never sees a mix of two runs.  A rerun writes a new version beside
    the old one.  Returns the version folder.
    """
    from pennant.sources import storage

    version = storage.new_version()
    for name, df in outputs.items():
        write_new(df, f"{root}/{version}/{name}", partition_by)
    storage.commit(spark, f"{root}/{version}")
    return f"{root}/{version}"


def publish_table(spark, df: DataFrame, root: str) -> str:
    """Publish one table as a new committed version; return its path."""
    return f"{publish(spark, root, {'data': df})}/data"


def read_published(spark, root: str, name: str = "data") -> DataFrame:
    """Output ``name`` of the newest committed version under ``root``."""
    from pennant.sources import storage

    version = storage.latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root}/{version}/{name}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a new shared folder.

    Plans that read it know its size, so a small side is broadcast and a large
    table it is joined with stays where it is.
    """
    from pennant.sources.storage import run_dir

    path = run_dir(df.sparkSession, name)
    write_new(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
