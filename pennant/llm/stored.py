"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pennant.sources.storage import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a new folder: later steps read it instead of computing it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
