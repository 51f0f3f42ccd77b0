"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_DOCUMENTS = 6000


def training_sample(docs: DataFrame, labels: DataFrame, label: str | Column, size: int = SAMPLE_DOCUMENTS) -> pd.DataFrame:
    """``text, label`` of up to ``size`` documents, the same ones in every run.

    ``labels`` has ``doc_id``; rows without an id or label are left out.  The
    ids are chosen first, by their hash, so that only the chosen texts move.
    """
    chosen = (
        labels.select("doc_id", (F.col(label) if isinstance(label, str) else label).alias("label"))
        .where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    )
    # Ids may repeat in either table, so the bound is kept once more on the texts.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").limit(size)
    return texts.toPandas().sort_values(["doc_id", "text"], ignore_index=True)


def in_fold(fold: int, folds: int = 4) -> Column:
    """Whether a document's id falls into the given one of ``folds`` parts; never for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
