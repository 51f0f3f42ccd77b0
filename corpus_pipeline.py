"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before has kept.  ``run`` writes
every stage's result as Parquet to the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pennant.llm.decontamination import find_benchmark_copies
from pennant.llm.labelled import in_fold, training_sample
from pennant.llm.near_duplicates import link_near_duplicates
from pennant.llm.packing import pack_documents
from pennant.llm.quality import fit_quality, score_quality
from pennant.llm.queries import GOOD_FROM, HELD_OUT, TOXIC_FROM, table, tokenizer_json
from pennant.llm.stored import stored
from pennant.llm.toxicity import fit_toxicity, score_toxicity

#: Holds a stage's score for as long as it takes to decide; no table has a column of this name.
_SCORE = "score of this stage"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality(training_sample(docs, table(spark, sf_dir, "labels").where(~in_fold(HELD_OUT)), "quality"))
    return score_quality(docs, model, out_col=_SCORE).where(F.col(_SCORE) >= GOOD_FROM).drop(_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit_toxicity(training_sample(docs, table(spark, sf_dir, "labels").where(~in_fold(HELD_OUT)), "toxic"))
    return score_toxicity(docs, model, out_col=_SCORE).where(F.col(_SCORE) < TOXIC_FROM).drop(_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows that repeat an id and text count as copies.

    Documents without an id cannot be linked and stay.
    """
    ids = stored(
        link_near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
        .where("n > 1 or not kept"), "near-removed")
    repeated = docs.join(ids.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns).union(repeated.select(docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item.  One without an id cannot be named and stays."""
    leaks = stored(find_benchmark_copies(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences, a row with the token ids for each piece of a document."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
