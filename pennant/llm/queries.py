"""Each operation applied to its whole table: functions of a session and the folder with the tables."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pennant.llm.decontamination import find_benchmark_copies
from pennant.llm.fingerprints import compare_with_edited
from pennant.llm.labelled import in_fold, training_sample
from pennant.llm.language import fit_languages, identify_languages
from pennant.llm.lexical_search import search
from pennant.llm.licenses import find_licenses
from pennant.llm.main_text import extract_main_text
from pennant.llm.near_duplicates import link_near_duplicates
from pennant.llm.packing import pack_documents
from pennant.llm.quality import fit_quality, score_quality
from pennant.llm.secret_scan import KINDS, LEARNED, find_secrets, fit_secrets, invented_findings, sample_findings
from pennant.llm.toxicity import fit_toxicity, score_toxicity
from pennant.llm.vector_codes import compress_vectors, with_label_errors
from pennant.llm.warc import read_archives, write_archives
from pennant.sources.storage import run_dir

#: The fold of documents that no classifier learns from.
HELD_OUT = 2
#: A document is good from this probability on, and toxic from that one on.
GOOD_FROM, TOXIC_FROM = 0.7, 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer's file, from ``folder`` or else from TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back: what each record holds or refers to."""
    files = write_archives(table(spark, data_dir, "pages"), run_dir(spark, "archives"))
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, files).select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"), "url")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    found = find_licenses(table(spark, data_dir, "documents"))
    joined = lambda *labels: F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        joined("phrases.label").alias("base_labels"), joined("phrases.label", "notices.label").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the folds that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_languages(training_sample(docs, docs.where(~in_fold(HELD_OUT)), "lang"))
    return identify_languages(docs.select("doc_id", "text", in_fold(HELD_OUT).alias("held_out")), model)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return link_near_duplicates(table(spark, data_dir, "documents"))


def _predicted(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality(training_sample(docs, labels.where(~in_fold(HELD_OUT)), "quality"))
    return _predicted(score_quality(docs.select("doc_id", "text", in_fold(HELD_OUT).alias("held_out")), model, out_col="score"), GOOD_FROM)


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity(training_sample(docs, labels.where(~in_fold(HELD_OUT)), "toxic"))
    return _predicted(score_toxicity(docs.select("doc_id", "text", in_fold(HELD_OUT).alias("held_out")), model, out_col="score"), TOXIC_FROM)


def packed_pieces(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    checksum: Column = F.crc32("ids")
    return pieces.select("doc_id", "start", "length", checksum.alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into token sequences."""
    return packed_pieces(pack_documents(table(spark, data_dir, "documents"), tokenizer_json()))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one."""
    return find_benchmark_copies(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint against that of its text with the second half replaced."""
    compared = compare_with_edited(table(spark, data_dir, "documents"))
    written = lambda column: F.lower(F.hex(column)).alias(column)
    return compared.select("doc_id", "n_chars", "edited_sha256", written("fingerprint"), written("edited_fingerprint"), "near_edited", "near_next")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and how far the code is off."""
    coded = with_label_errors(compress_vectors(table(spark, data_dir, "embeddings")))
    return coded.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of all secrets in each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    findings = pd.concat([sample_findings(docs), invented_findings(5000)]).sample(frac=1, random_state=1)
    found = find_secrets(docs, fit_secrets(findings))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_rule = F.filter("secrets", lambda s: s["kind"] != LEARNED)
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS if kind != LEARNED), F.sha2(written(by_rule), 256).alias("base_sha256"), written("secrets").alias("spans"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
