"""Whole-table functions against plain Python on the tables with odd rows, and the stages of the pipeline against them."""

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pennant.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return queries.table(spark, folder, "documents")


def ids(df, where="true"):
    return Counter(r.doc_id for r in df.where(where).select("doc_id").collect())


@pytest.mark.parametrize("predict,label,least,stage,kept", [
    (queries.predict_quality, "quality", 0.7, corpus_pipeline.keep_good, "predicted = 1"),
    (queries.predict_toxicity, "toxic", 0.3, corpus_pipeline.drop_toxic, "predicted = 0"),
])
def test_predictions_and_their_stage(spark, folder, docs, predict, label, least, stage, kept):
    scored = predict(spark, folder).checkpoint()
    rows = scored.collect()
    assert Counter(r.doc_id for r in rows) == ids(docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)
    known = dict(queries.table(spark, folder, "labels").select("doc_id", label).collect())
    held = [r.predicted == known[r.doc_id] for r in rows if r.held_out and known.get(r.doc_id) is not None]
    assert len(held) > 20 and sum(held) / len(held) > 0.9
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns and ids(left) == ids(scored, kept)


def test_stage_keeps_one_document_of_each_group(spark, folder, docs):
    left = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert left.columns == docs.columns and set(ids(left)) == set(ids(queries.group_near_duplicates(spark, folder), "kept"))
    assert left.count() == left.dropDuplicates(["doc_id", "text"]).count() < docs.count()


def test_stage_drops_benchmark_copies(spark, folder, docs):
    leaks = set(ids(queries.find_benchmark_leaks(spark, folder)))
    assert leaks and set(ids(corpus_pipeline.drop_benchmark_copies(spark, docs, folder))) == set(ids(docs)) - leaks


def test_pipeline_packs_what_all_stages_keep(spark, folder, docs):
    pieces = corpus_pipeline.run(spark, folder)
    held = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert 0 < len(held) < docs.count() and all(r.n == r["all"] for r in held)
    assert not set(r.doc_id for r in held) & set(ids(queries.find_benchmark_leaks(spark, folder)))


def test_archived_pages(spark, folder):
    pages = queries.table(spark, folder, "pages").select("page_id", "html").collect()
    bodies = {r.page_id: (r.html or "").encode() for r in pages}
    largest = {}
    for page, body in bodies.items():
        largest[body] = max(largest.get(body, page), page)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.archive_pages(spark, folder).collect()}
    assert got == {
        page: (len(body), hashlib.sha1(body).hexdigest(), *(("revisit", largest[body]) if len(body) >= 1000 and largest[body] != page else ("response", None)))
        for page, body in bodies.items()}


def test_vector_codes_and_secret_places(spark, folder, docs):
    codes = queries.encode_vectors(spark, folder).collect()
    assert all(len(r.code) == 16 and r.code == r.code.lower() for r in codes) and len({r.codebooks_sha256 for r in codes}) == 1
    for r in queries.scan_secrets(spark, folder).collect():
        spans = [s for s in r.spans.split(",") if s]
        by_rule = [s for s in spans if not s.startswith("learned")]
        assert r.base_sha256 == hashlib.sha256(",".join(by_rule).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in by_rule) for k in ("assign", "access", "hex"))


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[2:]])
def test_stages_of_an_empty_table(spark, folder, docs, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
