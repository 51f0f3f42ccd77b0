"""Operations on single texts and pages, against plain Python on small invented rows."""

import os
import re

import numpy as np
import pytest

import corpus_pipeline
from pennant.llm.fingerprints import compare_with_edited, fingerprint_documents, likeness
from pennant.llm.labelled import training_sample
from pennant.llm.language import fit_languages, identify_languages
from pennant.llm.licenses import find_licenses
from pennant.llm.main_text import extract_main_text, main_text, minimum_cut
from pennant.llm.packing import encoder, pack_documents
from pennant.llm.quality import fit_quality, score_quality
from pennant.llm.toxicity import fit_toxicity, score_toxicity
from pennant.llm.warc import read_archives, write_archives

DOCS = "doc_id long, text string, score string"  # score clashes with result columns


@pytest.fixture(scope="module")
def prose(data_root):
    import pandas as pd

    docs = pd.read_parquet(f"{data_root}/sf0.01/documents.parquet")
    return docs, docs.merge(pd.read_parquet(f"{data_root}/sf0.01/labels.parquet"), on="doc_id")


def test_archive_round_trip_in_small_ranges(spark, tmp_path):
    copied = "<p>" + "same ü " * 200
    rows = [(1, "http://a", copied), (2, None, copied), (3, "http://b\r\nX: y", copied), (4, "u", None), (5, "u", "short"), (6, "u", "short"),
            (7, "u", "\x1f\x8b\x08 not a record " + "x" * 2000), (None, "u", "no id")]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    for size in (97, 10**6):
        got = {r.record_id: r for r in read_archives(spark, files, size).collect()}
        assert len(got) == len(rows)
        for page, _, html in rows:
            r = got[f"<urn:page:{'' if page is None else page}>"]
            assert r.payload_bytes == len((html or "").encode())
            assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:3>") if page in (1, 2) else ("response", None))
            assert r.payload is None if page in (1, 2) else bytes(r.payload) == (html or "").encode()
    empty = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, empty).count() == 0


def test_licenses_by_word_place(spark):
    texts = ["Under the MIT  License; mit-license.", "mit the license", None, "", "Licensed under the Apache License, Version 2.0.",
             "GNU GENERAL PUBLIC LICENSE version 3 general public license", "ümit license", "mit license mit license mit"]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()}
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        want = sorted((label, k) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert got[i].n_words == len(words)
        assert sorted((p.label, p.first) for p in got[i].phrases) == want
    assert [n.label for n in got[4].notices] == ["apache-2.0"]
    assert [n.label for n in got[5].notices] == ["gpl-3.0"]


def test_licenses_by_edited_notices(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    filler = "Some words stand before it. " * 300
    texts = {
        1: (gpl, {"gpl-3.0"}),
        2: (filler + gpl.replace("free software:", "free and open software:").replace("version 3", "version 2") + filler, {"gpl-2.0"}),
        3: (gpl.replace("GNU General", "GNU Affero General"), {"agpl-3.0"}),
        4: (gpl.replace("GNU General", "GNU Lesser General").replace("program", "library"), {"lgpl"}),
        5: (bsd.replace("are permitted", "are hereby permitted"), {"bsd"}),
        6: ("The Free Software Foundation published a version of its licence; redistribute this program as you like.", set()),
        7: ("General notes on the public: GNU is software, and a license is a license.", set()),
        8: ("words license gnu " * 20_000 + gpl, {"gpl-3.0"}),
        9: (gpl[60:], {"gpl-3.0"}),
    }
    other = [(100 + k, "You can use the words of this text for any other purpose, free of charge", "x") for k in range(20)]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame([(k, t, "x") for k, (t, _) in texts.items()] + other, DOCS)).collect()}
    assert {k: {n.label for n in got[k].notices} for k in texts} == {k: labels for k, (_, labels) in texts.items()}
    # Measured from the key phrase, which two added words have moved.
    assert {n.first for n in got[2].notices} == {1502}
    assert not any(got[k].notices for k, _, _ in other)
    assert find_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer, encode = Tokenizer.from_str(content), encoder(content)
    odd = ["", " ", "a  b \n c\n", "it's <|endoftext|> we'll", "½ ²xẞ \x85 \x1c", "word " * 3000, "x" * 5000, "é" * 50]
    for text in odd:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    docs = [(i, t, None) for i, t in enumerate(odd * 5 + [None])]
    pieces = pack_documents(spark.createDataFrame(docs, DOCS).repartition(2), content, window=64).toPandas()
    for i, text, _ in docs:
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert b"".join(own.ids) == encode(text or "") + bytes(4)
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {own.length.sum()}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert 64 * pieces.sequence_id.nunique() - pieces.length.sum() < 2 * 64  # one padded sequence for each task


def test_packed_corpus_holds_the_token_ids(spark):
    texts = ["one two three", "four  five", None]
    pieces = corpus_pipeline.pack(spark, spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), "").collect()
    encode = encoder(corpus_pipeline.tokenizer_json())
    assert {r.doc_id: bytes(r.ids) for r in pieces} == {i: encode(t or "") + bytes(4) for i, t in enumerate(texts)}


def test_fingerprints_follow_the_share_of_equal_runs(spark):
    rng = np.random.default_rng(5)
    words = [f"w{n}" for n in rng.integers(0, 10**6, 3000)]
    texts = [" ".join(words[:1000]), " ".join(words[:1000]), " ".join(words[500:1500]), " ".join(words[2000:]), None, "", "one"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    prints = {r.doc_id: bytes(r.fingerprint) for r in fingerprint_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert prints[0] == prints[1] and prints[4] == prints[5] == b""
    assert abs(likeness(prints[0], prints[2]) - 1 / 3) < 0.15 and likeness(prints[0], prints[3]) < 0.15
    assert likeness(b"", b"") == 1 and likeness(prints[6], b"") == 0
    got = {r.doc_id: r for r in compare_with_edited(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    import hashlib

    for i in range(len(texts)):
        own, after = texts[i] or "", texts[i - 1] or ""  # descending ids; the first follows the last
        half = len(own) // 2
        assert got[i].edited_sha256 == hashlib.sha256((own[: len(own) - half] + after[:half]).encode()).hexdigest()
        assert bytes(got[i].fingerprint) == prints[i] and got[i].near_next == likeness(prints[i], prints[(i - 1) % len(texts)])
    assert compare_with_edited(spark.createDataFrame([], DOCS)).count() == 0


def test_main_text_without_boilerplate(spark):
    # An invented page with each kind of boilerplate around a short article.
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><p>The site's own long heading text here</p></header>
      <nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav><div class="cookie-notice">We use cookies to make this site work well for you.</div>
      <main><article><header><h1>A  title</h1></header><p>Fish &amp; chips<br>are <b>go</b>od.<p>Yes.</p><script>var x = "<p>no</p>";</script></article></main>
      <aside>Other things that you may also like to read today</aside><div id="comments"><p>I liked this article very much, thank you.</p></div><footer>(c) us</footer></body></html>"""
    assert main_text(page) == "A title\nFish & chips are good.\nYes."
    rows = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>" * 3000 + "a", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert got.columns == ["page_id", "text"] and {r.page_id: r.text for r in got.collect()}[2] == ""


def test_main_text_in_containers_named_after_boilerplate():
    # Invented pages.
    text = "The harbour was rebuilt after the storm, and ships from all over the coast came back within a year."
    comment = '<div id="comments"><article class="comment"><p>I liked this text about the harbour very much, thank you.</p></article></div>'
    related = '<div class="related"><article><p>Another text that you may like to read today.</p></article></div>'
    article = f"<article><h1>Harbour</h1><p>{text}</p><p>{text}</p></article>"
    want = f"Harbour\n{text}\n{text}"
    for page in (f'<div class="content-with-sidebar">{article}{comment}</div>{related}', f'<div class="page-header share"><main>{article}</main></div>{comment}',
                 f"{article}{comment}{related}"):
        assert main_text(page) == want
    for page in (f'<div class="has-sidebar"><p>{text}</p><p>{text}</p></div><div class="menu">Home and more</div>', f"<div><p>{text}</p><p>{text}</p></div>{related}",
                 f'<div class="has-sidebar"><p>{text}</p><p>{text}</p></div>{related}'):
        assert main_text(page) == f"{text}\n{text}"


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(1)
    for _ in range(40):
        costs = rng.integers(-5, 6, 6).tolist()
        edges = [(a, b, int(rng.integers(1, 4))) for a in range(6) for b in range(a) if rng.random() < 0.5]
        price = lambda keep: sum(abs(c) for c, k in zip(costs, keep) if c and k != (c > 0)) + sum(w for a, b, w in edges if keep[a] != keep[b])
        assert price(minimum_cut(costs, edges)) == pytest.approx(min(price([bool(n >> k & 1) for k in range(6)]) for n in range(64)))


@pytest.mark.parametrize("fit,score,label,least", [(fit_quality, score_quality, "quality", 0.9), (fit_toxicity, score_toxicity, "toxic", 0.9)])
def test_classifiers_on_documents_held_out(spark, prose, fit, score, label, least):
    docs = prose[1].rename(columns={label: "label"})
    train, test = docs[docs.doc_id % 4 != 2], docs[docs.doc_id % 4 == 2]
    rows = [(int(i), t, "x") for i, t in zip(test.doc_id, test.text)] + [(-1, None, "x"), (-2, "", "x"), (-3, "a" * 100_000, "x")]
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(rows, DOCS), fit(train), out_col="score").collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values()) and got[-1] == got[-2]
    assert np.mean([(got[i] >= 0.5) == y for i, y in zip(test.doc_id, test.label)]) >= least


def test_languages_of_documents_held_out(spark, prose):
    docs = prose[0].rename(columns={"lang": "label"})
    train, test = docs[docs.doc_id % 4 != 2], docs[docs.doc_id % 4 == 2]
    rows = [(int(i), t, "x") for i, t in zip(test.doc_id, test.text)] + [(-1, None, "x"), (-2, "123 !", "x"), (-3, "a", "x")]
    got = {r.doc_id: r.lang_pred for r in identify_languages(spark.createDataFrame(rows, DOCS), fit_languages(train)).collect()}
    assert got[-1] == got[-2] == "und" and got[-3] in set(docs.label)
    assert np.mean([got[i] == y for i, y in zip(test.doc_id, test.label)]) >= 0.97


def test_training_sample_is_bounded_and_skips_nulls(spark):
    docs = spark.createDataFrame([(i, None if i == 3 else f"t{i}", "x") for i in range(20)] + [(None, "n", "x")], DOCS)
    labels = spark.createDataFrame([(i, None if i == 4 else i % 2) for i in range(20)] + [(None, 1)], "doc_id long, good int")
    assert len(training_sample(docs, labels, "good", 7)) == 7
    assert set(training_sample(docs, labels, "good").doc_id) == set(range(20)) - {4}


def test_quality_of_very_short_texts(spark, prose):
    _, labelled = prose
    model = fit_quality(labelled.rename(columns={"quality": "label"})[["text", "label"]].fillna({"text": ""}))
    texts = [None, "", "hello", "hello hello", "two words", "a b c", "x " * 5000]
    alone = [score_quality(spark.createDataFrame([(1, t, "x")], DOCS), model).first().quality for t in texts]
    together = score_quality(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).coalesce(1), model).orderBy("doc_id").collect()
    assert alone == [r.quality for r in together] and all(0 <= s <= 1 for s in alone)
    assert score_quality(spark.createDataFrame([], DOCS), model).count() == 0


def test_main_text_keeps_named_and_linked_parts_of_an_article():
    # Invented pages.
    long = "<p>The harbour was rebuilt after the storm, and ships from all over the coast came back within a year.</p>"
    line = "Miners came for the gold of the river."
    for part in (f'<section id="search-for-gold"><p>{line}</p></section>', f'<div class="notice-board">{line}</div>', f'<h2 class="social history">{line}</h2>',
                 f"<p><a href=/x>{line}</a></p>", f"<ul><li><a href=/x>{line}</a></li></ul>"):
        assert line in main_text(f"<article>{long}{part}{long}</article>")
    for part in (f'<div class="ad">{line}</div>', f'<div class="box newsletter">{line}</div>', f"<nav><a href=/>{line}</a></nav>", f"<aside>{line}</aside>"):
        assert line not in main_text(f"<article>{long}{part}{long}</article>")
    assert main_text(f"<body><h1>Harbour</h1>{long * 2}</body>").startswith("Harbour\n")


def test_main_text_of_very_long_pages():
    import time

    start = time.process_time()
    assert main_text("<p>A short line.</p><p><a href=/>x</a></p>" * 10_000 + "<a " * 20_000 + "</i>" * 20_000) is not None
    assert time.process_time() - start < 20  # a second or two; growth with the square would take minutes
