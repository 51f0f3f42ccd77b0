"""Licence notices in documents, found by a positional index of rare words.

The index holds the wording of common notices.  For each notice it lists the
places of its rarest words, as counted over all documents, and its key phrases.
A document looks up its own licence words; each hit says where a notice would
begin.  Such a place is followed up if other rare words of the notice stand
at their distance, give or take a few words.  The notice is reported if all its
key phrases stand there word for word and enough of its rarity-weighted wording
is in place.

Everything is a DataFrame expression on the document's own words, so neither
words nor hits are shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

#: Phrases whose every place is reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Notice(NamedTuple):
    label: str
    #: Phrases that must stand in the notice, in their order; the first fixes its place.
    keys: list[str]
    wording: str


#: Wording of common licence notices.
NOTICES = [
    Notice("agpl-3.0", ["gnu affero general public license", "version 3"], """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version."""),
    Notice("agpl-3.0", ["gnu affero general public license version 3"], "Licensed under the GNU Affero General Public License, version 3"),
    Notice("apache-2.0", ["apache license version 2 0"], "Licensed under the Apache License, Version 2.0"),
    Notice("bsd", ["redistribution and use in source and binary forms"], """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer."""),
    Notice("bsd", ["redistribution and use in source and binary forms"],
           "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Notice("bsl-1.0", ["boost software license version 1 0"], "Distributed under the Boost Software License, Version 1.0."),
    Notice("cc-by-4.0", ["cc by 4 0"], "Licensed under CC BY 4.0"),
    Notice("cc-by-4.0", ["creative commons attribution 4 0"], "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    Notice("cc-by-nc-4.0", ["cc by nc 4 0"], "Licensed under CC BY-NC 4.0"),
    Notice("cc-by-nc-4.0", ["creative commons attribution noncommercial 4 0"],
           "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    Notice("cc-by-sa-4.0", ["cc by sa 4 0"], "Licensed under CC BY-SA 4.0"),
    Notice("cc-by-sa-4.0", ["creative commons attribution sharealike 4 0"],
           "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    Notice("gpl-2.0", ["gnu general public license", "version 2"], """
        This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
        version."""),
    Notice("gpl-2.0", ["gnu general public license version 2"], "Licensed under the GNU General Public License, version 2"),
    Notice("gpl-3.0", ["gnu general public license", "version 3"], """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version."""),
    Notice("gpl-3.0", ["gnu general public license version 3"], "Licensed under the GNU General Public License, version 3"),
    Notice("isc", ["permission to use copy modify", "is hereby granted"], """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    Notice("lgpl", ["gnu lesser general public license"], """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)
        any later version."""),
    Notice("lgpl", ["gnu lesser general public license"], "Licensed under the GNU Lesser General Public License"),
    Notice("mit", ["mit license"], "Released under the MIT License"),
    Notice("mit", ["permission is hereby granted free of charge", "without restriction"], """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    Notice("mpl-2.0", ["mozilla public license v 2 0"],
           "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Notice("unlicense", ["free and unencumbered software"], "This is free and unencumbered software released into the public domain."),
]
#: Share of a notice's rarity-weighted words that must stand in place.
LEAST_SHARE = 0.6
#: Words of each notice that the index lists: its rarest.
LISTED_WORDS = 4
#: By how many words a word may stand off its place, relative to the place it is measured from.
TOLERANCE = 5

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A notice and the place where it would begin are one number: its index times this, plus the place.
_PLACES = 1 << 40
#: Added to places in such numbers, since a notice that lost its first words may begin before the text.
_BEFORE = 1 << 20


def words_of(text: Column) -> Column:
    """The words of a text in lower case; none for null.

    Letters beyond A-Z are lower-cased too.  They stay letters beyond a-z (the
    Kelvin sign aside, whose k no notice has), so neither word limits nor
    matches with the notices change.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _wording(notice: Notice) -> list[str]:
    return [w for w in re.split(_SEPARATORS, notice.wording.lower()) if w]


def _place(words: list[str], phrase: str) -> int:
    """Where a phrase stands in a notice."""
    key = phrase.split()
    return next(k for k in range(len(words)) if words[k : k + len(key)] == key)


def word_rarity(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency of each licence word over all documents.

    One count comes back for each word of the notices.
    """
    vocabulary = sorted({w for notice in NOTICES for w in _wording(notice)} | {w for p in PHRASES for w in p.split()})
    present = F.array_intersect(words_of(F.col(text_col)), F.split(F.lit(" ".join(vocabulary)), " "))
    # The empty word stands for the document itself.
    counts = docs.select(F.explode(F.array_append(present, "")).alias("word")).groupBy("word").count()
    documents = dict(counts.collect())
    return {w: math.log((1 + documents.get("", 0)) / (1 + documents.get(w, 0))) + 1 for w in vocabulary}


def _listed(notice: Notice, rarity: dict[str, float]) -> list[tuple[str, int]]:
    """The rarest words of a notice with their places, always one of its first key phrase."""
    words = _wording(notice)
    rarest = lambda some: sorted(set(some), key=lambda w: (-rarity[w], w))
    listed = {rarest(notice.keys[0].split())[0], *rarest(words)[:LISTED_WORDS]}
    return [(w, k) for k, w in enumerate(words) if w in listed]


def _constant(values: list, kind: str = "string") -> Column:
    """An array of words or numbers as one constant."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def _notice_table(rarity: dict[str, float]) -> Column:
    """All notices as one constant array, in the order of NOTICES."""
    rows = []
    for notice in NOTICES:
        words, listed = _wording(notice), _listed(notice, rarity)
        keys = [F.struct(_constant(key.split()).alias("phrase"), F.lit(_place(words, key)).alias("place")) for key in notice.keys]
        weights = [rarity[w] / sum(rarity[v] for v in words) for w in words]
        rows.append(F.struct(
            F.lit(notice.label).alias("label"), F.array(*keys).alias("keys"), _constant(words).alias("words"), _constant(weights, "double").alias("weights"),
            _constant([w for w, _ in listed]).alias("listed"), _constant([k for _, k in listed], "int").alias("places")))
    return F.array(*rows)


def _postings(rarity: dict[str, float]) -> dict[str, list[int]]:
    """For each listed word, what to add to its place in a document to name a notice and where that would begin."""
    postings: dict[str, list[int]] = {}
    for number, notice in enumerate(NOTICES):
        for word, place in _listed(notice, rarity):
            postings.setdefault(word, []).append(number * _PLACES + _BEFORE - place)
    return postings


def _stands(phrase: Column, at: Column) -> Column:
    """Whether a document has the phrase word for word at a place."""
    return F.forall(F.transform(phrase, lambda word, k: F.get("words", at + k).eqNullSafe(word)), lambda same: same)


def _around(at: Column) -> Column:
    return F.transform(_constant(sorted(range(-TOLERANCE, TOLERANCE + 1), key=abs), "int"), lambda off: at + off)


def _near(word: Column, at: Column) -> Column:
    """Whether a document has the word at a place or close by."""
    return F.exists(_around(at), lambda near: F.get("words", near).eqNullSafe(word))


def _agreeing(notices: Column) -> Callable[[Column], Column]:
    """Whether, of the listed words of a notice that would begin at a place, two different ones or all stand there."""

    def agree(code: Column) -> Column:
        notice, start = F.get(notices, (code / _PLACES).cast("int")), (code % _PLACES - _BEFORE).cast("int")
        there = F.filter(notice["listed"], lambda word, k: _near(word, start + F.get(notice["places"], k)))
        return F.size(F.array_distinct(there)) >= F.least(F.lit(2), F.size(F.array_distinct(notice["listed"])))

    return agree


def _anchored(notices: Column) -> Callable[[Column], Column]:
    """The same notice, measured from each place close by where its first key phrase stands."""

    def anchor(code: Column) -> Column:
        notice, start = F.get(notices, (code / _PLACES).cast("int")), (code % _PLACES - _BEFORE).cast("int")
        key = F.get(notice["keys"], 0)
        stands = F.filter(_around(start + key["place"]), lambda at: _stands(key["phrase"], at))
        return F.transform(stands, lambda at: code - start + at - key["place"])

    return anchor


def _judged(notices: Column) -> Callable[[Column], Column]:
    """Label, place and share of the wording in place; the share is 0 if a key phrase is missing."""

    def judge(code: Column) -> Column:
        notice, start = F.get(notices, (code / _PLACES).cast("int")), (code % _PLACES - _BEFORE).cast("int")
        whole = F.forall(notice["keys"], lambda key: F.exists(_around(start + key["place"]), lambda at: _stands(key["phrase"], at)))
        in_place = F.transform(notice["words"], lambda word, k: F.when(_near(word, start + k), F.get(notice["weights"], k)).otherwise(0.0))
        share = F.least(F.aggregate(in_place, F.lit(0.0), lambda total, weight: total + weight), F.lit(1.0))
        return F.struct(
            notice["label"].alias("label"), F.greatest(start, F.lit(0)).cast("long").alias("first"), F.when(whole, share).otherwise(0.0).alias("share"))

    return judge


def _phrase_places(phrase: str, label: str, anchor: str) -> Column:
    """All places of a phrase, looked up by the hits of its rarest word."""
    starts = F.transform(F.filter("hits", lambda hit: hit["word"] == anchor), lambda hit: hit["at"] - phrase.split().index(anchor))
    return F.transform(
        F.filter(starts, lambda at: _stands(_constant(phrase.split()), at)), lambda at: F.struct(F.lit(label).alias("label"), at.cast("long").alias("first")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of each document, by the word places they start at.

    Returns a row per input row: ``doc_id, n_words, phrases`` (an array of
    ``label, first``: all places of PHRASES), ``notices`` (an array of ``label,
    first, share``: found notices, where they begin as measured from their key
    phrase, and the weighted share of their words in place).  Null and empty texts have no words.  Overlapping notices are all
    reported, as are a notice's long and short wording.
    """
    rarity = word_rarity(docs, text_col)
    postings, notices = _postings(rarity), _notice_table(rarity)
    anchors = {phrase: max(phrase.split(), key=lambda w: (rarity[w], w)) for phrase in PHRASES}
    index = _constant(sorted({*postings, *anchors.values()}))
    by_word = F.create_map(*(c for word, codes in postings.items() for c in (F.lit(word), _constant(codes, "long"))))

    found = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    placed = F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    hits = F.filter(placed, lambda hit: F.array_contains(index, hit["word"]))
    found = found.withColumn("hits", F.when(F.arrays_overlap("words", index), hits))
    # Numbers, unlike structs, are told apart by hashing, so a text with very many hits stays cheap.
    begins = F.flatten(F.transform("hits", lambda hit: F.transform(F.coalesce(by_word[hit["word"]], F.array().cast("array<long>")), lambda code: code + hit["at"])))
    found = found.withColumn("begins", F.filter(F.array_distinct(begins), _agreeing(notices)))
    found = found.withColumn("begins", F.array_distinct(F.flatten(F.transform("begins", _anchored(notices)))))
    judged = F.filter(F.transform("begins", _judged(notices)), lambda notice: notice["share"] >= LEAST_SHARE)
    phrases = F.flatten(F.array(*(_phrase_places(phrase, label, anchors[phrase]) for phrase, label in PHRASES.items())))
    none = lambda fields: F.array().cast(f"array<struct<{fields}>>")
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(phrases, none("label:string,first:bigint")).alias("phrases"),
        F.coalesce(judged, none("label:string,first:bigint,share:double")).alias("notices"))
