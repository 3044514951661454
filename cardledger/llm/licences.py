"""Licence notices in files, found by their rarest words and the places of those words.

Each notice is indexed by those of its words that are rarest in the corpus, with their positions.
Where two of them stand apart just as in the notice, the notice is compared word for word at that
place, and its key phrase has to be there. Every notice has enough words in the index that no place
where it matches is passed over, whatever else the file holds.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tokens import byte_table, map_texts, split_words

WORD_BYTES = byte_table([*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])

# Phrases that name a licence wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@dataclass(frozen=True)
class Notice:
    """The wording of a notice, and the phrase without which it is something else."""

    label: str
    text: str
    key: str


NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
           "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted provided that the above copyright notice", "with or without fee"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met", "source and binary forms"),
    Notice("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
                     "compliance with the license", "except in compliance with the license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation", "free software foundation"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "released into the public domain"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution"),
    Notice("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring "
                  "rights to this work", "waived all copyright"),
)
VOCABULARY = sorted({word for notice in NOTICES for word in notice.text.split()})

# The share of a notice that has to match.
LEAST_MATCH = 0.8


def _find(codes: np.ndarray, words: dict[str, int], phrase: str) -> np.ndarray:
    """Where the words of a phrase stand one after another."""
    wanted = [words.get(word, -1) for word in phrase.split()]
    if min(wanted) < 0 or len(codes) < len(wanted):
        return np.zeros(0, np.int64)
    count = len(codes) - len(wanted) + 1
    return np.flatnonzero(np.logical_and.reduce([codes[i:i + count] == code for i, code in enumerate(wanted)]))


def _known(words: pa.Array, wanted: list[str]) -> dict[str, int]:
    """The codes of the wanted words that a vocabulary has."""
    found = pc.index_in(pa.array([w.encode() for w in wanted], pa.large_binary()), value_set=words)
    return {word: code for word, code in zip(wanted, found.to_pylist(), strict=True) if code is not None}


def word_rarity(df: DataFrame, text_col: str = "text") -> dict[str, float]:
    """The inverse document frequency of every notice word over all rows; the result is as small as the notices."""
    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = split_words(batch.column(0), WORD_BYTES, fold_case=True)
            known = _known(words.vocabulary, VOCABULARY)
            number = np.full(len(words.vocabulary), -1)
            number[list(known.values())] = [VOCABULARY.index(word) for word in known]
            found = number[words.codes]
            pairs = np.unique(words.owners()[found >= 0] * len(VOCABULARY) + found[found >= 0]) % len(VOCABULARY)
            counts = np.append(np.bincount(pairs, minlength=len(VOCABULARY)), batch.num_rows)
            return pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts)), pa.int64()),
                                               pa.array(counts, pa.int64())], ["word", "n"])
        return work

    rows = map_texts(df.select(df[text_col].alias("text")), "text", "word bigint, n bigint", start)
    counts = {row["word"]: row["n"] for row in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.get(len(VOCABULARY), 0)
    return {word: math.log((total + 1) / (counts.get(i, 0) + 1)) for i, word in enumerate(VOCABULARY)}


class NoticeIndex:
    """The rarest words of every notice with the positions they stand at.

    A match may lack some words of the notice. Two words more than that are indexed, so two at least are in place.
    """

    def __init__(self, rarity: dict[str, float]):
        self.words = [notice.text.split() for notice in NOTICES]
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(self.words):
            lacking = sum(count / len(words) >= LEAST_MATCH for count in range(len(words)))
            rarest = sorted(set(words), key=lambda word: (-rarity[word], word))[:lacking + 2]
            for place, word in enumerate(words):
                if word in rarest:
                    self.postings[word].append((number, place))

    def match(self, text: dict[int, str]) -> dict[str, float]:
        """Labels and matched shares of the notices in a text, given as its notice words by position."""
        votes = Counter((number, at - place) for at, word in text.items() if word in self.postings
                        for number, place in self.postings[word])
        found: dict[str, float] = {}
        for (number, begin), count in votes.items():
            if count < 2:
                continue
            words = self.words[number]
            share = sum(text.get(begin + i) == word for i, word in enumerate(words)) / len(words)
            key = NOTICES[number].key.split()
            span = range(begin - len(key), begin + len(words) + len(key))
            if share >= LEAST_MATCH and any(all(text.get(at + i) == w for i, w in enumerate(key)) for at in span):
                found[NOTICES[number].label] = max(share, found.get(NOTICES[number].label, 0))
        return found


def scan_licences(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each text names or carries.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of the plain phrases), ``first_word`` and ``last_word``
    (where the first and the last of them start, else null), ``base_labels``, ``labels`` (with those of
    the notices; both sorted and joined by commas) and ``score``: 1 for a plain phrase, else the share of
    the best notice that matched. Null and empty texts have no words and no labels, each repeated row
    gets its own result, and an empty table gives an empty one. Other columns are ignored.
    """
    rarity = word_rarity(df, text_col)
    phrase_words = sorted({word for phrase in PHRASES for word in phrase.split()})

    def start():
        index = NoticeIndex(rarity)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = split_words(batch.column(1), WORD_BYTES, fold_case=True)
            owners, size = words.owners(), batch.num_rows
            places: list[list[int]] = [[] for _ in range(size)]
            base: list[set[str]] = [set() for _ in range(size)]
            known = _known(words.vocabulary, phrase_words)
            for phrase, label in PHRASES.items():
                at = _find(words.codes, known, phrase)
                at = at[owners[at] == owners[at + len(phrase.split()) - 1]] if len(at) else at
                for owner, place in zip(owners[at].tolist(), (at - words.starts[owners[at]]).tolist(), strict=True):
                    places[owner].append(place)
                    base[owner].add(label)
            known = _known(words.vocabulary, VOCABULARY)
            name = {code: word for word, code in known.items()}
            is_known = np.zeros(len(words.vocabulary), bool)
            is_known[list(known.values())] = True
            hits = np.flatnonzero(is_known[words.codes])
            bounds = np.searchsorted(hits, words.starts)
            labels, scores = [], []
            for row in range(size):
                own = hits[bounds[row]:bounds[row + 1]]
                found = index.match({int(at - words.starts[row]): name[code] for at, code in zip(
                    own.tolist(), words.codes[own].tolist(), strict=True)}) if len(own) > 1 else {}
                labels.append(",".join(sorted(base[row] | found.keys())))
                scores.append(1.0 if base[row] else float(max(found.values(), default=0)))
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.starts), pa.int64()),
                 pa.array([len(x) for x in places], pa.int64()),
                 pa.array([min(x, default=None) for x in places], pa.int64()),
                 pa.array([max(x, default=None) for x in places], pa.int64()),
                 pa.array([",".join(sorted(x)) for x in base]), pa.array(labels), pa.array(scores, pa.float64())],
                ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
        return work

    kind = df.schema[id_col].dataType.simpleString()
    return map_texts(df.select(df[id_col].alias("id"), df[text_col].alias("text")), "text",
                     f"id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                     "base_labels string, labels string, score double", start).withColumnRenamed("id", id_col)
