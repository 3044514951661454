"""Ranked search of all documents for the texts of a query set, without an index of the documents.

One Aho-Corasick automaton holds every term of the query items, with a space on either side so that it only
matches whole terms. It is sent to all tasks, which run it over the whole of each text and note how often each
term occurs. From these narrow counts the terms get their weights, and the documents their scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.tokens import LOWER, byte_table, map_texts, ranges
from cardledger.session import stage

# A term is a run of ASCII letters, digits and characters beyond ASCII. All else turns into a space.
IN_TERM = byte_table([*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)])
FOLDED = np.where(IN_TERM, LOWER, ord(" ")).astype(np.uint8).tobytes()

# One automaton holds items of about so many bytes; more items are searched for in blocks, one scan each.
ITEM_BYTES = 8 << 20
# The automaton reads about so many bytes at a time, and so many scores are worked out together.
SCAN_BYTES = 1 << 20
SCORES_AT_ONCE = 1 << 21


def terms(text: str) -> list[bytes]:
    """The terms of a text, A to Z in lower case."""
    return text.encode("utf-8", "replace").translate(FOLDED).split()


def build_automaton(vocabulary: list[bytes]) -> ahocorasick.Automaton:
    """An automaton that finds each term between spaces and gives its place in ``vocabulary``."""
    automaton = ahocorasick.Automaton()
    for place, term in enumerate(vocabulary):
        automaton.add_word(f" {term.decode('latin-1')} ", place)
    automaton.make_automaton()
    return automaton


def found_terms(line: bytes, automaton: ahocorasick.Automaton, size: int = SCAN_BYTES) -> np.ndarray:
    """Where terms begin in a folded text that starts and ends with a space, and which: one row per match."""
    found, begin = [], 0
    while begin < len(line) - 1:
        end = line.find(b" ", min(begin + size, len(line) - 1))
        matches = np.fromiter(automaton.iter(line[begin:end + 1].decode("latin-1")), np.dtype((np.int64, 2)))
        matches[:, 0] += begin - 1
        found.append(matches)
        begin = end
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def count_terms(documents: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per document ``doc_id``, ``n``, its number of terms, and the ``terms`` of the vocabulary with their ``counts``."""
    def start():
        automaton = build_automaton(vocabulary)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            folded = [(text or b"").translate(FOLDED) for text in batch.column(1).to_pylist()]
            line = b" ".join([b"", *folded, b""])
            begins = np.cumsum([0, *(len(text) + 1 for text in folded)])
            blank = np.frombuffer(line, np.uint8) == ord(" ")
            lengths = np.add.reduceat(blank[:-1] & ~blank[1:], begins[:-1], dtype=np.int64)
            matches = found_terms(line, automaton)
            owners = np.searchsorted(begins, matches[:, 0], "right") - 1
            pairs, counts = np.unique(owners * len(vocabulary) + matches[:, 1], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(len(folded) + 1) * len(vocabulary)), pa.int32())
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths),
                 pa.ListArray.from_arrays(offsets, pa.array(pairs % len(vocabulary), pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["doc_id", "n", "terms", "counts"])
        return work

    narrow = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(narrow.where("doc_id IS NOT NULL"), "text",
                     "doc_id bigint, n bigint, terms array<int>, counts array<bigint>", start)


class ItemWeights:
    """What one occurrence of a term adds to which items: place i of ``starts`` begins the items of term i."""

    def __init__(self, wanted: list[Counter], vocabulary: list[bytes], weights: np.ndarray):
        place = {term: number for number, term in enumerate(vocabulary)}
        uses = sorted((place[term], item, times) for item, own in enumerate(wanted) for term, times in own.items())
        term, self.item, times = np.array(uses, np.int64).reshape(-1, 3).T
        self.weight = times * weights[term]
        self.starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))
        self.items = len(wanted)

    def uses(self, terms_found: np.ndarray) -> np.ndarray:
        """In how many items each term occurs."""
        return self.starts[terms_found + 1] - self.starts[terms_found]

    def scores(self, owners: np.ndarray, terms_found: np.ndarray, values: np.ndarray, documents: int) -> np.ndarray:
        """The score of every document for every item, from the value of each term found in each document."""
        many = self.uses(terms_found)
        use = ranges(self.starts[terms_found], many)
        total = np.zeros(documents * self.items, np.int64)
        np.add.at(total, np.repeat(owners * self.items, many) + self.item[use], np.repeat(values, many) * self.weight[use])
        return total.reshape(documents, self.items)


def best_of(item: np.ndarray, doc: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best documents of each item, equal scores by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < most
    return item[keep], doc[keep], score[keep]


def score_documents(counted: DataFrame, ids: list[int], uses: ItemWeights, n_documents: int, n_terms: int,
                    most: int) -> DataFrame:
    """The best documents of each item within each task: ``item_id``, ``doc_id``, ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64),) * 3
        for batch in batches:
            doc, length = (batch.column(place).to_numpy() for place in (0, 1))
            found, counts = (batch.column(place).flatten().to_numpy().astype(np.int64) for place in (2, 3))
            owners = np.repeat(np.arange(len(doc)), batch.column(2).value_lengths().to_numpy())
            damping = 75 + 25 * length * n_documents // max(n_terms, 1)
            values = 1_000_000_000 * counts // (1000 * counts + 12 * damping[owners])
            work = np.cumsum(np.bincount(owners, uses.uses(found), len(doc)) + uses.items)
            begin = 0
            while begin < len(doc):
                done = work[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(work, done + SCORES_AT_ONCE, "right")))
                first, last = np.searchsorted(owners, [begin, end])
                scores = uses.scores(owners[first:last] - begin, found[first:last], values[first:last], end - begin)
                # A document counts if it reaches the last of the best so far.
                bar = np.ones(uses.items, np.int64)
                full = np.bincount(best[0], minlength=uses.items) == most
                bar[full] = best[2][np.searchsorted(best[0], np.flatnonzero(full), "right") - 1]
                row, item = np.nonzero(scores >= bar)
                best = best_of(*(np.concatenate(pair) for pair in zip(
                    best, (item, doc[begin:end][row], scores[row, item]), strict=True)), most)
                begin = end
        yield pa.RecordBatch.from_arrays([pa.array(np.array(ids, np.int64)[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                         ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def ranked_documents(items: DataFrame, documents: DataFrame, most: int = 20, item_col: str = "item_id",
                     id_col: str = "doc_id", text_col: str = "text", item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Rare terms weigh more, repeated ones add less each time, and long documents count for less; a document
    that shares no weighty term with an item is not listed for it. Equal scores rank by ascending document.

    Ids are whole numbers, and rows without one are left out. A null or empty text has no terms. Items with one id
    count as one text, equal rows once; each row of ``documents`` is a document of its own. Empty tables give an
    empty result, and other columns are ignored.
    """
    queries = items.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(text_col).alias("text")).where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / item_bytes)
    ranked = documents.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        wanted: dict[int, Counter] = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            wanted.setdefault(row["item_id"], Counter()).update(terms(row["text"]))
        vocabulary = sorted(set().union(*wanted.values()))
        if not vocabulary:
            continue
        counted = stage(count_terms(documents, vocabulary, id_col, text_col), "term_counts")
        n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        uses = ItemWeights(list(wanted.values()), vocabulary, weights)
        ranked = ranked.union(score_documents(counted, list(wanted), uses, n_documents, n_terms, most))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score")
