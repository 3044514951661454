"""Splitting Arrow batches of texts into words without a Python step per word.

Tasks get texts as Arrow binary columns. The functions here work on the bytes of a
whole batch at once, so the cost per word is that of a few array operations; only the
distinct words of a batch are ever touched one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITESPACE = b" \t\n\x0b\x0c\r"

# Texts are taken in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Words:
    """The words of a batch: ``codes`` index ``vocabulary``; text i owns codes[starts[i]:starts[i + 1]]."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text begins; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def byte_table(members: Iterable[int]) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
NOT_WHITESPACE = ~byte_table(WHITESPACE)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_WHITESPACE, fold_case: bool = False,
                apart: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Split texts into maximal runs of ``word_bytes``; ``fold_case`` lower-cases A to Z first.

    ``apart`` names two sets of bytes between which a word also ends.
    """
    data, bounds = raw_bytes(texts)
    if fold_case:
        data = LOWER[data]
    inside = word_bytes[data]
    joined = inside[:-1] & inside[1:]
    if apart:
        left, right = apart[0][data], apart[1][data]
        joined &= ~(left[:-1] & right[1:] | right[:-1] & left[1:])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    begins = np.flatnonzero(first)
    offsets = np.zeros(len(begins) + 1, np.int64)
    np.cumsum(np.flatnonzero(last) - begins + 1, out=offsets[1:])
    words = pa.Array.from_buffers(pa.large_binary(), len(begins),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(begins, bounds),
                 coded.dictionary)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, the same in every batch and task."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64,
                      len(words.vocabulary))
    return own[words.codes]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring words; empty when there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[place:place + count]
    return mixed(total)


def ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    skipped = np.cumsum(lengths) - lengths
    return np.repeat(begins - skipped, lengths) + np.arange(lengths.sum())


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each slice hold about ``limit`` bytes, or one text."""
    _, bounds = raw_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def map_texts(df: DataFrame, text: str, schema: str,
              start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
              slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Run a function over slices of ``df``, whose ``text`` column arrives as UTF-8 bytes.

    ``start`` is called once in each task and returns the function for its slices.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, text, slice_bytes):
                yield work(part)
        # The worker may serve other tasks later; what this one needed is free for them.
        pa.default_memory_pool().release_unused()

    return df.withColumn(text, F.col(text).cast("binary")).mapInArrow(run, schema)
