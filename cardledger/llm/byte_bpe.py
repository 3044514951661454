"""Byte-level BPE: texts to token ids and back, by a local tiktoken rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from cardledger.llm.tokens import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in parts of about so many characters.
PART_CHARS = 1 << 16

# Behind these characters every match of the split pattern ends: before white space, and
# where ASCII letters or digits meet another kind of ASCII character.
SAFE_END = re.compile(r"\S(?=[ \t\r\n])|[A-Za-z](?=[!-@\[-`{-~])|[0-9](?=[!-/:-~])")

# White space as the split pattern knows it. A run of it is one match, but for a last character that text follows.
# The pattern matcher fails on very long runs, so these go to the encoder directly.
LONG_BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, without special tokens; loaded once in each Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text only where no match of the split pattern spans the cut."""
    begin = 0
    while len(text) - begin > size and (found := SAFE_END.search(text, begin + size - 1)):
        yield text[begin:found.end()]
        begin = found.end()
    yield text[begin:]


def encode(encoding: tiktoken.Encoding, text: str, size: int = PART_CHARS) -> np.ndarray:
    """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
    ids, begin = [], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() if blank.end() == len(text) else blank.end() - 1
        ids.extend(encoding.encode_ordinary(part) for part in parts(text[begin:blank.start()], size))
        ids.append(encoding._encode_single_piece(text[blank.start():end]))
        begin = end
    ids.extend(encoding.encode_ordinary(part) for part in parts(text[begin:], size))
    return np.concatenate([np.array(part, "<u4") for part in ids])


def encode_texts(df: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col``, ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit bytes.

    A null or empty text has no tokens. Repeated rows are encoded each time; other columns are ignored.
    Bytes that are not UTF-8 become U+FFFD first.
    """
    def start():
        encoding = load_encoding(rank_file)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [encode(encoding, (text or b"").decode("utf-8", "replace"))
                   for text in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary())], ["id", "n_tokens", "ids"])
        return work

    kind = df.schema[id_col].dataType.simpleString()
    return map_texts(df.select(df[id_col].alias("id"), df[text_col].alias("text")), "text",
                     f"id {kind}, n_tokens bigint, ids binary", start).withColumnRenamed("id", id_col)


def decode_ids(df: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that ids stand for: ``id_col`` and ``decoded``; null ids give no bytes.

    The result is raw bytes, since a sequence cut at any token need not be valid UTF-8.
    """
    def start():
        encoding = load_encoding(rank_file)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())
                                            for ids in batch.column(1).to_pylist()], pa.binary())],
                ["id", "decoded"])
        return work

    kind = df.schema[id_col].dataType.simpleString()
    return map_texts(df.select(df[id_col].alias("id"), df[ids_col].alias("ids")), "ids",
                     f"id {kind}, decoded binary", start).withColumnRenamed("id", id_col)


def round_trip_digests(df: DataFrame, rank_file: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again: ``id_col``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    Does in one pass what ``encode_texts`` and ``decode_ids`` do, so that no ids travel between tasks.
    """
    def start():
        encoding = load_encoding(rank_file)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, codes, decoded = [], [], []
            for text in batch.column(1).to_pylist():
                ids = encode(encoding, (text or b"").decode("utf-8", "replace"))
                counts.append(len(ids))
                codes.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(encoding.decode_bytes(ids.tolist())).hexdigest())
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(codes, pa.string()),
                 pa.array(decoded, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
        return work

    kind = df.schema[id_col].dataType.simpleString()
    return map_texts(df.select(df[id_col].alias("id"), df[text_col].alias("text")), "text",
                     f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                     start).withColumnRenamed("id", id_col)
