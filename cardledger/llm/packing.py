"""Best-fit packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from cardledger.llm.tokens import NOT_WHITESPACE, byte_table, map_texts, split_words
from cardledger.session import stage

SEQUENCE_TOKENS = 2048
OPEN_BINS = 4096
END_ID = 0

# Pieces that one task packs. Each task leaves a few sequences part-filled, so tasks are large.
PIECES_PER_TASK = 10_000

# More tasks than this only cost scheduling: beyond it each one packs more pieces. Its open sequences stay as many.
MOST_TASKS = 10_000

# Texts tokenized at a time: the more, the fewer words are encoded again, but the more memory a task takes.
SLICE_BYTES = 4 << 20

LETTERS = byte_table(range(ord("a"), ord("z") + 1))
SYMBOLS = byte_table(b for b in range(0x21, 0x7F) if not chr(b).isalpha() and chr(b) != "'")
PLAIN_WORD = "^[a-zÀ-ÖØ-öø-ÿ]+$"
WORDS_PER_CALL = 64


class WordTokenizer:
    """Token ids by a tokenizer file whose tokens never span white space and mark the ends of words.

    Texts are cut into words at places that every token respects, and each distinct word of a
    batch is encoded once. Words of plain letters need no more than lower case, so many of them
    go to the tokenizer in one string, and the marked tokens tell where each word ends.
    """

    def __init__(self, file: str):
        self.whole = Tokenizer.from_file(file)
        self.whole.encode_special_tokens = True
        self.plain = Tokenizer.from_file(file)
        self.plain.encode_special_tokens = True
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[code for token, code in vocabulary.items() if token.endswith("</w>")]] = True

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A row of ids, and where in it each word's ids begin and how many they are."""
        texts = pa.array([word.decode("utf-8", "replace") for word in words.to_pylist()], pa.string())
        is_plain = pc.match_substring_regex(texts, PLAIN_WORD).to_numpy(zero_copy_only=False)
        plain = pc.utf8_lower(texts.filter(pa.array(is_plain)))
        groups = np.append(np.arange(0, len(plain), WORDS_PER_CALL, dtype=np.int32), np.int32(len(plain)))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(groups), plain), " ").to_pylist()
        rows = [np.array(x.ids, "<u4") for x in self.plain.encode_batch_fast(joined, add_special_tokens=False)]
        odd = [x.ids for x in self.whole.encode_batch_fast(texts.filter(pa.array(~is_plain)).to_pylist(),
                                                           add_special_tokens=False)]
        ids = np.concatenate([*rows, np.zeros(0, "<u4")])
        sizes = np.zeros(len(words), np.int64)
        sizes[is_plain] = np.diff(np.flatnonzero(self.is_end[ids]), prepend=-1)
        sizes[~is_plain] = [len(x) for x in odd]
        begins = np.zeros(len(words), np.int64)
        for chosen, first in ((is_plain, 0), (~is_plain, len(ids))):
            begins[chosen] = first + np.cumsum(sizes[chosen]) - sizes[chosen]
        return np.concatenate([ids, np.array([x for row in odd for x in row], "<u4")]), begins, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin."""
        words = split_words(texts, NOT_WHITESPACE, fold_case=True, apart=(LETTERS, SYMBOLS))
        ids, begins, sizes = self.word_ids(words.vocabulary)
        lengths = sizes[words.codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(begins[words.codes] - ends[:-1], lengths) + np.arange(ends[-1])
        return ids[places], ends[words.starts]


@lru_cache(maxsize=2)
def load_tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of a file, kept for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(file)


def token_pieces(df: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenize every text, close it with id 0, and cut it if it exceeds ``size`` tokens.

    Returns ``id_col``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit) of each
    piece. A null or empty text is one piece that holds only the closing id.
    """
    def start():
        tokenizer = load_tokenizer(tokenizer_file)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, bounds = tokenizer.encode(batch.column(1))
            rows, piece, begins, lengths, codes = [], [], [], [], []
            for row in range(batch.num_rows):
                own = np.append(ids[bounds[row]:bounds[row + 1]], np.array([END_ID], "<u4"))
                for number, begin in enumerate(range(0, len(own), size)):
                    part = own[begin:begin + size]
                    rows.append(row)
                    piece.append(number)
                    begins.append(begin)
                    lengths.append(len(part))
                    codes.append(part.tobytes())
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(begins, pa.int64()), pa.array(lengths, pa.int64()), pa.array(codes, pa.binary())],
                ["id", "piece", "start", "length", "ids"])
        return work

    kind = df.schema[id_col].dataType.simpleString()
    return map_texts(df.select(df[id_col].alias("id"), df[text_col].alias("text")), "text",
                     f"id {kind}, piece int, start bigint, length bigint, ids binary",
                     start, SLICE_BYTES).withColumnRenamed("id", id_col)


class OpenBins:
    """A fixed number of open sequences, found by their free space.

    ``spaces`` has bit n set while some open sequence has n places free, so the tightest fit is
    the lowest set bit from the wanted length on. When too many are open, the fullest closes.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.spaces = 0
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes ``length`` tokens, and where in it they go."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.size, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return number, self.size - space


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS,
         per_task: int = PIECES_PER_TASK, length_col: str = "length", most_tasks: int = MOST_TASKS) -> DataFrame:
    """Give every piece of at most ``size`` tokens a place: adds ``sequence_id`` and ``offset``.

    Pieces are dealt evenly to tasks that pack on their own, the longest first, so no order or
    state is shared. An empty table gives an empty table. Pieces longer than ``size`` are an error.
    """
    spread = F.xxhash64(*[F.col(c) for c in pieces.columns])
    tasks = min(max(1, -(-pieces.count() // per_task)), most_tasks)
    dealt = pieces.repartition(tasks, spread).sortWithinPartitions(F.desc(length_col), spread)
    place = pieces.columns.index(length_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(size, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            found = [bins.place(length) for length in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + number for number, _ in found], pa.int64()),
                 pa.array([offset for _, offset in found], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(run, f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(df: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Where every piece of every document goes, with a CRC-32 of its ids instead of the ids.

    The ids are not shuffled: a writer joins ``token_pieces`` to these places.
    """
    crc = F.crc32("ids").alias("ids_crc32")
    pieces = token_pieces(df, tokenizer_file, size, id_col, text_col)
    return pack(stage(pieces.select(id_col, "piece", "start", "length", crc), "pieces"), size)
