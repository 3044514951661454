"""Near-duplicate documents by MinHash signatures from one circulant permutation.

A document is the set of its word shingles. Two fixed permutations of a hash universe give all
signature values: the first scatters the shingles, and the second is read at K neighbouring
places, which amounts to K circular shifts of it. Documents that agree on a whole band of values are
compared on their full sets, so every reported link is exact.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.components import connected_components
from cardledger.llm.tokens import map_texts, mixed, split_words, window_hashes, word_hashes
from cardledger.session import stage

UNIVERSE_BITS = 20
BAND_VALUES = 8

# The chance that two documents right at the threshold share no band.
MISS_CHANCE = 1e-5

SHINGLES_AT_ONCE = 4096

# Shingles of the documents that are compared in memory with each other.
PACK_SHINGLES = 400_000


def band_count(percent: int, values: int = BAND_VALUES, miss: float = MISS_CHANCE) -> int:
    """The bands it takes to miss a pair at the threshold with at most the given chance."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** values))


@lru_cache(maxsize=2)
def permutations(values: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for every place the ``values`` neighbours of the circular one."""
    size = 1 << UNIVERSE_BITS
    random = np.random.default_rng(20240229)
    scatter = random.permutation(size).astype(np.uint32)
    circle = random.permutation(size).astype(np.uint32)
    return scatter, np.lib.stride_tricks.sliding_window_view(np.append(circle, circle[:values - 1]), values)


def signature(shingles: np.ndarray, values: int) -> np.ndarray:
    """The smallest value of the set under each of the shifted permutations."""
    scatter, shifts = permutations(values)
    places = scatter[(shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)]
    least = np.full(values, np.iinfo(np.uint32).max, np.uint32)
    for begin in range(0, len(places), SHINGLES_AT_ONCE):
        np.minimum(least, shifts[places[begin:begin + SHINGLES_AT_ONCE]].min(axis=0), out=least)
    return least


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct runs of ``width`` words; A to Z count as a to z.

    Fewer words make one shingle, and a text without words has none.
    """
    words = split_words(texts, fold_case=True)
    hashes = word_hashes(words)
    sets = []
    for begin, end in zip(words.starts[:-1], words.starts[1:], strict=True):
        own = hashes[begin:end]
        sets.append(np.unique(window_hashes(own, min(width, len(own)))) if len(own) else own)
    return sets


def signed_documents(df: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Per row: id, size of its shingle set, a 128-bit digest of the set, and the hash of each band."""
    bands = band_count(percent)

    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, digests, found = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    values = signature(shingles, bands * BAND_VALUES).reshape(bands, BAND_VALUES)
                    total = np.arange(bands, dtype=np.uint64)
                    for column in values.T:
                        total = mixed(total * np.uint64(31) + column)
                    found.append(total.view(np.int64))
                else:
                    found.append(np.zeros(0, np.int64))
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(found, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])
        return work

    return map_texts(df.select(df[id_col].cast("bigint").alias("id"), df[text_col].alias("text")), "text",
                     "id bigint, n_shingles bigint, digest binary, bands array<bigint>", start)


def shingle_table(df: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """The shingle set of every row, as the bytes of its sorted hashes."""
    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingles.tobytes() for shingles in shingle_sets(batch.column(1), width)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])
        return work

    return map_texts(df.select(df[id_col].cast("bigint").alias("id"), df[text_col].alias("text")), "text",
                     "id bigint, shingles binary", start)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar: 100 * intersection >= percent * union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))

    def run(batches):
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one = np.frombuffer(one.as_buffer(), np.uint64)
                other = np.frombuffer(other.as_buffer(), np.uint64)
                both = len(one) + len(other)
                shared = both - len(np.unique(np.concatenate([one, other])))
                keep.append(100 * shared >= percent * (both - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set").mapInArrow(
        run, "a bigint, b bigint")


def linked_documents(signed: DataFrame, df: DataFrame, id_col: str, text_col: str, width: int,
                     percent: int) -> DataFrame:
    """Components among one document of each distinct shingle set: ``node``, ``component``.

    Documents of one bucket are first compared with the bucket's smallest document only. What that
    links counts as one from then on, and only buckets that still hold several components are searched
    further, across components. So a large group of near copies costs a few comparisons per
    document, and no link between different components is lost. Tables of ids are merged, not broadcast, since
    the driver would hold a copy of each.
    """
    chosen = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id"))
    spread = signed.join(chosen.select("id"), "id", "left_semi").select(
        "id", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    head = F.min(F.struct("id", "size")).alias("head")
    shared = spread.groupBy("band").agg(head, F.max("id").alias("last")).where("head.id < last")
    buckets = stage(spread.join(shared.select("band", "head"), "band"), "buckets")
    wanted = buckets.select("id").distinct()
    sets = stage(shingle_table(df.join(wanted, df[id_col] == wanted["id"], "left_semi"), id_col, text_col, width)
                 .dropDuplicates(["id"]), "sets")
    stars = buckets.where("id > head.id").where(alike("size", "head.size", percent)).select(
        F.col("head.id").alias("a"), F.col("id").alias("b")).distinct()
    links = stage(confirmed(stars, sets, percent), "links")
    merged = connected_components(links)

    grouped = buckets.join(merged.hint("merge"), buckets["id"] == merged["node"], "left").select(
        "band", "id", "size", F.coalesce("component", "id").alias("component"))
    several = grouped.groupBy("band").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    found = compared(grouped.join(several.select("band").hint("merge"), "band"), signed, sets, percent)
    return connected_components(links.union(confirmed(found, sets, percent)))


def compared(members: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one bucket (``band``) that belong to different components.

    A bucket is cut into packs of bounded size, and each pair of packs is one group of rows. Within it
    documents are compared in memory, so pairs that are not similar never become rows. A pair that
    shares several buckets is compared in the first one only.
    """
    sizes = members.groupBy("band").agg(F.ceil(F.sum("size") / PACK_SHINGLES).cast("int").alias("packs"))
    short = sets.select("id", short_hashes("shingles").alias("shingles"))
    bands = signed.select("id", "bands").join(sets.select("id"), "id", "left_semi").dropDuplicates(["id"])
    own = F.pmod(F.xxhash64("id"), F.col("packs")).cast("int")
    placed = members.join(sizes.hint("merge"), "band").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("packs") - 1)))
    rows = placed.join(bands.join(short, "id"), "id").select(
        "band", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "own", "id", "component",
        "size", "bands", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        band, two_packs = table["band"][0].as_py(), table["p"][0].as_py() != table["q"][0].as_py()
        own, ids, component, size = (table[c].to_numpy() for c in ("own", "id", "component", "size"))
        bands = np.stack(table["bands"].to_pandas().to_numpy())
        place = int(np.flatnonzero(bands[0] == band)[0])
        texts = [np.frombuffer(x, np.uint32) for x in table["shingles"].to_pylist()]
        every = np.concatenate(texts)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], np.repeat(np.arange(len(texts)), [len(x) for x in texts])[order]
        values, counts = np.unique(component, return_counts=True)
        largest = values[counts.argmax()]
        # Documents of the largest component are compared by the others, so they need no turn.
        links = []
        for one in np.flatnonzero(component != largest):
            others = component != component[one]
            others &= 100 * np.minimum(size, size[one]) >= percent * np.maximum(size, size[one])
            if two_packs:
                others &= own != own[one]
            others = np.flatnonzero(others)
            others = others[~(bands[others, :place] == bands[one, :place]).any(axis=1)]
            if not len(others):
                continue
            begin, end = (np.searchsorted(every, texts[one], side) for side in ("left", "right"))
            runs = end - begin
            hits = np.repeat(begin - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            shared = np.bincount(owner[hits], minlength=len(texts))[others]
            near = others[100 * shared >= percent * (size[others] + size[one] - shared)]
            for new in np.unique(component[near]):
                links.append((ids[one], ids[near[component[near] == new][0]]))
                component = np.where(component == new, component[one], component)
        return pa.table({"a": pa.array([min(x) for x in links], pa.int64()),
                         "b": pa.array([max(x) for x in links], pa.int64())})

    return rows.groupBy("band", "p", "q").applyInArrow(compare, "a bigint, b bigint").distinct()


def short_hashes(column: str) -> Column:
    """The upper half of each 64-bit hash in a row of bytes: enough to find links, which are then confirmed."""
    @F.pandas_udf("binary")
    def halve(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: (np.frombuffer(row, np.uint64) >> np.uint64(32)).astype(np.uint32).tobytes())

    return halve(column)


def alike(one: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns per row ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable over links,
    itself included) and ``kept`` (whether it is that id). A null or empty text has no shingles and is
    linked with nothing. Ids are whole numbers; rows that repeat an id stand for one document and share a
    component, and a null id is linked with nothing. An empty table gives an empty result.
    """
    signed = stage(signed_documents(df, id_col, text_col, width, percent), "signed")
    links = linked_documents(signed, df, id_col, text_col, width, percent)
    copies = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("node"), F.count("*").alias("n"))
    copies = copies.join(links.hint("merge"), "node", "left").where("component IS NOT NULL OR n > 1").select(
        "digest", F.coalesce("component", "node").alias("component"))
    return signed.join(copies.hint("merge"), "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))
