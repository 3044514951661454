"""Near-duplicate embeddings by a pigeonhole search in subspaces.

Unit vectors of cosine c are 2 - 2c apart in squared distance. After a rotation that spreads this
distance over all axes, the axes are split into small blocks. If two vectors are close as a whole,
then in at least one block they are within that block's share of the squared distance. So each
block is searched on its own, as a range join along its first axis, and what any block finds is
verified on the whole vectors.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.components import connected_components
from cardledger.session import stage

BLOCK_AXES = 8
PACK_VECTORS = 2048
ROWS_AT_ONCE = 256


@lru_cache(maxsize=8)
def rotation(axes: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(axes).standard_normal((axes, axes)))[0]


def blocks(axes: int) -> list[slice]:
    """The axes in blocks of about ``BLOCK_AXES``."""
    bounds = np.linspace(0, axes, max(1, round(axes / BLOCK_AXES)) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def shares(axes: int, cosine: float) -> np.ndarray:
    """Each block's share of the squared distance, in proportion to its axes, with room for rounding."""
    return np.array([b.stop - b.start for b in blocks(axes)]) / axes * (2 - 2 * cosine + 1e-6)


def rotated_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, cosine: float) -> DataFrame:
    """Per row: id, label, a digest, the rotated unit vector, and its cell along the first axis of each block.

    Digest and vector are null for a vector that cannot be compared.
    """
    def run(batches):
        for batch in batches:
            digests, vectors, cells = [], [], []
            for values in batch.column(2):
                vector = np.array(values.as_py() or [], float)
                largest = np.abs(vector).max(initial=0)
                if not largest or not np.isfinite(largest):
                    digests.append(None)
                    vectors.append(None)
                    cells.append(None)
                    continue
                scaled = vector / largest  # so that no square under- or overflows
                unit = scaled / np.linalg.norm(scaled) @ rotation(len(vector))
                widths = np.sqrt(shares(len(vector), cosine))
                firsts = unit[[b.start for b in blocks(len(vector))]]
                digests.append(xxhash.xxh3_128_digest(vector.tobytes()))
                vectors.append(unit.tobytes())
                cells.append(np.floor(firsts / widths).astype(int).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(vectors, pa.binary()),
                 pa.array(cells, pa.list_(pa.int32()))], ["id", "label", "digest", "vector", "cells"])

    return df.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
                     F.col(vector_col).cast("array<double>").alias("values")).mapInArrow(
        run, "id bigint, label string, digest binary, vector binary, cells array<int>")


def _merge(component: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The components after adding links between positions."""
    while True:
        a, b = component[one], component[other]
        apart = a != b
        if not apart.any():
            return component
        root = np.arange(len(component))
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]
        component = root[component]


def compare_packs(table: pa.Table, cosine: float) -> pa.Table:
    """Count the links between the two sides of a group of rows, or within it if it has one side.

    Gives each vector with links the number of vectors it is linked with (copies counted), and a
    link to the first vector of its component here. A pair counts only in the first block that finds it.
    """
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    side, block = table["side"].to_numpy(), table["block"][0].as_py()
    every = np.stack([np.frombuffer(x, float) for x in table["vector"].to_pylist()])
    axes, limits = blocks(every.shape[1]), shares(every.shape[1], cosine)
    part = every[:, axes[block]].astype(np.float32)
    squares = (part ** 2).sum(axis=1)
    first = np.flatnonzero(side == 0)
    second = np.flatnonzero(side == 1) if (side == 1).any() else None
    columns = first if second is None else second
    found, component = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for begin in range(0, len(first), ROWS_AT_ONCE):
        rows = first[begin:begin + ROWS_AT_ONCE]
        near = squares[rows, None] + squares[columns] - 2 * part[rows] @ part[columns].T <= limits[block] + 1e-5
        one, other = np.nonzero(near)
        one, other = rows[one], columns[other]
        if second is None:
            one, other = one[one < other], other[one < other]
        for start in range(0, len(one), 1 << 16):
            a, b = one[start:start + (1 << 16)], other[start:start + (1 << 16)]
            apart = np.stack([((every[a, s] - every[b, s]) ** 2).sum(axis=1) for s in axes[:block + 1]], axis=1)
            here = (apart[:, block] <= limits[block]) & ~(apart[:, :block] <= limits[:block]).any(axis=1)
            here &= np.einsum("ij,ij->i", every[a], every[b]) >= cosine
            a, b = a[here], b[here]
            found += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(
                b, copies[a], len(ids)).astype(np.int64)
            component = _merge(component, a, b)
    linked = found > 0
    return pa.table({"id": ids[linked], "n": found[linked], "other": ids[component[linked]]})


def _places() -> Column:
    """The groups of rows that a vector takes part in: its own cell, and its cell with either neighbour."""
    packs = lambda step: F.coalesce(F.element_at("packs", F.col("cell") + step), F.lit(0))
    each = lambda count, make: F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), make)).otherwise(
        F.array().cast("array<struct<cell:int,next:int,p:int,q:int,side:int>>"))
    group = lambda cell, following, p, q, side: F.struct(
        cell.cast("int").alias("cell"), F.lit(following).alias("next"), p.cast("int").alias("p"),
        q.cast("int").alias("q"), side.cast("int").alias("side"))
    cell, own = F.col("cell"), F.col("own")
    return F.concat(
        each(packs(0), lambda n: group(cell, 0, F.least(own, n), F.greatest(own, n), (own > n).cast("int"))),
        each(packs(1), lambda n: group(cell, 1, own, n, F.lit(0))),
        each(packs(-1), lambda n: group(cell - 1, 1, n, own, F.lit(1))))


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.93) -> DataFrame:
    """Link all vectors of one label whose cosine is at least ``cosine``.

    Returns ``id_col``, ``n_links`` (how many other vectors it is linked with), ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (whether it is that id). A vector without a label,
    one that is null or zero, or one that holds null or a value that is not finite is linked with nothing.
    Vectors of different lengths are never linked. Equal vectors are compared once, as one. Ids are whole
    numbers, and each stands for one vector; rows that repeat one count once. An empty table gives an empty result.
    """
    vectors = stage(rotated_vectors(df, id_col, vector_col, label_col, cosine), "vectors")
    usable = vectors.where("label IS NOT NULL AND digest IS NOT NULL").dropDuplicates(["id"])
    classes = stage(usable.groupBy("label", "digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes")
    placed = usable.join(classes.select("id", "copies"), "id").select(
        "id", "copies", "vector", F.concat_ws(":", F.octet_length("vector"), "label").alias("label"),
        F.posexplode("cells").alias("block", "cell"))
    counts = placed.groupBy("label", "block", "cell").agg(F.ceil(F.count("*") / PACK_VECTORS).cast("int").alias("n"))
    packs = counts.groupBy("label", "block").agg(F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("packs"))
    own = F.pmod(F.xxhash64("id"), F.element_at("packs", F.col("cell"))).cast("int")
    groups = placed.join(packs, ["label", "block"]).withColumn("own", own).select(
        "label", "block", "id", "copies", "vector", F.explode(_places()).alias("g")).select(
        "label", "block", "id", "copies", "vector", "g.*")
    found = stage(groups.groupBy("label", "block", "cell", "next", "p", "q").applyInArrow(
        lambda table: compare_packs(table, cosine), "id bigint, n bigint, other bigint"), "links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    sums = found.groupBy("id").agg(F.sum("n").alias("n"))
    of_class = classes.join(sums, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return vectors.select("id", "label", "digest").join(of_class, ["label", "digest"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
