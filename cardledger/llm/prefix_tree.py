"""The tree of conversation beginnings: what several conversations share before they part.

Training on a set of conversations need not repeat the turns they have in common. Each distinct sequence of first
turns is a node. The tree is found from its deepest nodes upwards: the last turn of every surviving node is
stripped, conversations that end at that depth join, equal ones merge, and their figures are summed on the way.

The conversations are first spread over tasks in the order of their turns, so that each task holds whole subtrees.
Only the nodes along the first and the last conversation of a task may go on in another one. These few are passed
on, and merged in the same way until one task holds all that is left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tokens import mixed, raw_bytes
from cardledger.session import broadcast_if_small, stage

# A task merges conversations of about so many turns, at 20 bytes a turn.
TURNS_PER_TASK = 1_000_000
DIGEST_BYTES = 16

FIGURES = ["members", "first", "leaves", "saved", "children"]
SETTLED = "array<struct<depth:bigint,members:bigint,first:bigint,leaves:bigint,saved:bigint,children:bigint,ends:string>>"
SETTLED_TYPE = pa.list_(pa.struct([("depth", pa.int64()), *((name, pa.int64()) for name in FIGURES), ("ends", pa.string())]))
NODE_FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
LARGEST = np.iinfo(np.int64).max


def conversation_turns(rows: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each as a digest and a number of characters.

    A null turn number comes first, and turns with equal numbers stand in the order of their digests. A null role
    or text counts as empty. Rows without a conversation are left out; texts stay where they are read.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in (role_col, text_col))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col(order_col).alias("turn"), digest.alias("digest"), F.length(text).alias("chars"))
    ordered = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["chars"])).alias("turns"))


def digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by path and conversation: the first member, the number and the digest of each path's members."""
    path, first, count, digest = None, None, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, ids = batch.column(0), batch.column(1)
        begins = np.flatnonzero(np.concatenate([[True], pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)]))
        bounds = np.append(begins, len(paths)).astype(np.int32)
        lists = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), ids.cast(pa.string())), ",").to_pylist()
        done = []
        for members, begin, end in zip(lists, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if path == (own := paths[begin].as_py()):
                digest.update(b",")
            else:
                if path is not None:
                    done.append((first, count, digest.hexdigest()))
                path, first, count, digest = own, ids[begin].as_py(), 0, hashlib.sha256()
            digest.update(members.encode())
            count += end - begin
        yield _runs(done)
    if path is not None:
        yield _runs([(first, count, digest.hexdigest())])


def _runs(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["conv_id", "members", "ends"])


def distinct_sequences(turns: DataFrame) -> DataFrame:
    """Each distinct sequence of turns once: ``path``, its digests in a row, ``chars`` and what ends there."""
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    narrow = stage(turns.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["chars"]).alias("chars")),
                   "conversation_paths")
    ended = narrow.select(F.md5("path").alias("path"), "conv_id").repartition("path").sortWithinPartitions(
        "path", "conv_id").mapInArrow(digest_runs, "conv_id bigint, members bigint, ends string")
    zero = F.lit(0).cast("bigint")
    settled = F.struct((F.octet_length("path") / DIGEST_BYTES).cast("bigint").alias("depth"), "members",
                       F.col("conv_id").alias("first"), zero.alias("leaves"), zero.alias("saved"), zero.alias("children"),
                       "ends")
    return narrow.join(ended, "conv_id").select("path", "chars", F.array(settled).alias("settled"))


def shared_depths(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each row has in common with the row before it."""
    shared, rows, depth = np.zeros(len(lengths), np.int64), np.arange(1, len(lengths)), 0
    while len(rows):
        rows = rows[np.minimum(lengths[rows], lengths[rows - 1]) > depth]
        rows = rows[(digests[starts[rows] + depth] == digests[starts[rows - 1] + depth]).all(axis=1)]
        depth += 1
        shared[rows] = depth
    return shared


def node_keys(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every row's first 0, 1, 2, ... turns, and where each row's hashes begin."""
    begins = starts + np.arange(len(starts))
    keys, rows, depth = np.zeros(len(digests) + len(starts), np.uint64), np.arange(len(starts)), 0
    while len(rows := rows[lengths[rows] > depth]):
        before, own = keys[begins[rows] + depth], digests[starts[rows] + depth]
        keys[begins[rows] + depth + 1] = mixed(mixed(before + np.uint64(1)) * np.uint64(31) + own[:, 0] + mixed(own[:, 1]))
        depth += 1
    return keys.view(np.int64), begins


def peel(sequences: pa.Table, whole: bool) -> Iterator[pa.RecordBatch]:
    """Merge sorted sequences depth by depth; yields finished nodes, then what other tasks may add to.

    With ``whole`` there are no other tasks, and all nodes get finished.
    """
    paths, settled = sequences["path"].combine_chunks(), sequences["settled"].combine_chunks()
    data, bounds = raw_bytes(paths)
    digests, starts = data.view(np.uint64).reshape(-1, 2), bounds[:-1] // DIGEST_BYTES
    lengths, chars = np.diff(bounds) // DIGEST_BYTES, sequences["chars"].combine_chunks().flatten().to_numpy()
    shared, last_row = shared_depths(digests, starts, lengths), len(lengths) - 1
    keys, begins = node_keys(digests, starts, lengths)
    entries = settled.flatten()
    entry_row = np.repeat(np.arange(len(lengths)), settled.value_lengths().to_numpy())
    entry_depth = entries.field("depth").to_numpy()
    figures = {name: entries.field(name).to_numpy() for name in FIGURES}
    ends = entries.field("ends")
    has_ends = ends.is_valid().to_numpy(zero_copy_only=False)
    by_depth = np.argsort(entry_depth, kind="stable")
    cuts = np.searchsorted(entry_depth[by_depth], np.arange(lengths.max(initial=0) + 2))

    # The nodes one turn deeper: the row each was found in, its figures, which settled entry ends there, and whether it is open.
    row, open_, end = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)
    below = {name: np.zeros(0, np.int64) for name in FIGURES}
    left_over: dict[int, list[dict]] = {0: [], last_row: []}
    for depth in range(int(lengths.max(initial=0)), -1, -1):
        own = by_depth[cuts[depth]:cuts[depth + 1]]
        rows = np.concatenate([row, entry_row[own]])
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        fresh = np.append(True, (rows[1:] != rows[:-1]) & (shared[rows[1:]] < depth))
        firsts = np.flatnonzero(fresh)
        # An open node leaves its figures behind; a finished one counts as a child.
        passed = {"members": below["members"], "first": below["first"], "leaves": below["leaves"], "saved": below["saved"],
                  "children": np.ones_like(row)}
        for name, idle in zip(FIGURES, (0, LARGEST, 0, 0, 0), strict=True):
            passed[name] = np.where(open_, idle, passed[name])
        found = {name: (np.minimum if name == "first" else np.add).reduceat(
            np.concatenate([passed[name], figures[name][own]])[order], firsts) for name in FIGURES}
        found_end = np.maximum.reduceat(np.concatenate([np.full(len(row), -1), np.where(has_ends[own], own, -1)])[order], firsts)
        found_row, found_open = rows[firsts], np.zeros(len(firsts), bool)
        if not whole:
            found_open[0] |= lengths[0] >= depth
            found_open[-1] |= lengths[last_row] >= depth
        for place in np.flatnonzero(found_open & (found["members"] > 0)).tolist():
            holder = 0 if place == 0 and lengths[0] >= depth else last_row
            left_over[holder].append({"depth": depth, **{name: int(found[name][place]) for name in FIGURES},
                                      "ends": ends[found_end[place]].as_py() if found_end[place] >= 0 else None})
        if len(row):
            parent = np.zeros(len(rows), np.int64)
            parent[order] = np.cumsum(fresh) - 1
            parent, done = parent[:len(row)][~open_], ~open_
            yield _nodes(depth + 1, {name: below[name][done] for name in FIGURES}, end[done], ends,
                         keys[begins[row[done]] + depth + 1], found["first"][parent], found_open[parent],
                         keys[begins[found_row[parent]] + depth])
        if depth:
            last_turn = chars[starts[found_row] + depth - 1]
            found["saved"] = found["saved"] + (found["members"] - 1) * last_turn
        found["leaves"] = np.where(found["children"] == 0, 1, found["leaves"])
        row, open_, end, below = found_row, found_open, found_end, found
    if whole:
        yield _nodes(0, below, end, ends, keys[begins[row]], np.zeros(1, np.int64), np.ones(1, bool), np.zeros(1, np.int64))
        return
    kept = sorted(left_over)
    yield _batch({"path": paths.take(pa.array(kept)), "chars": sequences["chars"].combine_chunks().take(pa.array(kept)),
                  "settled": pa.array([left_over[place] for place in kept], SETTLED_TYPE)})


def _nodes(depth: int, figures: dict[str, np.ndarray], end: np.ndarray, ends: pa.Array, keys: np.ndarray,
           parent_first: np.ndarray, parent_open: np.ndarray, parent_keys: np.ndarray) -> pa.RecordBatch:
    return _batch({
        "conv_id": figures["first"], "depth": np.full(len(end), depth), "n_convs": figures["members"],
        "parent_conv_id": pa.array(parent_first, mask=parent_open), "n_children": figures["children"],
        "n_leaves": figures["leaves"], "saved_tokens": figures["saved"],
        "ends_sha256": ends.take(pa.array(end, mask=end < 0)), "node_key": keys, "parent_key": parent_keys})


PEELED = {**dict.fromkeys(NODE_FIELDS, pa.int64()), "ends_sha256": pa.string(), "node_key": pa.int64(),
          "parent_key": pa.int64(), "path": pa.binary(), "chars": pa.list_(pa.int32()), "settled": SETTLED_TYPE}
PEELED_SCHEMA = ", ".join(f"{name} bigint" for name in NODE_FIELDS[:-1]) + (
    ", ends_sha256 string, node_key bigint, parent_key bigint, path binary, chars array<int>, settled " + SETTLED)


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    arrays = [pa.array(columns[name], kind) if isinstance(columns.get(name), np.ndarray)
              else columns[name].cast(kind) if name in columns else pa.nulls(size, kind) for name, kind in PEELED.items()]
    return pa.RecordBatch.from_arrays(arrays, list(PEELED))


def prefix_tree(turns: DataFrame, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """Every distinct beginning of the conversations that ``conversation_turns`` describes, as a node of their tree.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, ``depth`` the number of turns, and
    ``parent_conv_id`` the id of the node one turn shorter (null for the root, which has no turns). A node has
    ``n_children``, and ``n_leaves`` childless nodes at or below it. ``saved_tokens`` are the characters that
    conversations at or below it repeat. ``ends_sha256`` is a digest of the conversations that end there: SHA-256
    of their ids in ascending order, joined by commas.

    Conversations without turns belong to the root, equal ones to the same nodes. Without conversations there
    are no nodes.
    """
    left = stage(distinct_sequences(turns), "sequences")
    many, found = LARGEST, []
    while True:
        size = left.agg(F.coalesce(F.sum(F.octet_length("path") / DIGEST_BYTES + 1), F.lit(0))).first()[0]
        many = min(math.ceil(size / turns_per_task), many // 8)
        spread = left.repartitionByRange(many, "path") if many > 1 else left.coalesce(1)

        def run(batches: Iterator[pa.RecordBatch], whole: bool = many <= 1) -> Iterator[pa.RecordBatch]:
            if held := [batch for batch in batches if batch.num_rows]:
                yield from peel(pa.Table.from_batches(held), whole)

        peeled = stage(spread.sortWithinPartitions("path").mapInArrow(run, PEELED_SCHEMA), "nodes")
        found.append(peeled.where("conv_id IS NOT NULL"))
        if many <= 1:
            break
        left = peeled.where("path IS NOT NULL").select("path", "chars", "settled")
    nodes = found[0]
    if len(found) > 1:
        later = found[1]
        for more in found[2:]:
            later = later.union(more)
        parents = broadcast_if_small(later.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("found")))
        nodes = nodes.union(later).join(parents, "parent_key", "left").withColumn(
            "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "found")))
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)).select(*NODE_FIELDS)
