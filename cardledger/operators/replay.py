"""Replaying landing files into warehouse tables, as set-based Spark jobs.

Insert-only feeds (transactions, cards) take files in arrival order. A file's
rows are cleaned and deduplicated; rows whose key is already stored are
dropped; if any remaining row breaks a table rule the whole file is rejected,
otherwise its remaining rows are appended. Whether a key is "already stored"
depends on which earlier files were accepted, so file outcomes form a chain.

Instead of one job per file, the replay works on groups, one per file and key:

* a group is *bad* when its key is NULL, it holds two different rows, or one of
  its rows breaks a row rule;
* a file without bad groups (among keys not stored before any file) is always
  accepted, whatever happened earlier;
* a bad group ``(f, k)`` rejects ``f`` unless an accepted file before ``f``
  also holds ``k``.

Only files with bad groups can depend on earlier outcomes. Their status is
found by a fixpoint over the occurrences of bad keys alone: every round decides
at least the earliest undecided file, and each round is a small distributed
aggregation. The stored row of a key is the distinct row of the first accepted
file that holds it.

Whole rows are dealt out once, by key. That finds the distinct rows and marks each
with what the files hold of its key, and the result is staged as Parquet. Most keys
come in one file only, so whether their rows are stored follows from the state of
that file. Only rows of keys that several files hold are joined with one another.

Snapshot feeds (users, merchant codes) replace the whole table with each valid
file, so each file is judged on its own and the final table is the last valid
one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.feeds import RANGE_MASK, FeedSpec
from cardledger.operators.checks import row_is_bad
from cardledger.operators.transforms import dedupe_rows, new_rows
from cardledger.session import broadcast_if_small, stage

ACCEPTED, REJECTED, UNDECIDED = "A", "R", "U"
# The load_order of keys that were stored before the first file.
BEFORE = -1


def file_distinct_rows(feed: FeedSpec, cleaned: DataFrame, files: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Distinct cleaned rows of each file taken, staged.

    Columns: the target columns, file_name, load_order, line_no (smallest of
    the copies, if rows have one), the range mask and ``bad`` (the row breaks a row rule). Of the
    row's group, the rows of its file with its key: ``n`` and ``n_bad`` count its
    rows and those that are bad, and ``place`` numbers them. Of the row's key:
    ``known`` if ``loaded`` holds it, ``shared`` if several files do, and
    ``disputed`` if one of its groups is bad.

    Rows without a key are spread by a hash, and each is a group of its own.
    """
    key, names = feed.key, feed.names
    order = broadcast_if_small(files.select("file_name", "load_order"))
    rows = cleaned.join(order, "file_name").drop("file_name")
    # Spark compares a normalized form of floating-point columns, which a hash would not match.
    exact = [c.name for c in feed.columns if c.dtype != "double"]
    rows = rows.withColumn("_spread", F.when(F.col(key).isNull(), F.xxhash64("load_order", *exact)).otherwise(F.lit(0)))
    if loaded is not None:
        # Keys known from before take part as rows of a file before the first one.
        before = loaded.where(F.col(key).isNotNull()).select(
            F.col(key).cast(feed.column(key).dtype).alias(key), F.lit(BEFORE).alias("load_order"), F.lit(0).cast("bigint").alias("_spread"))
        rows = rows.unionByName(before, allowMissingColumns=True)
    # Every window continues the order of the one before it, so the rows are sorted once.
    of_key = [key, "_spread"]
    of_group = [*of_key, "load_order"]
    others = [name for name in names if name != key]
    copies = Window.partitionBy(*of_group, *others).orderBy("line_no" if "line_no" in cleaned.columns else key)
    all_copies = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    distinct = (rows.repartition(*of_key)
                .select("*", F.row_number().over(copies).alias("_copy"), F.bit_or(RANGE_MASK).over(all_copies).alias("_mask"))
                .where(F.col("_copy") == 1).withColumn(RANGE_MASK, F.col("_mask")).drop("_copy", "_mask"))
    distinct = distinct.withColumn("bad", row_is_bad(feed, distinct) & (F.col("load_order") != BEFORE))
    group = Window.partitionBy(*of_group).orderBy(others[0])
    whole_group = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    distinct = distinct.select("*", F.row_number().over(group).alias("place"), F.count(F.lit(1)).over(whole_group).alias("n"),
                               F.count_if("bad").over(whole_group).alias("n_bad"))
    whole_key = Window.partitionBy(*of_key)
    taken = F.when(F.col("load_order") != BEFORE, F.col("load_order"))
    distinct = distinct.select(
        "*", (F.min("load_order").over(whole_key) == BEFORE).alias("known"),
        (F.min(taken).over(whole_key) < F.max(taken).over(whole_key)).alias("shared"),
        F.max((F.col("n") > 1) | (F.col("n_bad") > 0)).over(whole_key).alias("disputed")).drop("_spread")
    return stage(distinct.join(order, "load_order"), f"{feed.name}_distinct_rows", compression="zstd")


def key_groups(feed: FeedSpec, distinct: DataFrame) -> DataFrame:
    """One narrow row per (file, key): n distinct rows and whether any is bad."""
    return distinct.where(F.col("place") == 1).select(
        "load_order", feed.key, "n", "n_bad", (F.col("n_bad") > 0).alias("has_bad_row"), "shared", "disputed")


@dataclass
class InsertOnlyReplay:
    """Outcome of replaying insert-only files.

    ``distinct``: staged distinct rows per file. ``live``: (file, key) groups
    whose key the table did not hold before the first file. ``null_groups``:
    the same for distinct rows without a key. ``status``: one row
    per file taken, with load_order and state (``A`` accepted, ``R`` rejected).
    """
    feed: FeedSpec
    distinct: DataFrame
    live: DataFrame
    null_groups: DataFrame
    status: DataFrame
    files: DataFrame

    def _accepted(self) -> DataFrame:
        return broadcast_if_small(self.status.filter(F.col("state") == ACCEPTED).select("load_order"))

    def shared_stores(self) -> DataFrame:
        """For every stored key that several files hold, the load_order of the accepted file that stored it."""
        return (self.live.where("shared").join(self._accepted(), "load_order")
                .groupBy(self.feed.key).agg(F.min("load_order").alias("load_order")))

    def _accepted_rows(self) -> DataFrame:
        """Rows of accepted files whose key the table did not hold before the first file."""
        return self.distinct.where(F.col(self.feed.key).isNotNull() & ~F.col("known")).join(self._accepted(), "load_order")

    def stored_of_shared_keys(self) -> DataFrame:
        """The appended rows whose key several files hold."""
        return (self._accepted_rows().where("shared").join(self.shared_stores(), [self.feed.key, "load_order"])
                .select(*self.feed.names, "file_name"))

    def stored(self) -> DataFrame:
        """Appended rows: the target columns plus the file_name that stored each one."""
        alone = self._accepted_rows().where(~F.col("shared")).select(*self.feed.names, "file_name")
        return alone.unionByName(self.stored_of_shared_keys())

    def groups_with_outcome(self) -> DataFrame:
        """Every live group with its file's state and ``stored_before``.

        ``stored_before`` is true when an accepted earlier file already holds the
        key, so the group's rows were dropped as known keys.
        """
        key = self.feed.key
        groups = self.live.join(broadcast_if_small(self.status), "load_order")
        first = self.shared_stores().withColumnRenamed("load_order", "_first")
        shared = groups.where("shared").join(first, key, "left").withColumn(
            "stored_before", F.coalesce(F.col("_first") < F.col("load_order"), F.lit(False))).drop("_first")
        return groups.where(~F.col("shared")).withColumn("stored_before", F.lit(False)).unionByName(shared)


def replay_insert_only(feed: FeedSpec, cleaned: DataFrame, files: DataFrame,
                       loaded: DataFrame | Callable[[DataFrame], DataFrame] | None) -> InsertOnlyReplay:
    """Replay insert-only files against a table that starts with ``loaded`` keys.

    ``loaded`` may be a function that gives those keys for a table that holds the files' own.
    ``cleaned`` holds cleaned rows with file_name, line_no and the range mask;
    ``files`` gives file_name and load_order of the files taken (rows of other
    files are ignored).
    """
    key = feed.key
    files = _small(files.select("file_name", "load_order"))
    distinct = file_distinct_rows(feed, cleaned, files, loaded(cleaned) if callable(loaded) else loaded)
    groups = key_groups(feed, distinct.where(~F.col("known")))
    null_groups = groups.where(F.col(key).isNull()).select("load_order", "n")
    null_files = null_groups.select("load_order").distinct()
    live = groups.where(F.col(key).isNotNull())

    # Rule-breaking groups and the other files holding their keys: few rows, kept
    # in memory for the fixpoint rounds (recomputable from the staged rows).
    occurrences = _small(live.where("disputed").select(key, "load_order", "n", "has_bad_row"))
    bad = _small(occurrences.where((F.col("n") > 1) | F.col("has_bad_row")).select(key, "load_order"))

    bad_files = bad.select("load_order").distinct().withColumn("_bad", F.lit(True))
    rejected = null_files.withColumn("_null", F.lit(True))
    status = (files.select("load_order")
              .join(bad_files, "load_order", "left")
              .join(rejected, "load_order", "left")
              .select("load_order",
                      F.when(F.col("_null"), F.lit(REJECTED))
                       .when(F.col("_bad"), F.lit(UNDECIDED))
                       .otherwise(F.lit(ACCEPTED)).alias("state")))
    resolved = _resolve(key, _small(_few_parts(status)), bad, occurrences, feed.name)
    # The resolved states are written once, so later plans start from a table.
    status = stage(resolved, f"{feed.name}_file_states")
    for table in (bad, occurrences, resolved):
        table.unpersist()
    return InsertOnlyReplay(feed, distinct, live, null_groups, status, files)


def single_file_rows(feed: FeedSpec, cleaned: DataFrame,
                     loaded: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The rows that one insert-only file adds to a table, or None if it is rejected.

    Equals a replay of that file alone. With no order of files to settle, it takes a few small jobs only, and
    holds the file against the stored keys once.
    """
    distinct = dedupe_rows(cleaned, feed.names)
    distinct = distinct.withColumn("bad", row_is_bad(feed, distinct))
    fresh = stage(new_rows(distinct, loaded(cleaned), feed.key), f"{feed.name}_new_rows", compression="zstd")
    broken = fresh.groupBy(feed.key).agg(F.count(F.lit(1)).alias("n"), F.bool_or("bad").alias("bad")).where(
        F.col(feed.key).isNull() | (F.col("n") > 1) | F.col("bad"))
    return None if not broken.isEmpty() else fresh.select(*feed.names, "file_name")


def _small(df: DataFrame) -> DataFrame:
    """Keep a small intermediate table in memory (spilling to disk) across jobs."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _few_parts(per_file: DataFrame) -> DataFrame:
    """A table of one row per file in no more parts than there are cores, where joins would leave mostly empty ones."""
    return per_file.coalesce(per_file.sparkSession.sparkContext.defaultParallelism)


def _resolve(key: str, status: DataFrame, bad: DataFrame, occurrences: DataFrame,
             name: str) -> DataFrame:
    """Decide undecided files until none is left.

    A bad group of an undecided file is harmless when an accepted earlier file
    holds its key, rejects the file when no earlier file holding the key is
    accepted or undecided, and waits otherwise. The earliest undecided file never
    waits, so every round decides at least one file.
    """
    rounds = 0
    while status.filter(F.col("state") == UNDECIDED).limit(1).count() > 0:
        if rounds and rounds % 8 == 0:
            # Cut the growing lineage of the status table now and then.
            status = stage(status, f"{name}_status_{rounds}")
        rounds += 1
        st = broadcast_if_small(status)
        per_key = (occurrences.join(st, "load_order")
                   .groupBy(key)
                   .agg(F.min(F.when(F.col("state") == ACCEPTED, F.col("load_order")))
                        .alias("first_accepted"),
                        F.min(F.when(F.col("state") == UNDECIDED, F.col("load_order")))
                        .alias("first_undecided")))
        pending = bad.join(st.filter(F.col("state") == UNDECIDED), "load_order")
        verdict = (pending.join(per_key, key, "left")
                   .select("load_order",
                           F.when(F.col("first_accepted") < F.col("load_order"), F.lit("ok"))
                            .when(F.col("first_undecided") < F.col("load_order"), F.lit("wait"))
                            .otherwise(F.lit("bite")).alias("v")))
        per_file = (verdict.groupBy("load_order")
                    .agg(F.bool_or(F.col("v") == "bite").alias("bite"),
                         F.bool_or(F.col("v") == "wait").alias("wait")))
        status = (status.join(per_file, "load_order", "left")
                  .select("load_order",
                          F.when(F.col("state") != UNDECIDED, F.col("state"))
                           .when(F.col("bite"), F.lit(REJECTED))
                           .when(F.col("wait"), F.lit(UNDECIDED))
                           .otherwise(F.lit(ACCEPTED)).alias("state")))
        previous, status = status, _small(_few_parts(status))
        status.count()
        previous.unpersist()
    return status


@dataclass
class SnapshotReplay:
    """Outcome of replaying snapshot files: per-file state and the tables they leave."""
    feed: FeedSpec
    distinct: DataFrame
    status: DataFrame

    def final(self) -> DataFrame:
        """The table after the last accepted snapshot, with the file that wrote it."""
        last = (self.status.filter(F.col("state") == ACCEPTED)
                .agg(F.max("load_order").alias("load_order")))
        return (self.distinct.join(F.broadcast(last), "load_order")
                .select(*self.feed.names, "file_name"))

    def accepted_tables(self) -> DataFrame:
        """Rows of every accepted snapshot, with its load_order and file_name."""
        acc = broadcast_if_small(self.status.filter(F.col("state") == ACCEPTED).select("load_order"))
        return self.distinct.join(acc, "load_order").select("load_order", "file_name",
                                                            *self.feed.names)


def replay_snapshots(feed: FeedSpec, cleaned: DataFrame, files: DataFrame) -> SnapshotReplay:
    """Judge every snapshot file on its own; header-only files are valid and empty."""
    key = feed.key
    files = _small(files.select("file_name", "load_order"))
    distinct = file_distinct_rows(feed, cleaned, files)
    groups = key_groups(feed, distinct)
    bad = (groups.withColumn("_b", F.col(key).isNull() | (F.col("n") > 1) | F.col("has_bad_row"))
           .groupBy("load_order").agg(F.bool_or("_b").alias("bad")))
    status = (files.select("load_order", "file_name")
              .join(bad, "load_order", "left")
              .select("load_order", "file_name",
                      F.when(F.coalesce(F.col("bad"), F.lit(False)), F.lit(REJECTED))
                       .otherwise(F.lit(ACCEPTED)).alias("state")))
    return SnapshotReplay(feed, distinct, stage(_few_parts(status), f"{feed.name}_file_states"))
