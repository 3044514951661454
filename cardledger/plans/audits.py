"""Audits over the loaded warehouse: late deliveries, ignored corrections,
dangling references, snapshot changes and month reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.feeds import CARDS, RANGE_MASK, TRANSACTIONS, USERS, FeedSpec
from cardledger.functions.columns import month_key, text_to_timestamp
from cardledger.operators.replay import ACCEPTED
from cardledger.plans.diffs import version_changes
from cardledger.plans.loads import (cleaned_feed, insert_only_files, insert_only_replay,
                                    load_cards, load_transactions, load_users, loaded_keys_table,
                                    raw_feed, users_replay)
from cardledger.plans.mcc import load_mcc
from cardledger.session import broadcast_if_small

UNKNOWN_PERIOD = "unknown"


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows delivered at least two calendar months after their own month.

    months_late counts the whole months between the row's month and the month
    of its file's first arrival, less one; rows with months_late >= 1 are kept.
    """
    files = broadcast_if_small(insert_only_files(spark, root, TRANSACTIONS)
                               .select("file_name", "arrived_at"))
    rows = raw_feed(spark, root, TRANSACTIONS).select("file_name", "line_no", "id", "date")
    ts = text_to_timestamp(F.col("date"))
    months = ((F.year("arrived_at") * 12 + F.month("arrived_at"))
              - (F.year(ts) * 12 + F.month(ts)) - 1)
    return (rows.join(files, "file_name")
            .filter(ts.isNotNull())
            .select("file_name", "line_no", F.col("id").cast("bigint").alias("trans_id"),
                    month_key(F.col("date")).alias("trans_month"),
                    months.cast("int").alias("months_late"))
            .filter(F.col("months_late") >= 1))


def ignored_corrections_for(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    """Feed rows whose key a file stored but whose cleaned content differs from it.

    A file that stores a key holds one version of it, so only other files can differ. Those that the load took
    need to be held against the stored rows of shared keys only.
    """
    key = feed.key
    replay = insert_only_replay(spark, root, feed)
    taken = broadcast_if_small(replay.files.select("file_name"))
    cleaned = cleaned_feed(spark, root, feed).drop(RANGE_MASK).filter(F.col(key).isNotNull())

    def differing(rows: DataFrame, stored: DataFrame) -> DataFrame:
        s = stored.select(key, F.struct(*feed.names).alias("_stored"), F.col("file_name").alias("stored_file"))
        same = F.struct(*[F.col(c) for c in feed.names]).eqNullSafe(F.col("_stored"))
        return rows.join(s, key).filter(~same).select("file_name", "line_no", key, "stored_file")

    out = differing(cleaned.join(taken, "file_name", "left_semi"), replay.stored_of_shared_keys())
    left_out = cleaned.join(taken, "file_name", "left_anti")
    return out if left_out.isEmpty() else out.unionByName(differing(left_out, replay.stored()))


def ignored_corrections(spark: SparkSession, root: str) -> DataFrame:
    return ignored_corrections_for(spark, root, TRANSACTIONS)


def ignored_card_corrections(spark: SparkSession, root: str) -> DataFrame:
    return ignored_corrections_for(spark, root, CARDS)


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Stored transactions pointing to a client, card or code the warehouse lacks.

    One pass over the stored rows: each reference is checked with a left join
    against the known keys, then the missing ones are listed.
    """
    stored = load_transactions(spark, root).select("trans_id", "client_id", "card_id", "mcc")
    clients = (load_users(spark, root)
               .select(F.col("client_id").cast("bigint").alias("client_id"))
               .distinct().withColumn("_client", F.lit(True)))
    cards = (load_cards(spark, root).select(F.col("card_id").cast("bigint").alias("card_id"))
             .unionByName(loaded_keys_table(spark, root, CARDS)
                          .select(F.col("card_id").cast("bigint").alias("card_id")))
             .distinct().withColumn("_card", F.lit(True)))
    codes = broadcast_if_small(load_mcc(spark, root).select(F.col("mcc_code").alias("mcc"))
                               .withColumn("_mcc", F.lit(True)))
    checked = (stored.join(clients, "client_id", "left")
               .join(cards, "card_id", "left")
               .join(codes, "mcc", "left"))
    missing = F.array_compact(F.array(
        F.when(F.col("_client").isNull(), F.lit("client")),
        F.when(F.col("_card").isNull(), F.lit("card")),
        F.when(F.col("_mcc").isNull(), F.lit("mcc"))))
    return checked.select("trans_id", F.explode(missing).alias("missing"))


def orphan_cards(spark: SparkSession, root: str) -> DataFrame:
    """Stored cards whose owning client is not in the final users table."""
    clients = load_users(spark, root).select("client_id")
    return (load_cards(spark, root).select("card_id", "client_id")
            .join(clients, "client_id", "left_anti")
            .select("card_id", "client_id"))


def user_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Clients added, removed or changed from each accepted users snapshot to the next."""
    replay = users_replay(spark, root)
    accepted = replay.status.filter(F.col("state") == ACCEPTED).select("load_order", "file_name")
    rows = replay.accepted_tables()
    values = [c for c in USERS.names if c != USERS.key]
    return version_changes(accepted, rows, "file_name", USERS.key, values)


def transaction_period(date_text: F.Column) -> F.Column:
    """'yyyy-M' of a date-time text, or 'unknown' when it is not a valid timestamp."""
    return F.coalesce(month_key(date_text), F.lit(UNKNOWN_PERIOD))


def month_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per month: rows in the raw extract against transactions the loads stored."""
    extract = (raw_feed(spark, root, TRANSACTIONS)
               .groupBy(transaction_period(F.col("date")).alias("period"))
               .agg(F.count(F.lit(1)).alias("extract_rows")))
    stored = (load_transactions(spark, root)
              .groupBy(F.concat(F.year("trans_date").cast("string"), F.lit("-"),
                                F.month("trans_date").cast("string")).alias("period"))
              .agg(F.count(F.lit(1)).alias("stored_rows")))
    return (extract.join(stored, "period", "full_outer")
            .select("period",
                    F.coalesce("extract_rows", F.lit(0)).cast("bigint").alias("extract_rows"),
                    F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows")))


# DuckDB: feed rows that reached their file two or more calendar months late.
LATE_TRANSACTIONS_SQL = """
WITH files AS (
  SELECT substr(path, 15) AS file_name, MIN(event_time) AS arrived
  FROM landing_events
  WHERE event_type = 'created' AND starts_with(path, '/data/landing/')
  GROUP BY path),
rows AS (
  SELECT t.file_name, t.line_no, t.id AS trans_id, TRY_CAST(t.date AS TIMESTAMP) AS ts, f.arrived
  FROM txn_feed t JOIN files f ON t.file_name = f.file_name)
SELECT file_name, line_no, trans_id,
       CAST(year(ts) AS VARCHAR) || '-' || CAST(month(ts) AS VARCHAR) AS trans_month,
       CAST((year(arrived) * 12 + month(arrived)) - (year(ts) * 12 + month(ts)) - 1 AS INTEGER)
         AS months_late
FROM rows
WHERE ts IS NOT NULL
  AND (year(arrived) * 12 + month(arrived)) - (year(ts) * 12 + month(ts)) - 1 >= 1
"""
