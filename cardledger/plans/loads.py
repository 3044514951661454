"""End-to-end loads of the landing feeds into the warehouse tables.

Each job takes the folder that holds the landing tables (``txn_feed``,
``card_feed``, ``user_feed``, ``mcc_docs``, ``landing_events``) and the keys a
warehouse already holds (``txn_loaded``, ``card_loaded``), and returns the rows
the load stores. Files are replayed in arrival order as set-based Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.feeds import (CARDS, FEED_TABLES, LOADED_TABLES, RANGE_MASK, TRANSACTIONS, USERS,
                              FeedSpec, clean)
from cardledger.operators.replay import (InsertOnlyReplay, SnapshotReplay, replay_insert_only,
                                         replay_snapshots)
from cardledger.operators.transforms import dedupe_rows, new_rows, preview_table
from cardledger.sources.landing import LANDING_DIR, feed_files, named_files
from cardledger.sources.tables import read_table
from cardledger.sources.warehouse import open_warehouse
from cardledger.plans.cleaning import CLEAN_CARDS_SQL, CLEAN_TRANSACTIONS_SQL, CLEAN_USERS_SQL


def raw_feed(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    return read_table(spark, root, FEED_TABLES[feed.name])


def cleaned_feed(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    """Cleaned rows of a feed table, with file_name, line_no and the range mask."""
    return clean(feed, raw_feed(spark, root, feed))


def loaded_keys_table(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    return read_table(spark, root, LOADED_TABLES[feed.name]).select(feed.key)


def insert_only_files(spark: SparkSession, root: str, feed: FeedSpec,
                      landing_dir: str = LANDING_DIR) -> DataFrame:
    """Files of an insert-only feed that a replay takes, in arrival order."""
    events = read_table(spark, root, "landing_events")
    return named_files(events, raw_feed(spark, root, feed).select("file_name"), landing_dir)


def snapshot_files(spark: SparkSession, root: str, feed: FeedSpec,
                   landing_dir: str = LANDING_DIR) -> DataFrame:
    """Files routed to a snapshot feed, header-only ones included, in arrival order."""
    events = read_table(spark, root, "landing_events")
    return feed_files(events, feed.name, landing_dir)


def insert_only_replay(spark: SparkSession, root: str, feed: FeedSpec,
                       with_loaded: bool = True,
                       loaded: DataFrame | None = None) -> InsertOnlyReplay:
    """Replay a feed's files against the loaded-keys table (or ``loaded`` keys)."""
    if loaded is None and with_loaded:
        loaded = loaded_keys_table(spark, root, feed)
    return replay_insert_only(feed, cleaned_feed(spark, root, feed),
                              insert_only_files(spark, root, feed), loaded)


def users_replay(spark: SparkSession, root: str) -> SnapshotReplay:
    return replay_snapshots(USERS, cleaned_feed(spark, root, USERS),
                            snapshot_files(spark, root, USERS))


def load_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions appended by replaying every transactions file, with the storing file."""
    return insert_only_replay(spark, root, TRANSACTIONS).stored()


def load_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards appended by replaying every cards file, with the storing file."""
    return insert_only_replay(spark, root, CARDS).stored()


def load_users(spark: SparkSession, root: str) -> DataFrame:
    """The users table after every snapshot has been applied in arrival order."""
    return users_replay(spark, root).final()


def new_clean_rows(feed: FeedSpec, raw: DataFrame, history: DataFrame) -> DataFrame:
    """Cleaned, deduplicated rows of one batch whose key ``history`` does not hold.

    No checks and no write: this is the part of a load that decides what is new.
    """
    cleaned = clean(feed, raw, keep=()).drop(RANGE_MASK)
    distinct = dedupe_rows(cleaned, feed.names, by=(), line_col=None)
    return new_rows(distinct, history, feed.key).select(*feed.names)


def new_transactions(spark: SparkSession, root: str) -> DataFrame:
    """All transaction files as one batch: cleaned, deduplicated rows with unseen keys."""
    return new_clean_rows(TRANSACTIONS, raw_feed(spark, root, TRANSACTIONS),
                          loaded_keys_table(spark, root, TRANSACTIONS))


def new_cards(spark: SparkSession, root: str) -> DataFrame:
    """All card files as one batch: cleaned, deduplicated cards with unseen keys."""
    return new_clean_rows(CARDS, raw_feed(spark, root, CARDS), loaded_keys_table(spark, root, CARDS))


def preview_transactions(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` stored transactions with the smallest keys after the replay."""
    stored = load_transactions(spark, root).select(*TRANSACTIONS.names)
    return preview_table(stored, n, order_by=TRANSACTIONS.key)


def append_copies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append every file's distinct cleaned rows to the transactions table, with no key filter and no checks.

    Returns each distinct stored row with ``copies``, how often the table holds
    that exact row: plain appends stack copies.
    """
    table = open_warehouse(spark, warehouse)
    table.create_table(TRANSACTIONS, TRANSACTIONS.name)
    cleaned = cleaned_feed(spark, root, TRANSACTIONS).drop(RANGE_MASK)
    per_file = dedupe_rows(cleaned, TRANSACTIONS.names, by=("file_name",), line_col=None)
    table.append(per_file.select(*TRANSACTIONS.names), TRANSACTIONS.name)
    return table.read(TRANSACTIONS.name).groupBy(*TRANSACTIONS.names).agg(F.count(F.lit(1)).alias("copies"))


def overwrite_users_unchecked(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the users table with the last snapshot, without checks, and return the table.

    Each snapshot would replace all of the one before, so only the last one is
    written: its distinct cleaned rows, none when it is header-only. The table keeps
    its columns and types.
    """
    files = snapshot_files(spark, root, USERS)
    last = files.agg(F.max("load_order").alias("load_order")).join(files, "load_order")
    cleaned = cleaned_feed(spark, root, USERS).drop(RANGE_MASK, "line_no")
    rows = cleaned.join(F.broadcast(last.select("file_name")), "file_name")
    table = open_warehouse(spark, warehouse)
    table.create_snapshot_table(USERS, USERS.name)
    table.replace(dedupe_rows(rows, USERS.names, by=(), line_col=None).select(*USERS.names), USERS.name,
                  refuse_nulls=False)
    return table.read(USERS.name)


def _without_trace(sql: str) -> str:
    return sql.replace(",\n       file_name,\n       line_no\n", "\n")


# DuckDB: cleaned, deduplicated transaction rows of all files whose key is not loaded.
NEW_TRANSACTIONS_SQL = f"""
WITH cleaned AS ({_without_trace(CLEAN_TRANSACTIONS_SQL)})
SELECT DISTINCT * FROM cleaned
WHERE trans_id IS NULL OR trans_id NOT IN (SELECT trans_id FROM txn_loaded)
"""

# DuckDB: cleaned, deduplicated card rows of all files whose key is not loaded.
NEW_CARDS_SQL = f"""
WITH cleaned AS ({_without_trace(CLEAN_CARDS_SQL)})
SELECT DISTINCT * FROM cleaned
WHERE card_id IS NULL OR card_id NOT IN (SELECT card_id FROM card_loaded)
"""

# DuckDB: every distinct cleaned transaction row with the number of files appending it.
APPEND_COPIES_SQL = f"""
WITH cleaned AS ({CLEAN_TRANSACTIONS_SQL}),
per_file AS (
  SELECT DISTINCT file_name, trans_id, trans_date, client_id, card_id, trans_amount,
         payment_method, trans_type, merchant_id, merchant_city, merchant_state, zip, mcc,
         trans_errors
  FROM cleaned)
SELECT trans_id, trans_date, client_id, card_id, trans_amount, payment_method, trans_type,
       merchant_id, merchant_city, merchant_state, zip, mcc, trans_errors, COUNT(*) AS copies
FROM per_file GROUP BY ALL
"""

# DuckDB: the distinct cleaned rows of the last users snapshot to arrive.
OVERWRITE_USERS_SQL = f"""
WITH cleaned AS ({CLEAN_USERS_SQL}),
files AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, MIN(event_time) AS arrived
  FROM landing_events
  WHERE event_type = 'created' AND NOT is_directory
    AND regexp_matches(path, '^/data/landing/users[^/]+\\.csv$')
  GROUP BY path),
last AS (SELECT file_name FROM files ORDER BY arrived DESC, file_name DESC LIMIT 1)
SELECT DISTINCT client_id, gender, birth_year, birth_month, retirement_age, address, latitude,
       longitude, per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards
FROM cleaned WHERE file_name IN (SELECT file_name FROM last)
"""
