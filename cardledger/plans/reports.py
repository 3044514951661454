"""Rule breaches and per-file load reports of the landing feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.feeds import CARDS, TRANSACTIONS, USERS, FeedSpec
from cardledger.operators.checks import violations
from cardledger.operators.replay import ACCEPTED
from cardledger.operators.transforms import dedupe_rows, new_rows
from cardledger.plans.cleaning import CLEAN_USERS_SQL
from cardledger.plans.loads import (cleaned_feed, insert_only_replay, loaded_keys_table, raw_feed,
                                    users_replay)


def feed_violations(spark: SparkSession, root: str, feed: FeedSpec,
                    with_loaded: bool) -> DataFrame:
    """Every breach per file: each file judged alone, against the loaded keys only.

    Rows are deduplicated per file (a kept row carries the smallest line number
    of its copies) and, for insert-only feeds, rows with a loaded key dropped.
    """
    distinct = dedupe_rows(cleaned_feed(spark, root, feed), feed.names, by=("file_name",))
    if with_loaded:
        distinct = new_rows(distinct, loaded_keys_table(spark, root, feed), feed.key)
    return violations(feed, distinct)


def transaction_violations(spark: SparkSession, root: str) -> DataFrame:
    return feed_violations(spark, root, TRANSACTIONS, with_loaded=True)


def card_violations(spark: SparkSession, root: str) -> DataFrame:
    return feed_violations(spark, root, CARDS, with_loaded=True)


def user_violations(spark: SparkSession, root: str) -> DataFrame:
    return feed_violations(spark, root, USERS, with_loaded=False)


def _rows_read(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    return raw_feed(spark, root, feed).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"))


def insert_only_report(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    """Per file the replay takes: what it read, deduplicated, found new, rejected, appended."""
    replay = insert_only_replay(spark, root, feed)
    groups = replay.groups_with_outcome()
    new_groups = groups.filter(~F.col("stored_before"))
    bad_in_group = F.when(F.col("n") > 1, F.col("n")).otherwise(F.col("n_bad"))
    per_file = (new_groups.groupBy("load_order")
                .agg(F.sum("n").alias("new_keyed"), F.sum(bad_in_group).alias("bad_keyed")))
    nulls = replay.null_groups.groupBy("load_order").agg(F.sum("n").alias("new_null"))
    distinct = replay.distinct.groupBy("load_order").agg(F.count(F.lit(1)).alias("rows_distinct"))
    rows_new = F.coalesce(F.col("new_keyed"), F.lit(0)) + F.coalesce(F.col("new_null"), F.lit(0))
    bad_rows = F.coalesce(F.col("bad_keyed"), F.lit(0)) + F.coalesce(F.col("new_null"), F.lit(0))
    return (replay.files.select("file_name", "load_order")
            .join(_rows_read(spark, root, feed), "file_name", "left")
            .join(distinct, "load_order", "left")
            .join(per_file, "load_order", "left")
            .join(nulls, "load_order", "left")
            .join(replay.status, "load_order")
            .select("file_name", F.col("load_order").cast("int"),
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_distinct", F.lit(0)).cast("bigint").alias("rows_distinct"),
                    rows_new.cast("bigint").alias("rows_new"),
                    bad_rows.cast("bigint").alias("bad_rows"),
                    F.when(F.col("state") == ACCEPTED, F.lit("loaded"))
                     .otherwise(F.lit("rejected")).alias("status"),
                    F.when(F.col("state") == ACCEPTED, rows_new).otherwise(F.lit(0))
                     .cast("bigint").alias("rows_appended")))


def transaction_load_report(spark: SparkSession, root: str) -> DataFrame:
    return insert_only_report(spark, root, TRANSACTIONS)


def card_load_report(spark: SparkSession, root: str) -> DataFrame:
    return insert_only_report(spark, root, CARDS)


def user_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Per users snapshot: size, breaking rows and whether it replaced the table."""
    replay = users_replay(spark, root)
    key = USERS.key
    groups = (replay.distinct.groupBy("load_order", key)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count(F.when(F.col("bad"), F.lit(1))).alias("n_bad")))
    bad_in_group = (F.when(F.col(key).isNull(), F.col("n"))
                    .when(F.col("n") > 1, F.col("n")).otherwise(F.col("n_bad")))
    per_file = groups.groupBy("load_order").agg(F.sum("n").alias("rows_distinct"),
                                                F.sum(bad_in_group).alias("bad_rows"))
    return (replay.status
            .join(_rows_read(spark, root, USERS), "file_name", "left")
            .join(per_file, "load_order", "left")
            .select("file_name", F.col("load_order").cast("int"),
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_distinct", F.lit(0)).cast("bigint").alias("rows_distinct"),
                    F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
                    F.when(F.col("state") == ACCEPTED, F.lit("replaced"))
                     .otherwise(F.lit("rejected")).alias("status")))


# DuckDB: per transactions file, every (line, column, rule) breach among its distinct
# rows whose key is not loaded.
TRANSACTION_VIOLATIONS_SQL = """
WITH c AS (
  SELECT file_name, line_no, id AS trans_id, TRY_CAST(date AS TIMESTAMP) AS trans_date,
         client_id, card_id,
         TRY_CAST(regexp_replace(amount, '^[$]', '') AS DOUBLE) AS trans_amount,
         use_chip AS payment_method,
         CASE WHEN TRY_CAST(regexp_replace(amount, '^[$]', '') AS DOUBLE) > 0 THEN 'CREDIT'
              WHEN TRY_CAST(regexp_replace(amount, '^[$]', '') AS DOUBLE) = 0 THEN 'ZERO'
              ELSE 'DEBIT' END AS trans_type,
         TRY_CAST(merchant_id AS INTEGER) AS merchant_id, merchant_city, merchant_state,
         TRY_CAST(trunc(TRY_CAST(zip AS DOUBLE)) AS INTEGER) AS zip, mcc, errors AS trans_errors,
         merchant_id IS NOT NULL AND TRY_CAST(merchant_id AS INTEGER) IS NULL AS merchant_oor
  FROM txn_feed),
d AS (
  SELECT file_name, trans_id, trans_date, client_id, card_id, trans_amount, payment_method,
         trans_type, merchant_id, merchant_city, merchant_state, zip, mcc, trans_errors,
         MIN(line_no) AS line_no, bool_or(merchant_oor) AS merchant_oor
  FROM c
  GROUP BY file_name, trans_id, trans_date, client_id, card_id, trans_amount, payment_method,
           trans_type, merchant_id, merchant_city, merchant_state, zip, mcc, trans_errors),
n AS (SELECT * FROM d WHERE trans_id IS NULL OR trans_id NOT IN (SELECT trans_id FROM txn_loaded)),
dup AS (SELECT file_name, trans_id FROM n WHERE trans_id IS NOT NULL
        GROUP BY file_name, trans_id HAVING COUNT(*) > 1)
SELECT file_name, line_no, 'trans_id' AS column_name, 'not_null' AS rule FROM n WHERE trans_id IS NULL
UNION ALL SELECT file_name, line_no, 'trans_date', 'not_null' FROM n WHERE trans_date IS NULL
UNION ALL SELECT file_name, line_no, 'client_id', 'not_null' FROM n WHERE client_id IS NULL
UNION ALL SELECT file_name, line_no, 'card_id', 'not_null' FROM n WHERE card_id IS NULL
UNION ALL SELECT file_name, line_no, 'trans_amount', 'not_null' FROM n WHERE trans_amount IS NULL
UNION ALL SELECT file_name, line_no, 'payment_method', 'not_null' FROM n WHERE payment_method IS NULL
UNION ALL SELECT file_name, line_no, 'trans_type', 'not_null' FROM n WHERE trans_type IS NULL
UNION ALL SELECT file_name, line_no, 'merchant_id', 'not_null' FROM n WHERE merchant_id IS NULL
UNION ALL SELECT file_name, line_no, 'mcc', 'not_null' FROM n WHERE mcc IS NULL
UNION ALL SELECT file_name, line_no, 'payment_method', 'too_long' FROM n WHERE length(rtrim(payment_method, ' ')) > 500
UNION ALL SELECT file_name, line_no, 'trans_type', 'too_long' FROM n WHERE length(rtrim(trans_type, ' ')) > 100
UNION ALL SELECT file_name, line_no, 'merchant_city', 'too_long' FROM n WHERE length(rtrim(merchant_city, ' ')) > 50
UNION ALL SELECT file_name, line_no, 'merchant_state', 'too_long' FROM n WHERE length(rtrim(merchant_state, ' ')) > 50
UNION ALL SELECT file_name, line_no, 'trans_errors', 'too_long' FROM n WHERE length(rtrim(trans_errors, ' ')) > 2000
UNION ALL SELECT file_name, line_no, 'merchant_id', 'out_of_range' FROM n WHERE merchant_oor
UNION ALL SELECT n.file_name, n.line_no, 'trans_id', 'duplicate_key'
          FROM n JOIN dup ON n.file_name = dup.file_name AND n.trans_id = dup.trans_id
"""

# DuckDB: per cards file, every (line, column, rule) breach among its distinct rows
# whose key is not loaded.
CARD_VIOLATIONS_SQL = """
WITH c AS (
  SELECT file_name, line_no, TRY_CAST(id AS INTEGER) AS card_id,
         TRY_CAST(client_id AS INTEGER) AS client_id, card_brand AS brand, card_type AS type,
         card_number,
         CASE WHEN regexp_full_match(expires, '[0-9]{2}/[0-9]{4}')
               AND CAST(substr(expires, 1, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN last_day(make_date(CAST(substr(expires, 4, 4) AS INTEGER),
                                      CAST(substr(expires, 1, 2) AS INTEGER), 1)) END AS expires,
         CASE WHEN regexp_full_match(acct_open_date, '[0-9]{2}/[0-9]{4}')
               AND CAST(substr(acct_open_date, 1, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN make_date(CAST(substr(acct_open_date, 4, 4) AS INTEGER),
                             CAST(substr(acct_open_date, 1, 2) AS INTEGER), 1) END AS acct_open_date,
         CASE WHEN regexp_full_match(cvv, '[0-9]+') THEN TRY_CAST(cvv AS INTEGER) END AS cvv,
         CASE lower(has_chip) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' ELSE 'U' END AS has_chip,
         num_cards_issued,
         TRY_CAST(regexp_replace(credit_limit, '^[$]', '') AS DOUBLE) AS credit_limit,
         year_pin_last_changed,
         CASE lower(card_on_dark_web) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' ELSE 'U' END
           AS card_on_dark_web,
         id IS NOT NULL AND TRY_CAST(id AS INTEGER) IS NULL AS card_id_oor,
         client_id IS NOT NULL AND TRY_CAST(client_id AS INTEGER) IS NULL AS client_id_oor,
         regexp_full_match(cvv, '[0-9]+') AND TRY_CAST(cvv AS INTEGER) IS NULL AS cvv_oor
  FROM card_feed),
d AS (
  SELECT file_name, card_id, client_id, brand, type, card_number, expires, acct_open_date, cvv,
         has_chip, num_cards_issued, credit_limit, year_pin_last_changed, card_on_dark_web,
         MIN(line_no) AS line_no, bool_or(card_id_oor) AS card_id_oor,
         bool_or(client_id_oor) AS client_id_oor, bool_or(cvv_oor) AS cvv_oor
  FROM c
  GROUP BY file_name, card_id, client_id, brand, type, card_number, expires, acct_open_date, cvv,
           has_chip, num_cards_issued, credit_limit, year_pin_last_changed, card_on_dark_web),
n AS (SELECT * FROM d WHERE card_id IS NULL OR card_id NOT IN (SELECT card_id FROM card_loaded)),
dup AS (SELECT file_name, card_id FROM n WHERE card_id IS NOT NULL
        GROUP BY file_name, card_id HAVING COUNT(*) > 1)
SELECT file_name, line_no, 'card_id' AS column_name, 'not_null' AS rule FROM n WHERE card_id IS NULL
UNION ALL SELECT file_name, line_no, 'client_id', 'not_null' FROM n WHERE client_id IS NULL
UNION ALL SELECT file_name, line_no, 'card_number', 'not_null' FROM n WHERE card_number IS NULL
UNION ALL SELECT file_name, line_no, 'expires', 'not_null' FROM n WHERE expires IS NULL
UNION ALL SELECT file_name, line_no, 'acct_open_date', 'not_null' FROM n WHERE acct_open_date IS NULL
UNION ALL SELECT file_name, line_no, 'cvv', 'not_null' FROM n WHERE cvv IS NULL
UNION ALL SELECT file_name, line_no, 'has_chip', 'not_null' FROM n WHERE has_chip IS NULL
UNION ALL SELECT file_name, line_no, 'num_cards_issued', 'not_null' FROM n WHERE num_cards_issued IS NULL
UNION ALL SELECT file_name, line_no, 'credit_limit', 'not_null' FROM n WHERE credit_limit IS NULL
UNION ALL SELECT file_name, line_no, 'brand', 'too_long' FROM n WHERE length(brand) > 100
UNION ALL SELECT file_name, line_no, 'type', 'too_long' FROM n WHERE length(type) > 100
UNION ALL SELECT file_name, line_no, 'has_chip', 'too_long' FROM n WHERE length(has_chip) > 1
UNION ALL SELECT file_name, line_no, 'card_on_dark_web', 'too_long' FROM n WHERE length(card_on_dark_web) > 1
UNION ALL SELECT file_name, line_no, 'card_id', 'out_of_range' FROM n WHERE card_id_oor
UNION ALL SELECT file_name, line_no, 'client_id', 'out_of_range' FROM n WHERE client_id_oor
UNION ALL SELECT file_name, line_no, 'cvv', 'out_of_range' FROM n WHERE cvv_oor
UNION ALL SELECT n.file_name, n.line_no, 'card_id', 'duplicate_key'
          FROM n JOIN dup ON n.file_name = dup.file_name AND n.card_id = dup.card_id
"""

# DuckDB: per users snapshot, every (line, column, rule) breach among its distinct rows.
USER_VIOLATIONS_SQL = """
WITH c AS (
  SELECT file_name, line_no, TRY_CAST(id AS INTEGER) AS client_id,
         CASE lower(gender) WHEN 'female' THEN 'F' WHEN 'male' THEN 'M' ELSE 'U' END AS gender,
         birth_year, birth_month, retirement_age, address, latitude, longitude,
         TRY_CAST(regexp_replace(per_capita_income, '^[$]', '') AS DOUBLE) AS per_capita_income,
         TRY_CAST(regexp_replace(yearly_income, '^[$]', '') AS DOUBLE) AS yearly_income,
         TRY_CAST(regexp_replace(total_debt, '^[$]', '') AS DOUBLE) AS total_debt,
         credit_score, num_credit_cards,
         id IS NOT NULL AND TRY_CAST(id AS INTEGER) IS NULL AS client_id_oor
  FROM user_feed),
n AS (
  SELECT file_name, client_id, gender, birth_year, birth_month, retirement_age, address, latitude,
         longitude, per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards,
         MIN(line_no) AS line_no, bool_or(client_id_oor) AS client_id_oor
  FROM c
  GROUP BY file_name, client_id, gender, birth_year, birth_month, retirement_age, address,
           latitude, longitude, per_capita_income, yearly_income, total_debt, credit_score,
           num_credit_cards),
dup AS (SELECT file_name, client_id FROM n WHERE client_id IS NOT NULL
        GROUP BY file_name, client_id HAVING COUNT(*) > 1)
SELECT file_name, line_no, 'client_id' AS column_name, 'not_null' AS rule FROM n WHERE client_id IS NULL
UNION ALL SELECT file_name, line_no, 'gender', 'not_null' FROM n WHERE gender IS NULL
UNION ALL SELECT file_name, line_no, 'birth_year', 'not_null' FROM n WHERE birth_year IS NULL
UNION ALL SELECT file_name, line_no, 'retirement_age', 'not_null' FROM n WHERE retirement_age IS NULL
UNION ALL SELECT file_name, line_no, 'per_capita_income', 'not_null' FROM n WHERE per_capita_income IS NULL
UNION ALL SELECT file_name, line_no, 'yearly_income', 'not_null' FROM n WHERE yearly_income IS NULL
UNION ALL SELECT file_name, line_no, 'total_debt', 'not_null' FROM n WHERE total_debt IS NULL
UNION ALL SELECT file_name, line_no, 'credit_score', 'not_null' FROM n WHERE credit_score IS NULL
UNION ALL SELECT file_name, line_no, 'num_credit_cards', 'not_null' FROM n WHERE num_credit_cards IS NULL
UNION ALL SELECT file_name, line_no, 'gender', 'too_long' FROM n WHERE length(gender) > 1
UNION ALL SELECT file_name, line_no, 'address', 'too_long' FROM n WHERE length(address) > 500
UNION ALL SELECT file_name, line_no, 'client_id', 'out_of_range' FROM n WHERE client_id_oor
UNION ALL SELECT n.file_name, n.line_no, 'client_id', 'duplicate_key'
          FROM n JOIN dup ON n.file_name = dup.file_name AND n.client_id = dup.client_id
"""

_USERS_FILES_SQL = r"""
  SELECT regexp_extract(path, '[^/]*$') AS file_name, MIN(event_time) AS arrived
  FROM landing_events
  WHERE event_type = 'created' AND NOT is_directory
    AND regexp_matches(path, '^/data/landing/users[^/]+\.csv$')
  GROUP BY path"""

# DuckDB: per users snapshot in arrival order, its size, breaking rows and outcome.
USER_SNAPSHOT_REPORT_SQL = f"""
WITH v AS ({USER_VIOLATIONS_SQL}),
files AS ({_USERS_FILES_SQL}),
ordered AS (SELECT file_name, ROW_NUMBER() OVER (ORDER BY arrived, file_name) AS load_order FROM files),
cleaned AS ({CLEAN_USERS_SQL}),
sizes AS (
  SELECT file_name, COUNT(*) AS rows_read,
         COUNT(DISTINCT (client_id, gender, birth_year, birth_month, retirement_age, address,
                         latitude, longitude, per_capita_income, yearly_income, total_debt,
                         credit_score, num_credit_cards)) AS rows_distinct
  FROM cleaned GROUP BY file_name),
bad AS (SELECT file_name, COUNT(DISTINCT line_no) AS bad_rows FROM v GROUP BY file_name)
SELECT o.file_name, CAST(o.load_order AS INTEGER) AS load_order,
       COALESCE(s.rows_read, 0) AS rows_read, COALESCE(s.rows_distinct, 0) AS rows_distinct,
       COALESCE(b.bad_rows, 0) AS bad_rows,
       CASE WHEN COALESCE(b.bad_rows, 0) = 0 THEN 'replaced' ELSE 'rejected' END AS status
FROM ordered o LEFT JOIN sizes s ON o.file_name = s.file_name
LEFT JOIN bad b ON o.file_name = b.file_name
"""

# DuckDB: the distinct rows of the last users snapshot that breaks no rule.
LOAD_USERS_SQL = f"""
WITH v AS ({USER_VIOLATIONS_SQL}),
files AS ({_USERS_FILES_SQL}),
last AS (SELECT file_name FROM files WHERE file_name NOT IN (SELECT file_name FROM v)
         ORDER BY arrived DESC, file_name DESC LIMIT 1),
cleaned AS ({CLEAN_USERS_SQL})
SELECT DISTINCT client_id, gender, birth_year, birth_month, retirement_age, address, latitude,
       longitude, per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards,
       file_name
FROM cleaned WHERE file_name IN (SELECT file_name FROM last)
"""
