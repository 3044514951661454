"""Cleaning of every raw feed row into the typed warehouse shape, traceable to its
file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.feeds import CARDS, FEED_TABLES, RANGE_MASK, TRANSACTIONS, USERS, FeedSpec, clean
from cardledger.sources.tables import read_table


def clean_feed(spark: SparkSession, root: str, feed: FeedSpec) -> DataFrame:
    """Every raw row of a feed table cleaned, with its file_name and line_no."""
    return clean(feed, read_table(spark, root, FEED_TABLES[feed.name])).drop(RANGE_MASK)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return clean_feed(spark, root, TRANSACTIONS)


def clean_cards(spark: SparkSession, root: str) -> DataFrame:
    return clean_feed(spark, root, CARDS)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    return clean_feed(spark, root, USERS)


# DuckDB over the feed tables: every transaction row in the typed warehouse shape.
CLEAN_TRANSACTIONS_SQL = """
SELECT id AS trans_id,
       TRY_CAST(date AS TIMESTAMP) AS trans_date,
       client_id,
       card_id,
       TRY_CAST(regexp_replace(amount, '^[$]', '') AS DOUBLE) AS trans_amount,
       use_chip AS payment_method,
       CASE WHEN TRY_CAST(regexp_replace(amount, '^[$]', '') AS DOUBLE) > 0 THEN 'CREDIT'
            WHEN TRY_CAST(regexp_replace(amount, '^[$]', '') AS DOUBLE) = 0 THEN 'ZERO'
            ELSE 'DEBIT' END AS trans_type,
       TRY_CAST(merchant_id AS INTEGER) AS merchant_id,
       merchant_city,
       merchant_state,
       TRY_CAST(trunc(TRY_CAST(zip AS DOUBLE)) AS INTEGER) AS zip,
       TRY_CAST(mcc AS INTEGER) AS mcc,
       errors AS trans_errors,
       file_name,
       line_no
FROM txn_feed
"""

# DuckDB over the feed tables: every card row in the typed warehouse shape.
CLEAN_CARDS_SQL = """
SELECT TRY_CAST(id AS INTEGER) AS card_id,
       TRY_CAST(client_id AS INTEGER) AS client_id,
       card_brand AS brand,
       card_type AS type,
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
       TRY_CAST(num_cards_issued AS INTEGER) AS num_cards_issued,
       TRY_CAST(regexp_replace(credit_limit, '^[$]', '') AS DOUBLE) AS credit_limit,
       TRY_CAST(year_pin_last_changed AS INTEGER) AS year_pin_last_changed,
       CASE lower(card_on_dark_web) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N' ELSE 'U' END
         AS card_on_dark_web,
       file_name,
       line_no
FROM card_feed
"""

# DuckDB over the feed tables: every users snapshot row in the typed warehouse shape.
CLEAN_USERS_SQL = """
SELECT TRY_CAST(id AS INTEGER) AS client_id,
       CASE lower(gender) WHEN 'female' THEN 'F' WHEN 'male' THEN 'M' ELSE 'U' END AS gender,
       TRY_CAST(birth_year AS INTEGER) AS birth_year,
       TRY_CAST(birth_month AS INTEGER) AS birth_month,
       TRY_CAST(retirement_age AS INTEGER) AS retirement_age,
       address,
       latitude,
       longitude,
       TRY_CAST(regexp_replace(per_capita_income, '^[$]', '') AS DOUBLE) AS per_capita_income,
       TRY_CAST(regexp_replace(yearly_income, '^[$]', '') AS DOUBLE) AS yearly_income,
       TRY_CAST(regexp_replace(total_debt, '^[$]', '') AS DOUBLE) AS total_debt,
       TRY_CAST(credit_score AS INTEGER) AS credit_score,
       TRY_CAST(num_credit_cards AS INTEGER) AS num_credit_cards,
       file_name,
       line_no
FROM user_feed
"""
