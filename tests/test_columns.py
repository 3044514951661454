"""Scalar cleaning rules on literal inputs, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger.functions import columns as C


def _eval(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("x"))).collect()]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_parse_money(spark, ansi):
    got = _eval(spark, C.parse_money,
                ["$12.50", "$-77.00", "12", "-$77.00", "$1,200", "$$5", " $5", "$", None])
    assert got == [12.5, -77.0, 12.0, None, None, None, None, None, None]


def test_classify_amount(spark, ansi):
    got = _eval(spark, C.classify_amount, [0.01, 0.0, -5.0, None, -0.0, float("nan")], "double")
    assert got == ["CREDIT", "ZERO", "DEBIT", "DEBIT", "ZERO", "CREDIT"]


def test_gender_and_yes_no(spark, ansi):
    assert _eval(spark, C.gender_code, ["Female", "MALE", " male", "F", None]) == \
        ["F", "M", "U", "U", "U"]
    assert _eval(spark, C.yes_no_code, ["YES", "no", "Y", "yes ", None]) == \
        ["Y", "N", "U", "U", "U"]


def test_month_start_and_end(spark, ansi):
    assert _eval(spark, C.month_start, ["09/2002", "13/2024", "2/2024", "02/24", None]) == \
        [dt.date(2002, 9, 1), None, None, None, None]
    assert _eval(spark, C.month_end, ["02/2024", "02/2023", "12/2022", "00/2022", None]) == \
        [dt.date(2024, 2, 29), dt.date(2023, 2, 28), dt.date(2022, 12, 31), None, None]


def test_zip_to_int(spark, ansi):
    assert _eval(spark, C.zip_to_int, ["12345.0", "00501", "12.7", "12345-6789", "1e12", None]) == \
        [12345, 501, 12, None, None, None]


def test_month_and_year_keys(spark, ansi):
    assert _eval(spark, C.month_key,
                 ["2010-01-31 23:59:59", "2010-10-01 00:00:00", "bad", None]) == \
        ["2010-1", "2010-10", None, None]
    assert _eval(spark, C.year_key, ["09/2002", "2002", "01/09/2002", None]) == \
        ["2002", None, "09", None]


def test_code_to_int(spark, ansi):
    assert _eval(spark, C.code_to_int, ["5812", "0742", "12.7", "abc", " 15 ", "+7", "99999999999"]) == \
        [5812, 742, None, None, 15, 7, None]


def test_digits_to_int(spark, ansi):
    assert _eval(spark, C.digits_to_int, ["007", "12a", " 7", None, ""]) == [7, None, None, None, None]


def test_session_time_zone_does_not_shift_dates(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert _eval(spark, C.month_key, ["2010-01-01 00:00:00"]) == ["2010-1"]
        got = _eval(spark, C.text_to_timestamp, ["2010-01-01 00:35:00"])
        assert got == [dt.datetime(2010, 1, 1, 0, 35)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_checks_name_columns_and_rules(spark):
    from cardledger.feeds import TRANSACTIONS, clean
    from cardledger.operators.checks import violations
    # Raw rows made up for the test.
    raw = spark.createDataFrame(
        [(1, 1, None, 3_000_000_000, "x" * 51, "$1.00"), (2, 1, "2015-01-01 00:00:00", 5, "x" * 50 + "   ", "n/a"),
         (3, None, "2015-01-01 00:00:00", 5, " " * 51, "$1"), (4, None, "2015-01-01 00:00:00", 5, " " * 50 + "x", "$1")],
        "line_no int, id bigint, date string, merchant_id bigint, merchant_city string, amount string")
    raw = raw.selectExpr("*", "1 AS client_id", "2 AS card_id", "'Chip Read' AS use_chip",
                         "CAST(NULL AS STRING) AS merchant_state", "'501.0' AS zip", "5411 AS mcc",
                         "CAST(NULL AS STRING) AS errors")
    cleaned = clean(TRANSACTIONS, raw)
    found = {tuple(row) for row in violations(TRANSACTIONS, cleaned, by=()).collect()}
    assert found == {
        (1, "trans_date", "not_null"), (1, "merchant_id", "not_null"), (1, "merchant_id", "out_of_range"),
        (1, "merchant_city", "too_long"), (1, "trans_id", "duplicate_key"), (2, "trans_amount", "not_null"),
        (2, "trans_id", "duplicate_key"), (3, "trans_id", "not_null"), (4, "trans_id", "not_null"),
        (4, "merchant_city", "too_long")}


def test_incomplete_times_and_zones_are_invalid(spark, ansi):
    texts = ["2015", "2015-01-02", "2015-01-02 03:04:05+05:00", "2015-01-02T03:04", " 2015-01-02 03:04:05", "2015-02-30 00:00:00"]
    assert _eval(spark, C.text_to_timestamp, texts) == [None, None, None, dt.datetime(2015, 1, 2, 3, 4), None, None]
