"""Property tests of the cleaning rules against small Python statements of them."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardledger.functions import columns as C

MONEY = st.text(alphabet="$-+.0123456789", max_size=8)
MONTHS = st.text(alphabet="0123456789/", max_size=8)


def _money(x: str):
    body = x[1:] if x.startswith("$") else x
    try:
        return float(body)
    except ValueError:
        return None


def _month_start(x: str):
    if len(x) != 7 or x[2] != "/" or not (x[:2] + x[3:]).isdigit():
        return None
    month, year = int(x[:2]), int(x[3:])
    return dt.date(year, month, 1) if 1 <= month <= 12 and year >= 1 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(MONEY, min_size=200, max_size=200), st.lists(MONTHS, min_size=200, max_size=200))
def test_money_and_months(spark, money, months):
    df = spark.createDataFrame(list(zip(range(200), money, months)), "i int, m string, d string")
    rows = df.orderBy("i").select(C.parse_money(F.col("m")).alias("m"),
                                  C.month_start(F.col("d")).alias("d")).collect()
    for r, m, d in zip(rows, money, months):
        assert r.m == _money(m), m
        assert r.d == _month_start(d), d
