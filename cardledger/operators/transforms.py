"""Table operators shared by the loads: projection, deduplication, key filtering,
period keys and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.feeds import RANGE_MASK, FeedSpec


def dedupe_rows(df: DataFrame, columns: list[str], by: tuple[str, ...] = ("file_name",),
                line_col: str | None = "line_no") -> DataFrame:
    """Whole-row duplicates removed within each group of ``by``.

    NULLs compare equal. A kept row carries the smallest line number of its
    copies and the union of their range-check bits. Rows are dealt out before they
    are grouped: most have no copy, so tasks that grouped what they read would
    hold, and spill, nearly all of it.
    """
    aggs = []
    if line_col and line_col in df.columns:
        aggs.append(F.min(line_col).alias(line_col))
    if RANGE_MASK in df.columns:
        aggs.append(F.bit_or(RANGE_MASK).alias(RANGE_MASK))
    # Spark groups by a normalized form of floating-point columns, which a partitioning by them would not match.
    dealt = [c for c in (*by, *columns) if df.schema[c].dataType not in (T.DoubleType(), T.FloatType())]
    grouped = df.repartition(*dealt).groupBy(*by, *columns)
    return grouped.agg(*aggs) if aggs else grouped.agg(F.count(F.lit(1)).alias("_n")).drop("_n")


def new_rows(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key ``history`` does not hold; a NULL key is kept.

    NULL keys can never match. A hash of the row spreads them over the shuffle
    partitions, where real keys and the history all carry 0, so one join and one
    scan of the batch do for both.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(*batch.columns)).otherwise(F.lit(0).cast("bigint"))
    known = history.select(F.col(key), F.lit(0).cast("bigint").alias("_spread"))
    return batch.withColumn("_spread", spread).join(known, [key, "_spread"], "left_anti").select(*batch.columns)


def period_counts(df: DataFrame, key: str, count_col: str = "row_count") -> DataFrame:
    """Rows per period value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def preview_table(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given (a top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(F.col(order_by).asc_nulls_last())
    return df.limit(n)
