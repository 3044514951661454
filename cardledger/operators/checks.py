"""Table rules as distributed checks that name the breaking rows and columns.

A warehouse table rejects a row whose NOT NULL column is NULL, whose text is
longer than its limit or whose integer did not fit its type, and rejects two
rows that share a key. The checks report keys and column names, never values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.feeds import RANGE_MASK, FeedSpec

NOT_NULL = "not_null"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
DUPLICATE_KEY = "duplicate_key"


def _breach(column: str, rule: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))


def _conditions(feed: FeedSpec, df_columns: list[str]) -> list[tuple[Column, str, str]]:
    conds = []
    for c in feed.columns:
        if c.required:
            conds.append((F.col(c.name).isNull(), c.name, NOT_NULL))
        if c.max_length is not None:
            text = F.col(c.name) if feed.end_spaces_count else F.rtrim(c.name)
            conds.append((F.length(text) > c.max_length, c.name, TOO_LONG))
    if RANGE_MASK in df_columns:
        for bit, check in enumerate(feed.range_checks):
            hit = F.col(RANGE_MASK).bitwiseAND(F.lit(1 << bit)) != 0
            conds.append((hit, check.column, OUT_OF_RANGE))
    return conds


def row_breaches(feed: FeedSpec, df: DataFrame) -> Column:
    """Array of (column_name, rule) for every row-level rule the row breaks."""
    items = [F.when(cond, _breach(col, rule)) for cond, col, rule in _conditions(feed, df.columns)]
    return F.array_compact(F.array(*items))


def all_breaches(feed: FeedSpec, df: DataFrame, sharing: Column) -> Column:
    """Array of (column_name, rule) for every rule a row breaks; ``sharing`` rows of its file have its key."""
    shared = F.when(F.col(feed.key).isNotNull() & (sharing > 1), _breach(feed.key, DUPLICATE_KEY))
    return F.concat(row_breaches(feed, df), F.array_compact(F.array(shared)))


def row_is_bad(feed: FeedSpec, df: DataFrame) -> Column:
    """True when the row breaks at least one row-level rule."""
    conds = [cond for cond, _, _ in _conditions(feed, df.columns)]
    out = F.lit(False)
    for cond in conds:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def violations(feed: FeedSpec, rows: DataFrame, by: tuple[str, ...] = ("file_name",),
               line_col: str = "line_no") -> DataFrame:
    """Every (row, column, rule) breach among ``rows``, grouped per ``by``.

    ``rows`` are distinct cleaned rows carrying ``line_col`` and the range mask.
    A key shared by two or more rows of the same group is a ``duplicate_key``
    breach of each of those rows.
    """
    # Rows without a key are never duplicates of one another; their lines spread them over the tasks.
    alone = F.when(F.col(feed.key).isNull(), F.col(line_col))
    sharing = F.count(F.lit(1)).over(Window.partitionBy(*by, feed.key, alone))
    return (rows.withColumn("_sharing", sharing)
            .select(*by, line_col, F.explode(all_breaches(feed, rows, F.col("_sharing"))).alias("b"))
            .select(*by, line_col, "b.column_name", "b.rule"))
