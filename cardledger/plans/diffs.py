"""Changes between consecutive versions of a snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import broadcast_if_small


def version_changes(accepted: DataFrame, rows: DataFrame, name_col: str, key: str,
                    value_cols: list[str], changed: str = "changed") -> DataFrame:
    """Compare every accepted version with the one before it (the first with an empty table).

    ``accepted`` has one row per version: load_order and ``name_col``. ``rows``
    holds each version's rows: load_order, ``key`` and ``value_cols``. Output:
    the newer version's name, the key and 'added', 'removed' or ``changed``
    (any value differs, NULLs equal). Unchanged keys give no row.
    """
    # One row per version, so this orders version metadata, not data rows.
    pairs = accepted.select("load_order", name_col).withColumn(
        "prev_order", F.lag("load_order").over(Window.orderBy("load_order")))
    pairs = broadcast_if_small(pairs)
    new = (rows.join(pairs.select("load_order"), "load_order")
           .select(F.col("load_order").alias("pair"), key,
                   *[F.col(c).alias(f"new_{c}") for c in value_cols],
                   F.lit(True).alias("_in_new")))
    old = (rows.join(pairs.select(F.col("prev_order").alias("load_order"),
                                  F.col("load_order").alias("pair")), "load_order")
           .select("pair", key, *[F.col(c).alias(f"old_{c}") for c in value_cols],
                   F.lit(True).alias("_in_old")))
    both = new.join(old, ["pair", key], "full_outer")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~same, F.lit(changed)))
    names = pairs.select(F.col("load_order").alias("pair"), name_col)
    return (both.select("pair", key, change.alias("change"))
            .filter(F.col("change").isNotNull())
            .join(names, "pair")
            .select(name_col, key, "change"))
