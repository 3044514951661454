"""Boilerplate lines: those that recur on a large share of a site's pages, and long ones spread over many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line is boilerplate on more than this share of its host's pages.
BOILERPLATE_RATIO = 0.003
# A line of more than so many words is a passage. Nobody writes one twice, so on this many pages of any hosts
# it is boilerplate too. On fewer pages it mostly comes from copies of whole pages, which are no matter of lines:
# without their passages, what is left of them would no longer be found as copies.
PASSAGE_WORDS = 50
PASSAGE_PAGES = 10

WHITE_SPACE = " \t\r\f\v"


def _key(line: Column) -> Column:
    """What makes lines equal: their text without the white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


def _passage_key(line: Column) -> Column:
    """The key of a line that is a passage, else null."""
    words = F.size(F.split(F.btrim(line, F.lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+"))
    return F.when((F.length(line) > 2 * PASSAGE_WORDS) & (words > PASSAGE_WORDS), _key(line))


def drop_boilerplate(df: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                     ratio: float = BOILERPLATE_RATIO, passage_pages: int = PASSAGE_PAGES, count_col: str = "n_dropped") -> DataFrame:
    """Drop lines found on more than ``ratio`` of their host's pages, and passages on ``passage_pages`` of all pages.

    The page with the smallest id keeps its copy, so no text leaves the corpus altogether. Returns the
    columns of ``df`` and ``count_col``, the number of lines taken from each text, which replaces a column of
    that name. A page that repeats a line counts once. Blank lines, null and empty texts stay as they are. Pages without a host form one
    host, and pages without an id keep all lines. An empty table gives an empty result.

    Only hashes of lines are shuffled for counting. Counts are first summed in each task, so a line on
    every page of a large host costs one row per task.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    host = F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host")
    keys = lambda key: F.array_distinct(F.filter(F.transform(lines, key), lambda k: k.isNotNull()))
    # A passage is counted twice: for its host, and under no host for all of them.
    places = F.concat(F.transform(keys(_key), lambda k: F.struct(F.lit(False).alias("anywhere"), host, k.alias("line"))),
                      F.transform(keys(_passage_key), lambda k: F.struct(
                          F.lit(True).alias("anywhere"), F.lit("").alias("host"), k.alias("line"))))
    placed = df.select(F.col(id_col).alias("id"), F.explode(places).alias("place")).select("id", "place.*")
    totals = df.groupBy(host).agg(F.count("*").alias("pages"))
    counts = placed.groupBy("anywhere", "host", "line").agg(F.count("*").alias("found"), F.min("id").alias("first"))
    common = counts.where("found > 1").join(totals, "host", "left").where(
        F.when(F.col("anywhere"), F.col("found") >= passage_pages).otherwise(F.col("found") > ratio * F.col("pages"))
    ).select("anywhere", "host", "line", "first")
    dropped = placed.join(common, ["anywhere", "host", "line"]).where(F.col("id") != F.col("first")).groupBy(
        F.col("id").alias("_id")).agg(F.collect_set("line").alias("_lines"))
    gone = lambda line: F.coalesce(F.array_contains("_lines", _key(line)), F.lit(False))
    kept = F.filter(lines, lambda line: ~gone(line))
    changed = F.col("_lines").isNotNull()
    return df.join(dropped, df[id_col] == dropped["_id"], "left").select(
        *(F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(text_col)).alias(c) if c == text_col else df[c]
          for c in df.columns if c.lower() != count_col.lower()),
        F.when(changed, F.size(lines) - F.size(kept)).otherwise(0).cast("bigint").alias(count_col))
