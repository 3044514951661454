"""Landing CSV files: a header line, then one row per data line.

Columns bind by header name, not position: files may order their columns
differently or carry extra ones, which are dropped; a missing column is an
error. Every value is read as text, an empty field as NULL, and nothing is
trimmed. Files that share a header order are read together in one
distributed scan, after one job that finds the header of every file.
"""

from __future__ import annotations

import csv
import io
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.sources.files import FileSystem, quick_listing

# Reader and writer options shared by landing files and period extracts:
# RFC 4180 quoting and no trimming in either direction.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Up to so many files are opened on the driver to read their headers.
OPENED_DIRECTLY = 4


class MissingColumnError(ValueError):
    """A landing file lacks a column its feed needs."""


def parse_header(line: str) -> list[str]:
    line = line.lstrip("﻿")
    return next(csv.reader(io.StringIO(line))) if line else []


def _plain(path: str) -> str:
    """A path without scheme and host."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The column names of each file.

    Executors find them in one job, which reads the files' text without parsing it. For a few files, as a stream
    takes them, opening each is quicker than a job.
    """
    if len(paths) <= OPENED_DIRECTLY:
        return {path: parse_header(FileSystem(spark, path).first_line(path)) for path in paths}
    with quick_listing(spark):
        text = spark.read.text(paths)
    lines = (text.where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("row"))
             .groupBy("path").agg(F.min_by("value", "row").alias("line")))
    found = {unquote(_plain(row["path"])): row["line"] for row in lines.collect()}
    return {path: parse_header(found.get(_plain(path), "")) for path in paths}


def missing_columns(header: list[str], columns: tuple[str, ...] | list[str]) -> list[str]:
    """The needed columns that a header lacks."""
    return [c for c in columns if c not in header]


def scan_csv(spark: SparkSession, paths: list[str], columns: tuple[str, ...] | list[str],
             file_col: str = "file_name", line_col: str | None = None,
             headers: dict[str, list[str]] | None = None) -> DataFrame:
    """Read CSV files with a header, returning ``columns`` as strings plus the file's base name.

    ``line_col`` adds the number of each data line within its file, from 1. That sorts the rows of a file in one task.
    ``headers`` saves finding the files' headers again.
    """
    headers = file_headers(spark, paths) if headers is None else headers
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = tuple(headers[path])
        if missing := missing_columns(headers[path], columns):
            raise MissingColumnError(f"{path} lacks columns {missing}")
        by_header.setdefault(header, []).append(path)
    # Spark gives file names as in a URL.
    plain_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    # Where the part of a file begins that a task reads, and the order of rows within it.
    order = [] if line_col is None else [F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row")]
    out = None
    for header, group in by_header.items():
        schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
        with quick_listing(spark):
            rows = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(group)
        part = rows.select(*[F.col(f"`{c}`") for c in columns], plain_name.alias(file_col), *order)
        out = part if out is None else out.unionByName(part)
    if line_col and out is not None:
        line = F.row_number().over(Window.partitionBy(file_col).orderBy("_block", "_row"))
        out = out.withColumn(line_col, line).drop("_block", "_row")
    if out is None:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in [*columns, file_col]])
        out = spark.createDataFrame([], schema)
    return out
