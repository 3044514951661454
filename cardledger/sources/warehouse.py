"""A Parquet warehouse: one folder per table under a root folder.

Insert-only tables grow by appends. Snapshot tables are replaced atomically:
every replacement is written to a new version folder and becomes visible by
publishing a new commit marker with an atomic rename, so a reader that
resolves the newest marker sees the old table or the new one, never a mix or
nothing.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.feeds import FeedSpec
from cardledger.session import checkpoint_dir
from cardledger.sources.files import FileSystem

COMMIT_PREFIX = "_commit-"
SCHEMA_FILE = "_schema.json"
# The partition column that names the load a row came with.
BATCH_COLUMN = "load_batch"

# The partition column that groups rows by key, so that a load reads only the stored keys near its own.
# New keys mostly follow one another, so a load falls into few buckets.
KEY_BUCKET = "key_bucket"
KEYS_TOGETHER = 100_000
KEY_BUCKETS = 1024


def key_bucket(key: str) -> Column:
    """The bucket of a whole-number key: a run of ``KEYS_TOGETHER`` keys shares one of ``KEY_BUCKETS`` buckets."""
    return F.expr(f"CAST(pmod(`{key}` DIV {KEYS_TOGETHER}, {KEY_BUCKETS}) AS int)")


class ParquetWarehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Insert-only tables -------------------------------------------------
    def create_table(self, feed: FeedSpec, table: str) -> None:
        """Create an empty typed table unless it exists."""
        if not self.fs.exists(f"{self.path(table)}/{SCHEMA_FILE}"):
            self.fs.write_text(f"{self.path(table)}/{SCHEMA_FILE}", feed.schema.json())

    def _schema(self, table: str) -> T.StructType | None:
        schema_file = f"{self.path(table)}/{SCHEMA_FILE}"
        if self.fs.exists(schema_file):
            return T.StructType.fromJson(json.loads(self.fs.first_line(schema_file)))
        return None

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows; the caller has dropped whole-row duplicates."""
        df.write.mode("append").parquet(self.path(table))

    def write_batch(self, df: DataFrame, table: str, batch: str) -> None:
        """Store the rows of one load in a partition of their own, instead of what an earlier try left there.

        Rows with a ``KEY_BUCKET`` column are partitioned by it, too; a large bucket is written by several tasks.
        """
        writer = df.write
        if KEY_BUCKET in df.columns:
            writer = df.hint("rebalance", F.col(KEY_BUCKET)).write.partitionBy(KEY_BUCKET)
        writer.mode("overwrite").parquet(f"{self.path(table)}/{BATCH_COLUMN}={batch}")

    def write_batches(self, df: DataFrame, table: str, batch_col: str) -> None:
        """Store the rows of several loads at once, each in the partition that ``batch_col`` names."""
        (df.withColumn(BATCH_COLUMN, F.col(batch_col)).repartition(BATCH_COLUMN).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(self.path(table)))

    def has_batches(self, table: str, without: str) -> bool:
        """Whether loads other than ``without`` have written to the table."""
        names = (folder.rsplit("/", 1)[-1] for folder in self.fs.list_dirs(self.path(table)))
        return any(name.startswith(f"{BATCH_COLUMN}=") and name != f"{BATCH_COLUMN}={without}" for name in names)

    def read_batch(self, table: str, batch: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows of one load; one that may have stored no rows in its buckets needs a schema."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path(table)}/{BATCH_COLUMN}={batch}")

    def read_by_file(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows of all loads of a table that may have none yet."""
        self.fs.mkdirs(self.path(table))
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read_buckets(self, table: str, buckets: list[int], without: str, schema: T.StructType) -> DataFrame:
        """The table's rows in some key buckets, except those of the load ``without``. No other folder is read."""
        whole = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.StringType()),
                              T.StructField(KEY_BUCKET, T.IntegerType())])
        rows = self.spark.read.schema(whole).parquet(self.path(table))
        return rows.where(~F.col(BATCH_COLUMN).eqNullSafe(without) & F.col(KEY_BUCKET).isin(buckets)).select(
            *schema.fieldNames())

    def read(self, table: str, schema=None) -> DataFrame:
        """The table's rows; for a snapshot table, its newest committed version."""
        current = self._current_version(table)
        if current is not None:
            return self.spark.read.parquet(current)
        schema = schema or self._schema(table)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(self.path(table))
        return df.select(*schema.fieldNames()) if schema is not None else df

    # Snapshot tables ----------------------------------------------------
    def _current_version(self, table: str) -> str | None:
        """The folder named by the newest commit marker of a snapshot table."""
        if not self.fs.exists(self.path(table)):
            return None
        markers = sorted(p for p in self.fs.list_files(self.path(table))
                         if p.rsplit("/", 1)[-1].startswith(COMMIT_PREFIX))
        if not markers:
            return None
        return self.fs.first_line(markers[-1]).strip() or None

    def create_snapshot_table(self, feed: FeedSpec, table: str) -> None:
        """Create an empty typed snapshot table unless it exists."""
        self.create_table(feed, table)
        if self._current_version(table) is None:
            self.replace(self.spark.createDataFrame([], feed.schema), table)

    def _conformed(self, df: DataFrame, table: str, refuse_nulls: bool) -> DataFrame:
        """``df`` if it has the table's columns and types; a NULL in a NOT NULL column fails the write."""
        schema = self._schema(table)
        if schema is None:
            return df
        columns = lambda s: [(f.name, f.dataType) for f in s]
        if columns(df.schema) != columns(schema):
            raise ValueError(f"{table} has columns {schema.simpleString()}, not {df.schema.simpleString()}")
        if not refuse_nulls:
            return df
        refuse = lambda f: F.coalesce(f.name, F.raise_error(F.lit(f"NULL in {table}.{f.name}")).cast(f.dataType))
        return df.select(*(F.col(f.name) if f.nullable else refuse(f).alias(f.name) for f in schema))

    def replace(self, df: DataFrame, table: str, refuse_nulls: bool = True) -> str:
        """Write ``df`` as a new version, then publish it with a new commit marker.

        A table that was created with a schema keeps it: rows with other columns or
        types, or with a NULL in a NOT NULL column, are an error and change nothing.

        The marker is written under a temporary name and renamed to a new,
        later name: a rename to a fresh name is atomic, and the previous marker
        stays valid until then, so readers never see a partial or missing table.
        """
        version = f"{self.path(table)}/v-{uuid.uuid4().hex}"
        self._conformed(df, table, refuse_nulls).write.mode("errorifexists").parquet(version)
        tmp = f"{self.path(table)}/_tmp-{uuid.uuid4().hex}"
        self.fs.write_text(tmp, version + "\n")
        marker = f"{self.path(table)}/{COMMIT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex}"
        self.fs.rename(tmp, marker)
        return version

    def counts(self, table: str, key: str) -> DataFrame:
        """row_count and key_count of a table."""
        return self.read(table).agg(F.count(F.lit(1)).alias("row_count"),
                                    F.count_distinct(key).alias("key_count"))


def open_warehouse(spark: SparkSession, root: str | None = None) -> ParquetWarehouse:
    """The warehouse under ``root``, or a new one under the session's checkpoint folder."""
    return ParquetWarehouse(spark, root or f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{uuid.uuid4().hex}")
