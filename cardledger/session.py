"""Spark session defaults and the few helpers every job shares.

The jobs never depend on the caller's ANSI flag or time zone: every cast that may
fail is a ``try_`` form and every timestamp is ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.sources.files import FileSystem

# Settings a deployment should carry; ``build_session`` applies them for local runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# A broadcast side must be proven smaller than this many rows by a count.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(master: str = "local[*]", app_name: str = "cardledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and staged tables.

    It is the session's checkpoint directory, or ``spark.checkpoint.dir``. Only a
    local-mode session without either gets a fresh temporary folder; a cluster
    session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares")
        configured = tempfile.mkdtemp(prefix="cardledger-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Folders staged inside each open ``temporary_stages`` block.
_open_blocks: list[list[str]] = []


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete what ``stage`` writes inside the block when the block ends.

    For jobs whose results are stored elsewhere by then.
    """
    folders: list[str] = []
    _open_blocks.append(folders)
    try:
        yield
    finally:
        _open_blocks.remove(folders)
        for folder in folders:
            FileSystem(spark, folder).delete(folder)


def stage(df: DataFrame, name: str, compression: str = "snappy", keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Used where a plan is consumed by several jobs: the written table cuts the
    lineage and survives the loss of executors. For tables of long texts, "zstd"
    takes less room. ``keep`` spares the table from an open ``temporary_stages`` block.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
    if _open_blocks and not keep:
        _open_blocks[-1].append(folder)
    df.write.mode("errorifexists").parquet(f"{folder}/{name}", compression=compression)
    # With the schema given, Spark needs no job to find it in the files.
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it small.

    Beyond the bound the plain DataFrame is returned and Spark shuffles both
    sides (AQE may still choose a broadcast at run time).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
