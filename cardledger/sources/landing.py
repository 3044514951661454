"""The landing area: which files arrived, when, and which feed takes each one.

File-system events (path, event type, directory flag, time) are the record of
arrivals. A file belongs to a feed when it lies directly in the landing folder
and its name is the feed's word, at least one more character, then ``.csv``,
matched case-sensitively. Merchant category documents have no route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANDING_DIR = "/data/landing"
PROCESSED_DIR = "/data/processed"

# Feeds that arriving files are routed to, by the word their name starts with.
ROUTED_FEEDS = ("transactions", "users", "cards")


def file_pattern(feed: str) -> str:
    """Regular expression a base name must match to be routed to ``feed``."""
    return rf"^{feed}.+\.csv$"


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def route(path: Column, landing_dir: str = LANDING_DIR) -> Column:
    """The feed that loads the file at ``path``, or NULL when none does."""
    name = base_name(path)
    in_landing = parent_folder(path) == F.lit(landing_dir.rstrip("/"))
    expr = None
    for feed in ROUTED_FEEDS:
        cond = in_landing & name.rlike(file_pattern(feed))
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    return expr


def route_files(events: DataFrame, landing_dir: str = LANDING_DIR) -> DataFrame:
    """One row per file-creation event: event_id, path and the feed that loads it."""
    return (events
            .filter((F.col("event_type") == "created") & ~F.col("is_directory"))
            .select("event_id", "path", route(F.col("path"), landing_dir).alias("feed")))


def arrived_files(events: DataFrame, landing_dir: str = LANDING_DIR) -> DataFrame:
    """One row per file path that was created: path, file_name, first creation time, feed.

    Later events of a path (modifications, a second creation) do not change
    its arrival time.
    """
    return (events
            .filter((F.col("event_type") == "created") & ~F.col("is_directory"))
            .groupBy("path")
            .agg(F.min("event_time").alias("arrived_at"))
            .select("path", base_name(F.col("path")).alias("file_name"), "arrived_at",
                    route(F.col("path"), landing_dir).alias("feed")))


def with_load_order(files: DataFrame, time_col: str = "arrived_at",
                    name_col: str = "file_name") -> DataFrame:
    """Number files 1, 2, ... by arrival time, ties broken by name.

    The input has one row per file, so this ranks file metadata, not data rows.
    """
    w = Window.orderBy(F.col(time_col), F.col(name_col))
    return files.withColumn("load_order", F.row_number().over(w))


def feed_files(events: DataFrame, feed: str, landing_dir: str = LANDING_DIR) -> DataFrame:
    """Files routed to ``feed`` in arrival order: file_name, arrived_at, load_order."""
    files = (arrived_files(events, landing_dir)
             .filter(F.col("feed") == feed)
             .select("file_name", "arrived_at"))
    return with_load_order(files)


def named_files(events: DataFrame, file_names: DataFrame,
                landing_dir: str = LANDING_DIR) -> DataFrame:
    """Arrival order of the given file names, by their creation in the landing folder.

    A name without a creation event at ``<landing_dir>/<name>`` is left out.
    """
    prefix = landing_dir.rstrip("/") + "/"
    created = (events
               .filter(F.col("event_type") == "created")
               .groupBy("path")
               .agg(F.min("event_time").alias("arrived_at")))
    names = file_names.select("file_name").distinct()
    files = (names.join(created, F.concat(F.lit(prefix), names.file_name) == created.path)
             .select("file_name", "arrived_at"))
    return with_load_order(files)
