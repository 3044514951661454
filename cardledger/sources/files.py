"""File-system operations through Hadoop's FileSystem API, so the same code works
on local disks, HDFS and object stores that Spark can reach."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A call to a file system is mostly waiting, so calls for many files are made so many at a time.
CALLS_AT_ONCE = 16

# Spark lists given files with a task for each, up to 10,000. A listing takes milliseconds, so tasks list several.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TASKS_PER_CORE = 2


def for_each(action: Callable[..., object], items: Iterable[tuple]) -> None:
    """Call ``action`` with the arguments in each of ``items``, several at a time; the first error is raised."""
    with ThreadPoolExecutor(CALLS_AT_ONCE) as pool:
        for done in [pool.submit(action, *item) for item in items]:
            done.result()


@contextmanager
def quick_listing(spark: SparkSession) -> Iterator[None]:
    """Let Spark list many given files with a few tasks per core, not one per file, inside the block."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


class FileSystem:
    """Thin access to the Hadoop FileSystem of a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Looked up once: finding a Java class by its name takes several calls to the JVM.
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move a file; Hadoop reports most failures by its result only, so that is checked."""
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def list_files(self, path: str, recursive: bool = False) -> list[str]:
        """Paths of the files under ``path``."""
        out = []
        it = self._fs.listFiles(self._path(path), recursive)
        while it.hasNext():
            out.append(str(it.next().getPath().toUri().getPath()))
        return out

    def list_dirs(self, path: str) -> list[str]:
        return [str(s.getPath().toUri().getPath()) for s in self._fs.listStatus(self._path(path))
                if s.isDirectory()]

    def glob(self, pattern: str) -> list[str]:
        """Paths matching a glob pattern (empty when none)."""
        found = self._fs.globStatus(self._path(pattern))
        return [] if found is None else [str(s.getPath().toUri().getPath()) for s in found]

    def first_line(self, path: str) -> str:
        """The first line of a text file (its CSV header), read without the rest."""
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
            return "" if line is None else str(line)
        finally:
            stream.close()

    def lines(self, path: str) -> list[str]:
        """The lines of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return [str(line) for line in iter(reader.readLine, None)]
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file (fails if it exists)."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def modification_time(self, path: str) -> int:
        return int(self._fs.getFileStatus(self._path(path)).getModificationTime())

    def set_modification_time(self, path: str, millis: int) -> None:
        self._fs.setTimes(self._path(path), int(millis), -1)

    def delete(self, path: str, recursive: bool = True) -> bool:
        return bool(self._fs.delete(self._path(path), recursive))
