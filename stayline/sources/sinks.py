"""Writing warehouse tables and reading them back.

Tables are Parquet folders under one warehouse root.  Whole-table writes
overwrite; the raw layer replaces one file's partition at a time; the
ingest ledger and audit tables keep one partition per run, so a new
version becomes visible only when its write commits and an interrupted run
never leaves a half-written current version.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_PARTITIONS = 50
WRITES_AT_ONCE = 4
COMPRESSION = "zstd"  # stored rows repeat names and ids, which it packs more tightly than the default


def table_path(root: str, layer: str, name: str) -> str:
    return os.path.join(root, layer, name)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing or only an empty table was written there.

    Columns that only some of its files have are all read.  Any other
    failure to read it is an error.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table at ``path`` with its declared columns; empty when nothing was stored there.

    A table without rows has no file that tells its columns, so these are
    always the declared ones.  A table that can't be read is an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, arranged: bool = False,
              count: Observation | None = None) -> None:
    """Replace the whole table at ``path``.

    ``arranged``: rows of one partition already lie in few tasks.  ``count``
    observes the number of rows (``rows``) as they are written.
    """
    if partition_by and not arranged:
        df = gathered(df, partition_by)
    if count is not None:
        df = df.observe(count, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    with open_partitions(df.sparkSession):
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Let each task write its few partitions side by side; only with more than OPEN_PARTITIONS it sorts rows."""
    before = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(OPEN_WRITERS, before)


def side_by_side(spark: SparkSession, writes: Sequence[Callable[[], object]]) -> list:
    """Run independent writes a few at a time, so that the last tasks of one leave no core idle; their results in order.

    If one fails, its error is raised once those that have begun are over;
    the others are not begun.
    """
    with open_partitions(spark), ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
        try:
            return [write.result() for write in running]
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of one partition brought together, so that few tasks write files to it; large ones stay split."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, **options) -> DataFrame:
    """Replace the table at ``path`` and read it back, without the partition columns.

    The known schema is used, as a partitioned table without rows has no
    file that tells it.
    """
    overwrite(df, path, partition_by, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path).drop(*(partition_by or ()))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], count: Observation | None = None,
                         arranged: bool = False) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched.  Options as in ``overwrite``."""
    rows = df if arranged else gathered(df, partition_by)
    if count is not None:
        rows = rows.observe(count, F.count(F.lit(1)).alias("rows"))
    with open_partitions(df.sparkSession):
        (rows.write.mode("overwrite").option("compression", COMPRESSION)
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def latest_version(spark: SparkSession, path: str, column: str) -> DataFrame | None:
    """Rows of the greatest committed version of an append-only table, or None if none exists."""
    df = read_if_exists(spark, path)
    if df is None:
        return None
    newest = df.agg(F.max(column).alias("__v"))  # one row
    return df.join(F.broadcast(newest), F.col(column) == F.col("__v"), "left_semi").drop(column)


def next_version(spark: SparkSession, path: str, column: str) -> int:
    """One more than the greatest version written so far (1 for a new table)."""
    df = read_if_exists(spark, path)
    if df is None:
        return 1
    return int(df.agg(F.max(column)).first()[0] or 0) + 1
