"""Dense surrogate keys: 1..n in natural-key order, computed in parallel.

A global ``row_number()`` would send every row to one task.  Instead the
rows are range-partitioned by their natural key and sorted inside each
partition; a row's position within its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33), and each partition's offset is the running total of the
partition sizes before it.  The numbered rows are written once to a work
folder and read back, so the partition sizes and the positions come from
one fixed copy even if tasks are retried or executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_dense_key(df: DataFrame, natural_key: Sequence[str], key_name: str, workdir: str,
                   partitions: int | None = None) -> DataFrame:
    """``df`` (one row per natural key) with ``key_name`` = its 1-based rank as the first column.

    Ascending order, strings by code point, NULLs last.  ``workdir`` is a
    folder this call may write its numbered rows to.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in natural_key]
    sorted_rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "__mid", F.monotonically_increasing_id())
    sorted_rows.write.mode("overwrite").parquet(workdir)
    numbered = spark.read.schema(sorted_rows.schema).parquet(workdir)
    part = F.shiftright("__mid", 33)
    sizes = numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select("__part", (F.coalesce(F.sum("__n").over(before), F.lit(0))
                                      - F.shiftleft("__part", 33) + 1).alias("__first"))
    return numbered.join(F.broadcast(offsets), part == F.col("__part")).select(
        (F.col("__first") + F.col("__mid")).cast("long").alias(key_name), *df.columns)
