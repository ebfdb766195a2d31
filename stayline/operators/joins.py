"""Join helpers.

Two kinds of small side are broadcast explicitly, because their size is
bounded by construction rather than by the data volume: lookup lists (the
listed communities), and aggregates with one row per delivered file, per
month or per partition.  Every other join is left to the planner: with
adaptive execution on, a side that turns out small at run time is
broadcast (``spark.sql.adaptive.autoBroadcastJoinThreshold``, a measured
size check) and anything larger stays a sort-merge join whose skewed
partitions are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Mark a side whose row count is bounded by construction for broadcasting."""
    return F.broadcast(df)


def lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, take: dict,
           small: bool = False) -> DataFrame:
    """Left-join ``dim`` on ``left_on = right_on`` and add its columns ``take`` (name -> alias).

    NULL never matches NULL.  ``small`` broadcasts a bounded lookup list.
    """
    side = dim.select(F.col(right_on).alias("__lookup_key"),
                      *[F.col(src).alias(dst) for src, dst in take.items()])
    if small:
        side = bounded(side)
    joined = df.join(side, df[left_on] == side["__lookup_key"], "left")
    return joined.drop("__lookup_key")
