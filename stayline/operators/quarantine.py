"""Splitting rows into clean rows and rejects by ordered rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import REASON_UNKNOWN_COMMUNITY
from stayline.operators.joins import bounded

REJECT_REASON = "reject_reason"


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose ``bad`` condition holds, else NULL.

    A rule whose condition is NULL does not fire; write NULL-sensitive rules
    explicitly (for example ``x.isNull() | ~x.between(a, b)``).
    """
    expr = None
    for reason, bad in rules:
        cond = F.coalesce(bad, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejects)``: rejects carry ``reject_reason``, the first rule that fired."""
    tagged = df.withColumn(REJECT_REASON, first_failed_rule(rules))
    clean = tagged.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    rejects = tagged.where(F.col(REJECT_REASON).isNotNull())
    return clean, rejects


def with_known_community(df: DataFrame, communities: DataFrame, flag: str = "__known") -> DataFrame:
    """Add a boolean ``flag``: the row's community_id is exactly a listed community id.

    The list of communities is a small lookup list; it is broadcast, so no
    source row is shuffled for it.
    """
    valid = bounded(
        communities.select(F.col("community_id").alias("__cid")).distinct()
        .withColumn(flag, F.lit(True)))
    joined = df.join(valid, df["community_id"] == valid["__cid"], "left").drop("__cid")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def community_rule(flag: str = "__known") -> tuple[str, Column]:
    """Reject rule for rows whose community is NULL or not listed."""
    return REASON_UNKNOWN_COMMUNITY, ~F.col(flag)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur on two or more rows, with their row count (partial aggregate)."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    )
