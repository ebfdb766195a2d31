"""Mixing sources to target weights: a seeded random part of each source, cut at its budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12  # each source is sorted in 4,096 key ranges


def word_count(text: Column) -> Column:
    """Number of words, white space being ASCII blanks and controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...], ceiling: int) -> DataFrame:
    """One row per source: source_size, target (double) and budget (the target in whole words).

    Sources in code-point order, null last, take ``weights`` in turn.  All
    targets add up to the size of the collection; a target stops at
    ``ceiling`` times its source's size and the excess goes to the others by
    weight.  That is one common rate per weight: with sources ordered by the
    rate at which they fill up, it is the greatest rate any prefix leaves.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    shares = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.select(
        "source", "source_size",
        F.get(shares, (F.row_number().over(order) - 1) % len(weights)).alias("weight"),
    ).withColumn("cap", F.col("source_size").cast("double") * ceiling)
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (weighed.withColumn("rate", left / weight_left)
            .withColumn("rate", F.max("rate").over(everything))
            .withColumn("target", F.least("cap", F.col("rate") * F.col("weight")))
            .select("source", "source_size", "target", F.round("target").cast("long").alias("budget")))


def mix_sources(sized: DataFrame, id_col: str = "doc_id", weights: tuple[int, ...] = (5, 2, 1),
                ceiling: int = 3, seed: int = 17) -> DataFrame:
    """Add source_size, target and taken (words the mix takes) to rows with ``source`` and ``size``.

    Rows get a random key from a hash of their id, are sorted by it within
    each source, and the running total of sizes is cut at the source's
    budget; the row at the cut gives its leading words, so a source meets
    its budget exactly.  A budget beyond the source repeats all rows in
    whole epochs first.  The sort runs per key range: each range adds the
    totals of the ranges before it, so no source is sorted in one task.
    Null sources are a source of their own; rows of size 0 take 0.
    """
    key = F.xxhash64(F.lit(seed), id_col)
    keyed = (sized.withColumn("_key", key)
             .withColumn("_range", F.shiftrightunsigned("_key", 64 - RANGE_BITS).cast("int"))
             .withColumn("_source", F.struct("source")))
    ranges = keyed.groupBy("_source", "_range").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_source", "_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset"))
    targets = source_targets(sized, weights, ceiling).withColumn("_source", F.struct("source")).drop("source")
    plan = offsets.join(targets, "_source")
    inside = (Window.partitionBy("_source", "_range").orderBy("_key", id_col, "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = keyed.withColumn("_upto", F.sum("size").over(inside)).join(plan, ["_source", "_range"])
    epochs = F.when(F.col("source_size") > 0, F.expr("budget DIV greatest(source_size, 1)")).otherwise(0)
    rest = F.col("budget") - epochs * F.col("source_size")
    part = rest - (F.col("_offset") + F.col("_upto") - F.col("size"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part))
    return (rows.withColumn("taken", taken.cast("long"))
            .drop("_source", "_range", "_key", "_upto", "_offset", "budget"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **options) -> DataFrame:
    """The mixed collection itself: whole documents, repeated per epoch, columns unchanged.

    The one document at each source's cut is taken if the budget reaches half
    of it or more, else left; documents that the mix does not reach are absent.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return (mix_sources(sized, "id", **options).where("taken > 0")
            .select("row", F.explode(F.array_repeat(F.lit(True), copies)).alias("copy")).select("row.*"))
