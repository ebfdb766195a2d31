"""Shards of nearly equal size that never split a group of equal texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.storage import stored

CELL_BITS = 16      # groups are ordered by hash and summed in 65,536 cells
SLICE_ROWS = 100_000  # rows numbered by one task at a time


def _needed(sizes: str, capacity: str) -> str:
    """SQL: how many shards greedy filling needs when none may exceed ``capacity``."""
    return f"""aggregate({sizes}, named_struct('shards', 1L, 'fill', 0L),
        (s, x) -> if(s.fill + x <= {capacity}, named_struct('shards', s.shards, 'fill', s.fill + x),
                     named_struct('shards', s.shards + 1L, 'fill', x)), s -> s.shards)"""


def shard_cuts(cells: DataFrame, shards: int) -> DataFrame:
    """One row: large (cells with a shard of their own) and cuts (cells at which a new shard starts).

    Cells above the fair share of what is left, the largest first, get a
    shard each, so they don't set the size of the others.  For the rest,
    binary search finds the smallest capacity with which greedy filling
    needs no more than the other shards; greedy filling at that capacity, in
    cell order, gives the cuts, and no shard is left without a cell while
    there are enough.  Cells are kept whole, and there are at most 65,536.
    """
    every = cells.agg(F.sort_array(F.collect_list(F.struct("cell", "bytes"))).alias("c"))
    fair = every.select("c", F.expr(f"""
        aggregate(slice(sort_array(c.bytes, false), 1, {shards}),
            named_struct('bytes', aggregate(c.bytes, 0L, (a, x) -> a + x), 'shards', {shards}L, 'least', {2**63 - 1}L),
            (s, x) -> if(x > s.bytes / s.shards,
                         named_struct('bytes', s.bytes - x, 'shards', s.shards - 1L, 'least', x), s))""").alias("s"))
    ordered = fair.select(F.expr("filter(c, x -> x.bytes >= s.least).cell").alias("large"),
                          F.expr("filter(c, x -> x.bytes < s.least)").alias("c"), F.col("s.shards").alias("shards"))
    bounds = ordered.select("large", "shards", "c", F.expr("""
        named_struct('lo', greatest(array_max(c.bytes),
                                    aggregate(c.bytes, 0L, (a, x) -> a + x) DIV shards),
                     'hi', aggregate(c.bytes, 0L, (a, x) -> a + x))""").alias("b"))
    capacity = F.expr(f"""
        aggregate(sequence(1, 63), b, (b, i) -> if(b.lo >= b.hi, b,
            if({_needed('c.bytes', '((b.lo + b.hi) DIV 2)')} <= shards,
               named_struct('lo', b.lo, 'hi', (b.lo + b.hi) DIV 2),
               named_struct('lo', (b.lo + b.hi) DIV 2 + 1L, 'hi', b.hi))), b -> b.hi)""")
    # The aggregate keeps the search out of the next expression, which would repeat it per cell.
    found = bounds.select("large", "shards", "c", capacity.alias("capacity")).agg(
        *[F.first(name).alias(name) for name in ("large", "shards", "c", "capacity")])
    return found.select("large", F.expr("""
        aggregate(c, named_struct('cuts', cast(array() AS array<int>), 'fill', 0L, 'left', size(c)),
            (s, x) -> if(s.fill = 0 OR (s.fill + x.bytes <= capacity AND s.left >= shards - size(s.cuts)),
                         named_struct('cuts', s.cuts, 'fill', s.fill + x.bytes, 'left', s.left - 1),
                         named_struct('cuts', array_append(s.cuts, x.cell), 'fill', x.bytes, 'left', s.left - 1)),
            s -> s.cuts)""").alias("cuts"))


def _text(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every row with its shard (0 to shards - 1), its slot in it, its size and its text's CRC-32.

    A row's size is the UTF-8 length of its text plus 8; null counts as
    empty.  Equal texts, ordered by hash, form the atomic groups, which are
    summed in 65,536 cells.  A cell above the fair share, as a very frequent
    text makes one, is a shard of its own; contiguous runs of the other cells
    become shards such that the largest is as small as possible.  Slots run
    from 0 without gaps.  A collection with fewer groups than shards leaves shards empty.
    """
    text = _text(text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell"),
    ), "shard-sizes")
    cells = rows.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    placed = cells.crossJoin(F.broadcast(shard_cuts(cells, shards))).select(
        "cell", (F.ceil(F.col("n") / SLICE_ROWS)).cast("int").alias("slices"),
        F.when(F.array_contains("large", F.col("cell")), shards - F.array_position("large", F.col("cell")))
        .otherwise(F.size(F.filter("cuts", lambda cut: cut <= F.col("cell")))).cast("int").alias("shard"))
    # A text that very many rows carry fills one cell; its rows are numbered in slices.
    sliced = rows.join(F.broadcast(placed), "cell").withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
    counts = sliced.groupBy("shard", "cell", "slice").agg(F.count(F.lit(1)).alias("n"))
    earlier = (Window.partitionBy("shard").orderBy("cell", "slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "cell", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "cell", "slice").orderBy("id", "text_crc32", "size")
    numbered = sliced.withColumn("i", F.row_number().over(inside))
    return numbered.join(offsets, ["shard", "cell", "slice"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.col("i") - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
