"""URL rules by host and path: a blocked Bloom filter in front of an exact join.

A rule names a host and the start of a path.  It fits that host and all its
subdomains, for every path that starts with the rule's.  A page therefore
meets a rule if one of its (host suffix, path prefix) pairs is listed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as the table ``filter_urls`` takes."""
    rows = [F.struct(*[F.lit(v).alias(n) for v, n in zip(rule, ("verdict", "host", "path"))]) for rule in rules]
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1).select(F.inline(F.array(*rows).cast(schema)))


def _block_and_bits(key: Column, blocks: int) -> tuple[Column, Column]:
    """The 64-bit block a key falls into and the four bits it sets there."""
    h = F.xxhash64(key)
    bits = F.lit(0).cast("long")
    for i in range(4):
        bits = bits.bitwiseOR(F.call_function(
            "shiftleft", F.lit(1).cast("long"),
            F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return F.pmod(F.shiftrightunsigned(h, 24), F.lit(blocks)).cast("int"), bits


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row: the filter's ``blocks`` 64-bit words and the path lengths that rules have.

    Its size is fixed by ``blocks`` (8 bytes each), not by the number of rules.
    """
    block, bits = _block_and_bits(F.concat_ws("\n", "host", "path"), blocks)
    filled = rules.select(block.alias("block"), bits.alias("bits"))
    empty = rules.sparkSession.range(blocks).select(
        F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("bits"))
    words = (filled.unionByName(empty).groupBy("block").agg(F.bit_or("bits").alias("bits"))
             .agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("w"))
             .select(F.col("w.bits").alias("words")))
    lengths = rules.agg(F.collect_set(F.length("path")).alias("path_lengths"))
    return words.crossJoin(lengths)


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                blocks: int = 1 << 14, default: str = "allow") -> DataFrame:
    """Every page with its host, path, the longest rule that fits and the verdict.

    The Bloom filter passes the pairs that may be listed; the exact join with
    the rules removes its false positives, so ``blocks`` (about one per four
    rules is ample) changes only the speed.  Pages that no rule fits get
    ``default`` and a null rule, as do null urls and urls without ``://``.
    Of rules of equal length the one with the longer host wins.
    """
    parsed = pages.select(F.col(id_col), F.col(url_col).alias("url"),
                          url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rules = rules.select("verdict", "host", "path").where("host <> ''")
    pairs = F.expr("""
        flatten(transform(
            transform(sequence(1, size(split(host, '[.]'))),
                      i -> array_join(slice(split(host, '[.]'), i, size(split(host, '[.]'))), '.')),
            h -> transform(filter(path_lengths, n -> n <= length(path)),
                           n -> struct(h AS host, substring(path, 1, n) AS path))))""")
    block, bits = _block_and_bits(F.concat_ws("\n", "pair.host", "pair.path"), blocks)
    # The filter is probed where the pages are read; only possible hits are shuffled, each url's once.
    possible = (
        parsed.where("host <> ''").crossJoin(F.broadcast(bloom_filter(rules, blocks)))  # one row of fixed size
        .select("url", "words", F.explode(pairs).alias("pair"))
        .where(F.get("words", block).bitwiseAND(bits) == bits)
        .select("url", "pair.host", "pair.path").distinct()
    )
    rule = F.concat("host", "path")
    best = (possible.join(rules, ["host", "path"])
            .groupBy("url")
            .agg(F.max(F.struct(F.length(rule).alias("n"), F.length("host").alias("h"),
                                rule.alias("rule"), F.col("verdict"))).alias("best")))
    return parsed.join(best, "url", "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
