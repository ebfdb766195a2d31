"""The text jobs as functions of (spark, folder), over the whole of the tables in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm import (collocations, exact_dedup, licenses, mixing, near_dedup, quality, sentence_dedup, sharding,
                          substring_dedup, tokens, toxicity, url_filter, whitening)
from stayline.llm.storage import stored

# Verdict, host and start of path; a rule also holds for all subdomains of its host.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats a 100-byte string that starts earlier."""
    return substring_dedup.remove_repeated_substrings(table(spark, folder, "documents")).drop("kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, on four-word shingles and a similarity of 0.8."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), width=4)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of identical texts and the row that stays."""
    return exact_dedup.group_copies(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's url parts, the rule that decides it and the verdict."""
    return url_filter.filter_urls(table(spark, folder, "pages"), url_filter.rule_table(spark, URL_RULES))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labelled ones; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    sized = stored(table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mix-sizes")
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count and digests of its token ids and of the decoded text."""
    return tokens.token_digests(table(spark, folder, "documents"), tokenizer_model())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    return quality.judge_quality(table(spark, folder, "documents"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal size; equal texts share a shard."""
    return sharding.assign_shards(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many sentences of each document belong to a passage that an earlier document holds."""
    return sentence_dedup.remove_repeated_passages(table(spark, folder, "documents")).drop("kept_text")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates on the four leading principal components, scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's licence phrases and notices."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return collocations.collocations(table(spark, folder, "documents"))
