"""Removal of passages that repeat across documents, found as runs of consecutive sentences."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.batches import map_texts
from stayline.llm.storage import stored

# A sentence ends at its closing marks or at the end of a line; white space after it belongs to it.
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+\s*|$)")
WORD = re.compile(r"\s*\S+\s*")
LONG_SENTENCE = 16  # sentences of more words are cut
NEIGHBOURS = 3      # before each word whose hash none of so many words on either side undercuts
RUN_SENTENCES = 3
RUN_WORDS = 8  # runs with fewer words recur by chance, so they are extended


def pieces(words: list[str]) -> list[str]:
    """A long sentence cut where its words decide, so a passage is cut alike wherever it stands."""
    ranks = [xxhash.xxh3_64_intdigest(w.strip().encode()) for w in words]
    cuts = [i for i in range(1, len(words))
            if ranks[i] == min(ranks[max(0, i - NEIGHBOURS):i + NEIGHBOURS + 1])]
    return ["".join(words[a:b]) for a, b in zip([0, *cuts], [*cuts, len(words)])]


def sentences(text: str) -> list[str]:
    """The text's sentences in order, long ones in pieces; joined they give the text."""
    found = []
    for part in SENTENCE.findall(text):
        if len(part) > 2 * LONG_SENTENCE and len(words := WORD.findall(part)) > LONG_SENTENCE:
            found.extend(pieces(words))
        elif part:
            found.append(part)
    return found


def sentence_runs(parts: list[str], length: int, least_words: int) -> list[tuple[int, int, int]]:
    """(hash, first sentence, end) of the shortest runs of ``length`` sentences or more with enough words.

    There is one from every sentence on and one up to every sentence, so
    short sentences at either end of a passage are covered too.  White space
    between words doesn't count.
    """
    words = [part.split() for part in parts]
    keys, upto = [" ".join(w).encode() for w in words], list(accumulate(map(len, words), initial=0))
    n = len(parts)
    runs = {(i, max(i + length, bisect_left(upto, upto[i] + least_words))) for i in range(n)}
    runs |= {(min(j - length, bisect_right(upto, upto[j] - least_words) - 1), j) for j in range(1, n + 1)}
    return [(xxhash.xxh3_64_intdigest(b"\n".join(keys[i:j])) - (1 << 63), i, j)
            for i, j in sorted(runs) if i >= 0 and j <= n]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             run_sentences: int = RUN_SENTENCES, least_words: int = RUN_WORDS) -> DataFrame:
    """Every document without the sentences that a repeated run covers, its first occurrence excepted.

    Runs of three consecutive sentences, or of as many more as make up eight
    words, are compared over all documents; the first is that of the smallest id, and
    within a document the leftmost.  Returns id_col, n_sentences, n_removed (of them),
    n_removed_words, kept_text and kept_sha256.  Null counts as empty; texts
    too short for a run stay whole, as do rows without an id.
    """
    def runs(columns):
        for doc, text in zip(*columns):
            found = sentence_runs(sentences(text or ""), run_sentences, least_words)
            yield doc, list({run for run, *_ in found})

    spans = stored(map_texts(docs.where(F.col(id_col).isNotNull()), [F.col(id_col), F.col(text_col)],
                             "doc long, runs array<long>", runs), "sentence-runs")
    spans = spans.select("doc", F.explode("runs").alias("run"))
    first = (spans.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
             .where("first < last").select("run", "first"))
    earlier = (spans.join(first, "run").where("doc > first")
               .groupBy("doc").agg(F.collect_list("run").alias("runs")).withColumnRenamed("doc", id_col))

    def cut(columns):
        for doc, repeated, text in zip(*columns):
            parts = sentences(text or "")
            known, drop = set(repeated or ()), [False] * len(parts)
            for run, start, end in sentence_runs(parts, run_sentences, least_words) if doc is not None else ():
                if run in known:
                    drop[start:end] = [True] * (end - start)
                known.add(run)
            kept = "".join(p for p, gone in zip(parts, drop) if not gone)
            words = sum(len(p.split()) for p, gone in zip(parts, drop) if gone)
            yield doc, len(parts), sum(drop), words, kept, hashlib.sha256(kept.encode()).hexdigest()

    rows = docs.select(id_col, F.col(text_col).alias("text")).join(earlier, id_col, "left")
    return map_texts(rows, [F.col(id_col), F.col("runs"), F.col("text")],
                     f"{id_col} long, n_sentences long, n_removed long, n_removed_words long, "
                     "kept_text string, kept_sha256 string", cut)
