"""Licence notices in texts: fixed phrases, and a set-similarity join of text blocks with notice templates."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.storage import stored

# A word is a run of digits, small letters and characters beyond ASCII, after A-Z are lower-cased.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that give a label wherever their words stand side by side.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Label and wording of common notices, of up to 17 words each.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related rights"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
)
STRIDE = 16          # blocks start every 16 words and hold 32, so 17 words in a row share a block
CONTAINED_PCT = 90   # share of a notice's distinct words that a block must hold


def words_of(text: Column) -> Column:
    """The words of a text; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.array_remove(F.split(lower, NOT_A_WORD), "")


def notice_words(notices: Sequence[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    """Label and distinct words of each notice."""
    kept = str.maketrans({c: " " for c in map(chr, range(128)) if not c.isalnum()})
    return [(label, sorted(set(text.lower().translate(kept).split()))) for label, text in notices]


def by_frequency(docs: DataFrame, text_col: str, vocabulary: list[str]) -> list[str]:
    """The notices' words, those in fewest documents first; ties by spelling.  One row a word reaches the driver."""
    held = F.array_intersect(F.array(*map(F.lit, vocabulary)), words_of(F.col(text_col)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    seen = {r["word"]: r["count"] for r in counts}
    return sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))


def places(words: Column, marked: Column, phrase: str) -> Column:
    """Where a phrase starts, out of the ``marked`` places."""
    def stands_at(i: Column) -> Column:
        found = F.lit(True)
        for offset, word in enumerate(phrase.split()):
            found = found & F.coalesce(F.get(words, i + offset) == word, F.lit(False))
        return found
    return F.filter(marked, stands_at)


def similar_notices(blocks: DataFrame, order: list[str], notices: list[tuple[str, list[str]]],
                    percent: int) -> DataFrame:
    """(row, label, share) for every block and notice of which it holds at least ``percent``.

    ``tokens`` of a block are its words that any notice has, rarest first.
    A pair that shares enough words shares one among the first few of each
    (prefix filter), and enough words are left behind that one on both sides
    (positional filter); only such pairs are compared in full.
    """
    rank = {word: i for i, word in enumerate(order)}
    index = []
    for label, words in notices:
        words = sorted(words, key=rank.get)
        need = ceil(percent * len(words) / 100)
        index += [(label, words, need, i, words[i]) for i in range(len(words) - need + 1)]
    index = blocks.sparkSession.createDataFrame(  # as small as the list of notices
        index, "label string, words array<string>, need int, position int, token string")
    least = min(ceil(percent * len(words) / 100) for _, words in notices)
    first = blocks.where(F.size("tokens") >= least).select(
        "row", "tokens", F.posexplode(F.slice("tokens", F.lit(1), F.size("tokens") - least + 1)).alias("at", "token"))
    left = 1 + F.least(F.size("words") - F.col("position"), F.size("tokens") - F.col("at")) - 1
    common = F.size(F.array_intersect("tokens", "words"))
    return (first.join(F.broadcast(index), "token").where((F.size("tokens") >= F.col("need")) & (left >= F.col("need")))
            .select("row", "label", "need", common.alias("common"), (common / F.size("words")).alias("share"))
            .where("common >= need").select("row", "label", "share"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  percent: int = CONTAINED_PCT) -> DataFrame:
    """Every document with the licence labels of its phrases and of the notices it holds.

    Returns id_col, n_words, n_base (places of all phrases), first_word and
    last_word (the first and last such place, in words from 0), base_labels
    (of the phrases), labels (of notices, too) and score: 1 with a phrase,
    else the greatest share of a notice found, else 0.  Labels are sorted and
    joined by commas, '' without any.  A notice counts as found when a block
    of 32 words holds ``percent`` of its distinct words, in any order.

    Null counts as an empty text.  Rows are judged one by one, also where ids
    are null or repeat; an empty table gives no rows.
    """
    notices = notice_words(notices)
    order = by_frequency(docs, text_col, sorted({w for _, words in notices for w in words}))
    rank = {word: i for i, word in enumerate(order)}
    telling = {w for _, words in notices  # the prefix of each notice: a block without any of these can't match
               for w in sorted(words, key=rank.get)[:len(words) - ceil(percent * len(words) / 100) + 1]}
    marks = sorted(telling | {phrase.split()[0] for phrase, _ in phrases})

    words, marked = F.col("words"), F.col("marked")
    is_marked = F.when(  # most texts have no marked word, which is quickly told
        F.arrays_overlap(words, F.array(*map(F.lit, marks))),
        F.filter(F.transform(words, lambda w, i: F.when(w.isin(marks), i)), lambda i: i.isNotNull())
    ).otherwise(F.array().cast("array<int>"))
    split = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    split = split.select("id", "words", is_marked.alias("marked"))
    near = F.filter(marked, lambda i: F.get(words, i).isin(sorted(telling)))
    blocks = F.array_distinct(F.flatten(F.transform(near, lambda i: F.array(
        F.floor(i / STRIDE).cast("int"), F.greatest(F.floor(i / STRIDE).cast("int") - 1, F.lit(0))))))
    ordered = F.array(*map(F.lit, order))
    tokens = F.transform(blocks, lambda b: F.array_intersect(ordered, F.slice(words, b * STRIDE + 1, 2 * STRIDE)))
    starts = [places(words, marked, phrase).alias(f"starts_{i}") for i, (phrase, _) in enumerate(phrases)]
    found = stored(split.select(
        "id", F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words"),
        tokens.alias("blocks"), *starts), "license-marks")

    noted = similar_notices(found.select("row", F.explode("blocks").alias("tokens")), order, notices, percent)
    noted = noted.groupBy("row").agg(F.collect_set("label").alias("noted"), F.max("share").alias("share"))
    everywhere = F.concat(*[F.col(f"starts_{i}") for i in range(len(phrases))])
    base = F.array_compact(F.array(*[
        F.when(F.size(f"starts_{i}") > 0, F.lit(label)) for i, (_, label) in enumerate(phrases)]))
    none = F.array().cast("array<string>")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.join(noted, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.size(everywhere).cast("long").alias("n_base"),
        F.array_min(everywhere).cast("long").alias("first_word"), F.array_max(everywhere).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.coalesce("noted", none))).alias("labels"),
        F.when(F.size(everywhere) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
