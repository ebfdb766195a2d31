"""Quality rules: fixed counts per document, then how far its character and word use strays from its language.

The references are measured on the collection itself: the character classes
and common words of all documents of a language that pass the fixed rules.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.batches import map_texts
from stayline.llm.storage import stored

# The most frequent function words of each language; texts with none of them are held against the first.
COMMON_WORDS = {
    "en": "the of and a to in is that it was for on are with as be at this from by".split(),
    "de": "der die das und ist in den von zu mit sich des auf für nicht ein eine als auch dem".split(),
    "es": "de la que el en y los del se las por un para con no una su al es lo".split(),
    "fr": "de la le et les des en un du une que est pour qui dans sur par au il pas".split(),
}
SYMBOLS = re.compile(r"[#*$%&|<>]")
# Character classes by UTF-8 byte: 0 small letter, 1 capital, 2 digit, 3 blank or control,
# 4 punctuation, 5 other symbol, 6 part of a character beyond ASCII.
CLASSES = 7
CLASS_OF_BYTE = bytes(
    6 if b > 127 else 3 if b <= 32 or b == 127 else 2 if chr(b).isdigit() else 0 if chr(b).islower()
    else 1 if chr(b).isupper() else 4 if chr(b) in ".,;:!?'\"()-" else 5 for b in range(256))

MIN_WORDS = 50            # fewer words fail
MAX_REPEATED_PCT = 50     # more words than this in repeated three-word windows fail
MAX_CHAR_DISTANCE = 0.30  # Jensen-Shannon distance, 0 to 1, from the language's character classes
MAX_WORD_DISTANCE = 0.28  # the same for common words, judged from JUDGED_WORDS words on
JUDGED_WORDS = 100


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    hit = np.zeros(len(words), bool)
    starts = np.flatnonzero([seen[w] > 1 for w in windows])
    for shift in range(3):
        hit[starts + shift] = True
    return int(hit.sum())


def other_script(text: str, characters: np.ndarray) -> bool:
    """Whether most letters lie beyond ASCII, as in no language of COMMON_WORDS."""
    ascii_letters = int(characters[0] + characters[1])
    return bool(characters[6] > ascii_letters) and sum(map(str.isalpha, text)) > 2 * ascii_letters


def text_counts(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, language (None in another script) and both histograms."""
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    blanks = sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    lines = [line for line in data.split(b"\n") if line.strip()] if b"\n" in data else []
    characters = np.bincount(np.frombuffer(data.translate(CLASS_OF_BYTE), np.uint8), minlength=CLASSES)
    seen = Counter(text.lower().split())
    found = {lang: [seen.get(w, 0) for w in common] for lang, common in COMMON_WORDS.items()}
    lang = max(found, key=lambda name: sum(found[name]))
    common = found[lang]
    if other_script(text, characters):
        lang = None
    return (len(words), len(text) - blanks, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)),
            repeated_words(words), lang, characters.tolist(), [*common, len(words) - sum(common)])


def js_distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms; 0 if either is empty."""
    def total(a):
        return f"aggregate({a}, 0D, (s, x) -> s + x)"
    return F.expr(f"""
        if({total(p)} = 0 OR {total(q)} = 0, 0D, sqrt(greatest(0D, aggregate(zip_with(
            transform({p}, x -> x / {total(p)}), transform({q}, x -> x / {total(q)}),
            (a, b) -> (if(a <= 0, 0D, a * log2(2 * a / (a + b)))
                       + if(b <= 0, 0D, b * log2(2 * b / (a + b)))) / 2), 0D, (s, x) -> s + x))))""")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its counts, its distances from its language and the verdict.

    base_failed: under 50 words or more than half of the words repeated.
    kept: not base_failed, and character classes and common words both near
    the language's.  The language is the one whose common words the text
    holds most of.  Texts in another script have no reference here, so only
    the fixed rules judge them.  Null counts as empty and fails; common words
    of texts under 100 words aren't judged, as so few say little.
    """
    counts = stored(map_texts(
        docs, [F.col(id_col), F.col(text_col)],
        f"{id_col} long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, language string, characters array<double>, common array<double>",
        lambda columns: ((doc, *text_counts(text)) for doc, text in zip(*columns)),
    ).withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PCT} * n_words")), "quality-counts")
    n_common = max(map(len, COMMON_WORDS.values())) + 1
    references = counts.where("NOT base_failed AND element_at(common, -1) < n_words").groupBy("language").agg(
        F.array(*[F.sum(F.get("characters", F.lit(i))) for i in range(CLASSES)]).alias("ref_characters"),
        F.array(*[F.sum(F.get("common", F.lit(i))) for i in range(n_common)]).alias("ref_common"))
    judged = counts.join(F.broadcast(references), "language", "left").select(  # one row per language
        *[c for c in counts.columns if c not in ("characters", "common")],
        F.coalesce(js_distance("characters", "ref_characters"), F.lit(0.0)).alias("char_distance"),
        F.coalesce(js_distance("common", "ref_common"), F.lit(0.0)).alias("word_distance"))
    near = (F.col("char_distance") <= MAX_CHAR_DISTANCE) & (
        (F.col("n_words") < JUDGED_WORDS) | (F.col("word_distance") <= MAX_WORD_DISTANCE))
    return judged.withColumn("kept", ~F.col("base_failed") & near)


def passing_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, columns unchanged; ids may be null or repeat."""
    key = F.xxhash64(id_col, text_col)
    judged = judge_quality(docs.select(key.alias("row_key"), F.col(text_col).alias("text")), "row_key", "text")
    kept = judged.where("kept").select("row_key").distinct()
    return docs.select(F.struct("*").alias("row"), key.alias("row_key")).join(kept, "row_key", "left_semi").select("row.*")
