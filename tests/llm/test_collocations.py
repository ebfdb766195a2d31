"""Collocations against counts of every phrase, on small texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stayline.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def every_phrase(rows, least, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        phrases = {p for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {q[i:i + k] for q in phrases for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q] >= f[q[i:i + k]]}
        scored = []
        for p in phrases - absorbed:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, total[lang], -s)
                  for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("group", [40, 1000, 10 ** 6])
def test_phrases_equal_a_full_count(spark, monkeypatch, group):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group)  # small groups make prefixes of several words
    monkeypatch.setattr(collocations, "STEP_BYTES", 3000)
    rng = random.Random(group)
    words = ["a"] * 9 + ["B", "a", "c\x00d", "über", "e f", "日本", "g"]
    texts = [None, "", " \t\n", "a " * 700, "New York. " * 30, "new\tyork " * 20]
    texts += ["".join(rng.choice(words) + rng.choice([" "] * 12 + [", ", "\n", "\r\n", "  ", "? "]) for _ in range(60)) for _ in range(60)]
    rows = [(i, t, [None, "en", "und", ""][i % 4], "p", 1) for i, t in enumerate(texts)] * 2
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=6, top=70)
    assert sorted(map(tuple, got.collect())) == every_phrase(rows, 6, 70)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
