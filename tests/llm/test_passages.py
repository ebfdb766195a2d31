"""Repeated passages against reading all documents in order and remembering every run."""

import random

from stayline.llm.sentence_dedup import remove_repeated_passages, sentences


def plain_runs(words):
    """(first, end) of the shortest runs of 3 sentences and 8 words from each sentence on, and up to each."""
    def enough(i, j):
        return j - i >= 3 and sum(map(len, words[i:j])) >= 8

    n = len(words)
    onward = [next(((i, j) for j in range(i, n + 1) if enough(i, j)), None) for i in range(n)]
    back = [next(((i, j) for i in range(j, -1, -1) if enough(i, j)), None) for j in range(n + 1)]
    return sorted({run for run in onward + back if run})


def plain_removal(texts):
    seen, kept = set(), {}
    for doc, text in sorted(texts.items()):
        parts = sentences(text or "")
        words = [part.split() for part in parts]
        gone = set()
        for i, j in plain_runs(words):
            run = tuple(map(tuple, words[i:j]))
            gone |= set(range(i, j)) if run in seen else set()
            seen.add(run)
        kept[doc] = "".join(part for at, part in enumerate(parts) if at not in gone)
    return kept


def test_removal_equals_reading_in_order(spark):
    rng = random.Random(11)  # invented sentences, few enough to recur in runs
    stock = [" ".join(rng.choices("ab cd ef gh ij kl mn".split(), k=rng.randrange(1, 7))) + rng.choice([". ", "!\n", "?  "])
             for _ in range(12)]
    stock.append(" ".join(f"w{i}" for i in range(40)) + ". ")
    passage = "".join(rng.choices(stock, k=6))
    texts = {i: "".join(rng.choices(stock, k=rng.randrange(0, 9))) + (passage if i % 3 == 0 else "") for i in range(80)}
    texts |= {100: None, 101: "", 102: " \n ", 103: passage * 3, 104: passage}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r["kept_text"] for r in remove_repeated_passages(docs.repartition(5)).collect()}
    assert found == plain_removal(texts)
    assert found[104] == "" and any(found[i] == texts[i] != "" for i in range(80))
