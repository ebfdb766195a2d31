"""The stages in order, on a small collection made up for this test."""

import os
import random

import corpus_pipeline
from stayline.llm import exact_dedup, mixing, near_dedup, quality
from stayline.session import run_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string"


def prose(rng, n):
    common = "the of and a to in is that it was for on are with as be at this from by".split()
    return " ".join(rng.choice(common) if rng.random() < 0.45 else "".join(rng.choices("etaoinshr", k=6)) for _ in range(n))


def test_stages_keep_one_of_each_text(spark):
    rng = random.Random(8)
    good = [prose(rng, rng.randrange(150, 400)) for _ in range(40)]
    texts = good + good[:10] * 2 + [t + " end" for t in good[10:15]] + ["", None, "short text", "spam " * 300]
    rows = [(i if i % 9 else None, t, "en", rng.choice(["b", "a", None]), len(t or ""), "x") for i, t in enumerate(texts)]
    rows += rows[:20]  # a delivery loaded twice: rows repeat with their ids
    docs = spark.createDataFrame(rows, COLUMNS)
    folder = run_folder(spark, "pipeline-test")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))

    passed = quality.passing_documents(docs)
    single = exact_dedup.drop_copies(passed)
    assert {r.text for r in passed.collect()} == {t for t in texts if t and len(t.split()) > 50 and "spam" not in t}
    assert sorted(r.text for r in single.collect()) == sorted({r.text for r in passed.collect()})
    apart = near_dedup.without_near_duplicates(single)
    mixed = mixing.mixed_documents(apart)
    assert docs.columns == passed.columns == single.columns == apart.columns == mixed.columns
    assert {r.text for r in mixed.collect()} <= {r.text for r in apart.collect()}  # whole texts only
    out = corpus_pipeline.run(spark, folder).collect()
    assert out and {r.decoded for r in out} <= set(texts)


def test_no_documents(spark):
    folder = run_folder(spark, "pipeline-test")
    spark.createDataFrame([], COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0
