"""Toxicity scores: boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.batches import map_texts
from stayline.llm.storage import stored

# Insults that count as toxic from the start; the labelled rows add the words they show to be so.
INSULTS = (
    "idiot stupid moron loser scum trash worthless pathetic disgusting dumb ugly hate shut "
    "dumm idiotisch arschloch abschaum connard salaud imbécile basura imbécil estúpido"
).split()
ADDRESSED = frozenset("you your yours yourself u ya du dich dir dein ihr euch tu te ti toi ton tes vous votre tú usted".split())
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
OBFUSCATED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]")
CAPITALS = re.compile(r"[A-ZÀ-Þ]")
PUNCTUATION = re.compile(r"[.,;:?!]")
STRIPPED = ".,;:!?\"'()[]{}*&%$#|<>-_…«»"
NEAR = 5            # words between an address and an insult
LABELLED_ROWS = 20_000  # at most about this many labelled documents are used for fitting


def word_key(word: str) -> str:
    return word.strip(STRIPPED)


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Lexicon hits, density and variety, address near a hit, capitals, punctuation, obfuscation."""
    text = text or ""
    words = text.lower().split()
    n, chars = max(len(words), 1), max(len(text), 1)
    keys = [w if w.isalpha() else word_key(w) for w in words]
    hits = [i for i, w in enumerate(keys) if w in lexicon]
    hidden = len(OBFUSCATED.findall(text))
    masked = sum(1 for w in words if not w.isalpha() and word_key(w) not in lexicon
                 and word_key(w).translate(LOOKALIKES) in lexicon)
    near = sum(1 for i in hits if not ADDRESSED.isdisjoint(keys[max(0, i - NEAR):i + NEAR + 1]))
    return [
        float(len(hits)), 100 * len(hits) / n, float(len({keys[i] for i in hits})), 100 * near / n,
        float(masked), 100 * hidden / n, len(CAPITALS.findall(text)) / chars, text.count("!") / n,
        len(PUNCTUATION.findall(text)) / chars, float(min(n, 500)),
    ]


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                    usable: Column, rows: int) -> DataFrame:
    """Usable labelled documents (text, label, part), thinned by a hash of the id to about ``rows``."""
    labelled = labels.where(F.col(label_col).isNotNull() & usable).select(
        id_col, F.col(label_col).cast("double").alias("label"))
    share = min(1.0, rows / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(chosen, id_col).select(
        "text", "label", (F.pmod(F.xxhash64(F.lit("part"), id_col), F.lit(4)) == 0).alias("calibrates"))


def learn_lexicon(sample: DataFrame, least_documents: int = 8, least_share: float = 0.4) -> frozenset[str]:
    """INSULTS and the words that mostly toxic documents hold.

    Such a word occurs in ``least_documents`` or more and in 2% of the toxic
    ones; the toxic share of these is at least ``least_share`` and four times
    the overall share.  The sample's size bounds the list.
    """
    base, toxic_documents = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0)),
                                       F.coalesce(F.sum("label"), F.lit(0.0))).first()
    words = sample.select("label", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))).alias("word"))
    toxic = (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate"))
             .where((F.col("n") >= max(least_documents, 0.02 * toxic_documents)) & (F.col("rate") >= max(4 * base, least_share)))
             .select("word"))
    return frozenset(INSULTS) | {row.word for row in toxic.collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label_col: str = "toxic",
                   id_col: str = "doc_id", text_col: str = "text",
                   labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Every document with a calibrated toxicity score between 0 and 1.

    ``usable`` is a condition on the labels' rows: only those it admits are
    learned from, and of them about ``labelled_rows`` at most.  Three
    quarters fit the trees, the rest calibrates them.  Scores come from the
    text alone; a null or empty text is scored like any other.  Without
    both labels among the usable rows nothing can be learned, and every
    document gets their mean (0 when there are none).
    """
    sample = stored(labelled_sample(docs, labels, label_col, id_col, text_col, usable, labelled_rows),
                    "toxicity-sample")
    lexicon = learn_lexicon(sample.where("NOT calibrates"))

    def features(columns):
        return ((key, *rest, text_features(text, lexicon)) for key, *rest, text in zip(*columns))

    train = stored(map_texts(sample, ["label", F.col("calibrates"), "text"],
                             "label double, calibrates boolean, values array<double>", features)
                   .withColumn("features", array_to_vector("values")), "toxicity-features")
    parts = {r.calibrates: r for r in train.groupBy("calibrates").agg(
        F.avg("label").alias("mean"), F.min("label").alias("lo"), F.max("label").alias("hi")).collect()}
    fit = parts.get(False)
    if fit is None or fit.lo == fit.hi:
        return docs.select(id_col, F.lit(float(fit.mean) if fit else 0.0).alias("score"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7, maxMemoryInMB=64).fit(train.where("NOT calibrates"))

    def raw(df):
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    scored = raw(map_texts(docs, [F.col(id_col), F.col(text_col)], f"{id_col} long, values array<double>", features)
                 .select(id_col, array_to_vector("values").alias("features"))).select(id_col, "raw")
    if True not in parts:
        return scored.select(id_col, F.col("raw").alias("score"))
    steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw(train.where("calibrates")).select("raw", "label"))
    # A small share of the raw score keeps documents on one calibration step in order.
    return steps.transform(scored).select(
        id_col, F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.98 * F.col("score") + 0.02 * F.col("raw"))).alias("score"))
