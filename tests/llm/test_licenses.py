"""Licence scans against a search of every block, on small texts made up for these tests."""

import random
import re

from stayline.llm import licenses

SCHEMA = "doc_id long, text string, words string, row int"
NOTICE = {"mit": "Released under the MIT License", "apache-2.0": "Licensed under the Apache License, Version 2.0"}


def test_phrases_and_notices_equal_a_full_search(spark):
    rng = random.Random(3)
    fillers = "the of under license version 2 copy terms cc all rights software permission über x9".split()
    texts = [None, "", "CC\nBY-nc", "cc. by cc by", "All Rights (Reserved) under the GNU General Public License, version 3",
             "x " * 5000 + NOTICE["mit"], NOTICE["apache-2.0"].replace("Apache", "other"), *NOTICE.values()]
    notices = [text for _, text in licenses.NOTICES]
    for _ in range(120):
        notice = [w for w in rng.choice(notices).split() if rng.random() > 0.05]
        texts.append(" ".join([*rng.choices(fillers, k=rng.randrange(40)), *notice, *rng.choices(fillers, k=rng.randrange(40))]))
    rows = [(None if i % 50 == 3 else i // 2, t, "w", i) for i, t in enumerate(texts)]  # ids repeat, some are null
    got = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()

    def expected(doc, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        places, base, noted = [], set(), {}
        for phrase, label in licenses.PHRASES:
            phrase = phrase.split()
            starts = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
            places += starts
            base |= {label} if starts else set()
        for label, wanted in licenses.notice_words(licenses.NOTICES):
            for start in range(0, len(words), 16):
                share = len(set(words[start:start + 32]) & set(wanted)) / len(wanted)
                if share >= 0.9:
                    noted[label] = max(share, noted.get(label, 0))
        return (doc, len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | set(noted))),
                1.0 if places else max(noted.values(), default=0.0))

    key = str
    assert sorted(map(tuple, got), key=key) == sorted((expected(doc, text) for doc, text, *_ in rows), key=key)
    assert sum("," in r.labels for r in got) > 3


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
