"""The text operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from stayline.llm import (exact_dedup, mixing, near_dedup, quality, sentence_dedup, sharding, substring_dedup,
                          suffix_array, tokens, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string, bands int"


def prose(rng, n):
    return " ".join(rng.choice(["ab", "cad", "Efe", "ghi", "jo", "kül", "mno."]) + str(rng.randrange(99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, nulls, empty and very long texts."""
    rng = random.Random(5)
    base, passage = prose(rng, 120), prose(rng, 60)
    texts = [None, "", " \n\t", "one", "one", "a a a", base, base, base + " tail", "x" * 350,
             prose(rng, 40) + " " + passage, prose(rng, 30) + " " + passage + " " + prose(rng, 9), prose(rng, 9000)]
    texts += [" ".join(w for w in base.split() if rng.random() > p / 100) for p in range(12)]
    return [(i * 3, t, None, rng.choice(["b", "a", None]), "s", "k", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_exact_copies(docs, none, rows):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    found = by_id(exact_dedup.group_copies(docs))
    for text, ids in groups.items():
        for doc in ids:
            assert tuple(found[doc]) == (doc, max(ids), len(ids), doc == max(ids), hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.group_copies(none).count() == exact_dedup.drop_copies(none).count() == 0


@pytest.mark.parametrize("frequent", [1, 50_000])
def test_repeated_substrings(docs, none, rows, frequent):
    seen, found = set(), by_id(substring_dedup.remove_repeated_substrings(docs, frequent=frequent, part_bytes=20_000))
    for doc, text, *_ in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        assert (found[doc].n_bytes, found[doc].n_removed, found[doc].kept) == (len(data), sum(covered), kept)
        assert found[doc].n_spans == len(re.findall(b"\1+", covered))
    assert substring_dedup.remove_repeated_substrings(none).count() == 0


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(3)
    for n in range(1, 80):
        text = np.append(rng.integers(1, 4, n), 0).astype(np.uint8)
        expected = sorted(range(n + 1), key=lambda i: text[i:].tobytes())
        assert suffix_array.suffix_array(text, 10**6).tolist() == expected


def test_near_duplicates(docs, none, rows, monkeypatch):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}

    sets = {doc: shingles(text) for doc, text, *_ in rows}
    component = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    for block in (2048, 3):  # 3: neighbourhoods compared in blocks
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        found = by_id(near_dedup.near_duplicates(docs, width=4))
        assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in found.items()} == {
            d: (len(s), component[d], d == component[d]) for d, s in sets.items()}
    assert near_dedup.near_duplicates(none).count() == 0
    assert near_dedup.without_near_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("block", [2048, 90])
def test_near_copies_amid_a_common_passage(spark, monkeypatch, block):
    rng = random.Random(5)  # invented words; 1,998 longer texts hold the passage that two short ones consist of

    def words(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    passage = words(60)
    texts = [f"{passage} {words(55)}" for _ in range(2000)]
    texts[666], texts[1000] = f"{passage} {words(5)}", f"{passage} {words(5)}"
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=4)
    assert [(r.doc_id, r.component_id) for r in found.where("NOT kept").collect()] == [(1000, 666)]


def test_repeated_passages(docs, none, rows):
    found = by_id(sentence_dedup.remove_repeated_passages(docs))
    assert found[rows[6][0]].n_removed == 0 and found[rows[7][0]].kept_text == ""
    assert found[rows[10][0]].n_removed == 0 and found[rows[11][0]].n_removed_words >= 30
    assert found[rows[12][0]].kept_text == rows[12][1]
    assert all("".join(sentence_dedup.sentences(t or "")) == (t or "") for _, t, *_ in rows)
    assert sentence_dedup.remove_repeated_passages(none).count() == 0


def test_repeated_passages_of_short_lines(spark):
    menu = "".join(f"Dish{i}\n" for i in range(30))  # made up
    texts = ["Monday in the old house.\n" + menu, "What we eat on all other days.\n" + menu + "Come and see us here.\n"]
    found = by_id(sentence_dedup.remove_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[0].n_removed == 0 and found[1].kept_text == texts[1].replace(menu, "")


def test_repeated_passages_without_end_marks(spark):
    words = [f"w{i * i}" for i in range(400)]  # made up; the passage follows lead-ins of different lengths
    passage = " ".join(words[:300])
    texts = [" ".join(words[300:300 + n]) + " " + passage for n in (5, 12)]
    found = by_id(sentence_dedup.remove_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[0].n_removed == 0 and found[1].n_removed_words > 280


def test_url_rules(spark):
    rules = [("block", "bad.com", ""), ("allow", "x.bad.com", "/ok"), ("block", "org", "/a/")]
    rules += [("block", f"h{i}.net", f"/{i}") for i in range(300)]
    cases = {"http://Bad.com": "bad.com", "ftp://a.x.bad.com/okay?q": "x.bad.com/ok", "http://notbad.com/": None,
             "http://w.org/a/b#c": "org/a/", "http://w.org/a": None, "http://z.h77.net/778": "h77.net/77",
             "http://h77.net/7": None, "no scheme": None, None: None, "": None, "http://": None}
    pages = spark.createDataFrame(list(enumerate([*cases, "http://w.org/a/b#c"])), "page_id long, url string")
    for blocks in (1, 1 << 12):  # a filter that passes everything changes no result
        found = url_filter.filter_urls(pages, url_filter.rule_table(spark, rules), blocks=blocks).orderBy("page_id").collect()
        assert [r.rule for r in found] == [*cases.values(), "org/a/"]
    empty = url_filter.filter_urls(pages, url_filter.rule_table(spark, []))
    assert {r.verdict for r in empty.collect()} == {"allow"}


def test_toxicity_separates_held_out_rows(spark, none):
    rng = random.Random(2)  # invented texts, every fourth with insults
    rows = [(i, prose(rng, 40) + (" you stupid loser" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = by_id(toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), docs.doc_id % 5 > 0))
    assert all((scores[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 5 == 0)
    unlabelled = toxicity.score_toxicity(docs, docs.where("false"), docs.doc_id > 0)
    assert {r.score for r in unlabelled.collect()} == {0.0}


def test_mix_meets_budgets(docs, none, rows):
    count = mixing.word_count(docs.text)
    mixed = by_id(mixing.mix_sources(docs.select("doc_id", "source", count.alias("size"))))
    targets, taken = {}, defaultdict(int)
    for doc, r in mixed.items():
        targets[r.source] = r.target
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in targets)
    assert abs(sum(targets.values()) - sum(r.size for r in mixed.values())) < 1e-6
    out = mixing.mixed_documents(docs)
    words = out.select(mixing.word_count(out.text).alias("n")).groupBy().sum("n").first()[0]
    cut = [max(r.size for r in mixed.values() if r.source == s) / 2 for s in targets]  # whole documents only
    assert out.columns == docs.columns and abs(words - sum(taken.values())) <= sum(cut)
    assert {r.text for r in out.collect()} <= {text for _, text, *_ in rows}
    assert mixing.mixed_documents(none).count() == 0


def test_tokens_equal_the_library(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    odd = ["  two  blanks ", "▁a ▁", "日本語 😀\x00", "=" * 70, " " * 50, "<s></s><0x41>", "x²y_3", "\r\n\n"]
    encoder = tokens.PrefixEncoder(path)
    for text in [*odd, *(t or "" for _, t, *_ in rows)]:
        assert encoder.encode(text) == model.encode(text, add_bos=True, add_eos=True)
    found = by_id(tokens.encode_documents(docs, path))
    assert all(found[doc].decoded == model.decode(model.encode(text or "")) for doc, text, *_ in rows)


def test_quality_counts_and_verdict(spark, none):
    clean = "the cat of the house was in a garden and that is it " * 1
    texts = [None, "", "a b c a b c", "x\n x\nx\n\ny #$", *(clean + f"with words {i} " * 1 + " ".join(
        f"w{i}x{j} the of" for j in range(30)) for i in range(20)), " ".join(f"LOUD{j}!!" for j in range(150))]
    found = by_id(quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[2].n_repeat_words == 6 and found[3].n_dup_lines == 1 and found[3].n_symbols == 2
    assert found[0].base_failed and not found[0].kept
    assert all(found[i].kept for i in range(4, 24)) and not found[24].kept and not found[24].base_failed
    assert quality.passing_documents(none).count() == 0


def test_each_row_has_its_own_quality_verdict(spark):
    good = [" ".join(f"the cat{i}x{j} of" for j in range(40)) for i in range(3)]  # made up, as are the ids
    rows = [(None, good[0]), (None, "too short"), (7, good[1]), (7, "short too"), (8, good[2])]
    kept = quality.passing_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(good)


def test_shards_are_balanced_and_keep_groups(spark, docs, none, rows, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 2)
    rng = random.Random(1)
    many = [*[(d, t) for d, t, *_ in rows[:12]], *[(1000 + i, prose(rng, 20 + i % 7)) for i in range(300)]]
    found = by_id(sharding.assign_shards(spark.createDataFrame(many, "doc_id long, text string"), shards=5))
    sizes, slots, shard_of = defaultdict(int), defaultdict(list), {}
    for doc, text in many:
        r = found[doc]
        assert (r.size, r.text_crc32) == (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(text or "", r.shard) == r.shard
    assert len(sizes) == 5 and max(sizes.values()) < 1.2 * sum(sizes.values()) / 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(none).count() == 0


def test_a_frequent_text_leaves_the_other_shards_balanced(spark):
    rng = random.Random(4)  # invented texts, a third and a tenth of the rows being equal
    texts = ["same " * 25] * 1000 + ["other" * 25] * 300 + [f"{rng.random():<125}" for _ in range(1700)]
    found = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sizes = sorted(r[1] for r in found.groupBy("shard").sum("size").collect())
    assert len(sizes) == 24 and sizes[-3] < 1.1 * sum(sizes[:-2]) / 22
