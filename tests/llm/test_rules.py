"""URL verdicts and quality counts against plain versions of their rules."""

import random
import re
from collections import Counter

from stayline.llm.quality import judge_quality
from stayline.llm.url_filter import filter_urls, rule_table

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("block", "a.example.org", "/")]


def plain_verdict(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, verdict) for verdict, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts_equal_trying_every_rule(spark):
    pick = random.Random(5).choice
    hosts = ["example.org", "a.example.org", "b.A.Example.ORG", "notexample.org", "org", "x.com", "com", "net", "org:80", "", ".org"]
    paths = ["", "/", "/es", "/es/", "/es/a", "/en/1", "/en/12?x=/es/", "/en/2", "/fr/#/de/", "/de/x", "?/es/", "/a\n/es/"]
    urls = [None, "", "example.org/es/", "://", "http://http://org/"]
    urls += [f"{pick(['http', 'https', ''])}://{pick(hosts)}{pick(paths)}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for blocks in (1, 1 << 10):  # one full block passes nearly all pairs to the exact join
        found = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, rule_table(spark, RULES), blocks=blocks).collect()}
        assert found == {i: plain_verdict(url) for i, url in enumerate(urls)}


def test_urls_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, host string, verdict string")
    assert filter_urls(pages, rule_table(spark, RULES)).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = sum(any(windows[tuple(words[j:j + 3])] > 1 for j in range(max(0, i - 2), i + 1) if j + 3 <= len(words))
                   for i in range(len(words)))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:i] for i, line in enumerate(lines)), repeated,
            len(words) < 50 or 100 * repeated > 50 * len(words))


def test_quality_counts_equal_the_plain_rules(spark):
    draw = random.Random(7)
    tokens = ["the", "of", "été", "#", "a|b", " ", " ", "\x1c", "\x85", "𝒳", "end", "<p>"]
    texts = [None, "", " \n\t", "one", "a\n\na\na \n", "x " * 30_000]
    texts += ["".join(draw.choice(tokens) + draw.choice([" ", "\n", "\t", "\r", "\v\f", "  "])
                      for _ in range(draw.randrange(1, 90))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, language string, n_words int")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in judge_quality(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_texts_in_another_script_are_judged_by_the_fixed_rules_alone(spark):
    # Texts made up for this test: Russian words in varying order, the same few words over and over, and pictographs.
    draw = random.Random(3)
    russian = "дом река человек время город утро письмо дорога сад окно книга вечер работа ветер снег лес поле мост".split()
    english = "the house of a man and the river in that town was old for it is on the road by this hill".split()
    texts = [" ".join(draw.choices(russian, k=120)), "снег лес поле " * 60, " ".join(draw.choices("😀🎉🔥👍🚀💥✨🎈🌈🍀🐟🦊", k=120))]
    texts += [" ".join(draw.choices(english, k=150)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs).collect()}
    assert kept[0] and not kept[1] and not kept[2] and all(kept[i] for i in range(3, len(texts)))
