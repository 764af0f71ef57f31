"""Quality rules, address rules and chat snapshots against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from contrail.llm import chat, quality_rules, url_rules


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = list(zip(words, words[1:], words[2:]))
    times = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_plain_python(documents):
    draw = random.Random(5)
    texts = [None, "", " \t\n", "one", "a a a a", "x\x0by\x0cz\n\n", "é\xa0é # $%\né\xa0é # $%"]
    texts += ["".join(draw.choices(["a ", "b ", "the\n", "c|d ", "\t", "ü "], k=draw.randint(1, 300))) for _ in range(80)]
    rows = quality_rules.judge(documents(texts)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == dict(enumerate(map(counted, texts)))
    assert all(r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"]) for r in rows)


def test_quality_rules_keep_prose_and_reject_junk(documents):
    draw = random.Random(1)
    words = [f"{draw.choice(['the', 'of', 'and', 'wind'])} {draw.choice('bcdfg')}{i}ea" for i in range(80)]
    junk = " ".join(w + "$$$" for w in " ".join(words).split())
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(documents([" ".join(words), junk])).collect()}
    assert kept == {0: True, 1: False}


def test_given_address_rules_and_mined_ones(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]
    urls = ["https://A.Example.ORG/es/1?x#y", "http://b.org/x", "http://b.org", "http://x.com/de/", "nothing", None,
            "http://spam.net/ads/9", "http://fine.net/news/9"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    labelled = spark.createDataFrame(  # made-up labels for the test
        [(f"http://h{i}.net/{'ads' if i % 2 else 'news'}/{i}", bool(i % 2)) for i in range(100)], "url string, blocked boolean")
    rows = url_rules.judge_addresses(pages, labelled, rules, support=0.1).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [
        ("example.org/es/", "block"), ("org/", "allow"), (None, "allow"), ("com/de/", "block"), (None, "allow"),
        (None, "allow"), (None, "block"), (None, "allow")]
    assert (rows[0]["host"], rows[0]["path"]) == ("a.example.org", "/es/1")
    assert url_rules.judge_addresses(pages, labelled.limit(0), rules).where(F.col("verdict") == "block").count() == 2


def test_decided_addresses_teach_rules_but_single_ones_do_not(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/")]
    decided = [f"http://h{i}.example.org/{'es' if i % 2 else 'en'}/{i}" for i in range(40)]
    pages = spark.createDataFrame(
        [(i, u) for i, u in enumerate([*decided, "http://x.net/es/1", "http://x.net/en/1", "http://h1.net/1"])],
        "page_id long, url string")

    def undecided(pages, labelled):
        rows = url_rules.judge_addresses(pages, labelled, rules).where("rule is null").orderBy("page_id")
        return [r["verdict"] for r in rows.collect()]

    labelled = url_rules.decided_addresses(pages, rules)
    assert labelled.count() == 40 and labelled.where("blocked").count() == 20
    assert undecided(pages, labelled) == ["block", "allow", "allow"]
    assert undecided(pages, labelled.where("url like '%/es/1'")) == ["allow", "allow", "allow"]


def test_addresses_that_share_many_fields_give_few_rules(spark):
    fields = "&".join(f"field{i}=1" for i in range(30))
    urls = [(f"http://a{i}.net/x?{fields}", True) for i in range(60)] + [(f"http://b{i}.net/x?{fields}", False) for i in range(10)]
    # made-up labels; 'promo' and 'win' are blocked together only
    urls += [(f"http://c{i}.net/promo/win", True) for i in range(20)]
    urls += [(f"http://d{i}.net/{w}", False) for i in range(20) for w in ("promo", "win")]
    labelled = spark.createDataFrame(urls, "url string, blocked boolean")
    pages = spark.createDataFrame([(0, "http://e.net/?field7=2"), (1, "http://e.net/promo"), (2, "http://e.net/win/promo/1"),
                                   (3, "http://e.net/other")], "page_id long, url string")
    rows = url_rules.judge_addresses(pages, labelled, []).orderBy("page_id").collect()
    assert [r["verdict"] for r in rows] == ["block", "allow", "block", "allow"]


def test_only_maximal_conversations_are_rendered(spark):
    # made-up chat turns: 1 is a snapshot of 2, 3 repeats 2, 4 differs at its end
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "yes"), (4, 0, "user", "hi"), (4, 1, "assistant", None), (4, 1, "assistant", None)]
    rows = chat.rendered(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {r["conv_id"]: r["n_turns"] for r in rows} == {2: 2, 4: 2}
    assert next(r["text"] for r in rows if r["conv_id"] == 2) == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n")
