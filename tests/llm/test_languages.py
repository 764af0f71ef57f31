"""Language shares on invented languages."""

from __future__ import annotations

import random

from contrail.llm import languages

PARTS = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "der"], "cc": ["eau", "ille", "que", "ment"]}


def prose(draw, lang, words):
    return " ".join("".join(draw.choices(PARTS[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_documents_and_mixtures(spark, documents):
    draw = random.Random(7)
    rows = [(i, prose(draw, lang, 60), lang) for i, lang in enumerate(sorted(PARTS) * 60)] + [(999, None, "aa"), (998, "x", None)]
    model = languages.learned(spark.createDataFrame(rows, "doc_id long, text string, lang string"), each=40)
    assert model.names == sorted(PARTS)
    wanted = [draw.choice(sorted(PARTS)) for _ in range(60)]
    texts = [prose(draw, lang, 25) for lang in wanted]
    mixed = prose(draw, "aa", 140) + "\n" + prose(draw, "bb", 60)
    odd = [None, "", "12 ½ !?", mixed, "東京 " * 3, "ka" * 9000]
    found = languages.with_language(documents(texts + odd), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found[:60]] == wanted
    assert all(r["score"] > 0.99 for r in found[:60])
    assert [(r["lang_pred"], r["score"]) for r in found[60:63]] == [("und", 0.0)] * 3
    assert found[63]["lang_pred"] == "aa" and abs(found[63]["score"] - 0.7) < 0.05
    assert found[65]["lang_pred"] == "aa" and all(0 <= r["score"] <= 1 for r in found)


def test_nothing_learned(spark, documents):
    model = languages.learned(spark.createDataFrame([(1, "ka to", None)], "doc_id long, text string, lang string"))
    assert [(r["lang_pred"], r["score"]) for r in languages.with_language(documents(["ka", None]), model).collect()] == [("und", 0.0)] * 2
