"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from contrail.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(texts):
    n = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        n.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 5)
    n = {w: k for w, k in n.items() if k >= 3}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n[w], len(near[w]), n.get(form[w])


@pytest.mark.parametrize("group", [50_000, 40])
def test_variants_match_all_pairs(documents, monkeypatch, group):
    draw = random.Random(3)
    known = ["".join(draw.choices("abÉé", k=draw.randint(4, 8))) for _ in range(150)]
    texts = [None, "", "ABCDE " * 40, "abcdf " * 20, "abcd abcdef " * 9, "xbcdf " * 5, "x" * 3000 + " ", "x" * 3000, "x" * 3000]
    texts += [" ".join(draw.choices(known, [1 / (i + 1) for i in range(150)], k=60)) for _ in range(60)]
    counts = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: counts(words, group))
    rows = spelling.spelling_variants(documents(texts)).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(grouped(texts), key=repr)


def test_no_words_give_no_rows(documents):
    assert spelling.spelling_variants(documents([None, "one two"])).collect() == []
