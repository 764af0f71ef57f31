"""Near copies, repeated passages and nearest vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from contrail.llm import components, neighbours, simhash, suffix_dedup


def test_near_copies_match_all_pairs(documents):
    draw = random.Random(2)
    texts = [None, "", "one two", "One TWO"]
    for _ in range(30):
        words = draw.choices(["wind", "sea", "rock", "é", "tree", "of"], k=120)
        for _ in range(4):
            words[draw.randrange(120)] = "changed"
            texts.append(" ".join(words))
    bits = [simhash.fingerprint(t, 4) % (1 << 64) for t in texts]  # signed longs hold them
    group = list(range(len(bits)))
    for _ in bits:
        group = [min(group[j] for j in range(len(bits)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(bits))]
    rows = simhash.near_duplicates(documents(texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{b:016x}" for i, b in enumerate(bits)}
    assert simhash.one_of_each(documents(texts)).count() == len(set(group))


def test_large_families_of_near_copies_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_PER_GROUP", 20_000)
    draw = random.Random(6)
    family = {0x5A5A << 40 ^ sum(1 << b for b in draw.sample(range(48), 3)) for _ in range(150)}
    bits = sorted(family | {draw.getrandbits(63) for _ in range(50)})
    distinct = spark.createDataFrame([(b,) for b in bits], "bits long")
    sizes = {}
    for r in simhash.groups(distinct, 2, 8).collect():
        width = 64 - r["lead_bits"]
        spent = (r["bits"] >> width ^ r["lead"]).bit_count()
        key = r["lead_bits"], r["lead"]
        sizes[key] = sizes.get(key, 0) + len(simhash.ball(width, 2 - spent))
    assert max(sizes.values()) <= 20_000 and len({b for b, _ in sizes}) > 1
    roots = {r["node"]: r["root"] for r in components.components(simhash.fingerprint_links(distinct, 4)).collect()}
    group = {b: b for b in bits}
    for _ in range(20):
        group = {a: min(group[b] for b in bits if (a ^ b).bit_count() <= 4) for a in bits}
    by_root = {}
    for b in bits:
        by_root.setdefault(roots.get(b, b), set()).add(b)
    assert sorted(map(sorted, by_root.values())) == sorted(
        sorted(b for b in bits if group[b] == g) for g in set(group.values()))


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b")
    assert {r["root"] for r in components.components(links).collect()} == {0}
    assert components.components(links.limit(0)).count() == 0


def without_repeats(texts, length=100):
    seen, found = set(), {}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - length + 1):
            window = body[at:at + length]
            gone[at:at + length] |= window in seen
            seen.add(window)
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        found[i] = (int(gone.sum()), runs, bytes(b for b, g in zip(body, gone) if not g))
    return found


def test_repeated_passages_match_brute_force(documents):
    draw = random.Random(3)
    base = "".join(draw.choices("abc é", k=2000))
    texts = [None, "", "a" * 99, "a" * 350, "ab" * 90]
    for _ in range(60):
        cuts = [draw.randrange(1900) for _ in range(draw.randint(0, 5))]
        texts.append("".join(base[c:c + draw.randint(20, 400)] + draw.choice(["", "x"]) for c in cuts))
    rows = suffix_dedup.without_repeats(documents(texts).repartition(5)).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == without_repeats(texts)


def test_stretches_around_a_frequent_string(spark):
    passage = "".join(random.Random(9).choices("abcdefgh ", k=120))
    count = suffix_dedup.CROWDED + 5
    texts = [f"{i // 2:08x}"[::-1] + passage + f"{i * 7919:08x}"[::-1] for i in range(count)]
    rows = suffix_dedup.without_repeats(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == without_repeats(texts)


def test_result_columns_replace_those_of_the_input(spark):
    docs = spark.createDataFrame([(1, "x" * 150, 5, "a", 7)], "doc_id long, text string, kept int, marks string, key int")
    row = suffix_dedup.without_repeats(docs).first()
    assert (row["marks"], row["key"], row["n_removed"]) == ("a", 7, 149)
    assert suffix_dedup.without_repeats(docs.limit(0)).collect() == []


def test_texts_without_ids_keep_their_own_marks(spark):
    passage = "".join(random.Random(9).choices("abcdefgh ", k=120))
    texts = spark.range(200_000).select(F.concat(F.lit(passage), "id").alias("text"))
    pair = texts.groupBy(F.hash("text")).agg(F.sort_array(F.collect_list("text")).alias("same")).where("size(same) > 1")
    docs = spark.createDataFrame([(None, x) for x in pair.first()["same"][:2]], "doc_id long, text string")
    removed = sorted(r["n_removed"] for r in suffix_dedup.without_repeats(docs).collect())
    assert removed[0] == 0 and removed[1] >= 120


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 8)).round(2)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    for query in range(0, 300, 20):
        scores = sorted((-float(v @ vectors[query]), i) for i, v in enumerate(vectors) if i != query)
        got = sorted((r["rank"], r["score"]) for r in found if r["query_id"] == query)
        np.testing.assert_allclose([s for _, s in got], [-s for s, _ in scores[:20]], atol=1e-12)
    assert {r["query_id"] for r in found} == set(range(0, 300, 20))


def test_neighbours_are_found_among_many_pivots(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_SIZE", 40)  # gives 1,600 pivots
    vectors = np.random.default_rng(8).normal(size=(4_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(table, every=100).collect()}
    true = {(q, int(v)) for q in range(0, 4_000, 100) for v in np.argsort(-(vectors @ vectors[q]))[1:21]}
    assert len(found & true) >= 0.9 * len(true)
