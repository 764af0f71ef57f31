"""Grouping spelling variants: words one edit apart from a far more frequent one.

Two words that differ by one letter agree before or after it, so they share
their first or their last half.  Words are therefore grouped by length and half,
and each group is searched as a sorted list: the rows of the edit matrix, three
cells wide, are made once for the prefix that neighbouring words share, and all
words behind a prefix that is two edits away are passed over together.

Defined results: null texts have no words; rows that repeat an id count each.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import small_batches, stored

SHORTEST = 5
LETTERS = "A-Za-zÀ-ÿ"
WORDS_HELD = 300_000  # distinct words that a task counts before it passes them on
GROUP = 50_000  # words of one group that one task compares at a time
BUCKET = 200_000  # words of many small groups in one task
QUERIES = 10_000  # words that search the sorted list together
FAR = 2  # edits from which on nothing counts
NONE_NEAR = pd.DataFrame({"word": np.empty(0, object), "n": np.empty(0, np.int64), "form": np.empty(0, object)})


def word_counts(texts: DataFrame, fewest: int) -> DataFrame:
    """(word, n) of the runs of letters in ``texts(text)``, with A to Z in lower case."""
    find = re.compile(f"[{LETTERS}]{{{SHORTEST},}}").findall

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(find((text or "").encode().lower().decode()))  # bytes lower-case A to Z alone
                if len(counts) > WORDS_HELD:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    small_batches(texts.sparkSession)
    return texts.select("text").mapInPandas(counted, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def halves(word: Column) -> Column:
    """Where a word meets those one edit away: with words of its length and longer, and with shorter ones."""
    def keys(shorter: Column) -> Column:
        half = F.floor(shorter / 2).cast("int")
        return F.array(F.struct(shorter.alias("size"), F.lit(False).alias("back"), F.left(word, half).alias("part")),
                       F.struct(shorter.alias("size"), F.lit(True).alias("back"), F.right(word, shorter - half).alias("part")))

    size = F.length(word)
    return F.when(size > SHORTEST, F.concat(keys(size), keys(size - 1))).otherwise(keys(size))


def matrix(words: list[str]) -> np.ndarray:
    """Letters of each word in a row, zeros behind them."""
    width = max(map(len, words), default=0) + 2
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def shared_prefixes(listed: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How many letters each listed word shares with the one before it in its group."""
    same = np.cumprod(listed[1:] == listed[:-1], axis=1, dtype=np.int8).sum(axis=1)
    return np.concatenate(([-1], np.where(owner[1:] == owner[:-1], same, -1)))


def one_edit_apart(listed: np.ndarray, same: np.ndarray, queries: np.ndarray, begin: np.ndarray,
                   end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, place in the list) of words one edit apart; each query searches its own sorted part of the list."""
    sizes = (queries > 0).sum(axis=1)
    query, found_queries, found_places = np.arange(len(queries)), [], []
    near, far = np.zeros(len(queries), np.int8), np.full(len(queries), FAR, np.int8)
    # edits between the words' first letters so far and as many of the query's, one fewer and one more
    less, equal, more = far, near, near + 1
    for depth in range(listed.shape[1]):
        starts = np.flatnonzero(same <= depth)  # of words that share no more than the letters before this one
        first, last = np.searchsorted(starts, begin), np.searchsorted(starts, end)
        counts = last - first
        parent = np.repeat(np.arange(len(query)), counts)
        node = np.arange(len(parent)) - np.repeat(np.cumsum(counts) - counts, counts) + first[parent]
        place, stop = starts[node], np.append(starts, len(listed))[node + 1]
        stop = np.minimum(stop, end[parent])
        letter, query, less, equal, more = listed[place, depth], query[parent], less[parent], equal[parent], more[parent]
        over = letter == 0  # the listed word ends here
        edits = np.select([sizes[query] == depth - 1, sizes[query] == depth, sizes[query] == depth + 1],
                          [less, equal, more], FAR)
        hit = over & (edits == 1)
        found_queries.append(query[hit])
        found_places.append(place[hit])
        texts = queries[query]
        rows = np.arange(len(query))
        width = texts.shape[1]

        def differs(at: int) -> np.ndarray:
            return (texts[rows, at] != letter) if 0 <= at < width else np.ones(len(rows), bool)

        new_less = np.minimum(equal + 1, less + differs(depth - 1))
        new_equal = np.minimum(np.minimum(more + 1, new_less + 1), equal + differs(depth))
        new_more = np.minimum(new_equal + 1, more + differs(depth + 1))
        on = ~over & (np.minimum(np.minimum(new_less, new_equal), new_more) < FAR)
        query, begin, end = query[on], place[on], stop[on]
        less, equal, more = (np.minimum(c[on], FAR).astype(np.int8) for c in (new_less, new_equal, new_more))
        if not len(query):
            break
    return np.concatenate(found_queries), np.concatenate(found_places)


def near_words(words: DataFrame, group: int = GROUP) -> DataFrame:
    """(word, n_near, best) for stored ``words(word, n)``; ``best`` is the most frequent near word."""
    key = ["size", "back", "part"]
    placed = words.select("word", "n", F.explode(halves(F.col("word"))).alias("k")).select("word", "n", "k.*")
    # a crowded group is cut into parts, and every part searches every other
    crowded = placed.groupBy(*key).agg(F.ceil(F.count("*") / group).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")

    def block(asks: Column, listed: Column, searching: bool, searched: bool) -> Column:
        return F.struct(asks.alias("asks"), listed.alias("lists"), F.lit(searching).alias("searching"),
                        F.lit(searched).alias("searched"))

    every = F.sequence(F.lit(0), F.col("parts") - 1)
    blocks = F.when(F.col("parts").isNull(), F.array(block(F.lit(0), F.lit(0), True, True))).otherwise(F.concat(
        F.transform(every, lambda i: block(own, i, True, False)), F.transform(every, lambda i: block(i, own, False, True))))
    rows = placed.join(crowded, key, "left").select("word", "n", *key, F.explode(blocks).alias("b")) \
        .select("word", "n", *key, "b.*")
    buckets = words.count() * 4 // BUCKET + 1

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        # backwards, words that share their last half share a beginning
        spelled = [w[::-1] if b else w for w, b in zip(rows["word"], rows["back"], strict=True)]
        rows = rows.assign(spelled=spelled, own=rows.groupby([*key, "asks", "lists"], sort=False).ngroup())
        rows = rows.sort_values(["own", "spelled"], ignore_index=True)
        found = [NONE_NEAR]
        for size, alike in rows.groupby("size"):  # so that a long word only widens its like
            listed, asking = (alike[alike[c]].reset_index(drop=True) for c in ("searched", "searching"))
            letters, owner = matrix(listed["spelled"].to_list()), listed["own"].to_numpy()
            same = shared_prefixes(letters, owner)
            for at in range(0, len(asking), QUERIES):
                part = asking.iloc[at:at + QUERIES]
                begin, end = (np.searchsorted(owner, part["own"], side) for side in ("left", "right"))
                asked, place = one_edit_apart(letters, same, matrix(part["spelled"].to_list()), begin, end)
                pairs = pd.DataFrame({"word": part["word"].to_numpy()[asked], "form": listed["word"].to_numpy()[place],
                                      "n": listed["n"].to_numpy()[place], "back": part["back"].to_numpy()[asked]})
                # two longer words meet again among their own length; those that share both halves met by the first
                keep = [min(len(w), len(f)) == size and not (b and w[:size // 2] == f[:size // 2])
                        for w, f, b in zip(pairs["word"], pairs["form"], pairs["back"], strict=True)]
                found.append(pairs.loc[np.array(keep, bool), ["word", "n", "form"]])
        pairs = pd.concat(found).sort_values(["word", "n", "form"], ascending=[True, False, True])
        return pairs.groupby("word", as_index=False).agg(n_near=("form", "size"), n=("n", "first"), form=("form", "first"))

    answers = rows.groupBy(F.pmod(F.xxhash64(*key, "asks", "lists"), F.lit(buckets))).applyInPandas(
        search, "word string, n_near long, n long, form string")
    return answers.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                       F.min(F.struct((-F.col("n")).alias("less"), "form")).alias("best"))


def followed(links: DataFrame, longest: int) -> DataFrame:
    """(word, root): where stored ``links(word, root)`` lead, in chains of ``longest`` links at most."""
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return links


def spelling_variants(texts: DataFrame, fewest: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of five letters or more.

    ``form`` is the most frequent word one edit away, if it is at least ``times`` as frequent; ``root``
    is where following forms ends.
    """
    words = stored(word_counts(texts, fewest), "words")
    joined = words.join(near_words(words), "word", "left")
    form_n = -F.col("best.less")
    better = form_n >= times * F.col("n")
    judged = stored(joined.select("word", F.when(better, F.col("best.form")).alias("form"), "n",
                                  F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(better, form_n).alias("form_n")), "near-words")
    most = judged.agg(F.max("n")).first()[0] or 1
    links = judged.where("form is not null").select("word", F.col("form").alias("root"))
    roots = followed(links, math.ceil(math.log(most, times)))  # each form is that much more frequent
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
