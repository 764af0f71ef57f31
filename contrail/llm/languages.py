"""Which languages a document is written in.

A language's words are modelled letter by letter, each letter given the two
before it, from a bounded sample of labelled documents.  A document is a mixture:
expectation-maximisation shares its words out among the languages.  It starts
with all of them, gives up those that explain less than a word, and then the
weakest as long as the likelihood loses less than the penalty for a language.

Defined results: the language with the largest share is predicted, ties by name;
a document without letters, or any document if nothing was learned, is ``und``
with a score of 0; rows that repeat an id are judged each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.id_runs import Numbered
from contrail.llm.storage import small_batches
from contrail.llm.word_tokens import chunks

WORDS = re.compile(r"[^\W\d_]{1,24}").findall  # longer runs of letters count as several words
LEARNED_FROM = 2_000  # labelled documents of each language, about
WEIGHT = 5.0  # of a letter's own frequency beside what was seen after the same two letters
STEPS = 8
PENALTY = 3.0  # times the logarithm of the number of words, for each language


def words_of(text: str | None) -> Counter:
    found: Counter = Counter()
    for part in chunks((text or "").lower()):
        found.update(WORDS(part))
    return found


def sampled(labelled: DataFrame, each: int) -> DataFrame:
    """About so many documents of each language, drawn by a hash of their id."""
    sizes = labelled.groupBy("lang").count()  # one row for each language
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < each).select("lang", "text")


class Languages:
    """Likelihoods of words in each learned language."""

    def __init__(self, grams: list[tuple[str, str, int]]):
        """``grams`` has (language, three letters, how often)."""
        self.names = sorted({lang for lang, _, _ in grams})
        column = {name: i for i, name in enumerate(self.names)}
        letters = np.array([[ord(c) for c in gram] for _, gram, _ in grams], np.int64).reshape(-1, 3)
        owner, times = np.array([column[lang] for lang, _, _ in grams], int), np.array([n for _, _, n in grams])

        def table(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            distinct, slots = np.unique(keys, return_inverse=True)
            sums = np.zeros((len(distinct) + 1, len(self.names)))  # the last row is for what was never seen
            np.add.at(sums, (slots, owner), times)
            return distinct, sums

        first, second, third = letters.T
        self.triples = table(first << 42 | second << 21 | third)
        self.pairs = table(first << 21 | second)
        self.letters, sums = table(third)
        self.frequency = (sums + 0.5) / (sums.sum(axis=0) + 0.5 * len(sums))

    @staticmethod
    def rows(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        slots = np.searchsorted(table, keys)
        return np.where(np.append(table, -1)[slots] == keys, slots, len(table))

    def likelihoods(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word (row) in each language (column)."""
        points = np.frombuffer("".join(f"  {w} " for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        first, second, third = points[:-2], points[1:-1], points[2:]
        sizes = np.array(list(map(len, words))) + 3
        own = np.ones(len(points), bool)
        begins = np.cumsum(sizes) - sizes
        own[begins] = own[begins + 1] = False  # what precedes a word is given
        seen = self.triples[1][self.rows(self.triples[0], first << 42 | second << 21 | third)]
        given = self.pairs[1][self.rows(self.pairs[0], first << 21 | second)]
        chance = np.log((seen + WEIGHT * self.frequency[self.rows(self.letters, third)]) / (given + WEIGHT))
        return np.add.reduceat(np.concatenate((np.zeros((2, len(self.names))), chance)) * own[:, None], begins)

    def shares(self, counted: list[Counter]) -> np.ndarray:
        """Each document's share of each language (row); no document may be without words."""
        slots = Numbered()
        words = np.fromiter(map(slots.__getitem__, chain.from_iterable(counted)), np.int64)
        times = np.fromiter(chain.from_iterable(c.values() for c in counted), np.float32)
        sizes = np.array(list(map(len, counted)))
        logs = self.likelihoods(list(slots)).T
        # a factor that all languages share changes no comparison
        chances = np.exp(np.maximum(logs - logs.max(axis=0), -30)).astype(np.float32)[:, words]
        best, fit, total = settled(chances, times, sizes, np.full((len(self.names), len(counted)), 1 / len(self.names)))
        # what explains less than a word can't be worth its penalty
        fewer, going = np.where(best * total < 1, 0, best), np.arange(len(counted))
        fewer[best.argmax(axis=0), going] = best.max(axis=0)
        fit = np.where((fewer == best).all(axis=0), fit, -np.inf)
        for _ in self.names:
            # documents whose mixture got simpler at a fair price go on
            own = np.isin(np.repeat(np.arange(len(counted)), sizes), going)
            simpler, simpler_fit, _ = settled(chances[:, own], times[own], sizes[going], fewer / fewer.sum(axis=0))
            better = simpler_fit > fit[going] - PENALTY * np.log(total[going] + 1)
            going, simpler = going[better], simpler[:, better]
            best[:, going], fit[going] = simpler, simpler_fit[better]
            several = (simpler > 0).sum(axis=0) > 1
            going, fewer = going[several], simpler[:, several]
            if not len(going):
                break
            fewer[np.where(fewer > 0, fewer, 2).argmin(axis=0), np.arange(len(going))] = 0
        return best.T


def settled(chances: np.ndarray, times: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, ...]:
    """Shares after a few steps from given ones, the likelihood they give, and the number of words."""
    begins = np.cumsum(sizes) - sizes
    total = np.add.reduceat(times, begins, dtype=np.float64)
    for step in range(STEPS + 1):
        parts = chances * np.repeat(shares.astype(np.float32), sizes, axis=1)
        whole = parts.sum(axis=0)
        if step < STEPS:
            shares = np.add.reduceat(parts * (times / whole), begins, axis=1, dtype=np.float64) / total
    return shares, np.add.reduceat(times * np.log(whole), begins, dtype=np.float64), total


def learned(labelled: DataFrame, each: int = LEARNED_FROM) -> Languages:
    """A model from ``labelled(doc_id, text, lang)``; its size is bounded by the sample."""

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                triples = found.setdefault(lang, Counter())
                for word, n in words_of(text).items():
                    spaced = f"  {word} "
                    for i in range(len(spaced) - 2):
                        triples[spaced[i:i + 3]] += n
            yield pd.DataFrame([(lang, gram, n) for lang, triples in found.items() for gram, n in triples.items()],
                               columns=["lang", "gram", "n"])

    small_batches(labelled.sparkSession)
    known = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counted = sampled(known, each).mapInPandas(grams, "lang string, gram string, n long")
    return Languages([tuple(r) for r in counted.groupBy("lang", "gram").agg(F.sum("n")).collect()])


def with_language(docs: DataFrame, model: Languages) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share of the document."""

    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counted = list(map(words_of, texts))
            for words in counted:
                for word in [w for w in words if not w.isalpha() and not any(map(str.isalpha, w))]:
                    del words[word]  # numerals such as ½
            rows = pd.DataFrame({"lang_pred": "und", "score": 0.0}, index=range(len(texts)))
            written = [i for i, words in enumerate(counted) if words]
            if written and model.names:
                shares = model.shares([counted[i] for i in written])
                rows.loc[written, "lang_pred"] = np.array(model.names, object)[shares.argmax(axis=1)]
                rows.loc[written, "score"] = shares.max(axis=1).clip(0, 1)
            yield rows

    small_batches(docs.sparkSession)
    found = F.pandas_udf(judged, "lang_pred string, score double")("text")
    return docs.withColumn("_found", found).select(*docs.columns, "_found.lang_pred", "_found.score")
