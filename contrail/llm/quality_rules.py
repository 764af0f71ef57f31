"""Rule-based document quality filter, evaluated in one projection.

Counts per document (words, symbols, repeated lines, repeated word triples,
stop words) are built-in array and string expressions, and the threshold table
``RULES`` is compiled into one boolean column over them.  Nothing is shuffled
and no Python runs on the executors.

Defined results: a null or blank text has no words, so it fails the base rule;
extra columns are kept as they are, and the added columns replace columns of
the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"

# frequent function words of English, French, German and Spanish
STOP_WORDS = (
    "the of and to a in is that for it was on with be as by this are at from "
    "de la le et les des en un du une que pour est qui dans par pas au sur avec "
    "der die und den von zu das sich mit auf für ist nicht im dem ein eine als "
    "el y los se del las por no con su una para al lo"
).split()


class Rule(NamedTuple):
    """Keep a document while low <= measure <= high; None leaves a side open."""

    name: str
    measure: Column
    low: float | None
    high: float | None


def ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def default_rules() -> list[Rule]:
    return [
        Rule("mean word length", ratio("word_chars", "n_words"), 2.0, 20.0),
        Rule("symbols per word", ratio("n_symbols", "n_words"), None, 0.25),
        Rule("exclamation marks per word", ratio("n_exclamations", "n_words"), None, 0.5),
        Rule("share of stop words", ratio("n_stop_words", "n_words"), 0.04, None),
        Rule("share of repeated lines", ratio("n_dup_lines", "n_lines"), None, 0.5),
    ]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.transform(F.array(value), body)[0]


def repeated_triples(words: Column) -> Column:
    """Words lying in a three-word window that occurs at least twice.

    ``words`` must be cheap to repeat (a column or a bound value).  Each window
    becomes one number, 32 bits of its hash above its position, so sorting
    brings equal windows together.  Only windows whose hashes meet are compared
    as text, and the words they cover are counted without counting an overlap
    twice.
    """
    low = (1 << 32) - 1
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
                         .bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
    keys = F.sort_array(F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0))))

    def meeting(all_keys: Column) -> Column:
        return F.filter(all_keys, lambda k, i: (F.get(all_keys, i - 1) >= k.bitwiseAND(F.lit(~low)))
                        | (F.get(all_keys, i + 1) <= k.bitwiseOR(F.lit(low))))

    def window(key: Column) -> Column:
        return bind(key.bitwiseAND(F.lit(low)).cast("int"), lambda at: F.struct(
            F.concat_ws(" ", F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)).alias("text"),
            at.alias("at")))

    def repeated(windows: Column) -> Column:
        found = F.filter(windows, lambda w, i: (F.get(windows, i - 1)["text"] == w["text"])
                         | (F.get(windows, i + 1)["text"] == w["text"]))
        return F.sort_array(F.transform(found, lambda w: w["at"]))

    windows = F.sort_array(F.transform(bind(keys, meeting), window))
    return F.aggregate(
        bind(windows, repeated),
        F.struct(F.lit(0).alias("count"), F.lit(-3).alias("last")),
        lambda so_far, at: F.struct(
            (so_far["count"] + F.least(F.lit(3), at - so_far["last"])).alias("count"), at.alias("last")),
        lambda done: done["count"].cast("long"))


def occurrences(text: Column, characters: str) -> Column:
    """How often any of these one-byte characters occurs in the text."""
    return reduce(add, [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))
                        for c in characters]).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules are about; texts are read whole."""
    text = F.coalesce(F.col("text"), F.lit(""))
    one_line = reduce(lambda t, space: F.replace(t, F.lit(space), F.lit(" ")), SPACES[1:], text)
    words = F.array_remove(F.split(one_line, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)

    def per_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, lambda x: F.lower(F.btrim(x, F.lit(".,;:!?"))).isin(*STOP_WORDS)))
            .cast("long").alias("n_stop_words"),
            repeated_triples(w).alias("n_repeat_words"))

    def per_lines(ls: Column) -> Column:
        return F.struct(F.size(ls).cast("long").alias("n_lines"),
                        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"))

    per_document = F.struct(
        bind(words, per_words).alias("words"), bind(lines, per_lines).alias("lines"),
        occurrences(text, "#*$%&|<>").alias("n_symbols"), occurrences(text, "!").alias("n_exclamations"))
    counted = docs.withColumn("_counts", per_document)
    return counted.withColumns({
        **{n: F.col("_counts")["words"][n] for n in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")},
        **{n: F.col("_counts")["lines"][n] for n in ("n_lines", "n_dup_lines")},
        **{n: F.col("_counts")[n] for n in ("n_symbols", "n_exclamations")},
    }).drop("_counts")


def compiled(rules: Iterable[Rule]) -> Column:
    """One boolean expression that holds where every rule does."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict = verdict & (rule.measure >= rule.low)
        if rule.high is not None:
            verdict = verdict & (rule.measure <= rule.high)
    return verdict


def judge(docs: DataFrame, rules: Iterable[Rule] | None = None, min_words: int = 50) -> DataFrame:
    """Documents with their counts, ``base_failed`` and ``kept``.

    The base rule fails texts under ``min_words`` words and texts of which more
    than half the words lie in repeated three-word windows.
    """
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured(docs).withColumn("base_failed", base_failed)
    return judged.withColumn("kept", ~F.col("base_failed") & compiled(default_rules() if rules is None else rules))
