"""Judging web addresses by given rules and by rules mined from labelled addresses.

Given rules name a host and a path prefix; the longest that fits decides.  For
the rest, FP-growth finds combinations of address tokens that go with blocked
labels.  Rules that are frequent and confident enough are indexed under one of
their tokens, so that an address only meets rules it may satisfy.  Addresses
that given rules decide can serve as the labelled ones.

Combinations grow exponentially with the tokens that addresses share, so three
kinds are settled before mining, none of which changes a verdict: tokens in too
few blocked addresses go, one that is confident alone is a rule at once, and
tokens that always occur together count as one item, which any of them satisfies.

Defined results: an address that is null or has no ``://`` has an empty host
and path; without labelled pages nothing is mined and the rest is allowed;
repeated rows are each judged.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored

BLOCKED = "verdict=block"
FEWEST = 10  # blocked addresses behind a mined rule, however few are labelled


def with_host_and_path(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path})


def given_rule(rules: Iterable[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null; for a list that a person keeps."""
    decided = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        decided = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(decided)
    return decided


def decided_addresses(pages: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """(url, blocked) of the distinct addresses that a given rule decides."""
    return with_host_and_path(pages).select("url", (given_rule(rules)["verdict"] == "block").alias("blocked")) \
        .where("blocked is not null").distinct()


def address_tokens() -> Column:
    """Distinct tokens of an address: labels of the host, words of the path, names of query fields."""
    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: F.length(p) > 0), lambda p: F.concat(F.lit(f"{kind}="), p))

    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"\?([^#]*)", 1)
    return F.array_distinct(F.concat(
        named("host", F.split("host", r"\.")), named("path", F.split("path", r"[/._-]+")),
        named("field", F.transform(F.split(query, "&"), lambda f: F.substring_index(f, "=", 1)))))


def token_items(labelled: DataFrame, fewest: float, confidence: float) -> DataFrame:
    """(token, item, alone): what each useful token counts as, and whether it is a rule of its own."""
    tokens = labelled.select("blocked", F.xxhash64("url").alias("address"), F.explode(address_tokens()).alias("token"))
    # tokens of the same addresses agree in all of these
    seen = [F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"), F.bit_xor("address").alias("hash_a"),
            F.bit_xor(F.xxhash64("address")).alias("hash_b")]
    counted = tokens.groupBy("token").agg(*seen).where(F.col("n_blocked") >= fewest)
    together = Window.partitionBy("n", "n_blocked", "hash_a", "hash_b")
    return counted.select("token", F.min("token").over(together).alias("item"),
                          (F.col("n_blocked") >= confidence * F.col("n")).alias("alone"))


def mined_rules(labelled: DataFrame, items: DataFrame, fewest: float, confidence: float) -> DataFrame:
    """(needed, confidence) of the combinations of items that go with ``blocked`` addresses."""
    tokens = labelled.select("url", "blocked", F.explode(address_tokens()).alias("token"))
    baskets = tokens.join(items.where(~F.col("alone")), "token").groupBy("url", "blocked").agg(
        F.collect_set("item").alias("items")).select(F.when(
            F.col("blocked"), F.array_append("items", F.lit(BLOCKED))).otherwise(F.col("items")).alias("items"))
    baskets = stored(baskets, "address-baskets")
    count = baskets.count()
    if count < fewest:
        return baskets.sparkSession.createDataFrame([], "needed array<string>, confidence double")
    model = FPGrowth(itemsCol="items", minSupport=fewest / count, minConfidence=confidence).fit(baskets)
    return model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select(
        F.col("antecedent").alias("needed"), "confidence")


def judge_addresses(pages: DataFrame, labelled: DataFrame, rules: Iterable[tuple[str, str]],
                    support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """Add host, path, rule and verdict to ``pages(url, ...)``.

    ``labelled`` has ``url`` and a boolean ``blocked``.
    """
    judged = with_host_and_path(pages).withColumn("_given", given_rule(rules)) \
        .withColumns({"rule": F.col("_given.rule"), "verdict": F.col("_given.verdict")}).drop("_given")
    labelled = with_host_and_path(labelled.select("url", "blocked").distinct())
    fewest = max(FEWEST, support * labelled.count())
    items = stored(token_items(labelled, fewest, confidence), "address-items")
    rules_found = stored(mined_rules(labelled, items, fewest, confidence), "address-rules")
    index = rules_found.select(F.element_at("needed", -1).alias("item"), "needed")
    open_addresses = judged.where("verdict is null and url is not null").select("url", "host", "path").distinct()
    held = open_addresses.select("url", F.explode(address_tokens()).alias("token")).join(items, "token") \
        .groupBy("url").agg(F.collect_set("item").alias("items"), F.bool_or("alone").alias("alone"))
    combined = held.where("not alone").select("url", "items", F.explode("items").alias("item")).join(index, "item") \
        .where(F.size(F.array_except("needed", "items")) == 0).select("url")
    blocked = held.where("alone").select("url").unionByName(combined).distinct().withColumn("_mined", F.lit("block"))
    return judged.join(blocked, "url", "left").withColumn(
        "verdict", F.coalesce("verdict", "_mined", F.lit("allow"))).drop("_mined")
