"""Exact mean, median and deviation of floating-point scores per group.

A score counts as the decimal number it is written as, so 0.1 is one tenth.
Sums of doubles depend on their order and can land on either side of a
rounding half.  Here scores are cut into limbs of four decimals, and limbs and
their products are summed as whole numbers for each place.  The few hundred
sums of a group are coefficients: the number they stand for is the sum of
coefficient k / 10000^k, and its sign tells exactly on which side of a half a
result lies.  All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASE = 10_000
LIMBS = 6  # a double has at most 18 digits, which touch no more limbs than that
WHOLE = "decimal(38,0)"
SETTLED = 10**28  # far more than all later places can take back


def whole(value: Column | int) -> Column:
    return (F.lit(value) if isinstance(value, int) else value).cast(WHOLE)


def limbs(score: Column) -> Column:
    """Array of (place, limb) whose sum of limb / 10000^place is the score; its last place is always there."""
    text = score.cast("string")
    plain = F.substring_index(text, "E", 1)
    exponent = F.when(F.contains(text, F.lit("E")), F.substring_index(text, "E", -1).cast("int")).otherwise(0)
    decimals = F.length(F.substring_index(plain, ".", -1)) - exponent
    last = F.ceil(decimals / 4).cast("int")
    digits = F.concat(F.replace(plain, F.lit("."), F.lit("")), F.repeat(F.lit("0"), last * 4 - decimals))
    padded = F.lpad(digits, 4 * LIMBS, "0")
    cut = F.array(*[F.struct((last - LIMBS + 1 + i).alias("place"), F.substring(padded, 4 * i + 1, 4).cast("long").alias("limb"))
                    for i in range(LIMBS)])
    return F.filter(cut, lambda c: (c["limb"] > 0) | (c["place"] == last))


def sign(coefficients: Column) -> Column:
    """Sign of the number that the coefficients stand for."""
    settled = F.lit(str(SETTLED)).cast(WHOLE)

    def step(before: Column, coefficient: Column) -> Column:
        return whole(F.greatest(-settled, F.least(settled, whole(whole(before * BASE) + coefficient))))

    return F.signum(F.aggregate(coefficients, whole(0), step))


def nearest(coefficients: Column, place: int, estimate: Column, edge: Callable[[Column], Column]) -> Column:
    """The number of four decimals nearest to a result, halves to the even one.

    ``edge(2c + 1)`` at ``place`` is what the coefficients come to if the result
    is half way between c and c + 1 ten-thousandths; the estimate is less than one off.
    """
    c = whole(F.round(estimate * BASE))

    def beyond(twice: Column) -> Column:
        return sign(F.transform(coefficients, lambda v, k: whole(v - F.when(k == place, edge(twice)).otherwise(whole(0)))))

    odd, above, below = c % 2 == 1, beyond(c * 2 + 1), beyond(c * 2 - 1)
    exact = F.when((above > 0) | ((above == 0) & odd), c + 1) \
        .when((c > 0) & ((below < 0) | ((below == 0) & odd)), c - 1).otherwise(c)
    return (exact.cast("decimal(20,0)") / BASE).cast("decimal(10,4)")


def approximate(coefficients: Column) -> Column:
    return F.aggregate(F.reverse(coefficients), F.lit(0.0), lambda before, v: before / BASE + v.cast("double"))


def score_statistics(scores: DataFrame, group: str, score: str) -> DataFrame:
    """(group, n, mean, median, deviation, low, high), all but n rounded half-even to four decimals.

    Scores lie in [0, 1].  They are counted per distinct value before anything is sorted.
    """
    counted = scores.groupBy(F.col(group).alias("group"), F.col(score).alias("score")).agg(F.count("*").alias("cnt"))
    all_of = Window.partitionBy("group")
    upto = F.sum("cnt").over(all_of.orderBy("score").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumns({"n": F.sum("cnt").over(all_of), "upto": upto, "limbs": limbs(F.col("score"))})

    def holds(place: Column) -> Column:
        return ((F.col("upto") - F.col("cnt") < place) & (place <= F.col("upto"))).cast("int")

    def term(power: int, place: Column, value: Column) -> Column:
        return F.struct(F.lit(power).alias("power"), place.alias("place"), value.alias("value"))

    single = F.transform("limbs", lambda x: term(1, x["place"], x["limb"]))
    products = F.flatten(F.transform("limbs", lambda x: F.transform(
        "limbs", lambda y: term(2, x["place"] + y["place"], x["limb"] * y["limb"]))))
    n = F.col("n")
    terms = ranked.select("group", "n", "score", "cnt", (holds(F.floor((n + 1) / 2)) + holds(F.floor(n / 2) + 1)).alias("middle"),
                          F.explode(F.concat(single, products)).alias("t"))
    sums = terms.groupBy("group", "t.power", "t.place").agg(
        F.first("n").alias("n"), F.min("score").alias("low"), F.max("score").alias("high"),
        whole(F.sum(F.col("t.value").cast("decimal(18,0)") * F.col("cnt").cast("decimal(19,0)"))).alias("total"),
        whole(F.sum(F.col("t.value") * F.col("middle"))).alias("middle"))

    def by_place(power: int, value: str) -> Column:
        entries = F.collect_list(F.when(F.col("power") == power, F.struct("place", value)))
        return F.map_from_entries(entries)

    groups = sums.groupBy("group").agg(
        F.first("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("place").alias("last"),
        by_place(1, "total").alias("total"), by_place(1, "middle").alias("middle"), by_place(2, "total").alias("squares"))
    places = F.sequence(F.lit(0), F.greatest(F.col("last"), F.lit(2)))

    def listed(sums_by_place: str) -> Column:
        return F.transform(places, lambda k: F.coalesce(F.try_element_at(sums_by_place, k), whole(0)))

    lists = groups.select("group", "n", "low", "high", *[listed(c).alias(c) for c in ("total", "middle", "squares")])

    def total_squared(k: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), k), whole(0), lambda before, i: whole(
            before + whole(F.get("total", i) * F.get("total", k - i))))

    # n^2 times the variance
    spread = F.transform("squares", lambda v, k: whole(whole(v * n) - total_squared(k)))
    ready = lists.withColumn("spread", spread)

    def doubled(name: str, factor: int) -> Column:
        return F.transform(name, lambda v: whole(v * factor))

    def single_score(name: str) -> Column:
        return F.bround(F.col(name).cast("string").cast("decimal(38,30)"), 4).cast("decimal(10,4)")

    deviation = F.sqrt(F.greatest(approximate(F.col("spread")), F.lit(0.0))) / n
    return ready.select(
        F.col("group").alias(group), "n",
        nearest(doubled("total", 2), 1, approximate(F.col("total")) / n, lambda t: whole(t * n)).alias("mean"),
        nearest(doubled("middle", 2), 1, approximate(F.col("middle")) / 2, lambda t: whole(t * 2)).alias("median"),
        nearest(doubled("spread", 4), 2, deviation, lambda t: whole(whole(t * t) * whole(n * whole(n)))).alias("deviation"),
        single_score("low").alias("low"), single_score("high").alias("high"))
