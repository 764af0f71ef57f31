"""Task summaries on small invented tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from contrail.operators import summaries

T0 = dt.datetime(2026, 2, 20, 12, 0)
TWEET = ("tweet_id long, airline string, airline_sentiment string, negative_reason string, "
         "crawled_at timestamp")
JUDGMENT = "judgment_id long, channel string, trust double, country string"


def test_latest_crawl_decides_and_copies_count_once(spark):
    rows = [
        (1, "Kestrel Air", "negative", "late", T0),
        (1, "Kestrel Air", "negative", "late", T0),              # exact copy
        (1, "Corvid Air", " Negative ", " lost_bag ", T0 + dt.timedelta(hours=1)),  # re-crawl wins
        (2, "Kestrel Air", "neutral", None, T0),
        (3, None, "negative", "late", T0),
    ]
    tweets = spark.createDataFrame(rows, TWEET)
    counts = {r.airline: r["count"] for r in summaries.airline_counts(tweets).collect()}
    assert counts == {"Corvid Air": 1, "Kestrel Air": 1}
    reasons = [tuple(r) for r in summaries.reason_counts(tweets).collect()]
    assert reasons == [("Corvid Air", "lost_bag", 1)]


def test_top_reasons_break_ties_by_reason(spark):
    rows = [(i, "Wren", "negative", reason, T0) for i, reason in enumerate("fedcba")]
    top = summaries.top_reasons(spark.createDataFrame(rows, TWEET)).orderBy("rank").collect()
    assert [(r.reason, r.rank) for r in top] == [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5)]


def test_country_codes_fold_case_and_rank_without_gaps(spark):
    rows = [(1, "c", 0.9, " nzl "), (2, "c", 0.9, "NZL"), (2, "c", 0.9, "NZL"), (3, "c", 0.9, "arg"),
            (4, "c", 0.9, ""), (5, "c", 0.9, None), (6, "c", 0.9, "BRA")]
    got = summaries.country_counts(spark.createDataFrame(rows, JUDGMENT)).orderBy("position").collect()
    assert [tuple(r) for r in got] == [("NZL", 2, 1), ("ARG", 1, 2), ("BRA", 1, 3)]


def _trust(spark, values, channel="c"):
    rows = [(i, channel, v, "NZL") for i, v in enumerate(values)]
    return summaries.channel_trust(spark.createDataFrame(rows, JUDGMENT)).collect()[0]


def test_channel_trust_statistics(spark):
    r = _trust(spark, [0.7, 0.8, 0.9, 1.0])
    assert (r.mean_trust_score, r.median_trust_score, r.standard_deviation, r.sample_size) == (
        Decimal("0.8500"), Decimal("0.8500"), Decimal("0.1118"), 4)
    r = _trust(spark, [0.7, 1.0, 1.0, 1.0])
    assert (r.mean_trust_score, r.standard_deviation) == (Decimal("0.9250"), Decimal("0.1299"))


def test_channel_trust_rounds_halves_to_even(spark):
    # middle values 0.9018 and 0.9019 average to 0.90185, which rounds to 0.9018
    r = _trust(spark, [0.9018, 0.9019])
    assert r.median_trust_score == Decimal("0.9018")
    assert r.mean_trust_score == Decimal("0.9018")
    # deviation of {0.8, 0.8001} is exactly 0.00005, which rounds to 0.0000
    assert _trust(spark, [0.8, 0.8001]).standard_deviation == Decimal("0.0000")


def test_channel_trust_drops_bad_rows_and_takes_fine_scores(spark):
    rows = [(1, "c", None, "X"), (2, "c", 1.5, "X"), (3, None, 0.9, "X"), (4, "c", 0.5, "X"),
            (4, "c", 0.5, "X")]
    got = summaries.channel_trust(spark.createDataFrame(rows, JUDGMENT)).collect()
    assert [(r.channel, r.sample_size, r.min_score) for r in got] == [("c", 1, Decimal("0.5000"))]
    r = _trust(spark, [0.12341, 0.12342, 0.5])
    assert r.median_trust_score == Decimal("0.1234")
    assert r.max_score == Decimal("0.5000")


def test_channel_trust_is_exact_for_scores_of_any_length(spark):
    # the mean of each pair is a rounding half with five or more decimals
    for values, mean in (([0.12345], "0.1234"), ([0.12355], "0.1236"), ([0.1, 0.0001, 0.00005], "0.0334"),
                         ([0.12344, 0.12346], "0.1234"), ([0.123449999999, 0.123450000001], "0.1234"),
                         ([0.12345, 1e-300], "0.0617"), ([0.1, 0.0001 + 1e-17], "0.0501"), ([0.0, 0.0001], "0.0000"),
                         ([1e-300, 0.0001], "0.0001")):
        assert _trust(spark, values).mean_trust_score == Decimal(mean), values


def test_channel_trust_equals_fractions_of_random_scores(spark):
    draw = random.Random(4)
    for size in (1, 2, 501):
        values = [round(draw.random(), draw.randint(1, 17)) * 10.0 ** -draw.choice([0, 0, 3, 40]) for _ in range(size)]
        exact = sorted(Fraction(repr(v)) for v in values)
        mean = sum(exact) / size
        variance = sum((x - mean) ** 2 for x in exact) / size
        r = _trust(spark, values)
        assert r.mean_trust_score == round(mean * 10_000) / Decimal(10_000)
        assert r.median_trust_score == round((exact[(size - 1) // 2] + exact[size // 2]) * 5_000) / Decimal(10_000)
        # the rounded root lies within half a step of the true one
        step = Fraction(1, 20_000)
        assert max(Fraction(r.standard_deviation) - step, 0) ** 2 <= variance <= (Fraction(r.standard_deviation) + step) ** 2
