"""SQL fragments shared by the reference SQL of the queries (DuckDB dialect).

The reference SQL states what a query returns over tables registered under
their own names; the tests run it in DuckDB and compare with the Spark job.
"""

# Strip leading and trailing Unicode white space and U+001C..U+001F.
_EDGES = r"^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{_EDGES}', '', 'g')"


def label_sql(expr: str) -> str:
    return f"lower({strip_sql(expr)})"


def percent_sql(expr: str) -> str:
    """Two-decimal, half-up text of a double, as its shortest decimal form rounds."""
    return (f"CAST(CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,17)), 2) AS DECIMAL(5,2)) "
            f"AS VARCHAR) || '%'")


CURRENT_TWEETS_SQL = """
SELECT tweet_id, arg_max({'airline': airline, 'sentiment': airline_sentiment,
                         'reason': negative_reason, 'text': text}, crawled_at) AS t
FROM tweets GROUP BY tweet_id
"""
