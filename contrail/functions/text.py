"""String cleaning, parsing and formatting as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers recognised in uploaded files: the empty field and the
# default NA strings of the pandas CSV reader, compared exactly.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The characters Python's str.strip removes: Unicode white space and the
# separators U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
    "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"
_EDGE_SPACE = rf"\A{_WS_CLASS}+|{_WS_CLASS}+\z"
_WHOLE_NUMBER = r"\A[+-]?[0-9]+(\.0*)?\z"
_INTEGER_LITERAL = r"\A[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_LINE_BREAKS = r"[\t\r\n]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; inner spaces stay.

    The regular expression only runs when the first or last character is
    white space, which a set lookup decides; most values skip it.
    """
    c = _col(c)
    edges = F.substring(c, 1, 1).isin(*WHITESPACE) | F.substring(c, -1, 1).isin(*WHITESPACE)
    return F.when(edges, F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)


def strip_once(c: Column | str) -> Column:
    """``strip`` for nested expressions: one regular expression, input used once."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def norm_label(c: Column | str) -> Column:
    """Trimmed and lower-cased label, for comparing sentiments."""
    return F.lower(strip(c))


def is_blank(c: Column | str) -> Column:
    """True for null or a value that is empty after stripping."""
    c = _col(c)
    return c.isNull() | (strip(c) == "")


def null_if_missing(c: Column | str) -> Column:
    """Null for the empty field and the missing-value markers; else unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def clean_value(c: Column | str) -> Column:
    """Drop every double quote, then strip white space (null stays null).

    Written as two chained replacements that each use their input once, so
    nesting it inside lookups keeps expressions (and generated code) small.
    """
    return F.regexp_replace(F.regexp_replace(_col(c), '"', ""), _EDGE_SPACE, "")


def is_whole_number(c: Column | str) -> Column:
    """Optional sign, digits, optionally a point followed only by zeros."""
    return _col(c).rlike(_WHOLE_NUMBER)


def is_integer_literal(c: Column | str) -> Column:
    return _col(c).rlike(_INTEGER_LITERAL)


def is_decimal_number(c: Column | str) -> Column:
    """Optional sign, digits, optional fraction and exponent."""
    return _col(c).rlike(_DECIMAL_NUMBER)


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """The integer a whole-number text denotes; null if it is not one or overflows."""
    c = _col(c)
    digits = F.regexp_extract(c, r"\A([+-]?[0-9]+)", 1)
    return F.when(is_whole_number(c), digits.try_cast(type_name))


def _fixed_point(text: Column) -> Column:
    """A decimal text with at most 18 places and no exponent, for casting before it is rounded to fewer places.

    If any digit is lost, the last place is 1, so a number just beyond a rounding half stays beyond it.
    """
    zeros = 60  # more than any number that fits can need

    def first(pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1)

    whole = first(r"\A[+-]?([0-9]*)")
    digits = F.concat(whole, first(r"\.([0-9]*)"))
    exponent = first(r"[eE]([+-]?[0-9]+)\z")
    power = F.when(exponent == "", 0).otherwise(F.coalesce(
        exponent.try_cast("int"), F.when(exponent.startswith("-"), -10**6).otherwise(10**6)))
    point = F.length(whole) + F.greatest(F.lit(-10**6), F.least(F.lit(10**6), power))
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(F.lit(0), F.least(F.lit(zeros), -point))), digits,
                      F.repeat(F.lit("0"), F.greatest(F.lit(0), F.least(F.lit(zeros), point - F.length(digits)))))
    places = F.substr(padded, F.greatest(F.lit(0), point) + 1)
    lost = F.when(F.substr(places, F.lit(18)).rlike("[1-9]"), "1").otherwise("0")
    return F.concat(first(r"\A([+-]?)"), F.lit("0"), F.substr(padded, F.lit(1), F.greatest(F.lit(0), point)), F.lit("."),
                    F.rpad(F.substr(places, F.lit(1), F.lit(17)), 17, "0"), lost)


def decimal_4(c: Column | str) -> Column:
    """A decimal text rounded half-even to four places as decimal(10,4), decided on all its digits."""
    def rounded(text: Column) -> Column:
        short = text.rlike(r"\A[+-]?[0-9]*\.?[0-9]{0,18}\z")  # as most numbers are; exact as it is
        exact = F.when(short, text).otherwise(_fixed_point(text)).try_cast("decimal(38,18)")
        return F.when(is_decimal_number(text), F.bround(exact, 4).try_cast("decimal(10,4)"))

    return F.element_at(F.transform(F.array(_col(c)), rounded), 1)  # works the text out once


def flatten_text(c: Column | str) -> Column:
    """Runs of tabs and line breaks become one space, then the edges are stripped."""
    return strip(F.regexp_replace(_col(c), _LINE_BREAKS, " "))


def percent_text(c: Column | str) -> Column:
    """A percentage rounded half-up to two decimals with a '%' sign: 3.125 -> '3.13%'."""
    return F.concat(_col(c).cast("decimal(5,2)").cast("string"), F.lit("%"))


def has_line_break_or_tab(c: Column | str) -> Column:
    return _col(c).rlike(r"[\t\r\n]")
