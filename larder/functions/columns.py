"""Column expressions shared by the cleansing, star-schema and report jobs.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the upstream CSV exports use for "no value". They are the
# default missing-value markers of the pandas CSV reader that produced the
# original deliveries; matching is exact and case-sensitive, with no trimming.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Order category of each eval_set value (compared after lower-casing and
# removing trailing spaces); anything else is category 0, "Unknown".
ORDER_CATEGORIES: tuple[tuple[int, str, str | None], ...] = (
    (0, "Unknown", None),
    (1, "Historical Order (Prior)", "prior"),
    (2, "Latest Order (Train)", "train"),
    (3, "Prediction Target (Test)", "test"),
)

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent, and nothing after it, not even a newline. Rejects inf, nan, 1d, hex and blanks.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# What the values of a text column are, from no values to any text.
KINDS = ("empty", "integer", "decimal", "text")

# Default weekend days for the current schema (Sunday is 0) and for the
# earlier schema, which treated Sunday and Monday as the weekend.
WEEKEND_DAYS = (0, 6)
WEEKEND_DAYS_V1 = (0, 1)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column) -> Column:
    """NULL when the text is exactly one of ``NULL_TOKENS``, else the text."""
    c = col_of(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def cut(c: str | Column, length: int) -> Column:
    """The first ``length`` characters (Unicode code points, not bytes)."""
    return F.substring(col_of(c), 1, length)


def clean_text(c: str | Column, length: int) -> Column:
    """NULL tokens to NULL, then cut to ``length`` characters."""
    return cut(null_tokens(c), length)


def is_decimal(c: str | Column) -> Column:
    """True when the text, trimmed of spaces, is a finite decimal number."""
    return F.trim(col_of(c)).rlike(DECIMAL_PATTERN)


def value_kind(c: str | Column) -> Column:
    """Place in ``KINDS`` of one text, trimmed of spaces; NULL for NULL. A column's kind is the highest of its values."""
    c = F.trim(col_of(c))
    decimal = c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), 1).when(decimal, 2).when(c.isNotNull(), 3)


def parse_gap(c: str | Column) -> Column:
    """Day gap text to double; anything that is not a finite decimal is NULL.

    ``try_cast`` alone would accept ``nan``, ``inf`` and ``1d``, so the text
    must first match ``DECIMAL_PATTERN``; exponents that overflow to infinity
    are turned into NULL as well.
    """
    c = col_of(c)
    value = F.when(is_decimal(c), F.trim(c).try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def category_key(c: str | Column) -> Column:
    """eval_set folded for comparison: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(col_of(c)))


def order_category_id(eval_set: str | Column) -> Column:
    """prior 1, train 2, test 3; anything else, NULL included, 0."""
    key = category_key(eval_set)
    return (
        F.when(key == "prior", F.lit(1))
        .when(key == "train", F.lit(2))
        .when(key == "test", F.lit(3))
        .otherwise(F.lit(0))
        .cast("smallint")
    )


def time_slot_id(dow: str | Column = "order_dow", hour: str | Column = "order_hour_of_day") -> Column:
    """Weekly slot key: weekday * 100 + hour, as smallint."""
    return (col_of(dow).cast("int") * 100 + col_of(hour).cast("int")).cast("smallint")


def day_type(dow: str | Column = "order_dow", weekend_days: Iterable[int] = WEEKEND_DAYS) -> Column:
    return F.when(col_of(dow).isin(*list(weekend_days)), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def time_of_day_name(hour: str | Column = "order_hour_of_day") -> Column:
    """Morning 6-11, Afternoon 12-17, Evening 18-22 (inclusive), else Night."""
    h = col_of(hour)
    return (
        F.when(h.between(6, 11), F.lit("Morning"))
        .when(h.between(12, 17), F.lit("Afternoon"))
        .when(h.between(18, 22), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    d = col_of(denominator)
    return F.when(d != 0, col_of(numerator).cast("double") / d.cast("double"))
