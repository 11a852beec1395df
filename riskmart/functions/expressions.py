"""Column expressions: null tokens, score parsing, match keys, labels, rounding, ids.

Everything here is a composition of built-in ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.schemas import AT_RISK_THRESHOLD, NULL_TOKENS

# A decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column) -> Column:
    """Null when the text is null or exactly one of the missing-value tokens."""
    c = col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def score_text(c: str | Column) -> Column:
    """Score field text with surrounding spaces removed, or null for a token."""
    return F.trim(null_if_token(c))


def score_is_number(c: str | Column) -> Column:
    return score_text(c).rlike(NUMBER_PATTERN)


def parse_score(c: str | Column) -> Column:
    """The score as a double; null for null tokens and for text that is not a number."""
    text = score_text(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def score_non_numeric(c: str | Column) -> Column:
    """True when the field holds text that is neither a null token nor a number."""
    text = score_text(c)
    return F.coalesce(text.isNotNull() & ~text.rlike(NUMBER_PATTERN), F.lit(False))


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(col(c))


def match_key(c: str | Column) -> Column:
    """Comparison key of dimension text: trimmed of spaces, letter case ignored."""
    return F.lower(F.trim(col(c)))


def below(c: str | Column, threshold: float = AT_RISK_THRESHOLD) -> Column:
    """c < threshold, with a null comparing as false."""
    return F.coalesce(col(c) < F.lit(threshold), F.lit(False))


def at_risk_flag(math: str | Column = "math_score", reading: str | Column = "reading_score",
                 threshold: float = AT_RISK_THRESHOLD) -> Column:
    """1 when math or reading is below the threshold, else 0; never null."""
    return F.when(below(math, threshold) | below(reading, threshold), F.lit(1)).otherwise(F.lit(0))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of long integers for a positive divisor."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def round_mean_of_three(total: Column, n: Column) -> Column:
    """Mean of (a + b + c) / 3 rounded half up to two decimals, computed exactly.

    ``total`` is the integer sum of a + b + c over ``n`` rows. The result is
    floor((200 * total + 3 * n) / (6 * n)) / 100 in exact integer arithmetic,
    so no binary rounding of the mean can move it across a half; null when
    n = 0.
    """
    num = F.lit(200).cast("long") * total.cast("long") + F.lit(3).cast("long") * n.cast("long")
    den = F.lit(6).cast("long") * n.cast("long")
    return F.when(n > 0, floor_div(num, den).cast("double") / F.lit(100.0))


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b as a double, 0 when b is 0 or null."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def truncate_to_int(c: str | Column) -> Column:
    """Truncate a double toward zero into an int; null when it does not fit."""
    return col(c).try_cast("int")


def uuid_from(*parts: Column) -> Column:
    """A lower-case UUID-form string derived from the hash of the given values.

    Deterministic, so a retried task produces the same id, and unique for
    distinct inputs in practice (122 bits of SHA-256).
    """
    h = F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal with exactly the given wall-clock value.

    Built from its text, so neither the session nor the Python process time
    zone shifts it; an aware datetime is first converted to UTC.
    """
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
