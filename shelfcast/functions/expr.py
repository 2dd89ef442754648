"""Column expressions shared by the operators. All are built-in Spark functions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_MIN = 0.0
RATING_MAX = 10.0
# Smoothing of per-key means toward the global mean: weight 1 / (1 + exp(-(n - MIN_COUNT))).
SMOOTHING_MIN_COUNT = 5

# A word is a maximal run of two or more Unicode letters, numeric characters or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def clip(col: Column, lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Limit to [lo, hi]; null stays null (``least``/``greatest`` alone would turn it into lo)."""
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def ratio_or_zero_divisor(num: Column, den: Column) -> Column:
    """num / den with a zero (or negative) divisor replaced by 1."""
    return num.cast("double") / F.greatest(den, F.lit(1)).cast("double")


def smoothing_weight(n: Column, min_count: int = SMOOTHING_MIN_COUNT) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(n.cast("double") - F.lit(float(min_count)))))


def smoothed_mean(mean: Column, n: Column, g: Column, min_count: int = SMOOTHING_MIN_COUNT) -> Column:
    """g * (1 - w) + mean * w: a key's mean shrunk toward g when it has few ratings."""
    w = smoothing_weight(n, min_count)
    return g * (F.lit(1.0) - w) + mean * w


def mean_of(total: Column, n: Column) -> Column:
    """total / n, null when n is 0."""
    return F.when(n > 0, total / n.cast("double"))


def fixed_width(vector: Column, dim: int) -> Column:
    """Cut a float array to ``dim`` values or pad it with zeros; null gives ``dim`` zeros."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    present = F.coalesce(vector, F.array().cast("array<float>"))
    return F.slice(F.concat(present, zeros), 1, dim)


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text, in order; null or blank text gives an empty array."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def unigrams_and_bigrams(tokens: Column) -> Column:
    """The tokens followed by every adjacent pair joined by one space."""
    pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(tokens, 1, pairs), F.slice(tokens, 2, pairs), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return F.concat(tokens, bigrams)


def time_order_key(event_time: Column, row_id: Column) -> Column:
    """Sort key for a reader's history: time ascending, null times last, ties by row position."""
    return F.struct(event_time.isNull().alias("no_time"), event_time.alias("t"), row_id.alias("r"))
