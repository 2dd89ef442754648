"""Time split of the labelled history: cutoff at a ratio, sides, and checks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.order_stats import TIMESTAMP_LEVELS, _ts_literal, values_at

DEFAULT_RATIO = 0.8
TRAIN = "train"
VALIDATION = "validation"


def split_position(n: int, ratio: float) -> int:
    """Zero-based position of the cutoff: floor(n * ratio) in double precision."""
    if not 0 < ratio < 1:
        raise ValueError(f"ratio must lie strictly between 0 and 1, got {ratio}")
    return int(math.floor(float(n) * float(ratio)))


def cutoff_from_ratio(history: DataFrame, ratio: float = DEFAULT_RATIO, time_col: str = "event_time") -> dict:
    """The time at position floor(n * ratio) of all history rows sorted by time, nulls last.

    ``n`` counts null times too; a position among them gives a null cutoff. Returns
    ``{"cutoff", "n", "position"}``.
    """
    if time_col not in history.columns:
        raise ValueError(f"time column '{time_col}' not found")
    counts = history.agg(F.count(F.lit(1)).alias("n"), F.count(time_col).alias("timed")).first()
    n, timed = counts["n"], counts["timed"]
    position = split_position(n, ratio)
    cutoff = None
    if position < timed:
        cutoff = values_at(history, time_col, [position], TIMESTAMP_LEVELS)[position]
    return {"cutoff": cutoff, "n": n, "position": position}


def cutoff_literal(cutoff) -> Column:
    return _ts_literal(cutoff) if cutoff is not None else F.lit(None).cast("timestamp_ntz")


def approximate_cutoff(history: DataFrame, ratio: float = DEFAULT_RATIO, accuracy: int = 10_000, time_col: str = "event_time") -> DataFrame:
    """A time whose rank lies within about n / accuracy of ``ratio * n`` (one streaming sketch
    pass instead of exact histograms). One row: ``cutoff`` and the exact count ``m``."""
    timed = history.filter(F.col(time_col).isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col(time_col))
    agg = timed.agg(F.percentile_approx(micros, ratio, accuracy).alias("_us"), F.count(F.lit(1)).alias("m"))
    return agg.select(F.timestamp_add("MICROSECOND", F.col("_us"), epoch).alias("cutoff"), F.col("m"))


def assign_sides(history: DataFrame, cutoff: Column, time_col: str = "event_time") -> DataFrame:
    """Add ``side``: 'train' for time <= cutoff (ties go to train), else 'validation'.
    Rows with a null time are on neither side and are dropped."""
    if time_col not in history.columns:
        raise ValueError(f"time column '{time_col}' not found")
    side = F.when(F.col(time_col) <= cutoff, F.lit(TRAIN)).when(F.col(time_col) > cutoff, F.lit(VALIDATION))
    return history.withColumn("side", side).filter(F.col("side").isNotNull())


def audit_sides(sided: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One row: rows per side, latest train time, earliest validation time and whether
    validation lies strictly after training."""
    is_train = F.col("side") == TRAIN
    is_val = F.col("side") == VALIDATION
    agg = sided.agg(
        F.count(F.when(is_train, 1)).alias("train_rows"),
        F.count(F.when(is_val, 1)).alias("validation_rows"),
        F.max(F.when(is_train, F.col(time_col))).alias("train_max_time"),
        F.min(F.when(is_val, F.col(time_col))).alias("validation_min_time"),
    )
    return agg.withColumn("ordered", F.coalesce(F.col("validation_min_time") > F.col("train_max_time"), F.lit(False)))


def require_both_sides(sided: DataFrame) -> dict:
    """Fail when either side is empty or the sides overlap in time; return the audit row."""
    audit = audit_sides(sided).first().asDict()
    if audit["train_rows"] == 0:
        raise ValueError("time split: no rows on or before the cutoff")
    if audit["validation_rows"] == 0:
        raise ValueError("time split: no rows after the cutoff")
    if not audit["ordered"]:
        raise ValueError("time split: validation does not lie strictly after training")
    return audit
