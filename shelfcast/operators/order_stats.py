"""Exact order statistics without sorting all rows in one task.

The value at a zero-based position of a sorted column is found by successive histograms:
count rows per coarse bucket (days, whole years of age, ...), keep the bucket that holds the
position, then count per finer bucket inside it only, down to single values. Every histogram
is a map-side-combined aggregate whose size is bounded by the bucket granularity, so only a
few small tables reach the driver and hot values collapse into one count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Level:
    """One histogram level: a bucket key for a value and the value range of a bucket."""

    key: Callable[[Column], Column]
    bounds: Callable[[object], tuple[Column, Column]] | None  # None: the key is the value itself


def _ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


TIMESTAMP_LEVELS = [
    Level(lambda c: F.date_trunc("DAY", c).cast("timestamp_ntz"),
          lambda b: (_ts_literal(b), _ts_literal(b + dt.timedelta(days=1)))),
    Level(lambda c: F.date_trunc("SECOND", c).cast("timestamp_ntz"),
          lambda b: (_ts_literal(b), _ts_literal(b + dt.timedelta(seconds=1)))),
    Level(lambda c: c, None),
]

NUMBER_LEVELS = [
    Level(lambda c: F.floor(c).cast("double"), lambda b: (F.lit(b), F.lit(b + 1.0))),
    Level(lambda c: c, None),
]


def values_at(
    df: DataFrame,
    value: str,
    positions: list[int],
    levels: list[Level],
    weight: str | None = None,
) -> dict[int, object]:
    """Values at zero-based ``positions`` of ``value`` sorted ascending, nulls excluded.

    ``weight`` names a column of row multiplicities (rows of ``df`` are then value counts);
    without it every row counts once. Positions past the last non-null value map to None.
    """
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    base = df.filter(F.col(value).isNotNull())
    # position -> (bucket of the previous level or None, position inside that bucket)
    pending: dict[int, tuple[object, int]] = {p: (None, p) for p in positions}
    bounds_of: dict[object, tuple[Column, Column]] = {}
    found: dict[int, object] = {}
    for level in levels:
        by_bucket: dict[object, list[int]] = {}
        for p, (bucket, _) in pending.items():
            by_bucket.setdefault(bucket, []).append(p)
        next_pending: dict[int, tuple[object, int]] = {}
        next_bounds: dict[object, tuple[Column, Column]] = {}
        for bucket, members in by_bucket.items():
            sub = base
            if bucket is not None:
                lo, hi = bounds_of[bucket]
                sub = sub.filter((F.col(value) >= lo) & (F.col(value) < hi))
            hist = sub.groupBy(level.key(F.col(value)).alias("_b")).agg(w.alias("_w")).orderBy("_b").collect()
            for p in members:
                offset = pending[p][1]
                running = 0
                chosen = None
                for row in hist:
                    if offset < running + row["_w"]:
                        chosen = row["_b"]
                        break
                    running += row["_w"]
                if chosen is None:
                    found[p] = None
                elif level.bounds is None:
                    found[p] = chosen
                else:
                    next_pending[p] = (chosen, offset - running)
                    next_bounds[chosen] = level.bounds(chosen)
        pending, bounds_of = next_pending, next_bounds
        if not pending:
            break
    return found


def exact_median(df: DataFrame, value: str, weight: str | None = None, levels: list[Level] = NUMBER_LEVELS) -> float | None:
    """Exact median of non-null ``value`` (mean of the two middle values for an even count)."""
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    n = df.filter(F.col(value).isNotNull()).agg(w.alias("n")).first()["n"] or 0
    if n == 0:
        return None
    lo, hi = (n - 1) // 2, n // 2
    vals = values_at(df, value, sorted({lo, hi}), levels, weight)
    return (float(vals[lo]) + float(vals[hi])) / 2.0
