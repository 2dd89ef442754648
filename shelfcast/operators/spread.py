"""Lookups by keys that are unevenly spread over the rows.

A join by shuffle sends all rows of a key to one task. Adaptive execution splits such tasks only
when both sides are plain tables, not when one side is an aggregate on the same key, as statistics
and deduplicated catalogues are. So the keys that hold more than one task's share of the rows are
found first (there can't be more of them than tasks), and their rows are dealt over several tasks,
each with its own copy of the key's lookup row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_TASKS = 10_000
# Keys that are looked at, at least: a large table is dealt into more tasks than there are shuffle partitions.
LISTED_KEYS = 4_000
# Parts of a heavy key per task that it should fill: hashing deals many small parts more evenly.
PARTS_PER_TASK = 4
# Rows of a task whose lookup makes narrow rows wide: about 200 MB at 1 KB a row.
WIDE_ROWS_PER_TASK = 200_000


@dataclass
class HeavyKeys:
    """Per column, the values whose rows are dealt out in parts: number of parts -> values."""

    tasks: int
    shares: dict[str, dict[int, list]] = field(default_factory=dict)
    rows: int = 0

    def copies(self, column: str) -> Column:
        """How many parts the rows of a value are dealt into."""
        copies = F.lit(1)
        for number, values in self.shares.get(column, {}).items():
            known = [value for value in values if value is not None]
            copies = F.when(F.col(column).isin(known), F.lit(number)).otherwise(copies)
            if len(known) < len(values):
                copies = F.when(F.col(column).isNull(), F.lit(number)).otherwise(copies)
        return copies


def heavy_keys(rows: DataFrame, *columns: str) -> HeavyKeys:
    """The values of each column that more rows have than a task should get.

    One pass with a frequent-items sketch per column; no key is shuffled. An estimate that is off
    changes how evenly a later join is dealt, never its result.
    """
    tasks = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_TASKS)
    most = max(tasks, LISTED_KEYS)
    sketches = [F.expr(f"approx_top_k(`{name}`, {most}, {10 * most})").alias(name) for name in columns]
    found = rows.agg(F.count(F.lit(1)).alias("_rows"), *sketches).first()
    # A large table has more tasks than partitions, so that each gets a bounded share. There, several
    # common keys can meet in one task, so keys of less than a share are dealt out too.
    pieces = min(-(-found["_rows"] // WIDE_ROWS_PER_TASK), most)
    whole_parts = PARTS_PER_TASK if pieces <= tasks else 1
    tasks = max(tasks, pieces)
    heavy = HeavyKeys(tasks, rows=found["_rows"])
    for name in columns:
        shares = heavy.shares[name] = {}
        for value, count in found[name]:
            needed = -(-count * tasks * PARTS_PER_TASK // found["_rows"])
            if needed > whole_parts:
                shares.setdefault(1 << (needed - 1).bit_length(), []).append(value)
    return heavy


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, heavy: HeavyKeys, by: str = "row_id", wide: bool = False
) -> DataFrame:
    """`rows` left-joined with `lookup` on `key`, the rows of heavy keys dealt by a hash of `by`.

    Spark sizes a join's tasks by what they read. If `lookup` is so `wide` that rows grow many times
    over, tasks get a bounded number of rows instead, so that a later sort of them stays small.
    """
    keys = [key]
    if heavy.shares.get(key):
        keys.append("_copy")
        rows = rows.withColumn("_copy", F.pmod(F.xxhash64(by), heavy.copies(key)).cast("int"))
        lookup = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0), heavy.copies(key) - 1)))
    pieces = -(-heavy.rows // WIDE_ROWS_PER_TASK)
    if wide and pieces > rows.sparkSession.sparkContext.defaultParallelism:
        rows = rows.repartition(max(pieces, heavy.tasks), *keys)
    return rows.join(lookup, keys, "left").drop("_copy")
