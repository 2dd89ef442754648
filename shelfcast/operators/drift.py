"""How far two groups of rows differ in each of many columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import checkpointed


def column_drift(first: DataFrame, second: DataFrame, columns: list[str], decimals: int = 6) -> DataFrame:
    """Per column the groups' means and the largest gap between their cumulative shares.

    Returns feature, first_mean, second_mean and drift (from 0 to 1; the Kolmogorov-Smirnov
    statistic). Values are rounded first and must not be null. Rows are reduced to one count per
    column and value; these are summed up along range partitions of all columns together, so that
    no column is one sorted task.
    """

    def values(rows: DataFrame, group: int) -> DataFrame:
        pairs = [F.struct(F.lit(place).alias("place"), F.round(F.col(name).cast("double"), decimals).alias("value"))
                 for place, name in enumerate(columns)]
        counts = rows.select(F.explode(F.array(*pairs)).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("pair", *(F.when(F.lit(side == group), F.col("n")).otherwise(0).alias(f"n{side}") for side in (0, 1)))

    counts = values(first, 0).unionByName(values(second, 1)).groupBy("pair").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    parts = checkpointed(counts.repartitionByRange("pair").withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("pair.place").alias("place")
    sums = parts.groupBy("part", place).agg(F.sum("n0").alias("sum0"), F.sum("n1").alias("sum1"))
    offsets = sums.select("part", "place", *(F.coalesce(F.sum(f"sum{k}").over(before), F.lit(0)).alias(f"offset{k}") for k in (0, 1)))
    running = Window.partitionBy("part", "place").orderBy("pair").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sums.groupBy("place").agg(F.sum("sum0").alias("total0"), F.sum("sum1").alias("total1"))
    local = parts.select("part", place, "pair", "n0", "n1").withColumns({f"own{k}": F.sum(f"n{k}").over(running) for k in (0, 1)})
    joined = local.join(offsets, ["part", "place"]).join(F.broadcast(totals), "place")
    share = [(F.col(f"offset{k}") + F.col(f"own{k}")) / F.col(f"total{k}") for k in (0, 1)]
    mean = [F.sum(F.col("pair.value") * F.col(f"n{k}")) / F.first(f"total{k}") for k in (0, 1)]
    names = F.element_at(F.array(*(F.lit(name) for name in columns)), F.col("place") + 1)
    return joined.groupBy("place").agg(
        mean[0].alias("first_mean"), mean[1].alias("second_mean"), F.max(F.abs(share[0] - share[1])).alias("drift")
    ).select(names.alias("feature"), "first_mean", "second_mean", "drift")
