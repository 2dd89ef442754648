"""Boilerplate lines: lines that stand on many sites, found with one sketch of sites per line.

Only Spark's own functions are used. Each task folds the sites of a line into a HyperLogLog
sketch before anything is shuffled, so a line on every page of a site costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10
SKETCH_LOG_BUCKETS = 10
# Estimates this close to the limit, in parts of it, are counted exactly: four standard errors.
UNSURE = 0.13
MOST_REMOVED = 0.5


def line_hash(line: Column) -> Column:
    """Hash of a line without white space at its ends."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\x0b")))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines (line, site) that stand on at least `min_sites` different sites."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG_BUCKETS)).alias("sites")
    ).where(F.col("sites") >= min_sites * (1 - UNSURE))
    sure = spread.where(F.col("sites") > min_sites * (1 + UNSURE)).select("line")
    unsure = spread.where(F.col("sites") <= min_sites * (1 + UNSURE)).select("line")
    exact = lines.join(unsure, "line", "left_semi").distinct().groupBy("line").count()
    return sure.unionByName(exact.where(F.col("count") >= min_sites).select("line"))


def remove_widespread_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The documents with boilerplate lines taken out of `text`; every row and column stays.

    A site is the document's `source`; rows without one don't count towards a line's sites. A
    text that would lose more than half of its characters is a copy of a page rather than a page
    with boilerplate, and stays whole. Blank lines, null and empty texts stay as they are, and
    `n_chars`, if there is such a column, follows the new text.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    held = documents.select(row.alias("row"), F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").alias("id"))
    own = documents.where("text is not null").select(
        F.xxhash64("doc_id", "text").alias("key"), F.col("source").alias("site"),
        F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_hash))).alias("line"),
    ).where(F.col("line") != line_hash(F.lit("")))
    common = widespread_lines(own.where("site is not null").select("line", "site"), min_sites)
    found = own.select("key", "line").join(common, "line").groupBy("key").agg(F.collect_set("line").alias("common"))

    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("common", line_hash(line))), "\n")
    cleaned = held.join(found, "key", "left").withColumn("kept", F.when(F.col("common").isNotNull(), kept).otherwise(text))
    cleaned = cleaned.withColumn(
        "kept", F.when(F.length("kept") < (1 - MOST_REMOVED) * F.length(text), text).otherwise(F.col("kept"))
    )
    changed = {"text": F.col("kept")}
    if "n_chars" in documents.columns:
        length = F.length("kept").cast(documents.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("common").isNull(), F.col("row.n_chars")).otherwise(length)
    return cleaned.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in documents.columns))
