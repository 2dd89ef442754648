"""Typed scans of the raw inputs (Parquet or headed CSV)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.rows import dense_positions, file_order
from shelfcast.sources.schemas import FLOAT_TYPES, TABLE_SCHEMAS

# Tokens a headed CSV uses for a missing number or date; they become null on read. Text
# columns keep every value as written: an unquoted empty field is null, a quoted "" is empty.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")


def _typed_column(df: DataFrame, name: str, kind: str) -> Column:
    col = F.col(name).cast(kind)
    if kind in FLOAT_TYPES:
        # NaN is not a missing value to Spark's avg/count/coalesce; make it one on ingest.
        col = F.when(F.isnan(col), F.lit(None).cast(kind)).otherwise(col)
    return col.alias(name)


def apply_declared_types(df: DataFrame, table: str, require_all: bool = True) -> DataFrame:
    """Cast the declared columns of ``table`` by name, turning NaN into null; keep the others.

    A missing declared column is an error unless ``require_all`` is false (for tables whose
    format is itself being checked, such as a submitted prediction file).
    """
    declared = dict(TABLE_SCHEMAS[table])
    missing = [name for name in declared if name not in df.columns]
    if missing and require_all:
        raise ValueError(f"{table}: missing declared columns {missing}")
    typed = [_typed_column(df, name, declared[name]) for name in declared if name in df.columns]
    extras = [F.col(name) for name in df.columns if name not in declared]
    return df.select(*typed, *extras)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str, require_all: bool = True) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with the declared types applied."""
    return apply_declared_types(spark.read.parquet(table_path(data_dir, table)), table, require_all)


def read_csv_typed(spark: SparkSession, path: str, table: str, multiline: bool = False, null_value: str = "") -> DataFrame:
    """Read a headed CSV file and apply ``table``'s declared types by column name.

    Every field is read as text first, so a supplied schema is never applied by position, and
    the usual missing-value tokens become null. ``multiline`` is needed for quoted prose with
    line breaks (descriptions); it makes a file unsplittable, so use it only there.
    ``null_value`` is the text written for a missing value; with the default empty field an
    empty text cannot be told from a missing one and both read as null. A file without the declared
    ``row_id`` gets one: the rows' positions in file order.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("nullValue", null_value)
        .csv(path)
    )
    declared = dict(TABLE_SCHEMAS[table])
    unnumbered = "row_id" in declared and "row_id" not in raw.columns
    if unnumbered:
        raw = raw.withColumn("_file_order", file_order())
    cleaned = raw.select(
        *[
            F.col(c) if declared.get(c) == "string" or c == "_file_order" else
            F.when(F.col(c).isin(*CSV_NULL_TOKENS), None).otherwise(F.col(c)).alias(c)
            for c in raw.columns
        ]
    )
    if unnumbered:
        cleaned = dense_positions(cleaned, "_file_order", "row_id").drop("_file_order")
    if "event_time" in declared:
        cleaned = cleaned.withColumn("event_time", F.to_timestamp_ntz(F.col("event_time")))
    return apply_declared_types(cleaned, table)


def read_csv_inferred(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Read a headed CSV file with every column type inferred (used for the genre list)."""
    reader = spark.read.option("header", True).option("escape", '"').option("inferSchema", True)
    return reader.option("nullValue", null_value).csv(path)
