"""Jobs that take raw inputs in: import of text files, checks and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import cleaning as C
from shelfcast.plans.prepare import dataset_key
from shelfcast.session import fixed_folder
from shelfcast.sources import storage
from shelfcast.sources.schemas import TABLE_SCHEMAS, schema_ddl
from shelfcast.sources.tables import read_csv_typed, read_table, table_path

RAW_TABLES = ["interactions", "test_pairs", "readers", "books", "book_genres", "genres", "book_descriptions"]


def import_files(spark: SparkSession, files: dict[str, str], place: str, null_value: str = "") -> str:
    """Load headed comma-separated files as typed tables that replace the earlier import together.

    `files` maps each of `RAW_TABLES` to a path. A missing file is an error and leaves the earlier
    import in place. Files without a `row_id` column get one in file order. Returns the folder of
    the stored tables, from which every job of this library runs; no text vectors are cached yet.
    """

    def write(folder: str) -> None:
        for name in RAW_TABLES:
            has_text = any(kind == "string" for _, kind in TABLE_SCHEMAS[name])
            table = read_csv_typed(spark, files[name], name, multiline=has_text, null_value=null_value)
            table.write.parquet(table_path(folder, name))
        spark.createDataFrame([], schema_ddl("book_vectors")).write.parquet(table_path(folder, "book_vectors"))

    return storage.publish(spark, place, write)


def column_profile(spark: SparkSession, data_dir: str, tables: list[str] = RAW_TABLES) -> DataFrame:
    """Rows, nulls and different non-null values of every column of the tables."""
    profiles = None
    for name in tables:
        table = read_table(spark, data_dir, name)
        columns = [F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"), F.count_distinct(column).alias("distinct_count"),
        ) for column in table.columns]
        profile = table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
        profiles = profile if profiles is None else profiles.unionByName(profile)
    return profiles


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count FROM (SELECT "
    + (f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END" if kind == "double" else column) + f" AS v FROM {table})"
    for table in RAW_TABLES for column, kind in TABLE_SCHEMAS[table]
)


def check_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of the raw tables break each of eight rules that preparation passes over."""
    names = ["interactions", "readers", "books", "book_genres", "genres", "book_descriptions"]
    return C.count_input_faults(*(read_table(spark, data_dir, name) for name in names))


def _unmatched_sql(rule: str, table: str, key: str, known: str) -> str:
    failing = f"count(*) FILTER ({key} IS NULL OR {key} NOT IN (SELECT {key} FROM {known} WHERE {key} IS NOT NULL))"
    return f"SELECT '{rule}' AS rule, count(*) AS checked_rows, {failing} AS failing_rows FROM {table}"


def _repeated_sql(rule: str, table: str, key: str) -> str:
    return f"SELECT '{rule}', count(*), count(*) - count(DISTINCT {key}) FROM {table}"


CHECK_RAW_INPUTS_SQL = " UNION ALL ".join([
    _unmatched_sql("event_without_reader", "interactions", "user_id", "readers"),
    _unmatched_sql("event_without_book", "interactions", "book_id", "books"),
    _unmatched_sql("link_without_genre", "book_genres", "genre_id", "genres"),
    _repeated_sql("repeated_reader", "readers", "user_id"),
    _repeated_sql("repeated_book", "books", "book_id"),
    _repeated_sql("repeated_description", "book_descriptions", "book_id"),
    """SELECT 'label_unusable', count(*), count(*) FILTER (rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 10)
    FROM interactions WHERE has_read = 1""",
    "SELECT 'label_without_time', count(*), count(*) FILTER (event_time IS NULL) FROM interactions WHERE has_read = 1",
])


def cleaned_place(spark: SparkSession, data_dir: str) -> str:
    return fixed_folder(spark, f"cleaned-{dataset_key(data_dir)}")


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every interaction row; the rows are stored split by status.

    `kept_interactions` reads the kept rows, which `prepare_features` takes instead of the log.
    """
    judged = C.judge_events(read_table(spark, data_dir, "interactions"))
    place = cleaned_place(spark, data_dir)
    storage.write_partitioned(judged, place, "status")
    return storage.read_table_at(spark, place, ["row_id", "status", "original_row_id"])


def kept_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction log as `clean_interactions` left it."""
    rows = storage.read_table_at(spark, cleaned_place(spark, data_dir))
    return rows.where(F.col("status") == C.KEPT).drop("status", "original_row_id")


CLEAN_INTERACTIONS_SQL = """
WITH typed AS (
    SELECT row_id, has_read, event_time, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
           min(row_id) OVER (PARTITION BY user_id, book_id, has_read, CASE WHEN isnan(rating) THEN NULL ELSE rating END, event_time) AS f
    FROM interactions
)
SELECT row_id, CASE WHEN f < row_id THEN 'repeated'
                    WHEN has_read = 1 AND (rating IS NULL OR rating < 0 OR rating > 10) THEN 'label_unusable'
                    WHEN has_read = 1 AND event_time IS NULL THEN 'label_without_time' ELSE 'kept' END AS status,
       CASE WHEN f < row_id THEN f END AS original_row_id
FROM typed
"""
