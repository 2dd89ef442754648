"""Declared column types of the raw inputs.

Types are applied by column name, so extra columns pass through and column order does not
matter. Ratings, ages and years are computed in double precision.
"""

from __future__ import annotations

# table name -> ordered (column, Spark SQL type) pairs
TABLE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "interactions": [
        ("row_id", "bigint"),
        ("user_id", "bigint"),
        ("book_id", "bigint"),
        ("has_read", "int"),
        ("rating", "double"),
        ("event_time", "timestamp_ntz"),
    ],
    "readers": [("user_id", "bigint"), ("gender", "string"), ("age", "double")],
    "books": [
        ("row_id", "bigint"),
        ("book_id", "bigint"),
        ("author_id", "bigint"),
        ("publication_year", "double"),
        ("language", "string"),
        ("publisher", "string"),
        ("avg_rating", "double"),
    ],
    "genres": [("genre_id", "int"), ("genre_name", "string")],
    "book_genres": [("book_id", "bigint"), ("genre_id", "smallint")],
    "book_descriptions": [("row_id", "bigint"), ("book_id", "bigint"), ("description", "string")],
    "book_vectors": [("book_id", "bigint"), ("vector", "array<float>")],
    "test_pairs": [("row_id", "bigint"), ("user_id", "bigint"), ("book_id", "bigint")],
    "solution": [("user_id", "bigint"), ("book_id", "bigint"), ("rating", "double"), ("stage", "string")],
    "submissions": [
        ("row_id", "bigint"),
        ("user_id", "bigint"),
        ("book_id", "bigint"),
        ("rating_predict", "double"),
    ],
}

FLOAT_TYPES = {"float", "double"}


def schema_ddl(table: str) -> str:
    """The declared columns of ``table`` as a DDL string, for readers that need a schema."""
    return ", ".join(f"{name} {kind}" for name, kind in TABLE_SCHEMAS[table])
