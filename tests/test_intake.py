"""Imported files, cleaned logs and drift on small rows with planted faults."""

import random

import pytest
from pyspark.errors import AnalysisException

from shelfcast.operators.cleaning import count_input_faults, judge_events
from shelfcast.operators.drift import column_drift
from shelfcast.plans import prepare
from shelfcast.plans.intake_jobs import RAW_TABLES, clean_interactions, import_files, kept_interactions
from shelfcast.sources import storage
from shelfcast.sources.tables import read_table

FILES = {
    "interactions": "user_id,book_id,has_read,rating,event_time\n1,10,1,8,2021-01-02 03:04:05.000006\n2,10,1,NaN,\n1,11,0,0,2021-01-03 00:00:00\n",
    "test_pairs": "book_id,user_id\n10,2\n11,1\n",
    "readers": "user_id,gender,age\n1, f,30\n2,,\n",
    "books": 'row_id,book_id,author_id,publication_year,language,publisher,avg_rating\n5,10,7,1999,ru,"A ""B"", C\nD ",7.5\n',
    "book_genres": "book_id,genre_id\n10,1\n10,\n",
    "genres": "genre_id,genre_name\n1,Prose\n",
    "book_descriptions": 'row_id,book_id,description\n1,10,"Two words\n\nand more"\n',
}


@pytest.fixture()
def files(tmp_path):
    for name, text in FILES.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return {name: f"{tmp_path}/{name}.csv" for name in RAW_TABLES}


def test_import_types_numbers_and_replaces_together(spark, tmp_path, files):
    place = f"{tmp_path}/tables"
    folder = import_files(spark, files, place)
    rows = read_table(spark, folder, "interactions").orderBy("row_id").collect()
    assert [(r.row_id, r.user_id, r.rating) for r in rows] == [(1, 1, 8.0), (2, 2, None), (3, 1, 0.0)]
    assert rows[0].event_time.microsecond == 6 and rows[1].event_time is None
    assert read_table(spark, folder, "books").first().publisher == 'A "B", C\nD '
    assert prepare.load_inputs(spark, folder).merged.count() == 5
    with pytest.raises(AnalysisException):
        import_files(spark, {**files, "genres": f"{tmp_path}/missing.csv"}, place)
    assert storage.current_folder(spark, place) == folder
    assert import_files(spark, files, place) == storage.current_folder(spark, place) != folder


def test_every_planted_fault_is_counted(spark, tmp_path, files):
    folder = import_files(spark, files, f"{tmp_path}/tables")
    tables = {name: read_table(spark, folder, name) for name in RAW_TABLES}
    tables["readers"] = tables["readers"].where("user_id = 1").unionByName(tables["readers"].where("user_id = 1"))
    names = ["interactions", "readers", "books", "book_genres", "genres", "book_descriptions"]
    found = {r.rule: (r.checked_rows, r.failing_rows) for r in count_input_faults(*(tables[name] for name in names)).collect()}
    assert found == {
        "repeated_reader": (2, 1), "repeated_book": (1, 0), "repeated_description": (1, 0), "event_without_reader": (3, 1),
        "event_without_book": (3, 1), "link_without_genre": (2, 1), "label_unusable": (2, 1), "label_without_time": (2, 1),
    }


def test_cleaning_kept_rows_again_keeps_them(spark, data_root):
    data_dir = f"{data_root}/odd"
    statuses = clean_interactions(spark, data_dir).groupBy("status").count().collect()
    kept = kept_interactions(spark, data_dir)
    assert {r.status: r["count"] for r in statuses}["kept"] == kept.count() < read_table(spark, data_dir, "interactions").count()
    assert judge_events(kept).where("status <> 'kept'").count() == 0
    assert kept.columns == read_table(spark, data_dir, "interactions").columns
    features = prepare.static_features(spark, data_dir, interactions=kept)
    assert features.where("source = 'train'").select("row_id").distinct().count() == kept.count()


def test_drift_matches_plain_shares(spark):
    rng = random.Random(2)
    groups = [[(rng.choice([0.0, 1.5, 2.0]), rng.gauss(shift, 1)) for _ in range(300 + shift * 100)] for shift in (0, 1)]
    frames = [spark.createDataFrame(group, "a double, b double").repartition(4) for group in groups]
    for row in column_drift(*frames, ["a", "b"]).collect():
        first, second = ([round(r["ab".index(row.feature)], 6) for r in group] for group in groups)
        gaps = [abs(sum(v <= at for v in first) / len(first) - sum(v <= at for v in second) / len(second)) for at in first + second]
        assert row.drift == pytest.approx(max(gaps))
        assert (row.first_mean, row.second_mean) == pytest.approx((sum(first) / len(first), sum(second) / len(second)))
