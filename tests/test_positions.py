"""Dense positions over many partitions, and history features with all their columns."""

import pytest
from shelfcast.operators.impute import LAST_RESORT_COLUMNS
from shelfcast.operators.rows import dense_positions
from shelfcast.plans import table_jobs


def test_all_last_resort_columns_are_filled(spark, data_root):
    found = table_jobs.impute_history_features(spark, f"{data_root}/sf0.001")
    assert set(LAST_RESORT_COLUMNS) <= set(found.columns)
    assert found.where(" or ".join(f"{name} is null" for name in LAST_RESORT_COLUMNS)).count() == 0
