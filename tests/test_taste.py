"""Taste vectors beat the mean rating, and suggestions are the best of all books never met."""

from collections import defaultdict

import numpy as np
import pytest

from shelfcast.operators import taste as T
from shelfcast.operators.rows import labelled_rows


@pytest.mark.parametrize("per_block", [4, 1000])
def test_suggestions_match_a_full_search(spark, monkeypatch, per_block):
    monkeypatch.setattr(T, "BOOKS_PER_BLOCK", per_block)
    monkeypatch.setattr(T, "READERS_PER_PART", 7)
    rng = np.random.default_rng(1)
    readers = {2**40 + n: rng.integers(-2, 3, 3).astype(float) for n in range(20)}
    books = {n * 3: rng.integers(-2, 3, 3).astype(float) for n in range(15)}
    met = [(user, book) for user in readers for book in [*books, 1000] if rng.random() < 0.5] * 2
    taste = T.TasteVectors(5.0, *(
        spark.createDataFrame([(key, vector.tolist()) for key, vector in own.items()], f"{name} long, vector array<double>")
        for name, own in (("user_id", readers), ("book_id", books))
    ))
    found = defaultdict(list)
    for row in T.best_unmet(taste, spark.createDataFrame(met, "user_id long, book_id long"), 5).orderBy("position").collect():
        found[row.user_id].append((row.position, row.book_id, row.score))
    for user, vector in readers.items():
        open_books = sorted((-float(vector @ own), book) for book, own in books.items() if (user, book) not in met)
        assert found[user] == [(place, book, 5.0 - score) for place, (score, book) in enumerate(open_books[:5], start=1)]


def test_readers_meet_only_blocks_that_could_hold_a_better_book(spark, monkeypatch):
    monkeypatch.setattr(T, "BOOKS_PER_BLOCK", 10)
    asked, search = [], T.best_in_blocks
    monkeypatch.setattr(T, "best_in_blocks", lambda rows, *rest: asked.append(rows.count()) or search(rows, *rest))
    readers = spark.createDataFrame([(user, [0.5, 1.0, 0.1]) for user in range(30)], "user_id long, vector array<double>")
    books = spark.createDataFrame([(book, [1.0, book / 10, 0.1]) for book in range(100)], "book_id long, vector array<double>")
    # The last reader has met the whole first block, so it goes on to the others.
    met = spark.createDataFrame([(29, book) for book in range(90, 100)], "user_id long, book_id long")
    found = T.best_unmet(T.TasteVectors(5.0, readers, books), met, 3).collect()
    assert {(r.user_id, r.position, r.book_id) for r in found} == {
        (user, place, (90 if user == 29 else 100) - place) for user in range(30) for place in (1, 2, 3)
    }
    assert asked == [30, 9]
