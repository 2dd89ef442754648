"""The URL models count every example, and give the probabilities of a plain loop over its bytes."""

import math
import pickle
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import url_models as U


def plain_likelihood(examples, url):
    follow = defaultdict(Counter)
    for text in (b"\n" + example.encode() + b"\n" for example in examples):
        for at in range(1, len(text)):
            for order in range(min(U.ORDER, at) + 1):
                follow[text[at - order : at]][text[at]] += 1
    text, total = b"\n" + url.encode() + b"\n", 0.0
    for at in range(1, len(text)):
        chance = 1 / 256
        for order in range(min(U.ORDER, at) + 1):
            seen = follow.get(text[at - order : at])
            if seen:
                chance = (seen[text[at]] + len(seen) * chance) / (seen.total() + len(seen))
        total += math.log(chance)
    return total / (len(text) - 1)


def test_models_match_a_plain_loop(spark):
    sides = {True: ["http://a.org/é1", "http://b.org/12"], False: ["http://bets.com/", "http://win.com/win"]}
    learned = U.learn_runs(spark.createDataFrame([(url, good) for good, urls in sides.items() for url in urls], "url string, good boolean"))
    urls = ["http://a.org/2", "x", "http://win.com/é", None, ""]
    expected = [plain_likelihood(sides[True], url) - plain_likelihood(sides[False], url) if url else 0 for url in urls]
    assert np.allclose(U.differences(learned, urls), expected, atol=0.01)


def test_every_decided_url_teaches(spark):
    pages = spark.range(50_000).select(F.col("id").alias("page_id"), F.concat(
        F.when(F.col("id") % 2 == 0, "http://good.org/").otherwise("http://bad.com/"), F.lpad(F.col("id").cast("string"), 6, "0")
    ).alias("url"))
    examples = pages.select("url", (F.col("page_id") % 2 == 0).alias("good"))
    learned = U.learn_runs(examples)
    # A URL of n bytes has 6 runs that end at each of n + 1 bytes, less 10 that would begin before it.
    assert [learned[good].totals.sum(dtype=float) for good in (True, False)] == [25_000 * (6 * 23 - 10), 25_000 * (6 * 22 - 10)]
    unknown = spark.createDataFrame([(-1, "http://good.net/000002"), (-2, "http://bad.net/000003")], "page_id long, url string")
    judged = U.judge_urls(pages.unionByName(unknown), [("org/", "allow"), ("com/", "block")]).where("page_id < 0")
    assert {row.page_id: row.verdict for row in judged.collect()} == {-1: "allow", -2: "block"}


def test_counts_travel_compressed(spark):
    examples = spark.createDataFrame([("http://a.org/1", True), ("http://bets.com/", False)], "url string, good boolean")
    learned = U.learn_runs(examples)
    sent = pickle.dumps(learned)
    assert len(sent) < 1_000_000
    for side, counts in pickle.loads(sent).items():
        assert all(np.array_equal(found, vars(learned[side])[name]) for name, found in vars(counts).items())
