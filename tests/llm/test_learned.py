"""Learned operators: held-out accuracy, recall against all rows, and odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus import ODD_ROWS, documents, near_copies
from shelfcast.llm import neighbours, toxicity
from shelfcast.llm.line_spread import remove_widespread_lines
from shelfcast.llm.neighbours import nearest_neighbours
from shelfcast.llm.private_spans import MAY_GAIN, base_spans, find_spans, learn_tagger, mask_documents, tagged_spans


@pytest.fixture(scope="module")
def insulted():
    """Made-up texts for the test; a third holds one of two made-up insults."""
    rng = random.Random(4)
    rows, labels = [], []
    for doc_id in range(900):
        words = near_copies(doc_id, groups=1, copies=1, words=(20, 80))[0].split()
        toxic = doc_id % 3 == 0
        if toxic:
            words[rng.randrange(len(words)) :] += rng.choices(["zounderkite", "gobermouch"], k=2)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, 1, int(toxic)))
    return rows, labels


def test_toxicity_on_held_out_rows(spark, insulted):
    rows, labels = insulted
    marks = spark.createDataFrame(labels + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows + ODD_ROWS)
    model = toxicity.learn_toxicity(docs, marks)
    found = toxicity.score_documents(docs, model).collect()
    assert len(found) == len(rows + ODD_ROWS) and all(0 <= row.score <= 1 for row in found)
    held = [row for row in found if row.held_out and row.doc_id is not None and row.doc_id < 900]
    assert len(held) > 100 and np.mean([row.predicted == (row.doc_id % 3 == 0) for row in held]) > 0.97
    assert toxicity.harmless_documents(docs, model).count() == sum(row.predicted == 0 for row in found)


def test_maximal_segments_match_all_runs():
    def plain(scores, start=0):
        """The best run, then the best ones on both sides of it."""
        runs = [(sum(scores[a:b]), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best = max(runs, default=(0, 0, 0), key=lambda run: (run[0], -(run[2] + run[1])))
        if best[0] <= 0:
            return []
        a, b = -best[1], best[2]
        return plain(scores[:a], start) + [(best[0], start + a, start + b - 1)] + plain(scores[b:], start + b)

    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-1, -1, rng.randint(1, 9) + rng.random()]) for _ in range(rng.randint(0, 14))]
        found = toxicity.maximal_segments([(k, s) for k, s in enumerate(scores) if s > 0], -1)
        assert [f[1:] for f in found] == [p[1:] for p in plain(scores)]
        assert np.allclose([f[0] for f in found], [p[0] for p in plain(scores)])


def test_widespread_lines(spark):
    own = "long enough to be most of the text"
    rows = [(k, f"line {k} {own}\n  shared footer \nnearly {k // 2}\nand more", "en", f"site{k % 12}") for k in range(24)]
    expected = [(k, f"line {k} {own}\nnearly {k // 2}") for k in range(24)]
    same = [(100 + k, "nine sites here\nthe rest of a text", "en", f"site{k}") for k in range(9)]
    same += [(200, "shared footer", "en", "site1"), (201, None, "en", None), (201, None, "en", None), (202, "", None, "site1")]
    rows += [*same, (None, f"{own}\n\nshared footer", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, common string, source string")
    found = remove_widespread_lines(docs, min_sites=10)
    assert found.schema == docs.schema
    expected += [*(row[:2] for row in same), (None, f"{own}\n")]
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(expected)


def test_router_is_fitted_outside_the_driver(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(400, 4))
    sample = spark.createDataFrame([(row.tolist(),) for row in vectors], "vector array<double>")
    monkeypatch.setattr(neighbours, "neighbour_graph", None)  # here only, not in tasks
    assert neighbours.fitted_router(sample, 4).likeliest(vectors, 2).shape == (400, 2)
    assert neighbours.fitted_router(sample, 40) is None


@pytest.mark.parametrize("rows, settings", [(300, {}), (3000, {"partitions": 8, "probed": 5})])
def test_nearest_neighbours_recall(spark, rows, settings):
    random_state = np.random.default_rng(1)
    centres = random_state.normal(size=(12, 8))
    vectors = centres[random_state.integers(0, 12, rows)] + 0.4 * random_state.normal(size=(rows, 8))
    vectors[5:15] = vectors[4]  # equal vectors tie
    table = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [math.nan] * 8), (5060, [None] * 8), (5080, [1.0, 2.0]), (None, [1.0] * 8), table[0]]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), **settings).orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(float(vectors[row.query_id] @ vectors[row.vec_id]), abs=1e-12)
        found.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query in range(0, rows, 20):
        scores = vectors @ vectors[query]
        best = [k for k in sorted(range(rows), key=lambda k: (-round(scores[k], 10), k)) if k != query][:20]
        assert len(found[query]) == 20
        hits += len(set(best) & set(found[query]))
    assert len(found) == rows / 20 and hits >= 0.9 * 20 * len(found)


# Made-up addresses and numbers for the test.
PRIVATE = [
    "mail a.b+c@x-y.example.org, or a@b@c.de now", "ip 10.0.0.255 not 10.0.0.256 nor 1.2.3", "card 4111 1111-1111 1111 ok 4111111111111112",
    "call +1 (988) 555-2485. or +12 34", "a@b x@y. @z.com", "1.2.3.4.5.6.7.8 é +49 (0)30 1234567 x", "a" * 5000 + " " + "1" * 5000,
]


def plain_spans(text):
    """The same patterns tried at every place by the regular expression engine."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(checks) for m in re.finditer(p, text) if good(m[0]))


def test_base_spans_match_plain_patterns():
    rng = random.Random(3)
    texts = PRIVATE[:-1] + ["".join(rng.choices("ab@@..1234+- ()", k=60)) for _ in range(3000)]
    for text in texts:
        assert base_spans(text) == plain_spans(text), text
    assert base_spans(PRIVATE[-1]) == []


def test_tagger_keeps_base_spans(spark):
    rng = random.Random(6)
    rows = [(k, f"{near_copies(k, 1, 1, (5, 90))[0]} {PRIVATE[k % 4]} {rng.randint(0, 99)} words") for k in range(300)] + ODD_ROWS
    docs = documents(spark, rows)
    tagger = learn_tagger(docs)
    for row in find_spans(docs.where("doc_id < 300"), tagger).collect():
        assert set(filter(None, row.base_spans.split(","))) <= set(row.spans.split(","))
    masked = mask_documents(docs, tagger)
    assert masked.schema == docs.schema and masked.count() == len(rows)
    assert masked.where("text like '%a.b+c@%'").count() == 0 and masked.where("text like '%<EMAIL>%'").count() == 75
    assert learn_tagger(docs.where("doc_id >= 900")) is None


def test_texts_that_the_tagger_skips_gain_no_span():
    rng = np.random.default_rng(9)
    gained = 0
    for _ in range(5000):
        text = "".join(rng.choice(list("ab @.-1234"), rng.integers(1, 25), p=[0.3, 0.2, 0.2, 0.02, 0.04, 0.04, 0.05, 0.05, 0.05, 0.05]))
        tags = np.repeat(rng.integers(0, 5, 3), 9)[: len(text)].astype(np.uint8)
        if tagged_spans(text, tags, []):
            gained += 1
            assert MAY_GAIN.search(text), text
    assert gained > 50


def test_tagger_adds_spans_that_the_patterns_miss(spark):
    # Made-up numbers: a plus sign in front makes them phone numbers, brackets hide it from the pattern.
    rng = random.Random(8)
    numbers = ["".join(rng.choices("0123456789", k=9)) for _ in range(600)]
    rows = [(k, f"{near_copies(k, 1, 1, (5, 40))[0]} call +49 {number[:3]} {number[3:]} today") for k, number in enumerate(numbers)]
    tagger = learn_tagger(documents(spark, rows))
    hidden = [(k, f"{near_copies(k, 1, 1, (5, 40))[0]} call (+)49 {number[:3]} {number[3:]} today") for k, number in enumerate(numbers[:50])]
    found = find_spans(documents(spark, hidden), tagger).collect()
    assert all(row.base_spans == "" for row in found)
    assert sum("phone:" in row.spans for row in found) >= 25


def test_pipeline_stages_keep_columns_and_clean_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = documents(spark, [(10**6 + k, t) for k, (_, t) in enumerate(ODD_ROWS)]).select("doc_id", "text", "lang", "source", "n_chars")
    docs = docs.unionByName(extra)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.count() > 0.8 * docs.count()
        docs = kept.checkpoint()
    assert corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_training_and_scoring_split_words_alike(spark):
    texts = ["हिन्दी में लिखा", "cafe\u0301 naïve", "a_b-c 12½ x²", "می\u200cخواهم", "Ünï-Çode", "東京 ok"]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(
        F.regexp_extract_all("text", F.lit(toxicity.WORD_PATTERN), 0)
    )
    assert [row[0] for row in found.collect()] == [toxicity.WORD.findall(text) for text in texts]
