"""Resampling towards a target against the plain formula."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from corpus import ODD_ROWS, documents, near_copies
from shelfcast.llm.target_sampling import SlicedGains, resample_towards

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_draw(rows, targets):
    def buckets(text):
        folded = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        return [crc32(word.encode()) % 10000 for word in WORD.findall(folded)]

    own = [buckets(text) for _, text in rows]
    s, t = Counter(b for each in own for b in each), Counter(b for text in targets for b in buckets(text))
    size, target_size = sum(s.values()) + 10000, sum(t.values()) + 10000
    results = []
    for (doc_id, _), each in zip(rows, own):
        gains = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * target_size))) for b in each]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        results.append((doc_id, len(each), weight, score))
    fit = sorted((r for r in results if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): place for place, r in enumerate(fit[: len(fit) * 10 // 100], 1)}
    return Counter((*r, ranks.get(id(r))) for r in results)


def test_draw_matches_the_formula(spark):
    targets = near_copies(8, groups=2) + [None, "", "Mixed CASE and-signs 12ab"]
    rows = list(enumerate(near_copies(9) + [targets[0], "word " * 400_000])) + ODD_ROWS
    found = resample_towards(documents(spark, rows).repartition(3), documents(spark, list(enumerate(targets)))).collect()
    assert Counter(map(tuple, found)) == plain_draw(rows, targets)


def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert resample_towards(nothing, nothing).count() == 0
    assert resample_towards(documents(spark, ODD_ROWS), nothing).count() == len(ODD_ROWS)


def test_sliced_sums_are_exact():
    rng = np.random.default_rng(4)
    for most in (1, 2, 4096, 30_000):
        gains, counts = rng.integers(-most, most + 1, 10_000), rng.integers(0, most, 10_000)
        assert SlicedGains(gains).total(counts) == int((gains * counts).sum())
