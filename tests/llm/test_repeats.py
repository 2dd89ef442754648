"""Near-duplicate groups and repeated windows against plain all-pairs versions."""

import re
import string
from collections import Counter

import numpy as np
import pytest

from corpus import ODD_ROWS, documents, near_copies
from shelfcast.llm import repeated_windows
from shelfcast.llm.graph import connected_components
from shelfcast.llm.jaccard_join import near_duplicates
from shelfcast.llm.repeated_windows import remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_groups(rows):
    """All-pairs version of the near-duplicate join."""
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for one, own in enumerate(sets):
        for two, other in enumerate(sets[:one]):
            if own and other and 100 * len(own & other) >= 90 * len(own | other) and group[one] != group[two]:
                old, new = group[one], group[two]
                group = [new if g == old else g for g in group]
    ids = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            ids[g] = min(doc_id, ids.get(g, doc_id))
    return Counter((doc_id, len(own), ids.get(g)) for (doc_id, _), own, g in zip(rows, sets, group))


@pytest.mark.parametrize("seed, block_shingles", [(1, 2_000_000), (2, 300)])
def test_near_duplicates_match_all_pairs(spark, seed, block_shingles):
    rows = list(enumerate(near_copies(seed))) + ODD_ROWS
    found = near_duplicates(documents(spark, rows), block_shingles=block_shingles).collect()
    assert Counter(map(tuple, found)) == plain_groups(rows)


def plain_removal(rows, window):
    """Every window of every document looked up among all other documents."""
    split = [(np.inf if doc_id is None else doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(doc_id, first.get(key, doc_id))
    results = Counter()
    for (given, _), (doc_id, words) in zip(rows, split):
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < doc_id:
                gone.update(range(k, k + window))
        results[given, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    return results


@pytest.mark.parametrize("window", [50, 7, 2])
def test_repeated_windows_match_plain_removal(spark, window):
    shared = near_copies(3, groups=4, copies=8, words=(60, 200))
    rows = list(enumerate(shared)) + [(50, "x " * 130), (51, "x " * 90), (20, shared[4]), (20, shared[5] + " end")] + ODD_ROWS
    found = remove_repeated_windows(documents(spark, rows), window=window).collect()
    assert Counter(map(tuple, found)) == plain_removal(rows, window)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (129, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in (*range(100, 130), 300)}}


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert near_duplicates(empty).count() == 0
    assert remove_repeated_windows(empty).count() == 0


def test_smallest_of_runs_over_parts(monkeypatch):
    hashes = np.random.default_rng(3).integers(0, 2**63, 5000, dtype=np.uint64)
    whole = repeated_windows.smallest_of_runs(hashes, 7)
    assert whole.tolist() == [k + int(np.argmin(hashes[k : k + 7])) for k in range(len(hashes) - 6)]
    monkeypatch.setattr(repeated_windows, "PLACE_BITS", 8)
    assert repeated_windows.smallest_of_runs(hashes, 7).tolist() == whole.tolist()
