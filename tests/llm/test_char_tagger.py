"""The character tagger against every possible sequence of tags."""

from itertools import product

import numpy as np
import pytest

from shelfcast.llm import char_tagger
from shelfcast.llm.char_tagger import PAD, CharTagger


def averaged_scores(tagger, codes, window, stride):
    """Scores per character and tag: windows read one by one, the mean where two overlap."""
    total, seen = np.zeros((len(codes), tagger.tags)), np.zeros((len(codes), 1))
    for begin in range(0, max(len(codes) - (window - stride), 1), stride):
        piece = codes[begin : begin + window]
        padded = np.concatenate([piece, np.full(window - len(piece), PAD, np.uint8)])
        total[begin : begin + window] += tagger.read(padded[:, None])[0][: len(piece), :, 0]
        seen[begin : begin + window] += 1
    return total / seen


@pytest.mark.parametrize("at_once", [1, 3, 100])
def test_tags_are_the_best_of_all_sequences(monkeypatch, at_once):
    monkeypatch.setattr(char_tagger, "WINDOW", 5)
    monkeypatch.setattr(char_tagger, "STRIDE", 3)
    monkeypatch.setattr(char_tagger, "WINDOWS_AT_ONCE", at_once)
    random = np.random.default_rng(at_once)
    tagger = CharTagger(3, hidden=4, seed=at_once)
    tagger.weights["changes"] *= 5
    texts = [random.integers(32, 127, length).astype(np.uint8) for length in (0, 1, 4, 5, 6, 8, 9, 10, 0, 10)]
    found = tagger.tag_texts(texts)
    assert [len(tags) for tags in found] == [len(codes) for codes in texts]
    changes = tagger.weights["changes"]
    for codes, tags in zip(texts, found):
        if len(codes):
            scores = averaged_scores(tagger, codes, 5, 3)
            every = np.array(list(product(range(3), repeat=len(codes))))
            sums = scores[np.arange(len(codes)), every].sum(axis=1) + changes[every[:, :-1], every[:, 1:]].sum(axis=1)
            assert tags.tolist() == every[sums.argmax()].tolist()
    assert tagger.tag_texts([]) == []


def test_gradients_match_differences():
    random = np.random.default_rng(2)
    tagger = CharTagger(2, hidden=3)
    tagger.weights = {name: value.astype(np.float64) for name, value in tagger.weights.items()}
    codes, tags = random.integers(0, 128, (4, 2)), random.integers(0, 2, (4, 2))

    def loss():
        scores, changes = tagger.read(codes)[0], tagger.weights["changes"]
        total = 0
        for k in range(2):
            every = np.array(list(product(range(2), repeat=4)))
            sums = scores[np.arange(4), every, k].sum(axis=1) + changes[every[:, :-1], every[:, 1:]].sum(axis=1)
            own = int("".join(map(str, tags[:, k])), 2)
            total += np.logaddexp.reduce(sums) - sums[own]
        return total / 2

    slopes = tagger.gradients(codes, tags)
    for name, value in tagger.weights.items():
        flat = value.reshape(-1)
        places = np.flatnonzero(slopes[name].reshape(-1))[:10]
        for place in places:
            kept = flat[place]
            flat[place] = kept + 1e-2
            above = loss()
            flat[place] = kept - 1e-2
            below = loss()
            flat[place] = kept
            assert slopes[name].reshape(-1)[place] == pytest.approx((above - below) / 2e-2, abs=2e-3)
