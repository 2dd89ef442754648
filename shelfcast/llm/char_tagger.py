"""A character tagger in numpy: LSTMs in both directions under a linear-chain CRF."""

from __future__ import annotations

import numpy as np

OTHER_CODE, PAD = 128, 129
CODES = 130
HIDDEN = 8
WINDOW, STRIDE = 256, 224
WINDOWS_AT_ONCE = 512


def to_codes(text: str) -> np.ndarray:
    """One code per character: ASCII keeps its value, all other characters share one."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), OTHER_CODE).astype(np.uint8)


class CharTagger:
    """Scores tags from what both LSTMs have read; the CRF adds the cost of each change of tag.

    Gates are written as (1 + tanh) / 2, so one tanh serves a whole step. A character's input
    weights are one row of a table.
    """

    def __init__(self, tags: int, hidden: int = HIDDEN, seed: int = 5):
        random = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        shapes = {
            "inputs": (2, CODES, 4 * hidden), "recurrent": (2, hidden, 4 * hidden),
            "outputs": (2, hidden, tags), "bias": (tags,), "changes": (tags, tags),
        }
        self.weights = {name: random.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}

    def read(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Tag scores (time, tag, window) of codes (time, window), and each step's values if kept.

        Windows come last in all arrays, so that each gate is one unbroken piece of memory.
        """
        inputs, recurrent, size = self.weights["inputs"], self.weights["recurrent"].transpose(0, 2, 1), self.hidden
        length, count = codes.shape
        both = np.stack([codes, codes[::-1]])
        state = memory = np.zeros((2, size, count), np.float32)
        states, steps = np.empty((2, length, size, count), np.float32), []
        for t in range(length):
            gates = np.matmul(recurrent, state)
            gates[0] += inputs[0].take(both[0, t], axis=0).T
            gates[1] += inputs[1].take(both[1, t], axis=0).T
            np.tanh(gates, out=gates)
            opened = gates[:, : 3 * size] * np.float32(0.5) + np.float32(0.5)
            before, memory = memory, opened[:, :size] * memory + opened[:, size : 2 * size] * gates[:, 3 * size :]
            bent = np.tanh(memory)
            if keep:
                steps.append((state, before, gates, opened, bent))
            state = opened[:, 2 * size :] * bent
            states[:, t] = state
        states[1] = states[1, ::-1].copy()
        outputs = self.weights["outputs"].transpose(0, 2, 1)[:, None]
        scores = np.matmul(outputs[0], states[0]) + np.matmul(outputs[1], states[1]) + self.weights["bias"][:, None]
        return scores, [both, states, steps]

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of the tags (time, window)."""
        scores, (both, states, steps) = self.read(codes, keep=True)
        length, count = codes.shape
        changes, size = self.weights["changes"][:, :, None], self.hidden
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + changes, axis=0)
            behind[-t - 1] = np.logaddexp.reduce((behind[-t] + scores[-t])[None] + changes, axis=1)
        whole = np.logaddexp.reduce(ahead[-1], axis=0)
        wrong = np.exp(ahead + behind - whole)
        steps_taken = np.exp(ahead[:-1, :, None] + changes + (scores + behind)[1:, None] - whole)
        found = {"changes": steps_taken.sum(axis=(0, 3))}
        np.subtract.at(found["changes"], (tags[:-1], tags[1:]), 1)
        np.put_along_axis(wrong, tags[:, None], np.take_along_axis(wrong, tags[:, None], 1) - 1, 1)
        found["bias"] = wrong.sum(axis=(0, 2))
        found["outputs"] = np.matmul(states, wrong.transpose(0, 2, 1)).sum(axis=1)
        below = np.matmul(self.weights["outputs"][:, None], wrong)
        below[1] = below[1, ::-1].copy()
        found["inputs"], found["recurrent"] = (np.zeros_like(self.weights[name]) for name in ("inputs", "recurrent"))
        later_state = later_memory = np.zeros((2, size, count), np.float32)
        for t in range(length - 1, -1, -1):
            state, before, gates, opened, bent = steps[t]
            upper = below[:, t] + later_state
            memory = later_memory + upper * opened[:, 2 * size :] * (1 - bent**2)
            slopes = np.concatenate([memory * before, memory * gates[:, 3 * size :], upper * bent], axis=1) * 0.5
            slopes = np.concatenate([slopes, memory * opened[:, size : 2 * size]], axis=1) * (1 - gates**2)
            for way in (0, 1):
                np.add.at(found["inputs"][way], both[way, t], slopes[way].T)
            found["recurrent"] += np.matmul(state, slopes.transpose(0, 2, 1))
            later_state = np.matmul(self.weights["recurrent"], slopes)
            later_memory = memory * opened[:, :size]
        return {name: value / count for name, value in found.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 96, rate: float = 0.02) -> None:
        """Adam on random batches of windows (window, time), with a falling rate."""
        random = np.random.default_rng(11)
        means, squares = ({name: np.zeros_like(value) for name, value in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(codes), batch)
            for name, slope in self.gradients(codes[chosen].T, tags[chosen].T.astype(np.int64)).items():
                slope = np.clip(slope, -5, 5)
                means[name] = 0.9 * means[name] + 0.1 * slope
                squares[name] = 0.99 * squares[name] + 0.01 * slope**2
                move = means[name] / (1 - 0.9**step) / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-6)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)

    def after_change(self, best: np.ndarray) -> np.ndarray:
        """The best sum with a change to each tag, from sums per tag (..., tag, window)."""
        changes = self.weights["changes"][:, :, None]
        highest = best[..., 0, None, :] + changes[0]
        for tag in range(1, self.tags):
            np.maximum(highest, best[..., tag, None, :] + changes[tag], out=highest)
        return highest

    def passages(self, scores: np.ndarray) -> np.ndarray:
        """(window, tag, next tag): the best sum through a window from its first tag to the next window's."""
        best = np.full((self.tags, *scores.shape[1:]), -np.inf, np.float32)
        for tag in range(self.tags):
            best[tag, tag] = scores[0, tag]
        for own in scores[1:]:
            best = self.after_change(best)
            best += own
        return np.ascontiguousarray(self.after_change(best).transpose(2, 0, 1))

    def paths(self, scores: np.ndarray, entries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags (time, last tag, window) that end in each last tag, and their sums (last tag, window).

        `entries` (tag, window) is what each first tag brings from the text before the window.
        """
        changes, came, best = self.weights["changes"][:, :, None], np.zeros(scores.shape, np.uint8), np.empty_like(scores)
        best[0] = entries + scores[0]
        for t in range(1, len(scores)):
            highest = best[t - 1, 0] + changes[0]
            for tag in range(1, self.tags):
                other = best[t - 1, tag] + changes[tag]
                # The last tag to beat all before it is the best one, and also the largest number.
                np.maximum(came[t], (other > highest) * np.uint8(tag), out=came[t])
                np.maximum(highest, other, out=highest)
            np.add(highest, scores[t], out=best[t])
        every = np.arange(len(lengths))
        ends = np.repeat(np.arange(self.tags, dtype=np.uint8)[:, None], len(lengths), axis=1)
        tags = ends
        for t in range(len(scores) - 1, 0, -1):
            earlier = came[t].take(tags.astype(np.intp) * len(lengths) + every)
            came[t] = tags
            tags = np.where(lengths == t, ends, earlier)
        came[0] = tags
        return came, best[lengths - 1, :, every].T

    def tag_texts(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest tags of each text's codes, over the whole text.

        Overlapping windows are read many at a time. Where two overlap, their scores are averaged,
        and the later one decides. Each window passes on the best sum per tag, so the tags are those
        of one search through the whole text, and no change of tag at a border escapes its cost.
        """
        overlap = WINDOW - STRIDE
        begins = [np.arange(0, max(len(own) - overlap, 1), STRIDE) for own in texts]
        windows = np.full((sum(map(len, begins)), WINDOW), PAD, np.uint8)
        lengths, last = np.full(len(windows), STRIDE), np.zeros(len(windows), bool)
        at = 0
        for own, places in zip(texts, begins):
            for begin in places:
                piece = own[begin : begin + WINDOW]
                windows[at, : len(piece)] = piece
                at += 1
            lengths[at - 1], last[at - 1] = max(len(own) - places[-1], 1), True
        first = np.roll(last, 1)

        found, sums = [], [np.zeros((self.tags, 0), np.float32)]
        edge, entry = np.zeros((overlap, self.tags, 1), np.float32), np.zeros(self.tags, np.float32)
        for k in range(0, len(windows), WINDOWS_AT_ONCE):
            part = slice(k, k + WINDOWS_AT_ONCE)
            scores, _ = self.read(np.ascontiguousarray(windows[part].T))
            before = np.concatenate([edge, scores[STRIDE:, :, :-1]], axis=2)
            edge = scores[STRIDE:, :, -1:].copy()
            scores[:overlap] = np.where(first[part], scores[:overlap], (scores[:overlap] + before) / 2)
            onward = iter(self.passages(scores[:STRIDE, :, ~last[part]]))
            entries = np.zeros((self.tags, scores.shape[2]), np.float32)
            for own, ends_text in enumerate(last[part].tolist()):
                entries[:, own] = entry
                entry = np.zeros_like(entry) if ends_text else (entry[:, None] + next(onward)).max(axis=0)
                entry -= entry.max()
            tags, reached = self.paths(scores, entries, lengths[part])
            found.append(tags)
            sums.append(reached)

        # From each text's end backwards: a window's first tag decides the last tag of the one before.
        reached = np.concatenate(sums, axis=1)
        leading = (reached[:, None] + self.weights["changes"][:, :, None]).argmax(axis=0).T.tolist()
        ends, tag = reached.argmax(axis=0), 0
        for at in range(len(windows) - 1, -1, -1):
            if not last[at]:
                ends[at] = leading[at][tag]
            tag = found[at // WINDOWS_AT_ONCE][0, ends[at], at % WINDOWS_AT_ONCE]
        chosen = [own[:, ends[k * WINDOWS_AT_ONCE :][: own.shape[2]], np.arange(own.shape[2])].T for k, own in enumerate(found)]
        pieces = (window[:length] for part, k in zip(chosen, range(0, len(windows), WINDOWS_AT_ONCE)) for window, length in zip(part, lengths[k:]))
        return [np.concatenate([next(pieces) for _ in places])[: len(own)] for own, places in zip(texts, begins)]
