"""Pack token sequences of documents into fixed windows with minimum bin slack.

A document fills whole windows by itself as long as it can; its remaining tokens wait for
company. For each window a subset-sum over the waiting lengths, held as the bits of one
integer, finds the multiset that comes closest to the capacity. What a task has left when no
multiset fits exactly is filled up by cutting one document, so no sequence needs padding.
"""

from __future__ import annotations

import bisect
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcast.llm.packed import PackedTexts, packed
from shelfcast.llm.worker_state import held

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 2048
END_ID = 1
ID_BYTES = 4
POOL_PIECES = 4096
KNOWN_WORDS = 1_000_000
KNOWN_PARTS = 50_000
JOINED_WORDS = 50
FLUSH_BYTES = 4 << 20

PRINTABLE = re.compile(rb"[!-~]+")
# How the tokenizer splits normalised text, as far as printable ASCII goes.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

Piece = tuple[object, int, bytes, int]  # doc_id, start within the document, ids, document's tokens


class WordTokenizer:
    """Token ids of texts for a lower-casing tokenizer whose tokens never span white space.

    Words recur, so only new words are tokenized. The ids of known ones lie in one array, found
    by the word's 64-bit hash, which takes about twenty bytes a word. The memory is emptied when
    it holds `KNOWN_WORDS` words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.parts: dict[str, list[int]] = {}
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def part(self, part: str) -> list[int]:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= KNOWN_PARTS:
                self.parts.clear()
            ids = self.parts[part] = [token.id for token in self.tokenizer.model.tokenize(part)]
        return ids

    def printable(self, word: bytes) -> list[int]:
        """A word of lower-case printable ASCII is normalised already: its parts go to the model."""
        parts = ASCII_PARTS.findall(word.decode())
        return self.part(parts[0]) if len(parts) == 1 else [i for part in parts for i in self.part(part)]

    def others(self, words: list[bytes]) -> Iterator[list[int]]:
        """Any words: some at a time as one short text, each token going to the word that it starts in."""
        texts = [word.decode() for word in words]
        groups = [texts[k : k + JOINED_WORDS] for k in range(0, len(texts), JOINED_WORDS)]
        for group, encoded in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            starts, ids, end, at = encoded.offsets, encoded.ids, 0, 0
            for text in group:
                end, first = end + len(text) + 1, at
                while at < len(starts) and starts[at][0] < end:
                    at += 1
                yield ids[first:at]

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add new words, given in the order of their hashes."""
        plain = [PRINTABLE.fullmatch(word) is not None for word in words]
        rest = self.others([word for word, own in zip(words, plain) if not own])
        ids = [self.printable(word) if own else next(rest) for word, own in zip(words, plain)]
        counts = np.fromiter(map(len, ids), np.int32, len(ids))
        starts = len(self.ids) + np.cumsum(counts) - counts
        places = np.searchsorted(self.known, hashes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), "<u4", int(counts.sum()))])
        self.known = np.insert(self.known, places, hashes)
        self.starts, self.counts = np.insert(self.starts, places, starts), np.insert(self.counts, places, counts)

    def encode(self, part: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, one text after the other, and where each text's ids begin."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        begins, ends, firsts = part.words()
        hashes, first, own = np.unique(part.hashes(begins, ends, fold_case=True), return_index=True, return_inverse=True)
        new = np.flatnonzero(np.searchsorted(self.known, hashes) == np.searchsorted(self.known, hashes, side="right"))
        if len(new):
            raw, spots = part.data.tobytes().lower(), first[new]  # of bytes: only A-Z change
            self.learn(hashes[new], [raw[a:b] for a, b in zip(begins[spots].tolist(), ends[spots].tolist())])
        places = np.searchsorted(self.known, hashes)
        counts, starts = self.counts[places][own], self.starts[places][own]
        after = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return self.ids[np.repeat(starts - after[:-1], counts) + np.arange(after[-1])], after[firsts]


def fullest_subset(counts: Iterable[tuple[int, int]], capacity: int, gaps: int = 0) -> list[int]:
    """From (length, how many) pairs, the lengths whose sum is the largest up to `capacity`.

    A window holds at most one length over half its capacity, so of those only the gaps they
    leave matter; bit `g` of `gaps` adds a length of `capacity - g` to the pairs. For the others,
    bit `s` of `reached` says that some multiset sums to `s`; the states before each added length
    let the chosen multiset be read off backwards.
    """
    mask = (1 << (capacity + 1)) - 1
    reached, steps = 1, []
    for length, count in counts:
        if length > capacity // 2:
            if length <= capacity:
                gaps |= 1 << (capacity - length)
            continue
        for _ in range(min(count, capacity // length)):
            grown = reached | (reached << length) & mask
            if grown == reached:
                break
            steps.append((length, reached))
            reached = grown
        if reached >> capacity or reached & gaps:
            break

    def filled(gap: int) -> int:
        return (reached & ((1 << (gap + 1)) - 1)).bit_length() - 1

    exact = reached & gaps
    if exact:
        gap = (exact & -exact).bit_length() - 1
    else:
        gap = min([capacity, *(g for g in range(gaps.bit_length()) if gaps >> g & 1)], key=lambda g: g - filled(g))
    total, chosen = filled(gap), [capacity - gap] if gap < capacity else []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Packer:
    """Assigns pieces to sequences; `waiting` holds pieces shorter than a window, by length."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.waiting: dict[int, list[Piece]] = defaultdict(list)
        self.lengths: list[int] = []  # of waiting pieces, in order
        self.gaps = 0  # bit g: a piece waits that leaves g tokens of a window free
        self.count = self.tokens = 0

    def add(self, piece: Piece) -> None:
        length = len(piece[2]) // ID_BYTES
        if length not in self.waiting:
            bisect.insort(self.lengths, length)
            self.gaps |= 1 << (self.window - length)
        self.waiting[length].append(piece)
        self.count += 1
        self.tokens += length

    def take(self, length: int) -> Piece:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
            del self.lengths[bisect.bisect_left(self.lengths, length)]
            self.gaps ^= 1 << (self.window - length)
        self.count -= 1
        self.tokens -= length
        return piece

    def place(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids) // ID_BYTES, total, self.sequence, offset, ids
            offset += len(ids) // ID_BYTES
        self.sequence += 1

    def whole(self, doc_id: object, ids: bytes) -> Iterator[tuple]:
        """Windows that one document fills alone; the rest of it waits."""
        step, total = self.window * ID_BYTES, len(ids) // ID_BYTES
        for at in range(0, len(ids), step):
            piece = (doc_id, at // ID_BYTES, ids[at : at + step], total)
            if len(piece[2]) == step:
                yield from self.place([piece])
            else:
                self.add(piece)

    def fill(self, size: int) -> Iterator[tuple]:
        """One sequence of exactly `size` tokens; at least as many must be waiting."""
        half = size // 2
        small = self.lengths[: bisect.bisect_right(self.lengths, half)]
        counts = ((length, len(self.waiting[length])) for length in reversed(small))
        gaps = self.gaps >> (self.window - size) & ((1 << (size - half)) - 1)
        pieces = [self.take(length) for length in fullest_subset(counts, size, gaps)]
        free = size - sum(len(piece[2]) for piece in pieces) // ID_BYTES
        if free:
            doc_id, start, ids, total = self.take(self.lengths[0])
            pieces.append((doc_id, start, ids[: free * ID_BYTES], total))
            self.add((doc_id, start + free, ids[free * ID_BYTES :], total))
        yield from self.place(pieces)

    def drain(self, keep: int) -> Iterator[tuple]:
        """Fill windows while more than `keep` pieces wait; with 0, place everything.

        A last rest shorter than a window goes to sequences whose lengths are powers of two.
        """
        while self.count > keep and self.tokens >= self.window:
            yield from self.fill(self.window)
        while not keep and self.tokens:
            yield from self.fill(1 << (self.tokens.bit_length() - 1))


def pack_documents(
    documents: DataFrame, folder: str | None = None, tokenizer_file: str = TOKENIZER_FILE, window: int = WINDOW
) -> DataFrame:
    """Tokenize every whole text, append the end id, and pack all ids into sequences.

    Returns one row per piece: doc_id, start (ids of its document before it), length,
    doc_tokens, sequence_id, offset and token_ids (little-endian 32-bit ids). Null and empty
    texts consist of the end id. Each task packs its own documents, so nothing is shuffled;
    sequence ids combine the task's partition with a running number.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer_file)
        tokenizer = held(path, lambda: WordTokenizer(path))
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        end = END_ID.to_bytes(ID_BYTES, "little")
        rows: list[tuple] = []
        pending = 0

        def placed() -> Iterator[tuple]:
            for batch in batches:
                doc_ids = batch["doc_id"].to_pylist()
                for part in packed(batch["text"]):
                    ids, cuts = tokenizer.encode(part)
                    for row, (a, b) in enumerate(zip(cuts, cuts[1:]), part.first_row):
                        yield from packer.whole(doc_ids[row], ids[a:b].tobytes() + end)
                    if packer.count > 2 * POOL_PIECES:
                        yield from packer.drain(POOL_PIECES)
            yield from packer.drain(0)

        for row in placed():
            rows.append(row)
            pending += len(row[-1])
            if pending >= FLUSH_BYTES:
                yield to_batch(rows)
                rows, pending = [], 0
        yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(SCHEMA)
        kinds = [id_type, *(pa.int64(),) * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], SCHEMA)

    SCHEMA = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    declared = f"doc_id {kind}, " + ", ".join(f"{name} bigint" for name in SCHEMA[1:-1]) + ", token_ids binary"
    return documents.select("doc_id", "text").mapInArrow(pack, declared)
