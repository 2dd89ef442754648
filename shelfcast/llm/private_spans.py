"""Personal data in texts: fixed patterns, and a character tagger that learned from their spans.

The patterns find email and IP addresses, payment cards and phone numbers written as usual. The
tagger reads every character and adds spans of the same kinds in other notations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from heapq import nsmallest
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.char_tagger import PAD, CharTagger, to_codes
from shelfcast.llm.packed import text_slices
from shelfcast.llm.worker_state import held

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, kind's place in KINDS, end

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
SIGN = re.compile(r"@|\+[0-9]|[0-9]{3}")

TRAINING_WINDOWS = 3_000
TRAINING_LENGTH = 64
PLACES_PER_TEXT = 4
# Texts tagged together. Few of them need the tagger, so a slice gives it about as many windows as it reads at once.
SLICE_BYTES = 1_000_000
# Digits that an added span of a kind needs; an added email needs an @.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 14, "phone": 10}
# So a text without an @ and without four digits can't gain a span, and the tagger needn't read it.
MAY_GAIN = re.compile(r"@|[0-9](?:[^0-9]*+[0-9]){3}")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: around each @, so that long words without one cost nothing."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then kind; matches that fail a check are dropped."""
    found = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "") if match.end() - match.start() >= 14 else ""
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(found)


def tagged_spans(text: str, tags: np.ndarray, known: list[Span]) -> list[Span]:
    """The tagger's spans that overlap no known one and look like their kind."""
    if not tags.any():
        return []
    cuts = np.flatnonzero(np.diff(tags)) + 1
    added = []
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tags)]):
        kind = int(tags[start]) - 1
        inner = text[start:end].strip()
        if kind < 0 or not inner or any(start < stop and begin < end for begin, _, stop in known):
            continue
        start += text[start:end].index(inner)
        enough = sum(c in "0123456789" for c in inner) >= LEAST_DIGITS[KINDS[kind]]
        if enough and (KINDS[kind] != "email" or "@" in inner.strip("@")):
            added.append((start, kind, start + len(inner)))
    return added


def training_windows(text: str, length: int = TRAINING_LENGTH) -> Iterator[tuple[bytes, bytes]]:
    """Codes and tags around base spans of a text, around signs of any kind and around plain places.

    Of the spans and of the signs, at most four each are taken, from anywhere in the text by a hash.
    """
    codes, tags = to_codes(text), np.zeros(len(text), np.uint8)
    spans = base_spans(text)
    for start, kind, end in spans:
        tags[start:end] = kind + 1
    found = ([start for start, _, _ in spans], (match.start() for match in SIGN.finditer(text)))
    places = [place for own in found for place in nsmallest(PLACES_PER_TEXT, own, key=lambda place: place * 2654435761 % 2**32)]
    for place in [*places, len(text) // 2, len(text) // 3]:
        begin = max(0, place - (place * 7 + len(text)) % (length - 16))
        window, own = np.full(length, PAD, np.uint8), np.zeros(length, np.uint8)
        piece = codes[begin : begin + length]
        window[: len(piece)], own[: len(piece)] = piece, tags[begin : begin + length]
        yield window.tobytes(), own.tobytes()


def learn_tagger(documents: DataFrame, windows: int = TRAINING_WINDOWS) -> CharTagger | None:
    """Train on at most `windows` short windows of texts with signs of personal data, chosen by hash.

    Without any span to learn from there is no tagger.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("private spans")
        for batch in batches:
            pairs = [pair for text in batch["text"] if SIGN.search(text.as_py()) for pair in training_windows(text.as_py())]
            columns = zip(*pairs) if pairs else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["codes", "tags"])

    cuts = documents.where("text is not null").select("text").mapInArrow(cut, "codes binary, tags binary")
    chosen = cuts.distinct().orderBy(F.xxhash64("codes"), "codes").limit(windows).collect()
    codes, tags = (np.array([np.frombuffer(row[k], np.uint8) for row in chosen]) for k in (0, 1))
    if not tags.any():
        return None
    tagger = CharTagger(len(KINDS) + 1)
    tagger.train(codes, tags)
    return tagger


def spans_of_texts(texts: list[str | None], tagger: CharTagger | None) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """(text, base spans, all spans) per text; all texts that may gain a span are tagged together."""
    texts = [text or "" for text in texts]
    read = [tagger is not None and MAY_GAIN.search(text) is not None for text in texts]
    tags = iter(tagger.tag_texts([to_codes(text) for text in compress(texts, read)]) if any(read) else [])
    for text, tagged in zip(texts, read):
        base = base_spans(text)
        yield text, base, sorted(base + tagged_spans(text, next(tags), base)) if tagged else base


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_spans(documents: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """doc_id, base_spans and spans per row: `kind:start:end` in characters, comma-joined.

    Null and empty texts have no spans; copies of a text get the same spans.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("private spans")
        for batch in chain.from_iterable(text_slices(batch, SLICE_BYTES) for batch in batches):
            rows = [(listed(base), listed(every)) for _, base, every in spans_of_texts(batch["text"].to_pylist(), tagger)]
            columns = zip(*rows) if rows else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.string()) for c in columns)], ["doc_id", "base_spans", "spans"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, base_spans string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans share the first's."""
    merged = reduce(lambda own, s: own[:-1] + [(*own[-1][:2], max(own[-1][2], s[2]))] if own and s[0] < own[-1][2] else own + [s], spans, [])
    parts, at = [], 0
    for start, kind, end in merged:
        parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = end
    return "".join([*parts, text[at:]])


def mask_documents(documents: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """The documents, all columns and rows, with personal data in `text` masked; null texts stay null."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("private spans")
        for batch in chain.from_iterable(text_slices(batch, SLICE_BYTES) for batch in batches):
            texts = batch["text"].to_pylist()
            clean = [masked(text, spans) if spans else text for text, _, spans in spans_of_texts(texts, tagger)]
            clean = pa.array([None if old is None else new for old, new in zip(texts, clean)], batch["text"].type)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", clean)

    return documents.mapInArrow(mask, documents.schema)
