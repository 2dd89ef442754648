"""Byte-level BPE: texts to token ids and back to the exact bytes, with a local rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from shelfcast.llm.worker_state import held

# The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of the split pattern spans these places: it ends before white space that follows a
# visible character, and a run of letters or digits ends where another kind of character begins.
SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\p{L}])|(?<=\p{N})(?=[^\p{N}])")
# The split pattern looks ahead after white space and fails on runs of a million characters. A run
# is one token piece up to its last character, which belongs to what follows.
LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}+(?=(.?))", regex.DOTALL)
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 100_000
BATCH_CHARS = 2_000_000


def load_encoding(folder: str | None, rank_file: str = RANK_FILE) -> tiktoken.Encoding:
    """The encoding of a rank file; without a folder, TOKENIZER_DIR of this process names it."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], rank_file)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries, so that its pieces' ids join to the text's ids."""
    start = 0
    while len(text) - start > piece_chars:
        cut = SAFE_BOUNDARY.search(text, start + piece_chars)
        if cut is None or cut.start() == len(text):
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str, piece_chars: int = PIECE_CHARS) -> list[int]:
    """Ids of a whole text; strings of special tokens in it are ordinary text."""
    if len(text) <= piece_chars:
        return encoding.encode_ordinary(text)
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - 1 if run[1] else run.end()
        for piece in safe_pieces(text[start : run.start()], piece_chars):
            ids += encoding.encode_ordinary(piece)
        ids += encoding._encode_single_piece(text[run.start() : end])
        start = end
    for piece in safe_pieces(text[start:], piece_chars):
        ids += encoding.encode_ordinary(piece)
    return ids


def encode_documents(documents: DataFrame, folder: str | None = None, rank_file: str = RANK_FILE) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: doc_id, token_ids, and decoded, the bytes that the ids stand
    for. A null text is empty and has no ids; repeated rows and null doc_ids stay as they are.
    Long texts are cut only where no token can span, which leaves the ids unchanged.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = held(("ranks", folder, rank_file), lambda: load_encoding(folder, rank_file))
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()
            start = 0
            while start < len(lengths):
                end, chars = start + 1, lengths[start]
                while end < len(lengths) and chars + lengths[end] <= BATCH_CHARS:
                    chars += lengths[end]
                    end += 1
                part = batch.slice(start, end - start)
                ids = [encode_text(encoding, text or "") for text in part["text"].to_pylist()]
                decoded = [encoding.decode_bytes(row) for row in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
                    ["doc_id", "token_ids", "decoded"],
                )
                start = end

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>, decoded binary"
    )
