"""SentencePiece encoding and decoding by a table of distinct chunks.

The model writes spaces as markers, and no piece of its vocabulary goes on after a word into the
next marker. So a text falls into chunks (markers with the word behind them) whose ids don't
depend on each other. Every batch looks its chunks up in a table that the worker keeps; only
chunks new to the table are segmented, each once, and the ids are joined back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shelfcast.llm.worker_state import held

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
# Line breaks stand in no piece with other characters, so a chunk ends before them too.
CHUNK = re.compile(f"\n[^{MARK}\n]*|{MARK}+[^{MARK}\n]*")
BATCH_CHARS = 1_000_000
TABLE_CHARS = 8_000_000


class ChunkTable:
    """The ids of every chunk seen so far, in one array; `numbers` says which entry a chunk has."""

    def __init__(self, folder: str | None, model_file: str = MODEL_FILE, table_chars: int = TABLE_CHARS):
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], model_file)
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in pieces):
            raise ValueError(f"{path}: pieces reach across words or lines, so words can't be segmented alone")
        self.table_chars = table_chars
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chars = 0
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, chunks: list[str]) -> None:
        """Segment new chunks. The model puts one marker before every text it is given."""
        texts = [chunk[1:] if chunk[0] == MARK else chunk for chunk in chunks]
        found = self.model.encode(texts, num_threads=1)
        for place, chunk in enumerate(chunks):
            if chunk == MARK:  # an empty text would get no marker
                found[place] = [self.model.piece_to_id(MARK)]
            elif chunk[0] != MARK:
                found[place] = found[place][1:]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.numbers.update(zip(chunks, range(len(self.numbers), len(self.numbers) + len(chunks))))
        self.chars += sum(map(len, chunks))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, each text's followed by the end id, and where each text's ids begin."""
        if self.chars > self.table_chars:
            self.forget()
        chunks = [CHUNK.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        new = set(chain.from_iterable(chunks)).difference(self.numbers)
        if new:
            self.learn(list(new))
        per_text = np.fromiter(map(len, chunks), np.int64, len(chunks))
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(chunks)), np.int64, int(per_text.sum()))
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.ends[numbers] - before[:-1], lengths) + np.arange(before[-1])]
        closed = before[np.cumsum(per_text)]
        offsets = np.concatenate([[0], closed + np.arange(1, len(texts) + 1)])
        return np.insert(ids, closed, self.model.eos_id()), offsets


def encode_pieces(documents: DataFrame, folder: str | None = None, model_file: str = MODEL_FILE) -> DataFrame:
    """Encode every whole text, with an end id, and decode the ids again.

    Returns one row per input row: doc_id, token_ids, and decoded, the text that the ids stand
    for. A null or empty text has the end id alone and decodes to an empty text. Repeated rows and
    null doc_ids stay as they are, other columns are left out, and an empty table gives no rows.
    A worker's table of chunks starts anew when it holds 8 million characters. Without `folder`,
    TOKENIZER_DIR of the worker process names the folder of the model file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held(("pieces", folder, model_file), lambda: ChunkTable(folder, model_file))
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy()
            groups = (np.cumsum(lengths) - lengths) // BATCH_CHARS
            starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(lengths)]):
                part = batch.slice(start, end - start)
                ids, offsets = table.encode([text or "" for text in part["text"].to_pylist()])
                decoded = [table.model.decode(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
                token_ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], token_ids, pa.array(decoded, pa.string())], ["doc_id", "token_ids", "decoded"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, decoded string")
