"""SentencePiece ids against the library's own."""

import os
import random
from collections import Counter

import sentencepiece

from corpus import ODD_ROWS, documents, near_copies
from shelfcast.llm.piece_bpe import MODEL_FILE, ChunkTable, encode_pieces

ODD_TEXTS = [
    " ", "  ", "▁", "a▁▁ b", "\n", " \n ", "\na\n\n b  ", "a\r\nb\t c", "\x00x", "<s> </s>", "<0x0A>", "　 \xa0 a",
    "x" * 5000, " " * 5000 + "end", "é ﬁ Å 東京 \U0001f600",
]


def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_ids_and_texts_equal_the_library(spark):
    rows = list(enumerate(near_copies(3) + ODD_TEXTS + ["long text, " * 200_000])) + ODD_ROWS
    model = library()
    expected = [(i, tuple(model.encode(t or "", add_eos=True))) for i, t in rows]
    found = encode_pieces(documents(spark, rows).repartition(3)).collect()
    assert Counter((r.doc_id, tuple(r.token_ids), r.decoded) for r in found) == Counter(
        (i, ids, model.decode(list(ids))) for i, ids in expected
    )
    assert encode_pieces(documents(spark, [])).count() == 0


def test_a_table_that_starts_anew_gives_the_same_ids():
    rng, model, table = random.Random(7), library(), ChunkTable(None, table_chars=40)
    for _ in range(200):
        texts = ["".join(rng.choices(" \n▁ab.é東", k=rng.randrange(12))) for _ in range(4)]
        ids, offsets = table.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == model.encode(texts, add_eos=True)
