"""Tokens, packing, text statistics and URL rules against plain versions."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from corpus import ODD_ROWS, documents, near_copies
from shelfcast.llm import byte_bpe, packing
from shelfcast.llm.quality_forest import COUNTS, judge_documents, measure_documents
from shelfcast.llm.url_models import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = [(950, "it's a 12ab, don't!  \n x" * 9000), (951, "word " * 30 + "<|endoftext|>"), (952, "\n\na a a a\nb\nb\n \nb\na a a a")]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(near_copies(5, words=(1, 900)))) + ODD_ROWS + LONG


def test_encoding_round_trip(spark, rows):
    encoding = byte_bpe.load_encoding(None)
    assert isinstance(encoding, tiktoken.Encoding)
    found = Counter((r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in byte_bpe.encode_documents(documents(spark, rows)).collect())
    assert found == Counter((i, tuple(encoding.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)


def test_safe_pieces_keep_ids():
    encoding = byte_bpe.load_encoding(None)
    for text in [t for _, t in ODD_ROWS + LONG if t] + ["x's 's''s12é\u0301 . \n\n  a", "a" * 300, " " * 50 + "b"]:
        text = text[:3000]
        assert byte_bpe.encode_text(encoding, text, 3) == encoding.encode_ordinary(text)
        assert "".join(byte_bpe.safe_pieces(text, 3)) == text


def test_white_space_beyond_a_million_characters():
    encoding = byte_bpe.load_encoding(None)
    for before, unit, after in [("a", " ", "b c"), ("", "\n ", ""), ("a ", " \t", "1"), ("x", "\u3000", ".")]:
        whole, short = (byte_bpe.encode_text(encoding, before + unit * n + after) for n in (1_100_000, 60_000))
        assert encoding.decode(whole) == before + unit * 1_100_000 + after
        assert short == encoding.encode_ordinary(before + unit * 60_000 + after)


def test_packing_places_every_id_once(spark, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(documents(spark, rows).repartition(3)).collect()
    by_start, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        by_start[piece.doc_id, piece.doc_tokens].append((piece.start, ids))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    expected = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1) for i, t in rows)
    single = {key: [t for s, ids in sorted(own) for t in ids] for key, own in by_start.items()}
    for (doc_id, *ids), copies in expected.items():
        if sum(n for key, n in expected.items() if key[0] == doc_id) == 1:
            assert single[doc_id, len(ids)] == ids
    assert sum(p.length for p in pieces) == sum((len(key) - 1) * n for key, n in expected.items())
    for own in sequences.values():
        own.sort()
        assert [start for start, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        total = sum(n for _, n in own)
        assert total <= packing.WINDOW and total & (total - 1) == 0  # no sequence needs padding


@pytest.mark.parametrize("counts, capacity, best", [([(9, 1), (5, 2), (4, 1)], 13, 13), ([(7, 3)], 20, 14), ([(30, 1)], 20, 0), ([], 5, 0)])
def test_fullest_subset(counts, capacity, best):
    chosen = packing.fullest_subset(counts, capacity)
    assert sum(chosen) == best and all(Counter(chosen)[length] <= dict(counts)[length] for length in chosen)


def plain_counts(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k : k + 3])] > 1 for j in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_counts(spark, rows):
    found = measure_documents(documents(spark, rows)).select("doc_id", *COUNTS).collect()
    assert Counter(map(tuple, found)) == Counter((i, *plain_counts(t)) for i, t in rows)


def test_quality_needs_no_labels(spark, rows):
    labels = spark.createDataFrame([(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    judged = judge_documents(documents(spark, rows), labels).collect()
    assert len(judged) == len(rows) and all(row.kept != row.base_failed for row in judged)


def test_url_rules(spark):
    urls = ["http://A.example.ORG/es/1?x", "http://example.org/es", "ftp://notexample.org/es/", None, "", "no scheme", "x://b.com",
            "https://a.com/de/x#y/z", "https://com/de/x", "http://q?u=http://a.org/"]
    urls += [f"http://good{k}.org/a" for k in range(9)] + [f"http://bad{k}.com/de/b" for k in range(9)] + ["http://good1.net/a"] * 2
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = [tuple(r)[3:6] + (r.verdict,) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    hosts = [r[0] for r in judge_urls(pages, rules).orderBy("page_id").select("host").collect()]
    assert hosts[:10] == ["a.example.org", "example.org", "notexample.org", "", "", "", "b.com", "a.com", "com", "q"]
    assert [(path, rule) for path, rule, *_ in found[:10]] == [
        ("/es/1", "example.org/es/"), ("/es", "org/"), ("/es/", "org/"), ("", None), ("", None), ("", None), ("", None),
        ("/de/x", "com/de/"), ("/de/x", "com/de/"), ("", None)]
    assert found[-1][-1] == "allow" and {row[-1] for row in found} == {"allow", "block"}
