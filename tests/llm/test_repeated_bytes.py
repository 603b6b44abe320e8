"""Repeated byte strings against a search through a dictionary of all strings."""

import hashlib
import random

import numpy as np
import pytest

from pitwall.llm import queries
from pitwall.llm.repeated_bytes import without_repeated_strings
from pitwall.llm.run_index import occurs_earlier


def repeated(text: bytes, size: int, seen: dict, doc) -> list[bool]:
    """Which bytes lie in a string that started earlier; adds the text's own strings to ``seen``."""
    gone = [False] * len(text)
    for i in range(len(text) - size + 1):
        if seen.setdefault(text[i : i + size], (doc, i)) < (doc, i):
            gone[i : i + size] = [True] * size
    return gone


@pytest.mark.parametrize("seed", range(40))
def test_index_finds_earlier_strings(seed):
    draw = random.Random(seed)
    base = bytes(draw.choices(b"ab" if seed % 2 else b"abcdefgh", k=40))
    parts = [base, base[:17], b"aaaaaaaaaaaa", b"\xff"]
    text = b"".join(draw.choice([*parts, bytes(draw.choices(b"abc", k=9))]) for _ in range(draw.randrange(12)))
    size, seen = draw.choice([1, 3, 9, 20]), {}
    starts = [seen.setdefault(text[i : i + size], i) < i for i in range(len(text) - size + 1)]
    found = occurs_earlier(np.frombuffer(text, np.uint8), size).tolist()
    assert found == starts + [False] * (len(text) - len(starts))


def invented_texts():
    """Made-up texts that share passages, with copies, runs of one letter and odd texts."""
    draw = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz é"
    shared = "".join(draw.choices(letters, k=90))
    texts = []
    for _ in range(60):
        own = "".join(draw.choices(letters, k=draw.randrange(90)))
        texts.append(draw.choice([own, own + shared[draw.randrange(30) :] + own[::-1], shared + own, own + "-" * 70]))
    return [*texts, texts[3], texts[4], None, "", "é" * 60, shared[:29], shared[:30], shared[:31]]


@pytest.mark.parametrize("group", [5_000, 4])
def test_documents_equal_a_plain_search(spark, group):
    size, seen, texts = 30, {}, invented_texts()
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, digest string")
    rows = {r.doc_id: r for r in without_repeated_strings(frame, size=size, group=group).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = repeated(data, size, seen, k)
        assert (rows[k].n_bytes, rows[k].n_removed) == (len(data), sum(gone)), k
        assert bytes(rows[k].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert [i for r in rows[k].removed for i in range(r.start, r.end)] == [i for i, g in enumerate(gone) if g]
        assert all(a.end < b.start for a, b in zip(rows[k].removed, rows[k].removed[1:]))


def test_shared_and_null_ids(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=60))
    rows = [(None, text), (1, text), (1, text), (1, "x" + text), (2, text), (3, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.n_bytes, r.n_removed) for r in without_repeated_strings(frame, size=30).collect()]
    assert sorted(found, key=str) == [(1, 60, 60), (1, 60, 60), (1, 61, 60), (2, 60, 60), (3, 0, 0), (None, 60, 0)]
    assert without_repeated_strings(frame.limit(0)).collect() == []


def test_query_on_small_documents(spark, data_dir):
    folder, seen = f"{data_dir}/sf0.001", {}
    rows = {r.doc_id: r for r in queries.drop_repeated_strings(spark, folder).collect()}
    documents = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    for doc_id, text in documents:
        data = (text or "").encode()
        gone = repeated(data, 100, seen, doc_id)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert tuple(rows[doc_id])[1:] == expected
    assert len(rows) == len(documents)
