import random
from collections import Counter

import pytest

from tests.llm.corpus import DOCS, ODD_TEXTS, documents, words
from tillroll.llm.repeats import remove_repeats, segments
from tillroll.llm.suffixes import repeated_starts


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_search_matches_brute_force():
    r = random.Random(1)
    for _ in range(300):
        letters = r.choice([b"ab", b"abc", b"\0\1a", bytes(range(60))])
        base = bytes(r.choice(letters) for _ in range(60))
        pieces = []
        for _ in range(r.randint(0, 8)):
            a = r.randint(0, 50)
            pieces.append(base[a : a + r.randint(0, 40)] + bytes(r.choice(letters) for _ in range(r.randint(0, 9))))
        length = r.choice([1, 2, 5, 9, 17, 20])
        seen = Counter(p[i : i + length] for p in pieces for i in range(len(p) - length + 1))
        starts, before = [], 0
        for p in pieces:
            starts += [before + i for i in range(len(p) - length + 1) if seen[p[i : i + length]] > 1]
            before += len(p)
        assert repeated_starts(pieces, length).tolist() == starts


def test_segments_hold_every_string_once():
    text = " ".join(words(1, 60_000)).encode()
    at = 0
    for _, _, start, n in segments(text, 400, 150):
        assert start == at
        at += n
    assert at == len(text) - 399


@pytest.mark.parametrize("group", [3, 4000])
def test_removal_matches_brute_force(spark, group):
    r, passage = random.Random(group), " ".join(words(2, 40))
    texts = [*ODD_TEXTS, passage, passage, passage[:70], "ab" * 200, "ä" * 100]
    for i in range(40):  # a shared passage, cut at random places, between own words
        a = r.randint(0, 100)
        texts.append(" ".join(words(i + 10, r.randint(0, 20))) + passage[a : a + r.randint(0, 160)] + " ".join(words(i + 90, 9)))
    got = {x.doc_id: (x.n_bytes, x.n_removed, len(x.removed), bytes(x.kept)) for x in remove_repeats(documents(spark, texts), length=60, group=group).collect()}
    assert got == dict(enumerate(brute(texts, 60)))


def test_empty_table_and_null_id(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
    text = " ".join(words(5, 200))
    docs = spark.createDataFrame([(1, text), (None, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {1: len(text), None: len(text)}


def test_rows_that_share_an_id_keep_their_own_text(spark):
    shared, own = " ".join(words(5, 60)), " ".join(words(6, 60))
    rows = [(1, shared), (2, shared), (1, own), (None, own[:50]), (None, shared)]
    got = sorted((str(r.doc_id), bytes(r.kept).decode()) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=100).collect())
    assert got == sorted([("1", ""), ("2", ""), ("1", own), ("None", own[:50]), ("None", "")])
