import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import ODD_TEXTS, documents
from tillroll.llm.jobs import tokenize_documents
from tillroll.llm.tokens import MergeTable, Vocabulary, decode_tokens, encode_and_decode, encode_texts, merge, merge_rows, read_vocabulary

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, FILE)


def ids(stored: bytes) -> list[int]:
    return np.frombuffer(stored, "<u4").tolist()


def test_merges_are_those_of_repeated_searches():
    r = random.Random(5)
    merges = {(r.randrange(9), r.randrange(9)): (rank, r.randrange(9)) for rank in range(25)}
    for _ in range(500):
        given = [r.randrange(9) for _ in range(r.randrange(30))]
        want = list(given)
        while pairs := [(merges[p][0], i) for i, p in enumerate(zip(want, want[1:])) if p in merges]:
            i = min(pairs)[1]
            want[i : i + 2] = [merges[want[i], want[i + 1]][1]]
        assert merge(given, merges) == want
        row = np.array([given + [-1] * (32 - len(given)), [-1] * 32])
        assert [i for i in merge_rows(row, MergeTable(merges, 9))[0].tolist() if i >= 0] == want


def test_random_texts_agree_with_the_tokenizers_library(library, vocabulary):
    r = random.Random(1)
    parts = [*"aeiou stnr'12.,\n\t é漢🙂　\u0085", "<|endoftext|>", "<|endof", "'ll", " the", "  "]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(40)))
        want = library.encode(text, add_special_tokens=False).ids
        assert ids(vocabulary.encode(text)) == want
        assert vocabulary.decode(vocabulary.encode(text)) == library.decode(want, skip_special_tokens=False) == text


@pytest.mark.parametrize("text", ["a" * 100_000, "ab " * 50_000, " " * 70_000, "=-" * 40_000])
def test_long_texts(library, vocabulary, text):
    assert ids(vocabulary.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_single_tokens_decode_like_the_library(library, vocabulary):
    """Parts of a character alone are no UTF-8."""
    for i in range(0, 50257, 7):
        assert vocabulary.decode(np.array([i], "<u4").tobytes()) == library.decode([i], skip_special_tokens=False)
    assert vocabulary.decode(np.array([60000], "<u4").tobytes()) == ""


def test_tables(spark, library, vocabulary):
    docs = documents(spark, ODD_TEXTS)
    rows = decode_tokens(encode_texts(docs, vocabulary), vocabulary, out="again").collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert r.again == r.text and r.severity == "x"
        assert (r.tokens is None) == (r.text is None)
        assert r.text is None or ids(r.tokens) == library.encode(r.text, add_special_tokens=False).ids
    assert [(r.tokens, r.again) for r in encode_and_decode(docs, vocabulary, decoded="again").collect()] == [(r.tokens, r.again) for r in rows]
    assert encode_texts(docs.limit(0), vocabulary).count() == 0 == encode_and_decode(docs.limit(0), vocabulary).count()


def test_job_digests(spark, library, tmp_path):
    import hashlib

    documents(spark, ODD_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in tokenize_documents(spark, str(tmp_path), FILE).collect()}
    for i, text in enumerate(ODD_TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(want, "<u4").tobytes(), (text or "").encode())]
        assert got[i] == (len(want), *digests)


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.path.dirname(FILE), "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            Vocabulary.parse(file.read())
