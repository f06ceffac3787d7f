"""Secrets in text: fixed patterns, and guessable-or-not values next to credential words.

Patterns find assignments, access keys and long hexadecimal strings. Beyond them, values
in other credential contexts ("pwd is ...", "passphrase: ...") are kept when they would be
expensive to guess. The guess cost of a value is the cheapest way to build it from pieces:
known words, dates, repeated pieces, keyboard walks, and brute force for the rest. A
dynamic programme over the positions of the value finds that minimum. Words cost more the
fewer documents hold them; the documents themselves tell how many do.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.staging import stage

KINDS = ("assign", "access", "hex", "credential")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Further credential contexts: an identifier that holds a keyword. Their values are judged by guess cost.
_CONTEXT = re.compile(
    r"""(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]*?(?:passw|passphrase|passcode|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential))"""
    r"""[A-Za-z0-9_-]++["']?(?:\x20*(?::=|=>|[:=])\x20*|\x20+is:?\x20+)"""
    r"""(?:(?P<quote>["'`])(?P<quoted>(?:(?!(?P=quote))\S){8,}+)(?P=quote)|["'`]?(?P<plain>[^\s"'`<>,;]{8,}+))""",
    re.I | re.A,
)
_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "key", "credential")

#: Credential words in lower-case text, and one with the value behind it, as the JVM reads patterns.
_KEYWORDS = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "credential",
             *(kind + joint + "key" for kind in ("api", "access", "private") for joint in ("", "_", "-")))
_VALUE = rf"""(?:{"|".join(_KEYWORDS)})[a-z0-9_-]*+["']?(?:\s*+(?::=|=>|[:=])\s*+|\s++is:?\s++)["'`]?\S++"""

#: Bits from which a value counts as a real secret: about what a throttled attack can't try.
MIN_BITS = 36.0
#: Characters whose guess cost is computed at once; longer values are judged in overlapping windows.
WINDOW = 256

#: Words often used in passwords and placeholders, most common first.
COMMON_WORDS = """
password pass admin user login welcome secret test example sample default guest root master letmein
changeme monkey dragon sunshine princess football baseball shadow summer winter spring autumn love
money hello freedom whatever qwerty trustno iloveyou your the this that none null true false value
here token key api string enter insert placeholder redacted hidden private public account name email
system server database mysql postgres oracle london paris january february march april june july
august september october november december monday friday sunday company office home house family
""".split()
_WORD_BITS = {w: math.log2(i + 2) for i, w in enumerate(COMMON_WORDS)}
#: Greatest number of words learned from documents, and their greatest length: at most 3 million letters.
MOST_WORDS, _LONGEST_WORD = 1 << 17, 24
#: Documents that hold a learned word at least; a rarer one may itself be a secret.
LEAST_DOCUMENTS = 5
_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {(a, b) for row in _ROWS for a, b in (*zip(row, row[1:]), *zip(row[1:], row))}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_PIECE_BITS = 1.0  # which kind of piece comes next


def _alphabet_bits(char: str) -> float:
    if char.isdigit():
        return math.log2(10)
    return math.log2(26) if char.isalpha() and char.isascii() else math.log2(33)


def rank_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Lower-case words by the number of documents that hold them, most first.

    What follows a credential word is no evidence of a common word, however many documents repeat
    it, and neither are the copies of a single text.

    Where the list would exceed ``MOST_WORDS``, it ends before the first number of documents
    whose words don't all fit.
    """
    low = F.lower(F.col(text_col))
    # Plain searches rule out nearly all texts at a fraction of the pattern's cost.
    holds = functools.reduce(Column.__or__, [F.contains(low, F.lit(word)) for word in _KEYWORDS])
    prose = F.when(holds, F.regexp_replace(low, _VALUE, " ")).otherwise(low)
    found = F.array_distinct(F.regexp_extract_all(prose, F.lit(r"\p{L}+"), F.lit(0)))
    texts = F.xxhash64(text_col).alias("text")
    counts = stage(
        docs.select(texts, F.explode(found).alias("word")).where(F.length("word").between(3, _LONGEST_WORD))
        .groupBy("word").agg(F.count("*").alias("n"), F.min("text").alias("one"), F.max("text").alias("other"))
        .where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("one") != F.col("other"))).select("word", "n")
    )
    least, total = None, 0
    for n, words in sorted(counts.groupBy("n").agg(F.count("*")).collect(), reverse=True):
        total += words
        if total > MOST_WORDS:
            break
        least = n
    if least is None:
        return []
    return [r.word for r in sorted(counts.where(F.col("n") >= least).collect(), key=lambda r: (-r.n, r.word))]


def word_bits(words: list[str]) -> dict[str, float]:
    """Guess cost of ranked words and of those common in passwords, whichever is less."""
    bits = {w: math.log2(i + 2) for i, w in enumerate(words)}
    return bits | {w: min(b, bits.get(w, b)) for w, b in _WORD_BITS.items()}


def guess_bits(value: str, words: dict[str, float] = _WORD_BITS) -> float:
    """Log2 of the guesses needed for ``value`` by its cheapest segmentation."""
    low, n = value.lower(), len(value)
    upper = [0]
    for c in value:
        upper.append(upper[-1] + c.isupper())
    best = [0.0] + [math.inf] * n

    def offer(start: int, end: int, bits: float) -> None:
        best[end] = min(best[end], best[start] + _PIECE_BITS + bits)

    for i in range(n):
        best[i + 1] = min(best[i + 1], best[i] + _alphabet_bits(low[i]) + value[i].isupper())
        for j in range(i + 3, min(n, i + _LONGEST_WORD) + 1):
            if (bits := words.get(low[i:j])) is not None:
                offer(i, j, bits + min(upper[j] - upper[i], 2))
        if date := _DATE.match(low, i):
            offer(i, date.end(), math.log2(365 * 120))
        j = i + 1
        while j < n and (low[j - 1], low[j]) in _NEXT:
            j += 1
            if j - i >= 3:
                offer(i, j, math.log2(47 * 2 * (j - i)) + min(upper[j] - upper[i], 2))
        for size in range(1, min(i, 32) + 1):  # the piece just before, once or more
            j = i
            while low.startswith(low[i - size : i], j):
                j += size
            if j > i and (size > 1 or j - i > 1):
                offer(i, j, math.log2(j - i + 1))
    return best[n]


def hard_to_guess(value: str, min_bits: float = MIN_BITS, words: dict[str, float] = _WORD_BITS) -> bool:
    """Whether ``value``, or any window of a long one, costs at least ``min_bits`` to guess."""
    step = WINDOW // 2
    windows = dict.fromkeys(value[i : i + WINDOW] for i in range(0, max(len(value) - step, 1), step))  # each text once
    return any(guess_bits(w, words) >= min_bits for w in windows)


def find_secrets(
    text: str | None, min_bits: float = MIN_BITS, words: dict[str, float] = _WORD_BITS
) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind; offsets count code points."""
    if not text:
        return []
    found, low = [], text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(w in low for w in _CONTEXT_WORDS):
        taken = bytearray(len(text))
        for _, start, end in found:
            taken[start:end] = b"\1" * (end - start)
        for m in _CONTEXT.finditer(text):
            start, end = m.span("quoted" if m["quoted"] else "plain")
            if 0 in taken[start:end] and hard_to_guess(text[start:end], min_bits, words):
                found.append(("credential", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets_column(text: Column, min_bits: float = MIN_BITS, words: list[str] | None = None) -> Column:
    """Secrets of a text column as ``array<struct<kind, start, end>>``; ``words`` are ranked, most common first."""

    @F.pandas_udf("found array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bits = word_bits(words or [])
        for texts in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, min_bits, bits)] for t in texts]
            yield pd.DataFrame({"found": spans})

    return scan(text)["found"]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_bits: float = MIN_BITS) -> DataFrame:
    """Secrets of every document.

    NULL and empty texts have none. Pattern matches are always kept; a credential value is
    added whole when it reaches beyond the pattern matches and its guess cost is at least ``min_bits``.

    :returns: ``doc_id`` and ``secrets``, an array of ``kind``, ``start``, ``end`` (code points,
        end exclusive) ordered by start, then kind
    """
    words = rank_words(docs, text_col)
    return docs.select(F.col(id_col).alias("doc_id"), secrets_column(F.col(text_col), min_bits, words).alias("secrets"))
