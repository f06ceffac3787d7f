"""Finding benchmark questions and answers in training documents.

Test items and documents are reduced to words (ASCII letters and digits in lower case,
and every non-ASCII character). Each run of ``window`` consecutive item words becomes a
pattern of one Aho-Corasick automaton over word numbers, and every document is scanned
once. Matches are mapped back to character offsets of the original text.

A benchmark is a curated set of bounded size: it is read to the driver after its size was
checked against ``max_benchmark_bytes``, and its automaton is built in each Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
MAX_BENCHMARK_BYTES = 64 * 1024 * 1024
#: Share of a document's words inside matches from which it counts as contaminated: 1 in 20.
CONTAMINATED_ONE_IN = 20

RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"

#: Byte to byte: lower-case letters and digits, non-ASCII bytes as they are, the rest a space.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return (text or b"").translate(_PLAIN).split()


def benchmark_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES) -> list[tuple[str | None, bytes]]:
    """Id and text of every benchmark item that has a text."""
    rows = benchmark.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    size = rows.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes; scan it in parts of at most {max_benchmark_bytes}")
    return [(r.id, bytes(r.text)) for r in rows.collect()]


class Matcher:
    """Automaton over the windows of all items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                owners.setdefault(ids[i : i + size], set()).add(item)
        self.automaton = None
        if owners:
            self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            for key, found in owners.items():
                self.automaton.add_word(key, (len(key), found))
            self.automaton.make_automaton()

    def scan(self, text: bytes | None) -> tuple[int, int, list[str], list[dict]]:
        """Words, words inside matches, items found and the matched character spans."""
        words = words_of(text)
        if not words or self.automaton is None:
            return len(words), 0, [], []
        number, items, edges = self.numbers.get, set(), None
        for last, (size, found) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            if edges is None:
                edges = np.zeros(len(words) + 1, np.int64)
            edges[last - size + 1] += 1
            edges[last + 1] -= 1
            items |= found
        if edges is None:
            return len(words), 0, [], []
        hit = np.cumsum(edges)[:-1] > 0
        return len(words), int(hit.sum()), sorted(i for i in items if i is not None), self._spans(text, words, hit)

    @staticmethod
    def _spans(text: bytes, words: list[bytes], hit: np.ndarray) -> list[dict]:
        turns = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
        first, last = set(turns[::2].tolist()), set((turns[1::2] - 1).tolist())
        plain, at, seen, chars, spans = text.translate(_PLAIN), 0, 0, 0, []
        for i, word in enumerate(words):
            at = plain.index(word, at)
            for edge, wanted in ((at, first), (at + len(word), last)):
                if i in wanted:
                    chars += len(text[seen:edge].decode("utf-8", "replace"))
                    seen = edge
                    if wanted is first:
                        spans.append({"start": chars})
                    else:
                        spans[-1]["end"] = chars
            at += len(word)
        return spans


_built: dict[int, Matcher] = {}


def scan_column(text: Column, items: list[tuple[str | None, bytes]], window: int = WINDOW) -> Column:
    """Matches of the benchmark items in a text column, as a struct of type ``RESULT``."""
    name = hash((window, tuple(items)))

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if name not in _built:  # once for each Python worker
            _built.clear()
            _built[name] = Matcher(items, window)
        for texts in batches:
            yield pd.DataFrame([_built[name].scan(t) for t in texts], columns=["n_words", "n_hit", "items", "spans"])

    return scan(text.cast("binary"))


def is_contaminated(found: Column) -> Column:
    return (found["n_hit"] > 0) & (found["n_hit"] * CONTAMINATED_ONE_IN >= found["n_words"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      *, window: int = WINDOW) -> DataFrame:
    """Overlap of every document with a benchmark.

    NULL and empty texts have no words and no matches; empty benchmark items match nothing;
    an item of fewer than ``window`` words matches as a whole. Repeated items count once,
    items with a NULL id mark words but are not listed.

    :returns: ``doc_id``, ``n_words``, ``n_hit`` (words inside matches), ``items`` (sorted ids
        of the items found), ``spans`` (matched character ranges, end exclusive), ``contaminated``
    """
    found = scan_column(F.col(text_col), benchmark_items(benchmark), window)
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select(
        "doc_id", "found.*", is_contaminated(F.col("found")).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", *, window: int = WINDOW) -> DataFrame:
    """``docs`` without contaminated ones; all columns stay."""
    return docs.where(~is_contaminated(scan_column(F.col(text_col), benchmark_items(benchmark), window)))
