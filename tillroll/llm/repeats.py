"""Removing long repeated passages, byte by byte, from a whole corpus.

Every string of ``length`` bytes that starts in more than one place is found, within and
across documents. The corpus is far too large for one suffix array, so equal strings first
have to meet:

1. Each string is represented by its anchor, the substring of ``gram`` bytes with the lowest
   hash. Neighbouring strings mostly share their anchor and travel as one segment. Equal
   strings have equal anchors, so segments whose anchor occurs once are settled.
2. Segments that occur more than once as a whole are repeated throughout.
3. Different segments with the same anchor may still share some strings. One copy of each is
   sent to the task of its anchor, where :mod:`tillroll.llm.suffixes` finds the shared
   strings by a bounded search on their Burrows-Wheeler transform.

An anchor that very many different segments share (the middle of a common line, say) would
overload a task. Its segments go through the same steps again with longer anchors, which
tell them apart; at the full length, only equal strings share an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.staging import stage
from tillroll.llm.suffixes import repeated_starts

LENGTH = 400
#: Different segments of one anchor that one task compares.
GROUP = 4000
#: Bytes that go into one search, and into one task.
SEARCH_BYTES, TASK_BYTES = 1 << 20, 8 << 20
#: String starts of a text that are cut into segments at a time.
_PIECE_BITS = 18
_PIECE = 1 << (_PIECE_BITS - 1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2 ** 64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(1 << _PIECE_BITS, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def _anchors(text: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each string of ``length`` bytes: hash of its anchor, and in the low bits its place."""
    up, down = _powers()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * up[: len(text)], out=sums[1:])
    low = (sums[gram:] - sums[:-gram]) * down[: len(text) - gram + 1]
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xD6E8FEB86659FD93)
    low ^= low >> np.uint64(29)
    low = (low >> np.uint64(_PIECE_BITS) << np.uint64(_PIECE_BITS)) | np.arange(len(low), dtype=np.uint64)
    wide, done = length - gram + 1, 1
    while done < wide:  # minimum of the next 1, 2, 4, ... places
        step = min(done, wide - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return low


def segments(text: bytes, length: int, gram: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, content hash, start, number of strings) of every segment of a text."""
    for at in range(0, len(text) - length + 1, _PIECE):
        piece = text[at : at + _PIECE + length - 1]
        low = _anchors(np.frombuffer(piece, np.uint8), length, gram)
        edges = np.concatenate(([0], np.flatnonzero(np.diff(low)) + 1, [len(low)])).tolist()
        names = (low[edges[:-1]] >> np.uint64(_PIECE_BITS)).tolist()
        view = memoryview(piece)
        for name, a, b in zip(names, edges, edges[1:]):
            yield name, xxhash.xxh3_64_intdigest(view[a : b + length - 1]) - (1 << 63), at + a, b - a


def _cut(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Segments of ``texts`` (``id``, ``base``, ``data``)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(i, b, *s) for i, b, data in zip(pdf.id, pdf.base, pdf.data) for s in segments(data, length, gram)]
            yield pd.DataFrame(rows, columns=["id", "base", "anchor", "digest", "at", "starts"])

    return texts.mapInPandas(cut, "id long, base long, anchor long, digest long, at int, starts int")


def _search(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Repeated spans of segments that arrive sorted by anchor."""

    def spans(pdf: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts(list(pdf.data), length)
        edges = np.concatenate(([0], np.cumsum(pdf.data.map(len).to_numpy())))
        piece = np.searchsorted(edges, found, "right") - 1
        turns = np.flatnonzero((np.diff(found) != 1) | (np.diff(piece) != 0))
        first = np.concatenate((np.arange(min(len(found), 1)), turns + 1))  # of each run of starts
        last = np.concatenate((turns, np.arange(len(found))[-1:]))
        own = piece[first]
        shift = pdf.start.to_numpy()[own] - edges[own]
        return pd.DataFrame({"id": pdf.id.to_numpy()[own], "start": shift + found[first], "end": shift + found[last] + length})

    held: list[pd.DataFrame] = []
    size = 0
    for pdf in batches:
        turns = np.flatnonzero(pdf.anchor.diff().fillna(1).to_numpy() != 0).tolist()
        if held and pdf.anchor.iloc[0] == held[-1].anchor.iloc[-1]:
            turns = turns[1:]
        begun = 0
        for turn in [*turns, len(pdf)]:
            if turn > begun:
                held.append(pdf.iloc[begun:turn])
                size += int(held[-1].data.map(len).sum())
            if size >= SEARCH_BYTES and turn < len(pdf):
                yield spans(pd.concat(held))
                held, size = [], 0
            begun = turn
    if held:
        yield spans(pd.concat(held))


def repeated_spans(texts: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Spans covered by strings of ``length`` bytes that start in more than one place.

    :param texts: ``id`` (long) and ``data`` (binary)
    :returns: ``id``, ``start``, ``end`` in bytes; spans may overlap and repeat
    """
    level = texts.where(F.length("data") >= length).select("id", F.lit(0).cast("long").alias("base"), "data")
    gram, found = max(1, length * 3 // 8), []
    while True:
        cut = stage(_cut(level, length, gram))
        anchors = cut.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        shared = stage(cut.join(anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchor"))
        kinds = stage(
            shared.groupBy("anchor", "digest", "mixed").agg(F.count("*").alias("n"), F.min(F.struct("id", "base", "at", "starts")).alias("one"))
        )
        whole = shared.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
        begin = F.col("base") + F.col("at")
        found.append(whole.select("id", begin.alias("start"), (begin + F.col("starts") + length - 1).alias("end")))

        mixed = kinds.where("mixed").select("anchor", "one.*")
        crowded = stage(mixed.groupBy("anchor").count().where(F.col("count") > group).select("anchor", F.lit(True).alias("crowded")))
        part = F.struct("anchor", "at", (F.col("starts") + length - 1).alias("size"), F.coalesce("crowded", F.lit(False)).alias("crowded"))
        wanted = mixed.join(crowded, "anchor", "left").groupBy("id", "base").agg(F.collect_list(part).alias("parts"))
        pieces = (
            level.join(wanted, ["id", "base"])
            .select("id", "base", F.explode(F.transform("parts", lambda p: F.struct(
                p["anchor"].alias("anchor"), p["at"].alias("at"), p["crowded"].alias("crowded"),
                F.substring("data", p["at"] + 1, p["size"]).alias("data")))).alias("p"))
            .select("id", (F.col("base") + F.col("p.at")).alias("start"), "p.anchor", "p.crowded", "p.data")
        )
        last = gram >= length
        pieces = stage(pieces)
        calm = pieces if last else pieces.where("not crowded")
        size = calm.agg(F.sum(F.length("data"))).first()[0] or 0
        dealt = calm.select("anchor", "id", "start", "data").repartition(math.ceil(size / TASK_BYTES) or 1, "anchor").sortWithinPartitions("anchor")
        found.append(dealt.mapInPandas(lambda rows: _search(rows, length), "id long, start long, end long"))
        if last or crowded.isEmpty():
            return reduce(DataFrame.unionByName, found)
        level = pieces.where("crowded").select("id", F.col("start").alias("base"), "data")
        gram = (gram + length + 1) // 2


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by spans; spans that touch are one run."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > reach[:-1]))[: len(starts)]
    return starts[new], np.append(reach[np.flatnonzero(new)[1:] - 1], reach[-1:])


def _remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, spans in batches:
        rows = []
        for text, found in zip(texts, spans):
            if found is None or not len(found):
                rows.append((text, 0, []))
                continue
            pairs = np.array([(s["start"], s["end"]) for s in found], np.int64)
            starts, ends = merge_spans(pairs[:, 0], np.minimum(pairs[:, 1], len(text)))
            edges = [0, *np.stack((starts, ends), axis=1).ravel().tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            runs = [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())]
            rows.append((kept, len(text) - len(kept), runs))
        yield pd.DataFrame(rows, columns=["kept", "n_removed", "removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = LENGTH,
                   group: int = GROUP) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are taken as UTF-8 bytes, NULL as an empty one; no string runs across documents. All
    copies of a passage go, the first one included. Rows count as places of their own, also where
    ids are NULL or repeated.

    :returns: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal runs of bytes, end
        exclusive), ``kept`` (the other bytes, which may begin or end inside a character)
    """
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    # Rows are told apart by id and text: rows equal in both lose the same bytes.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, data).alias("id"), data.alias("data"))
    spans = repeated_spans(texts, length, group).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    remove = F.pandas_udf(_remove, "kept binary, n_removed long, removed array<struct<start: long, end: long>>")
    done = texts.join(spans, "id", "left").select("doc_id", F.length("data").cast("long").alias("n_bytes"), remove("data", "spans").alias("r"))
    return done.select("doc_id", "n_bytes", "r.n_removed", "r.removed", "r.kept")
