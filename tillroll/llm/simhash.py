"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes the majority of every bit over the hashes of its word
shingles, so texts that share most shingles differ in few bits. Finding all fingerprints
within ``distance`` bits uses the pigeonring principle: cut the 64 bits into
``distance + 1`` segments on a ring; if two fingerprints differ in at most ``distance``
bits, then from some segment on, every chain of consecutive segments stays within its
proportional share of the differences. The first segment of that chain is therefore
equal and the first two differ in at most one bit. Fingerprints meet under keys made of
the first segment and two thirds of the second, longer chains prune the candidates, and
the full Hamming distance decides.

Equal fingerprints are one row throughout, a key hands on one link per member instead of
all pairs, and keys with very many members are compared block by block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.staging import stage
from tillroll.llm.components import connected_components

SEED = 42
#: Fingerprints of one key that are compared in one task.
BLOCK = 8192
PARTS = 3


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 without words.

    Letters A-Z are lower-cased and words split at ASCII white space. A text of fewer than
    ``shingle`` words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    major = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(major, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column, as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each of ``distance + 1`` nearly equal segments."""
    cuts = [round(i * 64 / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _keys(distance: int) -> list[tuple[int, int]]:
    """(start segment, mask of the bits that must agree) of every key."""
    ring, keys = _segments(distance), []
    for s, (first, width) in enumerate(ring):
        if distance == 0:
            return [(0, _mask(0, 64))]
        second, wide = ring[(s + 1) % len(ring)]
        cuts = [round(i * wide / PARTS) for i in range(PARTS + 1)]
        for a, b in zip(cuts, cuts[1:]):
            keys.append((s, _mask(first, width) | (_mask(second, wide) & ~_mask(second + a, b - a))))
    return keys


def _chains(distance: int) -> np.ndarray:
    """Bits of the first l segments from each start, at [start, l - 1]."""
    ring = _segments(distance)
    out = np.zeros((len(ring), len(ring)), np.uint64)
    for s in range(len(ring)):
        for n in range(len(ring)):
            out[s, n] = np.uint64(sum(_mask(*ring[(s + i) % len(ring)]) for i in range(n + 1)))
    return out


def _linked(start: np.ndarray, run: np.ndarray, fp: np.ndarray, distance: int) -> np.ndarray:
    """For each row the first row of its linked group among rows of the same key.

    ``run`` numbers the keys of the sorted rows. Rows are compared with those one, two,
    three ... places further on while the key lasts. A pair that is already in one group
    needs no comparison.
    """
    chains, root = _chains(distance), np.arange(len(fp))
    left, step = np.arange(len(fp)), 0
    while True:
        step += 1
        left = left[left < len(fp) - step]
        left = left[run[left] == run[left + step]]
        if not len(left):
            return root
        a = left[root[left] != root[left + step]]
        diff = fp[a] ^ fp[a + step]
        for n in range(1, distance + 1):  # chains of 2, 3, ... segments; at last the whole ring
            within = np.bitwise_count(diff & chains[start[a], n]) <= n
            a, diff = a[within], diff[within]
        b = a + step
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]


def _link_keys(rows: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links within each key of rows that arrive sorted by key."""
    key, rest = ["slot", "bits", "low", "high"], None
    starts = np.array([s for s, _ in _keys(distance)])

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = pdf[key].to_numpy()
        run = np.cumsum(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        root = _linked(starts[pdf.slot.to_numpy()], run, pdf.fp.to_numpy().view(np.uint64), distance)
        ids = pdf.id.to_numpy()
        out = pd.DataFrame({"a": ids, "b": ids[root]})
        return out[out.a != out.b]

    for pdf in rows:
        pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
        last = (pdf[key] == pdf[key].iloc[-1]).all(axis=1).to_numpy()
        cut = int(np.argmax(last))
        rest = pdf.iloc[cut:].reset_index(drop=True)
        if cut:
            yield links(pdf.iloc[:cut])
    if rest is not None:
        yield links(rest)


def fingerprint_links(prints: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links that join all fingerprints at most ``distance`` bits apart into groups.

    :param prints: one row per distinct fingerprint ``fp``, with a unique long ``id``
    :returns: ``a`` and ``b``: ids whose connected components equal those of all pairs
        within ``distance`` bits
    """
    keys = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for i, (_, m) in enumerate(_keys(distance))
    ])
    posts = prints.select("id", "fp", F.explode(keys).alias("k")).select("id", "fp", "k.*")
    large = stage(posts.groupBy("slot", "bits").count().where(F.col("count") > block))
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    dealt = (
        posts.join(large, ["slot", "bits"], "left")
        .withColumn("own", F.pmod(F.xxhash64("fp"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("slot", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp", "id")
        .repartition("slot", "bits", "low", "high")
        .sortWithinPartitions("slot", "bits", "low", "high", "fp")
    )
    return dealt.mapInPandas(lambda rows: _link_keys(rows, distance), "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``text_hash``, fingerprint ``fp`` and ``component_id`` of every row."""
    marked = stage(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), fingerprint_column(F.col(text_col), shingle).alias("fp")
    ))
    prints = stage(marked.groupBy("fp").agg(F.min("doc_id").alias("id")))
    groups = connected_components(fingerprint_links(prints.where("id is not null"), distance))
    named = prints.join(groups, prints["id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(named, "fp")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and linked
    documents form groups. Texts without words (NULL, empty, white space) have fingerprint
    0 and are linked like any other. A NULL id belongs to the group of its fingerprint but
    never names one. Repeated rows stay repeated; other columns are ignored.

    :returns: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (smallest id of
        the group)
    """
    return _grouped(docs, id_col, text_col, shingle, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with all its columns.

    That is the row with the smallest id; a NULL id comes last. Rows are judged one by one, so
    repeated ids and repeated rows are no exception. Groups that have only NULL ids are formed
    by equal fingerprints.
    """
    rows = _grouped(docs, id_col, text_col, shingle, distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("first")
    group = F.coalesce(F.col("component_id").cast("string"), F.hex("fp"))
    kept = rows.groupBy(F.col("component_id").isNull(), group).agg(first).select(
        F.xxhash64("first.doc_id", "first.text_hash").alias("_row"), F.col("first.text_hash").alias("_text")
    )
    marked = docs.withColumns({"_row": F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(text_col)), "_text": F.xxhash64(text_col)})
    same = Window.partitionBy("_row", "_text").orderBy("_row")
    once = marked.join(kept, ["_row", "_text"]).withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    return once.select(*[F.col(f"`{c}`") for c in docs.columns])
