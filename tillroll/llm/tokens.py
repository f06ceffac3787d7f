"""Byte-level BPE: texts to token ids and back, with the vocabulary of a tokenizer file.

A text is cut into chunks (words with their leading space, numbers, runs of marks or white
space), and merging never crosses them. Within a chunk a segment tree holds the merge rank of
every adjacent pair: its root is the leftmost pair of lowest rank, and a merge changes three
leaves, so a chunk of n bytes takes n log n steps at worst, however long it is. Short chunks are
merged many at a time, with their trees as the rows of one array. Chunks repeat, so each worker
keeps those that it has met lately, up to a fixed number.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into chunks.
CHUNKS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Short chunks that a worker remembers, and the bytes of the longest.
REMEMBERED, SHORT = 200_000, 64
#: Characters of text whose chunks are merged together.
TOGETHER = 1 << 18
#: Id type of stored token files.
ID = np.dtype("<u4")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in tokenizer files.

    Bytes with a visible Latin-1 character stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary.

    :param pieces: the bytes of every token by id
    :param merges: rank and merged id of each mergeable pair of ids
    :param whole: ids of tokens that are found as plain text before anything is cut
    """

    pieces: dict[int, bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    whole: dict[str, int]

    def __post_init__(self) -> None:
        self._chunks = regex.compile(CHUNKS)
        longest_first = sorted(self.whole, key=len, reverse=True)
        self._whole = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.whole else None
        self._bytes = np.zeros(256, np.int64)
        for i, piece in self.pieces.items():
            if len(piece) == 1 and i not in self.whole.values():
                self._bytes[piece[0]] = i
        self._table = MergeTable(self.merges, 1 + max(self.pieces))
        # Whole tokens have keys that no chunk of text has.
        self._known: dict[str | tuple, bytes] = {(t,): ID.type(i).tobytes() for t, i in self.whole.items()}

    def __getstate__(self) -> tuple:
        return self.pieces, self.merges, self.whole

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        """Read a tokenizer file (JSON with a byte-level BPE model).

        :raises ValueError: if the file asks for steps that would change the tokens otherwise
        """
        file = json.loads(text)
        model, cut = file["model"], file["pre_tokenizer"] or {}
        unusual = [k for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True):
            raise ValueError("not a plain byte-level BPE tokenizer")
        added = file["added_tokens"]
        if unusual or file["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("the tokenizer changes texts in ways that are not supported")
        letters, ids = byte_letters(), model["vocab"]
        pieces = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        whole = {t["content"]: t["id"] for t in added}
        return cls(pieces | {i: t.encode() for t, i in whole.items()}, merges, whole)

    def _cut(self, text: str) -> list[str | tuple]:
        """The chunks of a text; a whole token stands for itself as a tuple."""
        if self._whole is None:
            return self._chunks.findall(text)
        parts = self._whole.split(text)
        return [c for at, part in enumerate(parts) for c in ([(part,)] if at % 2 else self._chunks.findall(part))]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """:meth:`encode` for many texts."""
        done: list[bytes] = []
        while len(done) < len(texts):
            cut, size = [], 0
            while size <= TOGETHER and len(done) + len(cut) < len(texts):
                text = texts[len(done) + len(cut)]
                cut.append(self._cut(text))
                size += len(text)
            met = set().union(*cut)
            new = [c for c in met if c not in self._known]
            self._known.update(zip(new, self._merged(new)))
            done += [b"".join(map(self._known.__getitem__, chunks)) for chunks in cut]
            for c in new:
                if len(c) > SHORT:
                    del self._known[c]
            if len(self._known) > REMEMBERED:
                lately = {c: self._known[c] for c in met if c in self._known}
                self._known = lately | {(t,): self._known[t,] for t in self.whole}
        return done

    def _merged(self, chunks: list[str]) -> list[bytes]:
        """Token ids of chunks, those of similar length together."""
        data = [c.encode() for c in chunks]
        size = np.fromiter(map(len, data), np.int64, len(data))
        out: list[bytes] = [b""] * len(data)
        for i in np.flatnonzero(size > SHORT):
            ids = merge(self._bytes[np.frombuffer(data[i], np.uint8)].tolist(), self.merges)
            out[i] = np.array(ids, ID).tobytes()
        shorter = 0
        while shorter < SHORT:
            width = max(4, 2 * shorter)
            rows = np.flatnonzero((size > shorter) & (size <= width))
            if len(rows):
                ids = np.full((len(rows), width), -1, np.int32)
                ids[np.arange(width) < size[rows, None]] = self._bytes[np.frombuffer(b"".join([data[i] for i in rows]), np.uint8)]
                ids = merge_rows(ids, self._table)
                left = (ids >= 0).sum(axis=1)
                stored, ends = ids[ids >= 0].astype(ID).tobytes(), (np.cumsum(left) * ID.itemsize).tolist()
                for i, start, end in zip(rows.tolist(), [0, *ends], ends):
                    out[i] = stored[start:end]
            shorter = width
        return out

    def decode(self, ids: bytes) -> str:
        """Text of stored token ids; unknown ids are left out, bytes that are no UTF-8 become U+FFFD."""
        pieces = map(self.pieces.get, np.frombuffer(ids, ID).tolist(), itertools.repeat(b""))
        return b"".join(pieces).decode("utf-8", "replace")


class MergeTable:
    """Ranks and merged ids of pairs, looked up for whole arrays."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]], n_ids: int):
        pairs = sorted((a * n_ids + b, rank, made) for (a, b), (rank, made) in merges.items())
        self.n_ids = n_ids
        self.codes, self.ranks, self.made = (np.array(c, np.int64) for c in zip(*pairs, (n_ids * n_ids, 0, 0)))

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (or -1) and merged id of each pair; an id of -1 merges with nothing."""
        codes = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.n_ids + right)
        at = np.searchsorted(self.codes, codes)
        return np.where(self.codes[at] == codes, self.ranks[at], -1), self.made[at]


def merge_rows(ids: np.ndarray, table: MergeTable) -> np.ndarray:
    """:func:`merge` for the rows of an array, whose width is a power of two; -1 fills up short rows.

    Every row has a segment tree of its own, and each step takes the root of all trees that still
    have a pair to merge. Places ``width`` and ``width + 1`` stand for the ends of a row.
    """
    n, width = ids.shape
    none = np.iinfo(np.int64).max
    ids = np.concatenate((ids, np.full((n, 2), -1, ids.dtype)), axis=1)
    after = np.tile(np.arange(1, width + 3, dtype=np.int16), (n, 1))
    before = np.tile(np.arange(-1, width + 1, dtype=np.int16), (n, 1))
    before[:, 0] = width + 1
    rank, made = table.find(ids[:, :-1], ids[:, 1:])
    made = np.concatenate((made, made[:, :1]), axis=1).astype(ids.dtype)
    tree = np.full((n, 2 * width), none)
    tree[:, width:] = np.where(rank >= 0, rank * width + np.arange(width + 1), none)[:, :width]
    for at in range(width - 1, 0, -1):
        tree[:, at] = np.minimum(tree[:, 2 * at], tree[:, 2 * at + 1])

    def put(rows: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
        at = places + width
        tree[rows, at] = values
        while at[0] > 1:
            at = at >> 1
            tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])

    def pair(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        rank, made[rows, places] = table.find(ids[rows, places], ids[rows, after[rows, places]])
        return np.where(rank >= 0, rank * width + places, none)

    rows = np.arange(n)
    while len(rows := rows[tree[rows, 1] < none]):
        at = tree[rows, 1] % width
        gone, previous = after[rows, at], before[rows, at]
        following = after[rows, gone]
        ids[rows, at], ids[rows, gone] = made[rows, at], -1
        after[rows, at], before[rows, following] = following, at
        put(rows, gone, none)
        put(rows, at, pair(rows, at))
        inner = previous < width
        if inner.any():
            put(rows[inner], previous[inner], pair(rows[inner], previous[inner]))
    return ids[:, :width]


def merge(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left.

    Leaf ``i`` of the tree holds the rank of the pair that starts at ``i``, with ``i`` as the lower
    digits, so that the smallest number is also the leftmost.
    """
    n = len(ids)
    if n < 2:
        return ids
    ids, leaves = list(ids), 1 << (n - 1).bit_length()
    none = 1 << 62
    tree = [none] * (2 * leaves)
    for i, pair in enumerate(itertools.pairwise(ids)):
        if pair in merges:
            tree[leaves + i] = merges[pair][0] * n + i
    for at in range(leaves - 1, 0, -1):
        tree[at] = min(tree[2 * at], tree[2 * at + 1])
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(i: int) -> None:
        """Set the leaf of the pair at ``i`` and carry it up as far as it matters."""
        pair = merges.get((ids[i], ids[after[i]])) if after[i] < n else None
        carry(i, none if pair is None else pair[0] * n + i)

    def carry(i: int, value: int) -> None:
        at = leaves + i
        tree[at] = value
        while at > 1:
            at >>= 1
            lowest = min(tree[2 * at], tree[2 * at + 1])
            if tree[at] == lowest:
                return
            tree[at] = lowest

    while tree[1] < none:
        i = tree[1] % n
        gone = after[i]
        ids[i] = merges[ids[i], ids[gone]][1]
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        ids[gone] = -1
        carry(gone, none)
        put(i)
        if before[i] >= 0:
            put(before[i])
    return [i for i in ids if i >= 0]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a tokenizer file from any store that Spark reads, or from the driver's disk."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return Vocabulary.parse(file.read())
    return Vocabulary.parse(spark.read.text(path, wholetext=True).first()[0])


def _per_text(df: DataFrame, vocabulary: Vocabulary, work: Callable[[Vocabulary, list], list], column: str, out: str, kind: str) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def each(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in columns:
            given = np.flatnonzero(values.notna())
            done: list = [None] * len(values)
            for i, result in zip(given.tolist(), work(shared.value, values.iloc[given].tolist())):
                done[i] = result
            yield pd.Series(done, dtype=object)

    each.__annotations__ = {"columns": Iterator[pd.Series], "return": Iterator[pd.Series]}
    # Marked as such, the step is not repeated for every column that uses its result.
    return df.withColumn(out, F.pandas_udf(each, kind).asNondeterministic()(F.col(column)))


def encode_texts(df: DataFrame, vocabulary: Vocabulary, column: str = "text", out: str = "tokens") -> DataFrame:
    """Add the token ids of every text, as little-endian unsigned 32-bit integers.

    Texts are encoded whole. An empty text has no ids, a NULL text has NULL. The text of a special
    token becomes that token. A column named ``out`` is replaced.
    """
    return _per_text(df, vocabulary, Vocabulary.encode_all, column, out, "binary")


def decode_tokens(df: DataFrame, vocabulary: Vocabulary, column: str = "tokens", out: str = "text") -> DataFrame:
    """Add the text of every row of token ids, special tokens included; NULL stays NULL."""
    return _per_text(df, vocabulary, lambda known, rows: list(map(known.decode, rows)), column, out, "string")


def encode_and_decode(df: DataFrame, vocabulary: Vocabulary, column: str = "text", tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """:func:`encode_texts` and :func:`decode_tokens` of its result, in the same workers.

    One step after the other would keep two Python workers busy for each task.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("tokens binary, decoded string")
    def both(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for values in columns:
            given = values.notna()
            ids = known.encode_all(values[given].tolist())
            done = pd.DataFrame({"tokens": ids, "decoded": list(map(known.decode, ids))}, index=values.index[given], dtype=object)
            yield done.reindex(values.index).astype(object).where(given, None)

    found = df.withColumn("_both", both.asNondeterministic()(F.col(column)))
    return found.withColumns({tokens: F.col("_both.tokens"), decoded: F.col("_both.decoded")}).drop("_both")
