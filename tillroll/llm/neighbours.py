"""Approximate nearest neighbours by a permutation index.

Every vector is described by the order in which it sees a fixed set of pivots: close vectors
see them in a similar order. Each vector is posted in the inverted files of its nearest
pivots, and a query reads the files of its own nearest pivots. There, vectors are ranked by how
far their order is from the query's (Spearman's footrule), and the best tenth is ranked again by
the exact cosine. The orders of near-copies are almost equal and can't tell which of them are
nearest, so vectors just behind the last of that tenth are ranked again as well, however many.

Pivots are a bounded sample; all vectors are indexed. Files and query sets are cut into
blocks of bounded size, so no task holds more than one block of each, however many vectors
share a pivot. Copies of one vector beyond the first ``k + 1`` ids can't be among the ``k``
nearest of anything and aren't posted.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.staging import stage

#: Pivots in all, files that a vector is posted in, and files that a query reads.
PIVOTS, POSTED, READ = 128, 4, 32
#: Share of a file that is ranked again by cosine, and the least number of its vectors.
RERANKED, LEAST_RERANKED = 0.1, 32
#: How much farther than that the order of another vector may be, in ranks for each pivot.
MARGIN = 1 / 3
BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of every row of ``a`` with the same row of ``b``, in double precision."""
    return np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Rank of every pivot in the order of each vector, nearest first."""
    order = np.argsort(-(_unit(vectors) @ pivots.T), axis=1, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(order.shape[1])[None], axis=1)
    return ranks.astype(np.int16)


def _post(rows: DataFrame, pivots: np.ndarray, files: int) -> DataFrame:
    """A row for each of the ``files`` nearest pivots of every vector."""

    def post(batches):
        for pdf in batches:
            vectors = np.array(pdf.vector.tolist(), np.float64).reshape(len(pdf), -1)
            ranks = pivot_ranks(vectors, pivots)
            row, pivot = np.nonzero(ranks < files)
            yield pd.DataFrame({
                "pivot": pivot, "id": pdf.id.to_numpy()[row], "vector": [v.tobytes() for v in vectors[row]],
                "ranks": [r.tobytes() for r in ranks[row]],
            })

    return rows.select("id", "vector").mapInPandas(post, "pivot int, id long, vector binary, ranks binary")


def _search_file(queries: pd.DataFrame, posted: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best posted vectors of one block for each query of one block."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or posted.empty:
        return pd.DataFrame(columns=columns)
    posted = posted.sort_values("id")
    ids, out = posted.id.to_numpy(), []
    ranks = np.frombuffer(b"".join(posted.ranks), np.int16).reshape(len(posted), -1)
    vectors = np.frombuffer(b"".join(posted.vector), np.float64).reshape(len(posted), -1)
    size = max(LEAST_RERANKED, k + 1, math.ceil(RERANKED * len(posted)))
    for query, vector, rank in zip(queries.id, queries.vector, queries.ranks):
        footrule = np.abs(ranks - np.frombuffer(rank, np.int16)).sum(axis=1, dtype=np.int32)
        last = np.partition(footrule, size - 1)[size - 1] if size < len(posted) else footrule.max()
        near = np.flatnonzero((footrule <= last + MARGIN * ranks.shape[1]) & (ids != query))
        scores = cosine(vectors[near], np.broadcast_to(np.frombuffer(vector, np.float64), vectors[near].shape))
        top = np.argsort(-scores, kind="stable")[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[top]], "score": scores[top]}))
    return pd.concat(out)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` nearest vectors by cosine found for each query row, the row itself excluded.

    Vectors that are NULL, zero, or hold NULL or non-finite components take no part, nor do rows
    with a NULL id or, if lengths differ, vectors of other than the most common length. Ties go
    to the smaller id. Of rows with the same id and vector one takes part.

    :param queries: condition that makes a row of ``vectors`` a query
    :returns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (the cosine)
    """
    rows = stage(
        vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
        .select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("query"))
        .distinct()
    )
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    result = "query_id long, vec_id long, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == length[0])
    copies = Window.partitionBy("vector").orderBy("id")
    posted = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)

    sample = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(pivots).collect()
    centres = _unit(np.array([r.vector for r in sample]))
    n_posted, n_queries = posted.count(), rows.where("query").count()
    posted_blocks = math.ceil(n_posted * POSTED / len(centres) / BLOCK) or 1
    query_blocks = math.ceil(n_queries * min(READ, len(centres)) / len(centres) / BLOCK) or 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
        )

    files = dealt(_post(posted, centres, POSTED), "part", posted_blocks, "batch", query_blocks)
    asked = dealt(_post(rows.where("query"), centres, READ), "batch", query_blocks, "part", posted_blocks)
    key = ["pivot", "part", "batch"]
    found = asked.groupBy(key).cogroup(files.groupBy(key)).applyInPandas(lambda q, p: _search_file(q, p, k), result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # one pair may meet in several files
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
