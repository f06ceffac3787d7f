"""Mixing document sources to target weights by Poisson replication.

A source that should make up a share ``weight`` of the output is repeated
``weight * total size / own size`` times on average. Each document draws its number of
copies from a Poisson distribution with that mean: a hash of the document and a seed gives
a uniform number, and the inverse of the cumulative distribution turns it into a count. The
draw needs no coordination, so documents are replicated where they are read, and the only
shuffle is the final one that deals all copies out in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.staging import stage

#: A larger mean is drawn as a sum of several equal parts, so exp(-mean) doesn't vanish.
LARGEST_MEAN = 500


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``source`` and its ``size``: bytes of text, and one more for each document."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("double") + 1).alias("size")
    )


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Target weights that damp large sources: sizes to the power ``exponent``."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def _cumulative(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, until the rest is negligible."""
    last = (mean + 12 * F.sqrt(mean) + 20).cast("int")
    none = F.exp(-mean)
    return F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct(none.alias("p"), F.array(none).alias("sums")),
        lambda s, k: F.struct(
            (s["p"] * mean / k).alias("p"), F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums")
        ),
        lambda s: s["sums"],
    )


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean number of copies for each source, and what drawing them needs.

    Weights need not sum to 1. A source without a weight, or with a NULL or negative one, has
    weight 0 and disappears.
    """
    want = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
    )
    sums = want.agg(F.sum("size"), F.sum("weight")).first()
    scale = sums[0] / sums[1] if sums[0] and sums[1] else 0.0
    rate = F.col("weight") * F.lit(scale) / F.col("size")
    draws = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1)).cast("int")
    return want.select("source", rate.alias("rate"), draws.alias("draws")).select(
        "*", _cumulative(F.col("rate") / F.col("draws")).alias("sums")
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", *, seed: int = 0, copy_col: str | None = None) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights, in random order.

    The result has about the size of the input. Documents without a source form a source of
    their own. Equal rows draw equal counts. NULL and empty texts count one byte each.

    :param weights: ``source`` and ``weight``; by default :func:`tempered_weights`
    :param copy_col: adds the number of the copy, from 1, under this name
    :returns: the columns of ``docs``
    """
    sizes = stage(source_sizes(docs, source_col, text_col))
    rates = stage(repetition_rates(sizes, tempered_weights(sizes) if weights is None else weights))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    name = F.xxhash64(F.lit(seed), F.col("doc")[id_col], F.col("doc")[text_col])
    uniform = lambda i: F.shiftrightunsigned(F.xxhash64("name", i), 11) * F.lit(2.0**-53)
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda n, i: n + F.size(F.filter("sums", lambda p: p <= uniform(i))),
    )
    # The rates have a row for each source: the optimizer broadcasts them while they are
    # small, and splits the rows of a large source otherwise.
    copies = (
        rows.join(rates, F.col("doc")[source_col].eqNullSafe(F.col("source")))
        .select("doc", name.alias("name"), "draws", "sums")
        .select("doc", "name", count.alias("count"))
        .where("count > 0")
        .select("doc", "name", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    )
    dealt = (
        copies.select("doc", "copy", F.xxhash64("name", "copy", F.lit(seed)).alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
    )
    return dealt.select("doc.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
