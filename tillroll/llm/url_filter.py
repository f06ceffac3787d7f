"""URL filtering by host and path rules, and by character language models for the rest.

Rules name a host with its subdomains and the beginning of the path. Where no rule fits, two
character models decide: one of accepted and one of rejected URLs, both learned from the URLs
that the rules decide. A model predicts each character of the whole URL from the characters
before it, up to ``ORDER`` of them; shorter contexts back up longer ones as far as those have
seen little (Witten-Bell smoothing). The score is the difference of both log-likelihoods by
character.

Contexts hold the characters as they are, in any script. Their counts are a table that grows
with the input and is joined to the URLs for scoring. The threshold is the score that separates
held-out URLs best under models without them; the final models count every URL.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.staging import stage

ORDER = 5
#: What stands before and after a URL in its contexts.
START, END = "\x02", "\x03"
#: One URL in so many is kept back to set the threshold.
HELD_OUT = 5
#: Columns of counts: accepted and rejected URLs without those held out, and all of them.
COUNTS = ("accepted_part", "rejected_part", "accepted_all", "rejected_all")

Rule = tuple[str, str, str]  #: verdict ("allow" or "block"), host, beginning of the path


def url_host(url: Column) -> Column:
    """Lower-case host of a URL; empty for NULL and without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for NULL and without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest fitting rule, else NULL."""
    fits = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _grams(url: Column) -> Column:
    """Every character of a URL and its end, each with the ``ORDER`` characters before it."""
    text = F.concat(F.lit(START * ORDER), url, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(url) + 1), lambda i: F.substring(text, i, F.lit(ORDER + 1)))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """Log-likelihood ratio of the last character of every ``gram`` after the others.

    :param counts: a row for each gram, with ``COUNTS``
    :returns: ``gram``, ``part`` (of models without held-out URLs) and ``whole``
    """
    levels = [counts]  # from the full context to none
    for order in range(ORDER, 0, -1):
        shorter = levels[-1].groupBy(F.substring("gram", 2, order).alias("gram"))
        levels.append(stage(shorter.agg(*[F.sum(c).alias(c) for c in COUNTS])))
    characters = max(levels[-1].count(), 1)
    chances = None
    for order, level in enumerate(reversed(levels)):
        context = Window.partitionBy(F.substring("gram", 1, order))
        seen = level.select(
            "gram", F.substring("gram", 2, order).alias("shorter"), *COUNTS,
            *[F.sum(c).over(context).alias(f"n_{c}") for c in COUNTS],
            *[F.greatest(F.sum((F.col(c) > 0).cast("long")).over(context), F.lit(1)).alias(f"kinds_{c}") for c in COUNTS],
        )
        if chances is None:
            seen = seen.select("*", *[F.lit(1 / characters).alias(f"p_{c}") for c in COUNTS])
        else:
            seen = seen.join(chances.withColumnRenamed("gram", "shorter"), "shorter")
        chances = seen.select("gram", *[
            ((F.col(c) + F.col(f"kinds_{c}") * F.col(f"p_{c}")) / (F.col(f"n_{c}") + F.col(f"kinds_{c}"))).alias(f"p_{c}")
            for c in COUNTS
        ])
    ratio = lambda models: F.log(F.col(f"p_accepted_{models}") / F.col(f"p_rejected_{models}"))
    return chances.select("gram", ratio("part").alias("part"), ratio("all").alias("whole"))


def score_urls(urls: DataFrame) -> tuple[DataFrame, float]:
    """Scores of the URLs that no rule decides, and the score from which a URL is accepted.

    :param urls: ``url`` and ``accepted`` (NULL where no rule decides)
    :returns: ``url`` and ``score``, the length-normalised log-likelihood difference; no rows
        and a threshold that accepts every URL unless rules both accept and reject some
    """
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    known = stage(
        urls.where("url <> ''").groupBy("url", "accepted").agg(F.count("*").alias("n"))
        .select(F.monotonically_increasing_id().alias("id"), "url", "accepted", "n", held.alias("held"))
    )
    if known.where("accepted is not null and not held").select("accepted").distinct().count() < 2:
        return known.select("url", F.lit(0.0).alias("score")).limit(0), float("-inf")
    grams = known.select("id", "accepted", "n", "held", F.explode(_grams(F.col("url"))).alias("gram"))
    count = lambda condition, name: F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0)).alias(name)
    ratios = _log_ratios(stage(grams.groupBy("gram").agg(
        count("accepted and not held", "accepted_part"), count("not accepted and not held", "rejected_part"),
        count("accepted", "accepted_all"), count("not accepted", "rejected_all"),
    )))
    judged = grams.where("accepted is null or held").select("id", "gram", F.col("accepted").isNull().alias("open"))
    scores = stage(
        judged.join(ratios, "gram").groupBy("id").agg(F.avg(F.when(F.col("open"), F.col("whole")).otherwise(F.col("part"))).alias("score"))
        .join(known, "id").select("url", "accepted", "n", "score")
    )
    return scores.where("accepted is null").select("url", "score"), _threshold(scores.where("accepted is not null"))


def _threshold(rows: DataFrame, bins: int = 400, widest: float = 4.0) -> float:
    """Score that separates accepted from rejected rows best, both classes counting alike."""
    score = F.greatest(F.lit(-widest), F.least(F.lit(widest), F.col("score")))
    place = F.floor((score + widest) * (bins / 2 / widest)).cast("int")
    counts = np.zeros((2, bins + 1))
    for r in rows.select("accepted", "n", place.alias("bin")).groupBy("accepted", "bin").agg(F.sum("n").alias("n")).collect():
        counts[int(r.accepted), r.bin] += r.n
    if not counts.any(axis=1).all():
        return 0.0
    below = np.concatenate((np.zeros((2, 1)), np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)), axis=1)
    gain = below[0] - below[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(best[len(best) // 2] * 2 * widest / bins - widest)


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict for every URL: that of the longest fitting rule, else that of the character models.

    The models read the whole URL, with scheme, query and fragment. A NULL or empty URL scores 0;
    nothing speaks against it, so it is accepted unless the threshold is above 0.

    :returns: ``page_id``, ``host``, ``path``, ``rule`` (host and path, else NULL), ``verdict``
        (``allow`` or ``block``), ``score`` (NULL where a rule decides)
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("page_id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = stage(parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    scores, threshold = score_urls(ruled.select("url", (F.col("found.verdict") == "allow").alias("accepted")))
    scored = ruled.join(scores, "url", "left").withColumn("score", F.when(F.col("found").isNull(), F.coalesce("score", F.lit(0.0))))
    return scored.select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score",
    )
