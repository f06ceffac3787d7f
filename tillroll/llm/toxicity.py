"""Toxicity as an ordinal severity.

A cumulative-link model gives every grade boundary its own threshold but one shared set of
weights: P(grade <= k) = sigmoid(threshold[k] - weights . features). Features are sparse:
the distinct words of a text and their first four to six bytes, hashed. The reported
severity is the expected grade.

Labels only say toxic or not. Toxic training texts are therefore graded 1 to 3 by thirds of
the number of indicator features they hold; clean texts have grade 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import words_of

#: Labelled texts of each class that the model is fitted on at most.
TRAIN_ROWS = 4000
GRADES = 3
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
#: Standard errors by which a feature's share of toxic texts must exceed its share of clean ones.
MIN_Z = 4.0
#: Times that share must be the share of clean ones, so long clean texts don't collect evidence.
MIN_LIFT = 10.0
#: Lowest features by which near-copies know each other.
SKETCH = 16
_MEMO = 1 << 18


def word_features(word: bytes) -> list[int]:
    """Hashed features of one word: itself and its beginnings."""
    parts = [b"=" + word, *(b"^%d" % n + word[:n] for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(p) % BUCKETS for p in parts]


def text_features(text: bytes | None) -> np.ndarray:
    """Hashed features of the distinct words of a text; a feature of several words repeats."""
    return np.array([f for w in set(words_of(text)) for f in word_features(w)], np.int32)


@dataclass
class Severity:
    """Fitted model: a weight for each indicator feature and one threshold for each grade above 0."""

    weights: dict[int, float]
    thresholds: list[float]
    memo: dict[bytes, float] = field(default_factory=dict, repr=False)

    def score(self, text: bytes | None) -> tuple[float, float]:
        """Expected grade, and the probability of a grade above 0."""
        total, memo, weights = 0.0, self.memo, self.weights
        for word in set(words_of(text)):
            value = memo.get(word)
            if value is None:
                if len(memo) >= _MEMO:
                    memo.clear()
                value = memo[word] = sum(weights.get(f, 0.0) for f in word_features(word))
            total += value
        above = _sigmoid(total - np.array(self.thresholds))
        return float(above.sum()), float(above[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _indicators(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features that are clearly and many times more frequent in toxic texts.

    Near-copies are one piece of evidence: texts with the same lowest features count once, with
    the features of all of them.
    """
    shares = []
    for label in (True, False):
        alike: dict[bytes, list[np.ndarray]] = {}
        for features in (np.unique(r) for r, t in zip(rows, toxic) if t == label):
            alike.setdefault(features[:SKETCH].tobytes(), []).append(features)
        own = [np.unique(np.concatenate(group)) for group in alike.values()]
        seen = np.bincount(np.concatenate([np.empty(0, np.int32), *own]), minlength=BUCKETS)
        shares.append((seen, max(len(own), 1)))
    (n1, m1), (n0, m0) = shares
    mean = (n1 + n0 + 0.5) / (m1 + m0 + 1)
    z = (n1 / m1 - n0 / m0) / np.sqrt(mean * (1 - mean) * (1 / m1 + 1 / m0))
    return np.flatnonzero((z >= MIN_Z) & (n1 >= 2) & (n1 / m1 >= MIN_LIFT * (n0 + 0.5) / m0))


def fit_severity(texts: Iterable[tuple[np.ndarray, bool]], steps: int = 400, ridge: float = 1e-4) -> Severity:
    """Fit the model to (features, toxic) pairs; without both classes nothing is ever toxic."""
    pairs = list({(r.tobytes(), t): (r, t) for r, t in texts}.values())  # copies teach nothing new
    rows, toxic = [r for r, _ in pairs], np.array([t for _, t in pairs], bool)
    chosen = _indicators(rows, toxic) if toxic.any() and not toxic.all() else np.empty(0, np.int64)
    if not len(chosen):
        return Severity({}, [35.0 + k for k in range(GRADES)])
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    held = [place[r][place[r] >= 0] for r in rows]
    size = np.array([len(h) for h in held])
    row, col = np.repeat(np.arange(len(rows)), size), np.concatenate(held)
    edges = np.quantile(size[toxic], [g / GRADES for g in range(1, GRADES)])
    grade = np.where(toxic, 1 + np.searchsorted(edges, size, "left"), 0)

    weights, cuts = np.zeros(len(chosen)), np.arange(GRADES, dtype=float)
    moments = [np.zeros(len(chosen) + GRADES) for _ in range(2)]
    for step in range(1, steps + 1):
        pull = np.bincount(row, weights[col], len(rows))
        bounds = np.concatenate(([-np.inf], cuts, [np.inf]))
        low, high = _sigmoid(bounds[grade] - pull), _sigmoid(bounds[grade + 1] - pull)
        low[grade == 0], high[grade == GRADES] = 0, 1
        slope_w = np.bincount(col, (low + high - 1)[row], len(chosen)) / len(rows) - ridge * weights
        chance = np.maximum(high - low, 1e-12)
        slope_c = np.bincount(grade, high * (1 - high) / chance, GRADES + 1)[:GRADES]
        slope_c -= np.bincount(grade, low * (1 - low) / chance, GRADES + 1)[1:]
        slope = np.concatenate((slope_w, slope_c / len(rows)))
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.1 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights = np.maximum(weights + move[: len(chosen)], 0)  # evidence only ever adds severity
        cuts = np.maximum.accumulate(cuts + move[len(chosen) :] + np.arange(GRADES) * 1e-9)
    return Severity(dict(zip(chosen.tolist(), weights.tolist())), cuts.tolist())


def train_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows: int = TRAIN_ROWS) -> Severity:
    """Fit on at most ``rows`` labelled texts of each class, chosen by a hash of their id.

    Rows with a NULL label, id or text are left out.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id")
    chosen = (
        labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic"))
        .where("id is not null and toxic is not null")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= rows)
        .select("id", "toxic")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("text is not null")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"toxic": pdf.toxic, "features": [text_features(t).tobytes() for t in pdf.text]})

    # At most 2 * rows ids are sent to the tasks.
    found = texts.join(F.broadcast(chosen), "id").mapInPandas(features, "toxic boolean, features binary")
    return fit_severity((np.frombuffer(r.features, np.int32), r.toxic) for r in found.toLocalIterator())


def severity_column(text: Column, model: Severity) -> Column:
    """Struct of ``severity`` (expected grade, 0 to 3) and ``toxic_probability`` of a text column."""

    @F.pandas_udf("severity double, toxic_probability double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.score(t) for t in texts], columns=["severity", "toxic_probability"])

    return score(text.cast("binary"))


def score_toxicity(docs: DataFrame, model: Severity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Severity of every document; NULL and empty texts hold no evidence and are not toxic.

    :returns: ``doc_id``, ``severity``, ``toxic_probability``, ``toxic`` (more likely than not)
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), severity_column(F.col(text_col), model).alias("s"))
    return scored.select("doc_id", "s.*", (F.col("s.toxic_probability") >= 0.5).alias("toxic"))


def drop_toxic(docs: DataFrame, model: Severity, text_col: str = "text") -> DataFrame:
    """``docs`` without those that are more likely toxic than not; all columns stay."""
    return docs.where(severity_column(F.col(text_col), model)["toxic_probability"] < 0.5)
