"""Severity of toxic language by cumulative-link ordinal regression.

Severity is graded 0 (clean), 1 (mild) or 2 (severe).  One weight vector over
sparse word features is shared by all grades; ordered thresholds t1 <= t2 turn
the score s of a text into P(severity >= j) = sigmoid(s - tj).  The expected
severity is the sum of these probabilities.

Features are words and word beginnings, so inflected and compound forms of an
insult count as well.  Labels say only whether a text is toxic.  Its grade comes from the labelled
texts themselves: features far more common in toxic than in clean texts are
markers, and a toxic text with more markers than the median one is severe.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

_WORD = re.compile(r"[^\W\d_]+")


_BEGINNINGS = (4, 5, 6)  # lengths, in letters
_SHORTEST = _BEGINNINGS[0]


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def features(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a star."""
    return [word, *(word[:n] + "*" for n in _BEGINNINGS if len(word) >= n)]


@dataclass
class SeverityModel:
    """Weights per feature and the ordered thresholds; without features every text is clean."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: tuple[float, float] = (np.inf, np.inf)

    def at_least(self, text: str | None) -> list[float]:
        """P(severity >= 1) and P(severity >= 2)."""
        if not self.weights:
            return [0.0, 0.0]
        score = sum(self.weights[f] * math.log1p(n) for f, n in self.counts(text).items())
        return [1 / (1 + math.exp(min(t - score, 700.0))) for t in self.thresholds]

    def counts(self, text: str | None) -> Counter:
        """How often each known feature occurs."""
        return Counter(f for w in words(text) if w[:_SHORTEST] in self._heads for f in features(w) if f in self.weights)

    @functools.cached_property
    def _heads(self) -> set[str]:
        """First letters of all features: most words are passed over after one look here."""
        return {f.rstrip("*")[:_SHORTEST] for f in self.weights}


def fit_severity(documents: DataFrame, labels: DataFrame, max_rows: int = 8_000,
                 min_documents: int = 4) -> SeverityModel:
    """Fit on at most about `max_rows` labelled documents, chosen by a hash of doc_id.

    The vocabulary is every feature of that sample in at least `min_documents`
    toxic texts and at least e times as frequent there as in clean ones.  What
    reaches the driver is bounded by the sample: per text, its known features.  Rows without a label or
    text do not take part; without toxic or without clean rows nothing is learnt.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    share = min(1.0, max_rows / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.arrow_udf("array<string>")
    def features_of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({f for w in set(words(t)) for f in features(w)}) for t in texts.to_pylist()], pa.list_(pa.string()))

    # The sample has at most about max_rows rows of two numbers.
    rows = written(documents.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                   .select("toxic", "text"), "toxicity-sample")
    totals = {r.toxic > 0: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic or not clean:
        return SeverityModel()
    seen = (rows.select("toxic", F.explode(features_of("text")).alias("feature")).groupBy("feature")
            .agg(F.count_if(F.col("toxic") > 0).alias("t"), F.count_if(F.col("toxic") <= 0).alias("c")))
    lift = F.log(((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1)))
    chosen = [r.feature for r in seen.where((F.col("t") >= min_documents) & (lift >= 1)).select("feature").orderBy("feature").collect()]
    if not chosen:
        return SeverityModel()
    known = SeverityModel(dict.fromkeys(chosen, 1.0))
    shared = documents.sparkSession.sparkContext.broadcast(known)

    number = {f: i for i, f in enumerate(chosen)}

    @F.arrow_udf("map<int, int>")
    def counts_of(texts: pa.Array) -> pa.Array:
        return pa.array([[(number[f], n) for f, n in shared.value.counts(t).items()] for t in texts.to_pylist()], pa.map_(pa.int32(), pa.int32()))

    kept = rows.select("toxic", counts_of("text").alias("counts")).collect()
    is_toxic = np.array([r.toxic > 0 for r in kept])
    marked = np.array([sum(r.counts.values()) for r in kept])
    grade = np.where(is_toxic, 1 + (marked > np.median(marked[is_toxic])), 0)
    entries = np.array([(i, f, n) for i, r in enumerate(kept) for f, n in r.counts.items()], dtype=np.int64).reshape(-1, 3)
    weights, thresholds = _cumulative_link(entries[:, 0], entries[:, 1], np.log1p(entries[:, 2]), len(chosen), grade)
    return SeverityModel(dict(zip(chosen, map(float, weights))), thresholds)


def _cumulative_link(row: np.ndarray, feature: np.ndarray, value: np.ndarray, k: int, grade: np.ndarray, steps: int = 600,
                     penalty: float = 1e-4):
    """Fits sparse rows, given as entries (row, feature, value) of k features.  Returns shared weights and two ordered thresholds by gradient ascent (Adam) on the likelihood.

    The thresholds are t1 = a and t2 = a + exp(b), so they stay in order.
    """
    n = len(grade)
    p = np.zeros(k + 2)
    p[k] = 1.0
    first, second = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        gap = np.exp(p[k + 1])
        score = np.bincount(row, value * p[feature], n)
        above1, above2 = (1 / (1 + np.exp(-np.clip(score - t, -30, 30))) for t in (p[k], p[k] + gap))
        middle = np.maximum(above1 - above2, 1e-9)
        d1, d2 = above1 * (1 - above1), above2 * (1 - above2)
        # Derivatives of each row's log likelihood by (score - t1) and (score - t2).
        g1 = np.select([grade == 0, grade == 1], [-above1, d1 / middle], 0.0)
        g2 = np.select([grade == 1, grade == 2], [-d2 / middle, 1 - above2], 0.0)
        gradient = np.concatenate([np.bincount(feature, value * (g1 + g2)[row], k) / n - penalty * p[:k], [-(g1 + g2).mean(), -g2.mean() * gap]])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        p += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return p[:k], (float(p[k]), float(p[k] + np.exp(p[k + 1])))


def score_severity(df: DataFrame, model: SeverityModel, text_col: str = "text", prefix: str = "") -> DataFrame:
    """Add expected_severity (0 to 2), severity (most fitting grade) and is_toxic to every row.

    A null or empty text is scored like one without any known word.  Columns of
    these names are replaced; `prefix` gives the new ones other names.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def at_least(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.at_least(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    p = F.col("_at_least")
    return (df.withColumn("_at_least", at_least(text_col))
            .withColumn(prefix + "expected_severity", p[0] + p[1])
            .withColumn(prefix + "severity", F.when(p[1] >= 0.5, 2).when(p[0] >= 0.5, 1).otherwise(0))
            .withColumn(prefix + "is_toxic", p[0] >= 0.5).drop("_at_least"))
