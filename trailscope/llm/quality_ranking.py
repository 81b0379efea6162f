"""Document quality by pairwise ranking.

A Bradley-Terry model says that one document is preferred to another with
probability sigmoid(score difference). Scores are linear in measures of the
text; the weights come from preference pairs, a good document against a bad
one, by logistic loss on the differences of their measures. A quantile of the
scores then separates bad from good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm.common import labelled_sample, read_table, train_share

# Byte classes whose shares are measured: capitals, digits, blanks, line ends, sentence marks, emphasis, bars, other marks, beyond ASCII.
BYTE_CLASSES = (range(65, 91), b"0123456789", b" \t", b"\n", b".,;:'\"()-", b"!?", b"|", b"#$%&*+/<=>@[\\]^_`{}~", range(128, 256))
CLASS_TABLE = np.zeros((256, len(BYTE_CLASSES)))
for _column, _bytes in enumerate(BYTE_CLASSES):
    CLASS_TABLE[list(_bytes), _column] = 1
N_MEASURES = len(BYTE_CLASSES) + 6


def measures(text: str | None) -> np.ndarray:
    """Shape of a text: shares of byte classes, and how its words and lines repeat. Zeros for an empty text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(N_MEASURES)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ CLASS_TABLE / len(raw)
    n, distinct = len(words), len(set(words))
    lines = raw.split(b"\n")
    again = sum(map(bytes.__eq__, words[1:], words)) / n
    rest = [np.log1p(n), distinct / n, np.log(distinct) / np.log(n + 1), again, 1 - len(set(lines)) / len(lines), sum(map(len, words)) / n / 10]
    return np.concatenate([np.sqrt(shares), rest])


@dataclass(frozen=True)
class RankingModel:
    """Scores are ``weights . standardised measures``; ``cut`` is the score below which a document counts as bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return widened((x - self.mean) / self.scale) @ self.weights

    def probability(self, x: np.ndarray, at_cut: float) -> np.ndarray:
        """Score on a 0 to 1 scale that is ``at_cut`` exactly at the cut."""
        z = (self.score(x) - self.cut) / self.spread + np.log(at_cut / (1 - at_cut))
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def widened(z: np.ndarray) -> np.ndarray:
    """The measures and their squares, both bounded, so that too little and too much of a thing can both count."""
    z = np.clip(z, -6, 6)
    return np.hstack([z, z * z / 6])


def fit_ranking(x: np.ndarray, y: np.ndarray, pairs: int = 60_000, steps: int = 400, penalty: float = 1e-4, seed: int = 7) -> RankingModel:
    """Fit the weights on random (good, bad) pairs by gradient descent with momentum, then place the cut.

    The cut is the score quantile with the best balance of errors on the
    labelled rows. With only one kind of label there are no pairs: all
    documents then score alike, on the side of that label.
    """
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(N_MEASURES), np.ones(N_MEASURES))
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    weights = np.zeros(2 * N_MEASURES)
    if not len(good) or not len(bad):
        return RankingModel(mean, scale, weights, 1.0 if len(bad) else -1.0, 1.0)
    rng = np.random.default_rng(seed)
    z = widened((x - mean) / scale)
    difference = z[rng.choice(good, pairs)] - z[rng.choice(bad, pairs)]
    speed = np.zeros_like(weights)
    for _ in range(steps):
        missed = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
        speed = 0.9 * speed + missed @ difference / pairs - penalty * weights
        weights = weights + 0.3 * speed
    scores = z @ weights
    quantiles = np.quantile(scores, np.linspace(0.005, 0.995, 199))
    errors = [(scores[good] < q).mean() + (scores[bad] >= q).mean() for q in quantiles]
    least = np.flatnonzero(np.array(errors) <= min(errors) + 1e-12)
    return RankingModel(mean, scale, weights, float(quantiles[least].mean()), float(scores.std()) / 4 + 1e-9)


def rank_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 20_000) -> DataFrame:
    """One row per document row: doc_id, held_out, score (0 to 1), predicted (1 from ``threshold`` up).

    The model learns from at most ``sample`` labelled documents. A fifth of the
    documents, by a hash of doc_id, is held out of learning. Null and empty
    texts have all measures zero and are scored like any others.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(t.as_py()).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(rows, pa.list_(pa.float64()))], ["y", "x"])

    taught = labelled_sample(docs, labels, "quality", sample).select("y", "text").mapInArrow(measured, "y int, x array<double>").toArrow()
    x = np.array(taught.column("x").to_pylist(), float).reshape(-1, N_MEASURES)
    order = np.lexsort(x.T)  # rows arrive in any order; the fit must not depend on it
    model = fit_ranking(x[order], taught.column("y").to_numpy()[order])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measures(t.as_py()) for t in batch.column("text")]).reshape(-1, N_MEASURES)
            score = model.probability(x, threshold)
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(~train_share(), F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    return texts.mapInArrow(scored, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores for the whole ``documents`` table, learned from ``labels``."""
    return rank_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
