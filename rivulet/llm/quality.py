"""Text quality by positive-unlabelled learning.

Only texts known to be good teach what is good; all other text counts as a mixture of good and bad. The share of good text
in the mixture is estimated from the data, and the weights minimise the unbiased risk that follows from it, kept from
turning negative.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import held_out, read_table, staged

TRUSTED_ROWS, UNLABELLED_ROWS = 8192, 16384  # about so many rows fit the weights
BINS = 12
THRESHOLD = 0.7
MEASURES = (
    "upper", "digits", "symbols", "exclamations", "bars", "blanks", "beyond_ascii", "words", "word_length", "distinct", "repeated", "commonest",
    "repeated_lines", "line_words", "sentence_words",
)
_KINDS = np.zeros(256, np.int64)
for _kind, _letters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@[\\]^_`{}~", b"!", b"|", b" \t\n\r"), 1):
    _KINDS[list(_letters)] = _kind
_KINDS[128:] = 7


def measures(text: str | None) -> np.ndarray:
    """Shares of character kinds, and how varied the words and lines of a whole text are; all zero for an empty text."""
    text = text or ""
    words = text.split()
    if not words:
        return np.zeros(len(MEASURES))
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.zeros(8, np.int64)
    for at in range(0, len(data), 1 << 20):
        kinds += np.bincount(_KINDS[data[at : at + (1 << 20)]], minlength=8)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    after = sum(a == b for a, b in zip(words[:-1], words[1:], strict=True))
    n = len(words)
    return np.array([
        *(kinds[1:] / len(data)), np.log1p(n), (len(text) - n) / n, len(counts) / n**0.9, after / n, max(counts.values()) / n,
        1 - len(set(lines)) / len(lines), n / len(lines), n / (1 + text.count(". ") + text.count(".\n")),
    ])


@dataclass
class QualityModel:
    """An additive model over binned measures: the bin edges, a weight per bin, and the estimated share of good text."""

    edges: list[np.ndarray]
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_binned(rows, self.edges) @ self.weights + self.bias)))


def _binned(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    parts = [np.eye(len(e) + 1, dtype=np.float32)[np.searchsorted(e, rows[:, i], "right")] for i, e in enumerate(edges)]
    return np.concatenate(parts, axis=1)


def _minimise(slope, size: int, steps: int = 600, rate: float = 0.05) -> np.ndarray:
    """Gradient descent with per-weight rates (Adam)."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = slope(weights)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def estimated_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among the unlabelled, from scores that tell trusted from unlabelled text.

    Above any threshold the unlabelled hold at least their share of good text, so the lowest ratio of the two tails
    bounds the share; thresholds that leave few trusted rows are too noisy to count.
    """
    cuts = np.quantile(trusted, np.linspace(0, 0.7, 71))
    good = np.array([(trusted >= c).mean() for c in cuts])
    some = np.array([(unlabelled >= c).mean() for c in cuts])
    noise = np.sqrt(some * (1 - some) / len(unlabelled)) + np.sqrt(good * (1 - good) / len(trusted))
    return float(np.clip(((some + noise) / good).min(), 0.02, 0.98))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, penalty: float = 1e-2) -> QualityModel:
    """Train on measures of trusted and of unlabelled texts; without either, every score is one half."""
    if not len(trusted) or not len(unlabelled):
        return QualityModel([np.empty(0)] * len(MEASURES), np.zeros(len(MEASURES)), 0.0, 0.5)
    edges = [np.unique(np.quantile(unlabelled[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) for i in range(unlabelled.shape[1])]
    good, some = (np.hstack([_binned(x, edges), np.ones((len(x), 1), np.float32)]) for x in (trusted, unlabelled))

    def chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(x @ w)))

    # Half of the rows learn to tell trusted from unlabelled text, the other half measure the share with it.
    half_good, half_some = good[::2], some[::2]

    def apart(w: np.ndarray) -> np.ndarray:
        return half_good.T @ (chance(half_good, w) - 1) / len(half_good) + half_some.T @ chance(half_some, w) / len(half_some) + penalty * w

    w = _minimise(apart, good.shape[1], 300)
    prior = estimated_prior((good[1::2] if len(good) > 1 else good) @ w, (some[1::2] if len(some) > 1 else some) @ w)

    def risk(w: np.ndarray) -> np.ndarray:
        # Logistic loss. What the unlabelled cost as bad text, less what good text among them would cost, can't be negative.
        p_good, p_some = chance(good, w), chance(some, w)
        bad = -np.log(1 - p_some + 1e-12).mean() - prior * -np.log(1 - p_good + 1e-12).mean()
        bad_slope = some.T @ p_some / len(some) - prior * (good.T @ p_good) / len(good)
        if bad < 0:
            return -bad_slope
        return prior * (good.T @ (p_good - 1)) / len(good) + bad_slope + penalty * w

    w = _minimise(risk, good.shape[1])
    return QualityModel(edges, w[:-1], float(w[-1]), prior)


def measured(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, measures) per document; null texts count as empty."""

    @F.arrow_udf("array<double>")
    def look(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return documents.select(key, look(text).alias("measures"))


def _some(rows: DataFrame, most: int, seed: int) -> np.ndarray:
    """Measures of about ``most`` rows, chosen by a hash of their key."""
    total = rows.count()
    share = int(min(1.0, most / max(total, 1)) * (1 << 30))
    found = rows.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < share).select("measures").toPandas()
    return np.array(found["measures"].tolist(), np.float64).reshape(-1, len(MEASURES))


def scored(model: QualityModel, column: str = "measures") -> Column:
    """Probability that a text is good, from its measures."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(rows.tolist(), np.float64).reshape(-1, len(MEASURES))))

    return score(column)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled good ones that are not held out."""
    rows = staged(measured(read_table(spark, data_dir, "documents")), "measures")
    learn = rows.filter(~held_out(F.col("doc_id")))
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id").distinct()
    model = fit(_some(learn.join(good, "doc_id", "left_semi"), TRUSTED_ROWS, 1), _some(learn, UNLABELLED_ROWS, 2))
    scores = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scored(model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
