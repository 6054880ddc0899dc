"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over every learnable document. The weights are trained with follow-the-regularised-
leader (per-coordinate rates, L1 and L2 penalties) on a bounded sample of each language, and a temperature fitted on rows the weights
did not see turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import held_out, read_table, runs_of

UNDETERMINED = "und"
BUCKETS = 1 << 15  # n-grams are hashed into so many features
ORDERS = (1, 2, 3)
PIECE = 1 << 19  # characters handled at once
FIT_ROWS = 4096  # about so many labelled rows are used to fit the weights, shared evenly by the languages
LEAST_ROWS = 256  # of each language about so many at least, however many languages there are; all where it has fewer
SCALE = 24.0  # brings average TF-IDF values near 1


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


_IS_LETTER: list[np.ndarray] = []


def _grams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased pieces, non-letters read as one blank: (features, ends of pieces, letters per piece).

    Features are laid out by character, one column per order; n-grams do not cross pieces, as two blanks end each.
    """
    if not _IS_LETTER:
        _IS_LETTER.append(_letters())
    lowered = [f"{p.lower()}  " for p in pieces]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _IS_LETTER[0][codes]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    ends = np.cumsum([len(p) for p in lowered])
    after = np.concatenate([codes, np.full(2, 32, np.uint32)])
    rolling = np.zeros(len(codes), np.uint32)
    columns = []
    for order in ORDERS:
        rolling = (rolling ^ after[order - 1 : order - 1 + len(codes)]) * np.uint32(0x9E3779B1)
        rolling ^= rolling >> np.uint32(15)
        columns.append(rolling & np.uint32(BUCKETS - 1))
    features = np.stack(columns, axis=1)
    # N-grams that start on the closing blanks would reach into the next piece; the last ones see nothing but blanks.
    features[np.r_[ends - 2, ends - 1]] = features[-1]
    return features, ends, np.add.reduceat(letter, np.r_[0, ends[:-1]], dtype=np.int64)


@dataclass
class LanguageModel:
    """Weights per n-gram and language (document frequency folded in), and the temperature of the probabilities."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Scores per text and language before the temperature, and the number of letters."""
        total = np.zeros((len(texts), len(self.languages)))
        size, letters = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for rows, pieces in runs_of(texts, PIECE, max(ORDERS) - 1):
            features, ends, n = _grams(pieces)
            starts = np.r_[0, ends[:-1]]
            gathered = self.weights[features[:, 0]]
            for column in range(1, len(ORDERS)):
                gathered += self.weights[features[:, column]]
            np.add.at(total, rows, np.add.reduceat(gathered, starts, axis=0, dtype=np.float64))
            np.add.at(size, rows, (ends - starts) * len(ORDERS))
            np.add.at(letters, rows, n)
        return total / np.maximum(size, 1)[:, None] + self.bias, letters

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
        scores, letters = self.scores(texts)
        odds = np.exp((scores - scores.max(axis=1, keepdims=True)) / self.temperature)
        best = scores.argmax(axis=1)
        known = letters > 0
        return pd.DataFrame(
            {"lang_pred": np.where(known, np.array(self.languages, object)[best], UNDETERMINED), "score": np.where(known, 1 / odds.sum(axis=1), 0.0)}
        )


def _document_frequencies(rows: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, over all rows; each task sends one sum per feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            column = batch.column(0).to_pylist()
            texts += len(column)
            for _, pieces in runs_of(column, PIECE, max(ORDERS) - 1):
                features, ends, _ = _grams(pieces)
                start = 0
                for end in ends:
                    mark = np.zeros(BUCKETS, bool)
                    mark[features[start:end]] = True
                    seen += mark
                    start = end
        kept = np.flatnonzero(seen)
        yield pa.record_batch({"feature": pa.array(np.r_[-1, kept], pa.int64()), "n": pa.array(np.r_[texts, seen[kept]], pa.int64())})

    sums = rows.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    out, texts = np.zeros(BUCKETS), 0
    for feature, n in zip(sums["feature"], sums["n"], strict=True):
        if feature < 0:
            texts = int(n)
        else:
            out[feature] = n
    return out, texts


def _sample(rows: DataFrame, most: int, totals: dict[str, int]) -> pd.DataFrame:
    """Feature counts of about ``most`` rows of each language in ``totals``, chosen by a hash of their id and text."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            features, tallies = [], []
            for text in frame["text"]:
                tally = np.zeros(BUCKETS, np.int64)
                for _, pieces in runs_of([text], PIECE, max(ORDERS) - 1):
                    tally += np.bincount(_grams(pieces)[0].ravel(), minlength=BUCKETS)
                features.append(np.flatnonzero(tally).astype(np.int32))
                tallies.append((tally[tally > 0] / max(tally.sum(), 1)).astype(np.float32))
            yield pd.DataFrame({"lang": frame["lang"], "features": features, "shares": tallies})

    # Where a language has few rows its share is 1, which takes every hash.
    shares = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, int(min(1.0, most / n) * (1 << 30)))))
    return rows.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < shares[F.col("lang")]).mapInPandas(count, "lang string, features array<int>, shares array<float>").toPandas()


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], features: int, classes: int, *, rate: float = 0.5, smooth: float = 1.0,
    l1: float = 1e-3, l2: float = 1e-3, passes: int = 3, seed: int = 5,
) -> np.ndarray:
    """Multinomial logistic weights by follow-the-regularised-leader; rows are (features, values, class)."""
    lead, squares = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smooth + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            z, n = lead[at], squares[at]
            w = weights(z, n)
            scores = values @ w
            odds = np.exp(scores - scores.max())
            odds /= odds.sum()
            odds[label] -= 1
            slope = values[:, None] * odds
            grown = n + slope**2
            lead[at] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[at] = grown
    return weights(lead, squares)


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Train on rows (doc_id, text, lang); rows without a language or text teach nothing.

    Frequencies cover all rows. The weights use about ``fit_rows`` of them, as many of a rare language as of a common one
    where it has them, and at least ``LEAST_ROWS`` of each; every fifth row of a language only sets the temperature.
    Without any labelled row the model answers ``und`` for everything.
    """
    rows = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    totals = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    seen, texts = _document_frequencies(rows)
    sample = _sample(rows, max(LEAST_ROWS, fit_rows // len(languages)), totals)
    rarity = SCALE * (np.log((1 + texts) / (1 + seen)) + 1)
    index = {language: i for i, language in enumerate(languages)}
    # The last feature is a constant.
    data = [
        (np.append(f, BUCKETS), np.append(s * rarity[f], 1.0), index[lang])
        for lang, f, s in zip(sample["lang"], sample["features"], sample["shares"], strict=True)
    ]
    learn, apart, met = [], [], [0] * len(languages)
    for i in np.random.default_rng(11).permutation(len(data)):
        label = data[i][2]
        met[label] += 1
        (learn if met[label] % 5 else apart).append(data[i])
    if len(data) < 25:
        learn = apart = data
    weights = follow_the_leader(learn, BUCKETS + 1, len(languages))
    scores = np.array([values @ weights[at] for at, values, _ in apart])
    labels = np.array([label for _, _, label in apart])

    def loss(temperature: float) -> float:
        x = scores / temperature
        top = x.max(axis=1)
        return float(np.mean(top + np.log(np.exp(x - top[:, None]).sum(axis=1)) - x[np.arange(len(x)), labels]))

    temperature = min(np.geomspace(0.05, 20, 121), key=loss)
    return LanguageModel(languages, (weights[:BUCKETS] * rarity[:, None]).astype(np.float32), weights[BUCKETS], float(temperature))


def identify(model: LanguageModel, text: str | Column = "text") -> Column:
    """Column (lang_pred, score) for whole texts; null texts and texts without a letter are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    # So marked, a filter on the result does not make Spark work it out a second time.
    return predict.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit(documents.filter(~held_out(F.col("doc_id"))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(model).alias("found")).select("doc_id", "held_out", "found.*")
