"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault.llm.blocks import checkpointed, slices
from aevault.llm.text import LOWER, U64, utf8

_BITS = 18
_LENGTHS = (4, 5)
_SLICE = 1 << 19
_SAMPLE_PARTS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram that a text holds, and the score without any."""

    weights: np.ndarray
    bias: float

    def score(self, column) -> np.ndarray:
        """Probability of the label 1 for each text of a string column; null counts as empty."""
        features, first = ngram_features(column, self.weights != 0)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        return 1 / (1 + np.exp(-np.clip(self.bias + sums[first[1:]] - sums[first[:-1]], -50, 50)))


def ngram_features(column, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of the bytes of each text in lower case (A-Z), and where each text's begin.

    With ``used``, a flag for each hash, other n-grams are left out.
    """
    data, offsets = utf8(column)
    count = len(offsets) - 1
    # One blank around each text marks words at its ends.
    padded = np.full(len(data) + 2 * count, 32, np.uint8)
    text_of = np.repeat(np.arange(count), np.diff(offsets))
    padded[np.arange(len(data)) + 2 * text_of + 1] = LOWER[data]
    text_of = np.repeat(np.arange(count), np.diff(offsets) + 2)
    found = []
    code = padded.astype(U64)
    for n in range(2, max(_LENGTHS) + 1):
        code = (code[:-1] << U64(8)) | padded[n - 1 :]
        if n in _LENGTHS and len(code):
            hashed = ((code * U64(0x9E3779B97F4A7C15) + U64(n) * U64(0xD6E8FEB86659FD93)) >> U64(64 - _BITS)).astype(np.int32)
            inside = text_of[: len(code)] == text_of[n - 1 :]
            at = np.flatnonzero(inside if used is None else inside & used[hashed])
            found.append((text_of[at] << _BITS) + hashed[at])
    keys = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return keys & ((1 << _BITS) - 1), np.searchsorted(keys, np.arange(count + 1) << _BITS)


def class_counts(column, labels: np.ndarray) -> np.ndarray:
    """For labels 1 and 0: the number of texts, then of texts that hold each n-gram."""
    features, first = ngram_features(column)
    text_of = np.repeat(np.arange(len(labels)), np.diff(first))
    return np.array([[np.sum(labels == x), *np.bincount(features[labels[text_of] == x], minlength=1 << _BITS)] for x in (1, 0)])


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's smoothed frequencies in both classes; 0 for rare and for indifferent ones."""
    share = np.log((counts[:, 1:] + 0.5) / (counts[:, :1] + 1))
    ratio = share[0] - share[1]
    return np.where((np.abs(ratio) > 1) & (counts[:, 1:].sum(0) >= 3), ratio, 0.0)


def fit_weights(features: np.ndarray, first: np.ndarray, labels: np.ndarray, ratio: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> ToxicityModel:
    """Logistic regression on n-grams, each held one counting as its log ratio."""
    text_of = np.repeat(np.arange(len(labels)), np.diff(first))
    names, features = np.unique(features, return_inverse=True)
    values = ratio[names]
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    w, speed = np.zeros(len(names)), np.full(len(names), 1e-12)
    for _ in range(rounds):  # gradient steps with a step size of its own for each n-gram
        score = bias + np.bincount(text_of, weights=(w * values)[features], minlength=len(labels))
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels
        slope = np.bincount(features, weights=error[text_of], minlength=len(names)) * values / len(labels) + penalty * w
        speed += slope**2
        w -= 0.05 * slope / np.sqrt(speed)
        bias -= error.mean()
    weights = np.zeros(1 << _BITS, np.float32)
    weights[names] = w * values
    return ToxicityModel(weights, bias)


def fit_toxicity(df: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 20_000) -> ToxicityModel:
    """Fit the classifier to at most about ``sample`` labelled rows, chosen by a hash of their id.

    Rows without a label, an id or a text are left out; of several labels for an id the
    highest counts. Without texts of both classes every text gets the smoothed share of
    label 1 as its score.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text")).dropna().join(F.broadcast(chosen), "id").select("text", "label")
    # The sample lies scattered over all partitions; in a few, it gives few tables of counts.
    rows = checkpointed(rows.repartition(_SAMPLE_PARTS))

    def count(batches):
        counts = np.zeros((2, 1 + (1 << _BITS)), np.int32)
        for table in slices(batches, limit=_SLICE):
            counts += class_counts(table["text"], (np.asarray(table["label"]) > 0).astype(int)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([counts.tobytes()], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in table["counts"])
        return pa.table({"counts": pa.array([total.tobytes()], pa.binary())})

    found = rows.mapInArrow(count, "counts binary").groupBy().applyInArrow(add, "counts binary").first()
    counts = np.frombuffer(found["counts"], np.int64).reshape(2, -1) if found else np.zeros((2, 1 + (1 << _BITS)))
    if not counts[:, 0].all():
        bias = float(np.log((counts[0, 0] + 0.5) / (counts[1, 0] + 0.5)))
        return ToxicityModel(np.zeros(1 << _BITS, np.float32), bias)
    ratio = log_ratios(counts)

    def informative(batches):
        for table in slices(batches, limit=_SLICE):
            features, first = ngram_features(table["text"], ratio != 0)
            yield pa.RecordBatch.from_pydict(
                {
                    "label": table["label"].combine_chunks(),
                    "features": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(features, pa.int32())),
                }
            )

    def fit(table: pa.Table) -> pa.Table:
        held = table["features"].combine_chunks()
        model = fit_weights(held.values.to_numpy(), held.offsets.to_numpy(), np.asarray(table["label"]) > 0, ratio)
        return pa.table({"weights": pa.array([model.weights.tobytes()], pa.binary()), "bias": pa.array([model.bias])})

    model = rows.mapInArrow(informative, "label int, features array<int>").groupBy().applyInArrow(fit, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(model["weights"], np.float32), model["bias"])


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add each text's probability of being toxic as the column ``score`` (0 to 1).

    Only the text matters; a null one scores like an empty one. An existing column of that
    name is replaced.
    """
    df = df.drop(score)

    def add(batches):
        for table in slices(batches, text, _SLICE):
            yield from table.append_column(score, pa.array(model.score(table[text]), pa.float64())).to_batches()

    return df.mapInArrow(add, df.withColumn(score, F.lit(0.0)).schema)


def learning_rows(id: str = "doc_id"):
    """Condition for the rows whose labels may be learnt: three quarters of all, by a checksum of the id."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 4 != 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(learning_rows())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    held_out = F.coalesce(~learning_rows(), F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
