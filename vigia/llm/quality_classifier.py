"""A byte-level convolutional network that scores a text's quality.

Learned filters slide over the bytes of overlapping chunks that cover the whole
text. Each filter's strongest answer in a chunk is pooled; the mean and the
maximum over all chunks feed one logistic unit. The network is written in
numpy, trained on a bounded sample of labelled texts and applied inside Spark
tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_and_text, read_documents, stored
from vigia.sources.tables import table_path

FOLDS = 5
#: Texts that score at least this are taken as good.
ACCEPT = 0.3
CHUNK = 512
STEP = 256


@dataclass
class ByteNetwork:
    """``taps[j, b]`` is what byte b at place j of a filter adds to each filter's answer."""

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def pooled(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes, and each filter's strongest answer and its place in every chunk."""
        width = len(self.taps)
        data = np.frombuffer(text.encode("utf-8", "surrogatepass").ljust(width, b" "), np.uint8)
        places = len(data) - width + 1
        half = -(-places // STEP)
        tops, ats = [], []
        # Maxima of half-chunk blocks; a chunk is two neighbouring blocks.
        for first in range(0, half, 256):
            start, end = first * STEP, min((first + 256) * STEP, places)
            answers = self.taps[0][data[start:end]]
            for j in range(1, width):
                answers += self.taps[j][data[start + j : end + j]]
            pad = -len(answers) % STEP
            if pad:
                answers = np.concatenate([answers, np.full((pad, answers.shape[1]), -np.inf, np.float32)])
            blocks = answers.reshape(-1, STEP, answers.shape[1])
            at = blocks.argmax(1)
            tops.append(np.take_along_axis(blocks, at[:, None], 1)[:, 0])
            ats.append(at + start + STEP * np.arange(len(blocks))[:, None])
        top, at = np.concatenate(tops), np.concatenate(ats)
        if len(top) > 1:
            later = top[1:] > top[:-1]
            top, at = np.where(later, top[1:], top[:-1]), np.where(later, at[1:], at[:-1])
        return data, top, at

    def features(self, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.tanh(top + self.bias)
        return active, np.concatenate([active.mean(0), active.max(0)])

    def score(self, text: str) -> float:
        _, values = self.features(self.pooled(text)[1])
        return float(1 / (1 + np.exp(-(values @ self.weights + self.offset))))


def train(texts: list[str], labels: np.ndarray, filters: int = 16, width: int = 5, epochs: int = 8, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on the log loss, in batches of 16 texts."""
    rng = np.random.default_rng(seed)
    positive = float(labels.mean()) if len(labels) else 0.5
    net = ByteNetwork(
        rng.normal(0, 0.3, (width, 256, filters)).astype(np.float32),
        np.zeros(filters, np.float32),
        rng.normal(0, 0.1, 2 * filters).astype(np.float32),
        float(np.log((positive + 1e-3) / (1 - positive + 1e-3))),
    )
    values = [net.taps, net.bias, net.weights]
    means, squares, step, rate = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0, 0.02
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 16)):
            slopes, offset_slope = [np.zeros_like(v) for v in values], 0.0
            for k in batch:
                data, top, at = net.pooled(texts[k])
                active, inputs = net.features(top)
                error = (1 / (1 + np.exp(-(inputs @ net.weights + net.offset))) - labels[k]) / len(batch)
                slopes[2] += error * inputs
                offset_slope += error
                back = np.repeat(error * net.weights[None, :filters] / len(active), len(active), 0)
                back[active.argmax(0), np.arange(filters)] += error * net.weights[filters:]
                back = (back * (1 - active**2)).astype(np.float32)
                slopes[1] += back.sum(0)
                for j in range(width):
                    np.add.at(slopes[0][j], (data[at + j], np.arange(filters)[None, :]), back)
            step += 1
            pace = rate * 0.7**epoch
            for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            net.offset -= pace * offset_slope
    return net


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> ByteNetwork:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their ids.

    The sample bounds the work of training only; labels of the held-out fold,
    null labels and null ids are not used.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )
    chosen = stored(chosen, "quality-sample")
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toPandas()
    rows = rows.sort_values(["doc_id", "text", "quality"])
    return train(rows["text"].tolist(), rows["quality"].to_numpy(np.float32))


def quality_score(net: ByteNetwork, text: str = "text") -> Column:
    """The probability that a text is good, as a column; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(F.col(text), F.lit("")))


def scored_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """Score every document.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from ``accept`` on). Repeated rows get equal scores; other columns are
    ignored. Without any usable label the network stays as it was initialised.
    """
    net = fit_quality(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))


def run_scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels outside the held-out fold."""
    return scored_documents(read_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))
