"""Document quality by a byte-level convolutional network written in numpy.

A text is read as UTF-8 bytes. Learned filters of ``WINDOW`` bytes slide over
overlapping chunks that cover the whole text; each filter is max-pooled within
a chunk. A small hidden layer turns each chunk's vector into features, whose
mean over the chunks gives one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
STRIDE = 4
#: Filter positions in half a chunk; chunks of 256 bytes overlap by half.
HALF_CHUNK = 32
#: Chunks read at a time, so that memory does not grow with a text.
CHUNKS_AT_ONCE = 2048


@dataclass
class Network:
    """Weights: filters (window, byte, filter), hidden layer and output."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.output, self.output_bias]


def _new_network(seed: int, filters: int = 24, hidden: int = 16) -> Network:
    random = np.random.default_rng(seed)
    normal = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
    return Network(
        normal(WINDOW, 256, filters, scale=0.15),
        np.zeros(filters, np.float32),
        normal(filters, hidden, scale=filters**-0.5),
        np.zeros(hidden, np.float32),
        normal(hidden, scale=hidden**-0.5),
        np.zeros(1, np.float32),
    )


def _positions(data: np.ndarray) -> int:
    """Filter positions of a text, padded to whole half chunks, two at least."""
    steps = max(1, -(-max(0, len(data) - WINDOW) // STRIDE) + 1)
    return max(2, -(-steps // HALF_CHUNK)) * HALF_CHUNK


def _respond(network: Network, data: np.ndarray, count: int) -> np.ndarray:
    """Response of each filter at ``count`` positions of zero-padded bytes."""
    total = np.take(network.filters[0], data[: count * STRIDE : STRIDE], axis=0)
    for offset in range(1, WINDOW):
        total += np.take(network.filters[offset], data[offset : offset + count * STRIDE : STRIDE], axis=0)
    return total


def _padded(text: str | None) -> tuple[np.ndarray, int]:
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    count = _positions(data)
    padded = np.zeros(count * STRIDE + WINDOW, np.uint8)
    padded[: len(data)] = data
    return padded, count


def _pool(network: Network, data: np.ndarray, count: int) -> np.ndarray:
    """Max-pooled filters of each half chunk."""
    parts = []
    step = CHUNKS_AT_ONCE * HALF_CHUNK
    for start in range(0, count, step):
        size = min(step, count - start)
        response = _respond(network, data[start * STRIDE :], size)
        parts.append(response.reshape(-1, HALF_CHUNK, response.shape[1]).max(axis=1))
    return np.concatenate(parts)


def score(network: Network, text: str | None) -> float:
    """Probability that a text is of good quality; null counts as empty."""
    data, count = _padded(text)
    halves = _pool(network, data, count)
    chunks = np.maximum(np.maximum(halves[:-1], halves[1:]) + network.filter_bias, 0)
    features = np.maximum(chunks @ network.hidden + network.hidden_bias, 0).mean(axis=0)
    return float(1 / (1 + np.exp(-(features @ network.output + network.output_bias[0]))))


def train(texts: list[str | None], labels: list[int], seed: int = 7, epochs: int = 14, batch: int = 32) -> Network:
    """Fit a network by stochastic gradient descent (Adam) on the log loss."""
    network, random = _new_network(seed), np.random.default_rng(seed)
    data = [_padded(text) for text in texts]
    target = np.array(labels, np.float32)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in network.arrays()]
    step = 0
    for epoch in range(epochs):
        rate = 0.004 * (1 - epoch / epochs) + 0.0002
        order = random.permutation(len(data))
        for begin in range(0, len(order), batch):
            chosen = order[begin : begin + batch]
            if not len(chosen):
                continue
            step += 1
            gradients = _gradients(network, [data[i] for i in chosen], target[chosen])
            for weights, gradient, (first, second) in zip(network.arrays(), gradients, moments):
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient * gradient - second)
                weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return network


def _gradients(network: Network, items: list[tuple[np.ndarray, int]], target: np.ndarray) -> list[np.ndarray]:
    sums = [np.zeros_like(x) for x in network.arrays()]
    width = network.filters.shape[2]
    window_bytes, window_gradients = [], []
    for (data, count), label in zip(items, target):
        response = _respond(network, data, count).reshape(-1, HALF_CHUNK, width)
        places = response.argmax(axis=1)
        halves = np.take_along_axis(response, places[:, None], axis=1)[:, 0]
        places = places + np.arange(len(places))[:, None] * HALF_CHUNK
        first = halves[:-1] >= halves[1:]
        chunks = np.where(first, halves[:-1], halves[1:]) + network.filter_bias
        places = np.where(first, places[:-1], places[1:])
        pooled = np.maximum(chunks, 0)
        inner = pooled @ network.hidden + network.hidden_bias
        active = np.maximum(inner, 0)
        features = active.mean(axis=0)
        error = 1 / (1 + np.exp(-(features @ network.output + network.output_bias[0]))) - label
        sums[4] += error * features
        sums[5] += error
        back = (inner > 0) * (error * network.output / len(inner))
        sums[2] += pooled.T @ back
        sums[3] += back.sum(axis=0)
        back = (back @ network.hidden.T) * (chunks > 0)
        sums[1] += back.sum(axis=0)
        window_bytes.append(data[places[..., None] * STRIDE + np.arange(WINDOW)].reshape(-1, WINDOW))
        window_gradients.append(back.reshape(-1))
    windows, values = np.concatenate(window_bytes), np.concatenate(window_gradients)
    used = values != 0
    filters = np.tile(np.arange(width), len(values) // width)[used]
    for offset in range(WINDOW):
        cells = windows[used, offset].astype(np.int64) * width + filters
        sums[0][offset] = np.bincount(cells, values[used], 256 * width).reshape(256, width)
    return [x / len(items) for x in sums]


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> Network:
    """Train on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). At most ``sample_rows``
    labelled documents are read, half of them of each label where there are as
    many, chosen by a hash of their ids. Rows with a null in either column are
    left out; without any labelled document the network keeps its first,
    random weights.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    half = sample_rows // 2
    by_hash = lambda value: known.where(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half)
    chosen = by_hash(0).unionByName(by_hash(1))
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text")
        .limit(sample_rows)
        .toPandas()
    )
    return train(rows["text"].tolist(), rows["quality"].tolist())


def quality_score(text: Column, network: Network) -> Column:
    """Column of scores between 0 and 1 for whole texts."""

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([score(network, text) for text in texts], dtype="float64")

    return of_texts(text)


def with_quality(documents: DataFrame, network: Network, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of each document."""
    scored = documents.select("doc_id", quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
