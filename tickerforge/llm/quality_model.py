"""Quality classifier: random-indexing word vectors, pooled per document, and a two-layer network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.common import bounded_sample, measure_texts, settle, text_blocks

SLOTS, WIDTH = 1 << 14, 64
TOKEN = re.compile(r"\w+|[^\w\s]+")
CACHED_TOKENS = 500_000


class Slots(dict):
    """The word-vector row of each token, by a hash of the token."""

    def __missing__(self, token: str) -> int:
        if len(self) > CACHED_TOKENS:
            self.clear()
        slot = self[token] = zlib.crc32(token.encode("utf-8", "replace")) % SLOTS
        return slot

    def read(self, raw: bytes) -> np.ndarray:
        tokens = TOKEN.findall(raw.decode("utf-8", "replace"))
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def index_vectors() -> np.ndarray:
    """A fixed sparse random vector of -1, 0 and 1 for each row."""
    return np.random.default_rng(7).choice(
        np.array([-1, 0, 1], np.float32), (SLOTS, WIDTH), p=[0.0625, 0.875, 0.0625])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Each word's own index vector plus the direction of its neighbours' over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, slots = index_vectors(), Slots()
        total = np.zeros((SLOTS, WIDTH))  # whole numbers, so their order does not matter
        for batch in batches:
            for block in text_blocks(batch, "raw"):
                for raw in block.column("raw").to_pylist():
                    ids = slots.read(raw)
                    for at in range(0, len(ids) - 1, 8192):
                        part = ids[at:at + 8193]
                        word, other = np.append(part[:-1], part[1:]), np.append(part[1:], part[:-1])
                        order = np.argsort(word, kind="stable")
                        found, first = np.unique(word[order], return_index=True)
                        total[found] += np.add.reduceat(index[other[order]], first)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    raw = F.coalesce("text", F.lit("")).cast("binary").alias("raw")
    # One table of fixed size for each task; the executors add them up in a tree.
    sums = docs.select(raw).mapInArrow(run, "sums binary").rdd.treeAggregate(
        0.0, lambda a, row: a + np.frombuffer(row[0]), lambda a, b: a + b, depth=3)
    total = np.broadcast_to(sums, SLOTS * WIDTH).reshape(SLOTS, WIDTH)
    return index_vectors() + 4 * total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1)


def pool(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The mean word vector of a document, its length and the log of the number of words."""
    total = np.zeros(WIDTH, np.float64)
    for at in range(0, len(ids), 65536):
        total += vectors[ids[at:at + 65536]].sum(axis=0, dtype=np.float64)
    mean = total / max(len(ids), 1)
    return np.concatenate([mean, [np.linalg.norm(mean), np.log1p(len(ids))]])


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` calibrates the log-odds."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.maximum((x - self.centre) / self.spread @ w + b, 0) @ v + c[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 3e-3,
                decay: float = 1e-4) -> Network:
    """Adam on four fifths of the rows; the rest choose the temperature with the least log loss."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6,
                  [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
                   rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.layers]
    step = 0
    for _ in range(epochs):
        for at in range(0, len(used), 256):
            rows = rng.choice(used, min(256, len(used)), replace=False)
            z = (x[rows] - net.centre) / net.spread
            w, b, v, c = net.layers
            inner = np.maximum(z @ w + b, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ v + c[0], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, v) * (inner > 0)
            step += 1
            for p, g, (m, s) in zip(net.layers, (z.T @ back, back.sum(axis=0), inner.T @ error,
                                                 np.array([error.sum()])), moments):
                g = g + decay * p
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if len(held):
        odds, truth = net.odds(x[held]), 2 * y[held] - 1
        loss = {t: np.logaddexp(0, -truth * odds / t).mean() for t in np.geomspace(0.25, 8, 41)}
        net.temperature = float(min(loss, key=loss.get))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[Column], max_rows: int = 12_000) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that a text has quality 1.

    ``labels`` (doc_id, quality) are all that the model may learn from. Word
    vectors come from all texts; the network is fitted on the texts of about ``max_rows`` of them at most, chosen by a hash
    of doc_id, and then reads every whole text; nothing but the text goes in.
    Null text is empty. Without labels of both kinds every score is the share
    of good labels, or 0.5 without any.
    """
    known = bounded_sample(labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                           .groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id", max_rows)
    # The chosen ids are bounded by max_rows, so they may go to every task.
    sample = settle(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    vectors = word_vectors(docs).astype(np.float32)

    def start_pool():
        slots = Slots()
        return lambda texts: ((pool(vectors, slots.read(t)).tolist(),) for t in texts)

    pooled = measure_texts(sample, ["doc_id", "quality"], "features array<double>", start_pool)
    rows = pooled.sort("doc_id", "features").collect()
    y = np.array([r["quality"] for r in rows], np.float64)
    if len(set(y)) < 2:
        return docs.select(*keep, F.lit(float(y.mean()) if len(y) else 0.5).alias("score"))
    net = fit_network(np.array([r["features"] for r in rows]), y)

    def start_score():
        slots = Slots()
        return lambda texts: ((float(p),) for p in net.probability(
            np.stack([pool(vectors, slots.read(t)) for t in texts])))

    return measure_texts(docs, keep, "score double", start_score)
