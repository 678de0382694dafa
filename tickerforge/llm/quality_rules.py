"""Quality rules: gradient-boosted trees over counts that describe a document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickerforge.llm.common import bounded_sample, doc_key, match_documents, measure_texts, settle, text_tag

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_digits", "n_marks", "n_distinct", "n_lines")
# What the trees see, and whether quality may only fall (-1) as it grows.
FEATURES = {"words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1,
            "upper case": -1, "digits": 0, "marks": -1, "distinct words": 0, "words in a line": 0}


def document_counts(raw: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one whole text. Words are runs without ASCII white space."""
    words = raw.split()
    blank = sum(map(raw.count, (SPACE[i:i + 1] for i in range(len(SPACE)))))
    symbols = sum(map(raw.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS)))))
    lines = raw.split(b"\n")
    full = [x for x in lines if x.strip(SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        starts = np.flatnonzero(np.fromiter((often[w] > 1 for w in windows), bool, len(windows)))
        repeated = len(np.unique(starts + np.arange(3)[:, None]))
    kept = raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    digits = len(kept) - len(kept.translate(None, b"0123456789"))
    return (len(words), len(raw.decode("utf-8", "replace")) - blank, symbols, len(full) - len(set(full)),
            repeated, len(raw) - len(kept), digits, raw.count(b"!") + raw.count(b"?"), len(set(words)), len(lines))


def features(counts: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each row of ``COUNTS``."""
    words, chars, symbols, dup_lines, repeat, upper, digits, marks, distinct, lines = counts.T.astype(np.float64)
    each, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([words, chars / each, symbols / letters, dup_lines / np.maximum(lines, 1), repeat / each,
                     upper / letters, digits / letters, marks / letters, distinct / each,
                     words / np.maximum(lines, 1)], axis=1)


@dataclass
class Trees:
    """Complete binary trees as flat node arrays: node i leads to 2i + 1 and, above the cut, 2i + 2."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, falling: np.ndarray, rounds: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Boost trees for the log-odds of ``y``.

    ``falling`` holds -1 for features whose growth must never raise the score,
    1 for the opposite and 0 for free ones. A split against it is refused, and
    the values below a split stay on their side of its middle.
    """
    edges = [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) for col in x.T]
    binned = np.stack([np.searchsorted(e, col, "left") for e, col in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(y), start)
    nodes = 2 ** (depth + 1) - 1
    made = Trees(np.zeros((rounds, nodes), np.int64), np.full((rounds, nodes), np.inf),
                 np.zeros((rounds, nodes)), start, depth)
    for feature, cut, value in zip(made.feature, made.cut, made.value):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for parent in range(2**depth - 1):
            low, high = bounds[parent]
            rows = np.flatnonzero(node == parent)
            best = (1e-6, None)
            whole = slope[rows].sum() ** 2 / (curve[rows].sum() + ridge)
            for f in range(x.shape[1]) if rows.size else ():
                n = len(edges[f]) + 1
                g = np.cumsum(np.bincount(binned[rows, f], slope[rows], n))
                h = np.cumsum(np.bincount(binned[rows, f], curve[rows], n))
                left, right = g[:-1] / (h[:-1] + ridge), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + ridge)
                left, right = np.clip(left, low, high), np.clip(right, low, high)
                gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge) - whole
                gain[(right - left) * falling[f] < 0] = 0
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = gain[at], (f, at, (left[at] + right[at]) / 2)
            below = [(low, high), (low, high)]
            if best[1]:
                f, at, middle = best[1]
                feature[parent], cut[parent] = f, edges[f][at]
                if falling[f]:
                    below = [(low, middle), (middle, high)][::int(falling[f])]
                node[rows] = 2 * parent + 1 + (binned[rows, f] > at)
            else:
                node[rows] = 2 * parent + 1
            bounds[2 * parent + 1], bounds[2 * parent + 2] = below
        for leaf in range(2**depth - 1, nodes):
            rows = node == leaf
            value[leaf] = rate * np.clip(slope[rows].sum() / (curve[rows].sum() + ridge), *bounds[leaf])
        total += value[node]
    return made


def judge_documents(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    min_score: float = 0.5, max_rows: int = 20_000) -> DataFrame:
    """Counts and verdict for each document: doc_id, doc, tag, COUNTS, base_failed, score, kept.

    The base rule fails texts of fewer than ``min_words`` words, and those
    with over ``max_repeat_percent`` of their words in repeated three-word
    windows. The trees learn ``labels`` (doc_id, quality) from about
    ``max_rows`` labelled documents at most; other texts stay from ``min_score``
    on. Without labels of both kinds only the base rule counts, and score is
    null. Null text is empty.
    """
    keep = [F.col("doc_id").cast("long").alias("doc_id"), doc_key().alias("doc"), text_tag().alias("tag")]
    counted = settle(measure_texts(docs, keep, ", ".join(f"{c} long" for c in COUNTS),
                                   lambda: lambda texts: map(document_counts, texts)))
    known = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    taught = counted.join(known, "doc_id").select("doc_id", *COUNTS, "quality")
    rows = np.array(bounded_sample(taught, "doc_id", max_rows).sort("doc_id", *COUNTS).drop("doc_id").collect(),
                    np.float64).reshape(-1, len(COUNTS) + 1)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    based = counted.withColumn("base_failed", failed)
    if len(np.unique(rows[:, -1])) < 2:
        return based.select("*", F.lit(None).cast("double").alias("score"), (~F.col("base_failed")).alias("kept"))
    trees = fit_trees(features(rows[:, :-1]), rows[:, -1], np.array(list(FEATURES.values())))
    schema = T.StructType(based.schema.fields + [T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)
    at = based.columns.index(COUNTS[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([c.to_numpy() for c in batch.columns[at:at + len(COUNTS)]], axis=1)
            yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(trees.score(features(counts)))], schema=arrow)

    return based.mapInArrow(run, schema).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score))


def keep_good(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without those that :func:`judge_documents` rejects."""
    return match_documents(docs, verdicts.filter("kept"), "left_semi")[0].select(*docs.columns)
