"""A quality classifier that stays readable: a generalised additive model with pairwise interactions.

Each feature has a lookup table from its bins to log-odds, and a few pairs of features have one from both
their bins. Boosting goes round the features in turn and adds a shallow tree's step to one table at a time.
A score is the sum of the tables' entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consigna.llm.host_rules import measure, words_of
from consigna.llm.learning import held_out, labelled_sample
from consigna.sources.tables import read_table

FEATURES = ["log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "distinct_words", "capitals", "digits", "marks"]


def describe(docs: DataFrame) -> DataFrame:
    """doc_id and the features of each whole text, all computed by Spark; a null text counts as empty."""
    t, n = F.coalesce(F.col("text"), F.lit("")), F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))

    def count(characters: str):
        return F.length(t) - F.length(F.translate(t, characters, ""))

    known = measure(docs).withColumn("n_distinct", F.size(F.array_distinct(words_of(t))))
    return known.select(
        *[c for c in docs.columns if c != "text"], F.log1p("n_words").alias("log_words"), (F.col("word_chars") / n).alias("word_length"),
        (F.col("n_symbols") / n).alias("symbols"), (F.col("n_dup_lines") / F.greatest(F.size(F.split(t, "\n")), F.lit(1))).alias("repeated_lines"),
        (F.col("n_repeat_words") / n).alias("repeated_words"), (F.col("n_distinct") / n).alias("distinct_words"),
        (count("ABCDEFGHIJKLMNOPQRSTUVWXYZ") / chars).alias("capitals"), (count("0123456789") / chars).alias("digits"),
        (count("!?.,;:") / n).alias("marks"))


@dataclass
class AdditiveModel:
    """``edges`` of each feature's bins, one table per feature, and tables of coarser bins for pairs."""
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        z = self.base + sum(t[b[:, j]] for j, t in enumerate(self.tables))
        z = z + sum(t[b[:, i] // 4, b[:, j] // 4] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _step(gradient: np.ndarray, hessian: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """The leaf values of the best tree with two splits over ordered bins, by bin, and its gain."""
    def best(lo: int, hi: int) -> tuple[float, int]:
        g, h = np.cumsum(gradient[lo:hi]), np.cumsum(hessian[lo:hi])
        gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge) - g[-1] ** 2 / (h[-1] + ridge)
        k = int(gain.argmax()) if len(gain) else 0
        return (float(gain[k]), lo + k + 1) if len(gain) else (0.0, lo)

    leaves, total = [(0, len(gradient))], 0.0
    for _ in range(2):
        gain, cut, leaf = max((*best(*x), x) for x in leaves)
        if gain <= 1e-9:
            break
        leaves.remove(leaf)
        leaves += [(leaf[0], cut), (cut, leaf[1])]
        total += gain
    out = np.zeros(len(gradient))
    for lo, hi in leaves:
        out[lo:hi] = -gradient[lo:hi].sum() / (hessian[lo:hi].sum() + ridge)
    return out, total


def train(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.1, n_pairs: int = 4) -> AdditiveModel:
    """Boost the single features first, then the pairs whose joint bins explain most of what is left."""
    chance = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(chance / (1 - chance))), edges, [np.zeros(len(e) + 1) for e in edges])
    if not len(x) or y.min() == y.max():
        return model
    b = model.bins(x)
    z = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return p - y, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = slopes()
            step, _ = _step(np.bincount(b[:, j], g, len(table)), np.bincount(b[:, j], h, len(table)))
            table += rate * step
            z += rate * step[b[:, j]]
    g, h = slopes()
    coarse = b // 4

    def cells(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(edges[i]) // 4 + 1, len(edges[j]) // 4 + 1)
        return coarse[:, i] * shape[1] + coarse[:, j], shape

    def left(i: int, j: int) -> float:
        at, shape = cells(i, j)
        return float((np.bincount(at, g, shape[0] * shape[1]) ** 2 / (np.bincount(at, h, shape[0] * shape[1]) + 1)).sum())

    chosen = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -left(*p))[:n_pairs]
    model.pairs = {p: np.zeros(cells(*p)[1]) for p in chosen}
    for _ in range(rounds // 3):
        for p, table in model.pairs.items():
            g, h = slopes()
            at, shape = cells(*p)
            # A tree for each row of the table: the first feature picks the row, the second splits it.
            sums = [np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)]
            step = np.stack([_step(a, c)[0] for a, c in zip(*sums)])
            table += rate * step
            z += rate * step.ravel()[at]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = 4_000) -> AdditiveModel:
    """Train on at most ``limit`` labelled documents of each class; held-out documents are never among them."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", limit)
    rows = np.array(describe(sample).orderBy("doc_id").select(*FEATURES, "quality").collect(), float).reshape(-1, len(FEATURES) + 1)
    return train(rows[:, :-1], rows[:, -1])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) for every document, empty texts included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.stack([b[f].to_numpy(zero_copy_only=False) for f in FEATURES], 1)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(model.score(x), pa.float64())], names=["doc_id", "score"])

    features = describe(docs.select("doc_id", "text"))
    return features.mapInArrow(run, T.StructType([features.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
