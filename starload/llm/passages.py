"""Document quality by attention over passages.

A document is a bag of passages of which only some may show its quality.
Every passage is encoded by statistics of its spelling and repetition; a small
network turns these into a representation, gated attention weighs the
passages against each other, and the weighted mean is scored.  Only whole
documents carry labels, so the weights are learned from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

PASSAGE_BYTES = 320
TRAINING_DOCS = 4000       # labelled documents that train the network, at most
TRAINING_PASSAGES = 32     # passages that each of them gives, spread evenly over its text
HIDDEN, GATE = 12, 6
STEPS, STEP_DOCS, RATE = 600, 400, 0.02

#: Kinds of characters.  Letters that aren't in KINDS, with all beyond ASCII, are lower case.
KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:'\"()-", "exclaim": b"!?",
         "bar": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~", "space": b" \t\r\x0b\x0c", "newline": b"\n"}
FEATURES = [*KINDS, "word_length", "distinct", "stutter"]
_KIND_OF_BYTE = bytes(next((i for i, k in enumerate(KINDS.values(), 1) if b in k), 0) for b in range(256))


def encode_passages(text: str | None) -> np.ndarray:
    """One row of ``FEATURES`` for every passage of a whole text; a text without words has one row of zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass").strip()
    if not raw:
        return np.zeros((1, len(FEATURES)), np.float32)
    n = -(-len(raw) // PASSAGE_BYTES)
    kinds = np.frombuffer(raw.translate(_KIND_OF_BYTE).ljust(n * PASSAGE_BYTES, b"\0"), np.uint8).reshape(n, -1)
    sizes = np.full(n, PASSAGE_BYTES)
    sizes[-1] = len(raw) - (n - 1) * PASSAGE_BYTES
    rows = np.zeros((n, len(FEATURES)), np.float32)
    for i in range(len(KINDS)):
        rows[:, i] = np.count_nonzero(kinds == i + 1, axis=1) / sizes
    for i in range(n):
        words = raw[i * PASSAGE_BYTES:(i + 1) * PASSAGE_BYTES].split()
        k = max(len(words), 1)
        rows[i, len(KINDS):] = sizes[i] / k / 10, len(set(words)) / k, sum(map(eq, words, words[1:])) / k
    return rows


class AttentionModel:
    """Gated attention over the passages of a bag, trained on bag labels."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.weights = {
            "encode": draw.normal(0, 0.3, (len(mean) + 1, HIDDEN)), "attend": draw.normal(0, 0.3, (HIDDEN, GATE)),
            "gate": draw.normal(0, 0.3, (HIDDEN, GATE)), "weigh": draw.normal(0, 0.3, GATE),
            "score": np.zeros(HIDDEN + 1),
        }

    def _forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(np.append(starts, len(rows)))
        x = np.column_stack([np.clip((rows - self.mean) / self.scale, -8, 8), np.ones(len(rows))])
        hidden = np.tanh(x @ w["encode"])
        tanh, gate = np.tanh(hidden @ w["attend"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        raw = (tanh * gate) @ w["weigh"]
        raised = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raised / np.repeat(np.add.reduceat(raised, starts), sizes)
        bag = np.add.reduceat(attention[:, None] * hidden, starts)
        z = bag @ w["score"][:-1] + w["score"][-1]
        return {"x": x, "hidden": hidden, "tanh": tanh, "gate": gate, "attention": attention, "bag": bag,
                "sizes": sizes, "p": 1 / (1 + np.exp(-np.clip(z, -30, 30)))}

    def score(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of class 1 for bags whose first rows are at ``starts``."""
        return self._forward(rows, starts)["p"]

    def _gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(rows, starts)
        error = (f["p"] - labels) / len(labels)
        bag = np.repeat(error[:, None] * w["score"][:-1], f["sizes"], axis=0)
        lift = (bag * f["hidden"]).sum(axis=1)
        mean_lift = np.repeat(np.add.reduceat(f["attention"] * lift, starts), f["sizes"])
        raw = f["attention"] * (lift - mean_lift)
        tanh = raw[:, None] * w["weigh"] * f["gate"] * (1 - f["tanh"] ** 2)
        gate = raw[:, None] * w["weigh"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        hidden = f["attention"][:, None] * bag + tanh @ w["attend"].T + gate @ w["gate"].T
        return {"encode": f["x"].T @ (hidden * (1 - f["hidden"] ** 2)), "attend": f["hidden"].T @ tanh,
                "gate": f["hidden"].T @ gate, "weigh": (f["tanh"] * f["gate"]).T @ raw,
                "score": np.append(f["bag"].T @ error, error.sum())}

    def train(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> None:
        """Adam steps, each over the next ``STEP_DOCS`` bags."""
        sizes = np.diff(np.append(starts, len(rows)))
        batches = [(rows[starts[i]:starts[i] + sizes[i:i + STEP_DOCS].sum()], starts[i:i + STEP_DOCS] - starts[i],
                    labels[i:i + STEP_DOCS]) for i in range(0, len(starts), STEP_DOCS)]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            for k, g in self._gradients(*batches[step % len(batches)]).items():
                g = g + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = self.weights[k] - RATE * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)


def train_on_documents(docs: DataFrame, labels: DataFrame, learn: Column) -> AttentionModel | float:
    """A model from labelled documents for which ``learn`` holds, or their mean label if they have one class only."""
    known = (labels.filter("quality in (0, 1) and doc_id is not null").filter(learn).select("doc_id", "quality")
             .distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_DOCS))

    @pandas_udf("array<array<float>>")
    def encode(texts: pd.Series) -> pd.Series:
        bags = []
        for t in texts:
            rows = encode_passages(t)
            bags.append(rows[np.unique(np.linspace(0, len(rows) - 1, TRAINING_PASSAGES).astype(int))].tolist())
        return pd.Series(bags)

    sample = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
              .select("doc_id", "quality", encode("text").alias("rows"))
              .orderBy(F.xxhash64("doc_id"), "quality").collect())
    truth = np.array([r["quality"] for r in sample], float)
    if not len(truth) or truth.min() == truth.max():
        return float(truth.mean()) if len(truth) else 0.0
    rows = np.array([row for r in sample for row in r["rows"]], np.float64)
    starts = np.cumsum([0, *(len(r["rows"]) for r in sample[:-1])])
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 1e-3)
    model.train(rows, starts, truth)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``.

    ``labels`` has doc_id and quality (0 or 1).  ``learn`` is a condition on
    doc_id that picks the labels to train on.  ``score`` lies between 0 and 1,
    and ``predicted`` is 1 from ``threshold`` on.  All passages of a text
    count.  Null and empty texts are one empty passage.  With labels of one
    class only every document gets their mean, and 0 without any.  Other
    columns are ignored.
    """
    model = train_on_documents(docs, labels, learn)
    if isinstance(model, float):
        return docs.select("doc_id", F.lit(model).alias("score"), F.lit(int(model >= threshold)).alias("predicted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(encode_passages(t), np.array([0]))[0] for t in texts], dtype=float)

    return docs.select("doc_id", score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
