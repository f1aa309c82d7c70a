"""Text quality by a factorisation machine.

A text is a sparse vector of its hashed words, of statistics of its structure, and of its length.
Besides a weight, each feature has a short vector, and every pair of features interacts by the
product of their vectors.  The sum over all pairs equals half the square of the sum less the sum of
squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import in_small_batches
from strata.llm.labelled import held_out, training_sample

WORDS, LEVELS, FACTORS = 2**15, 16, 4
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()", b"!", b"|", b"*%$&#@^~=_+<>{}[]\\/", b"\n", b" \t"]
KIND = np.zeros((256, len(CLASSES)))
for _i, _chars in enumerate(CLASSES):
    KIND[list(_chars), _i] = 1
STATISTICS = len(CLASSES) + 5
SIZE = WORDS + STATISTICS * LEVELS


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the text's features; words weigh as much together as one statistic."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    distinct = set(words)
    count = max(1, len(words))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ KIND / max(1, len(data))
    statistics = [*shares, len(distinct) / count, sum(map(eq, words, words[1:])) / count, len(data) / count / 50,
                  min(1, len(words) / 1e5), min(1, (data.count(b"\n") + 1) / count)]
    levels = np.minimum(LEVELS - 1, 1.5 * np.log2(1 + 1000 * np.minimum(1, statistics))).astype(np.int32)
    hashed = np.fromiter((crc32(w.lower()) % WORDS for w in distinct), np.int32, len(distinct))
    return (np.concatenate([hashed, WORDS + np.arange(STATISTICS, dtype=np.int32) * LEVELS + levels]),
            np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed)))), np.ones(STATISTICS)]))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, at: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, whose features begin at ``starts``, and its summed vectors."""
        vectors = self.factors[at] * value[:, None]
        sums = np.add.reduceat(vectors, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(vectors**2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[at] * value, starts) + pairs, sums

    def score(self, text: str) -> float:
        at, value = features(text)
        raw, _ = self.raw(at, value, np.zeros(1, int))
        return float(1 / (1 + np.exp(-np.clip(raw[0], -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, *, epochs: int = 8, batch: int = 64, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Minimise the logistic loss with adaptive gradient steps; without rows all texts score one half."""
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.0, np.zeros(SIZE), rng.normal(0, 0.05, (SIZE, FACTORS)))
    seen = np.full((SIZE, FACTORS + 1), 1e-6)
    seen_bias = 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for some in (order[i:i + batch] for i in range(0, len(order), batch)):
            at, value = (np.concatenate([rows[i][part] for i in some]) for part in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in some])
            raw, sums = model.raw(at, value, np.r_[0, np.cumsum(sizes)[:-1]])
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]
            slope = np.repeat(error, sizes) * value
            own = model.factors[at]
            steps = np.column_stack([slope[:, None] * (np.repeat(sums, sizes, axis=0) - own * value[:, None]), slope])
            touched, where = np.unique(at, return_inverse=True)
            gradient = np.column_stack([np.bincount(where, steps[:, i], len(touched)) for i in range(FACTORS + 1)]) / len(some)
            gradient += decay * np.column_stack([model.factors[touched], model.weights[touched]])
            seen[touched] += gradient**2
            move = rate * gradient / np.sqrt(seen[touched])
            model.factors[touched] -= move[:, :FACTORS]
            model.weights[touched] -= move[:, FACTORS]
            seen_bias += error.mean() ** 2
            model.bias -= rate * error.mean() / np.sqrt(seen_bias)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality", sample_rows: int = 8_000) -> FactorisationMachine:
    """Fit the model on at most ``sample_rows`` labelled documents outside the held-out fold.

    The sample has a fixed bound, so one task fits the model; only its weights reach the driver.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = [features(text) for text in part["text"]]
            yield pd.DataFrame({"id": part["id"], "label": part["label"], "at": [a.tobytes() for a, _ in found], "value": [v.tobytes() for _, v in found]})

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts).sort_values(["id", "at"])
            found = [(np.frombuffer(a, np.int32), np.frombuffer(v)) for a, v in zip(rows["at"], rows["value"])]
            model = fit(found, rows["label"].to_numpy(float))
            yield pd.DataFrame({"bias": [model.bias], "weights": [model.weights.tobytes()], "factors": [model.factors.tobytes()]})

    sample = in_small_batches(training_sample(docs, labels, label, sample_rows)).mapInPandas(run, "id long, label int, at binary, value binary")
    model = sample.repartition(1).mapInPandas(fitted, "bias double, weights binary, factors binary").first()
    if model is None:
        return fit([], np.empty(0))
    return FactorisationMachine(model["bias"], np.frombuffer(model["weights"]), np.frombuffer(model["factors"]).reshape(SIZE, FACTORS))


def score_quality(docs: DataFrame, model: FactorisationMachine, *, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Quality of every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    Only the text counts.  Null and empty texts are scored as texts without words.  Rows are returned as they
    come, repeated ones and those without id too; an empty table gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"doc_id": part["id"].astype("Int64"), "score": [model.score(text) for text in part["text"]]})

    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (texts.mapInPandas(run, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
