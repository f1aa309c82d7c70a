"""Toxic texts by a string-kernel support vector machine.

Words are compared by the letter triples they share in order, gaps allowed: a triple counts less the
wider it is spread.  So an insult with letters left out, put in or set apart still resembles
the plain one.  The machine is trained on words of labelled sentences with Nyström features, the
similarities to a set of landmark words.  As its output is linear in them and they are linear in the
triples, it folds into one weight per triple.  A sentence is as toxic as its most toxic word, a text as
its most toxic sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import in_small_batches
from strata.llm.labelled import held_out, training_sample

LETTERS, GAP_WEIGHT = 64, 0.5
#: Distances of a triple's second and third letter from the one before.
GAPS = [(i, j) for i in (1, 2, 3) for j in (1, 2, 3)]
PAD = max(i + j for i, j in GAPS)
#: Single characters in a row, as when a word is spaced out.
SPACED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
INNER = re.compile(r"[\W\d_]+")
KEPT_WORDS = 200_000


def words_of(text: str) -> set[str]:
    """Distinct words of the lower-cased text, and spaced-out ones put together."""
    text = text.lower()
    return {*text.split(), *(INNER.sub("", found) for found in SPACED.findall(text))}


def triples(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Letter triples of all words by gap: word number, triple code, weight.  Signs and digits inside words are skipped, ends are marked."""
    plain = [f"^{INNER.sub('', w)}$" for w in words]
    text = "".join(w + "\0" * PAD for w in plain)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes > 0, codes % (LETTERS - 1) + 1, 0).astype(np.int64)
    sizes = np.fromiter(map(len, plain), np.int64, len(plain))
    word = np.repeat(np.arange(len(plain)), sizes + PAD)
    scale = 1 / np.sqrt(np.maximum(sizes, 3) - 2)
    end = len(codes) - PAD
    for i, j in GAPS:
        third = codes[i + j:i + j + end]
        at = np.flatnonzero((codes[:end] > 0) & (third > 0))
        code = (codes[at] * LETTERS + codes[at + i]) * LETTERS + third[at]
        yield word[at], code, GAP_WEIGHT ** (i + j - 2) * scale[word[at]]


def triple_sums(words: Sequence[str], *weights: np.ndarray) -> np.ndarray:
    """Each word's sum over its triples for each table of triple weights."""
    total = np.zeros((len(words), len(weights)))
    for word, code, weight in triples(words) if len(words) else ():
        for i, table in enumerate(weights):
            total[:, i] += np.bincount(word, table[code] * weight, len(words))
    return total


def triple_vector(words: Sequence[str], factors: np.ndarray) -> np.ndarray:
    total = np.zeros(LETTERS**3)
    for word, code, weight in triples(words):
        total += np.bincount(code, factors[word] * weight, LETTERS**3)
    return total


@dataclass
class ToxicityModel:
    triple_weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def margins(self, texts: Sequence[str]) -> tuple[list[float], list[str]]:
        """The margin of each text's most toxic word, and that word."""
        found = [words_of(text) for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = sorted(set().union(*found) - self.known.keys())
        self.known.update(zip(new, (triple_sums(new, self.triple_weights)[:, 0] + self.bias).tolist()))
        worst = [max(words, key=lambda w: (self.known[w], w), default="") for words in found]
        return [self.known.get(w, self.bias) for w in worst], worst

    def chance(self, margins: Sequence[float]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.asarray(margins, float) + self.shift, -30, 30)))


def fit_words(toxic: dict[str, float], clean: dict[str, float], landmarks: int = 240, cost: float = 100.0) -> ToxicityModel:
    """Support vector machine on Nyström features, with squared hinge loss.

    Words come with their weights; both classes weigh the same together.
    """
    toxic, clean = (dict(sorted(c.items(), key=lambda x: -x[1])) for c in (toxic, clean))
    weight = cost * np.concatenate([np.fromiter(c.values(), float) / sum(c.values()) for c in (toxic, clean)])
    toxic, clean = list(toxic), list(clean)
    marks = [*toxic[:landmarks * 2 // 3], *clean[:landmarks - len(toxic[:landmarks * 2 // 3])]]
    words = [*toxic, *clean]
    kernel = triple_sums(words, *(triple_vector([m], np.ones(1)).astype(np.float32) for m in marks))
    place = {w: i for i, w in enumerate(words)}
    own = kernel[[place[m] for m in marks]]
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    x = np.column_stack([kernel @ whiten, np.ones(len(words))])
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    w = np.zeros(x.shape[1])
    ridge = np.diag(np.r_[np.full(len(w) - 1, 1e-3), 1e-9])
    for _ in range(30):  # Newton steps on the words inside the margin.
        inside = y * (x @ w) < 1
        part = x[inside] * weight[inside, None]
        new = np.linalg.solve(ridge + part.T @ x[inside], part.T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return ToxicityModel(triple_vector(marks, whiten @ w[:-1]), float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", sample_rows: int = 12_000, words_each: int = 4_000, rounds: int = 4) -> ToxicityModel:
    """Fit the model on sentences of at most ``sample_rows`` labelled documents outside the held-out fold.

    A sentence has its document's label, so most words of toxic sentences are harmless.  Words count as
    toxic if they stand in toxic sentences far more often than chance allows.  After each round the most toxic
    word of each clean document joins the clean words, or weighs more there.  At most ``words_each`` words of a class and a
    margin per document reach the driver.
    """
    sample = in_small_batches(training_sample(docs, labels, label, sample_rows)).checkpoint()

    def sentence_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = [(sentence, sorted({INNER.sub("", w) for w in words_of(sentence)}), y) for text, y in zip(part["text"], part["label"])
                     for sentence in re.split(r"[.!?]\s|\n", text)]
            yield pd.DataFrame(found, columns=["sentence", "words", "label"])

    def worst(model: ToxicityModel):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in batches:
                margins, words = model.margins(part["text"].tolist())
                yield pd.DataFrame({"label": part["label"], "margin": margins, "word": [INNER.sub("", w) for w in words]})
        return run

    # Copied sentences count once, else one toxic text and its copies would make all their words suspicious.
    sentences = sample.mapInPandas(sentence_words, "sentence string, words array<string>, label int").dropDuplicates(["sentence", "label"])
    counts = (sentences.select(F.explode("words").alias("word"), "label").where("word <> ''").groupBy("word")
              .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).checkpoint())
    n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(LETTERS**3), -1.0)
    # Standard deviations above the number expected if toxic sentences had the words of all sentences.
    expected = (F.col("toxic") + F.col("clean")) * (n_toxic / (n_toxic + n_clean))
    excess = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    toxic = {r.word: float(r.toxic) for r in counts.where((excess >= 4) & (F.col("toxic") >= F.col("clean"))).orderBy(F.desc("toxic"), "word").limit(words_each).collect()}
    clean = {r.word: 1.0 for r in counts.where(excess < 1).orderBy(F.xxhash64("word"), "word").limit(words_each).collect()}
    if not toxic or not clean:
        return ToxicityModel(np.zeros(LETTERS**3), -1.0)
    for _ in range(rounds):
        model = fit_words(toxic, clean)
        seen = sample.mapInPandas(worst(model), "label int, margin double, word string").toPandas()
        hard = seen[(seen["label"] == 0) & (seen["margin"] > -1) & (seen["word"] != "")]["word"].value_counts()
        for word, count in hard.drop(labels=list(toxic), errors="ignore").items():
            clean[word] = clean.get(word, 0.0) + 20.0 * count
    # Chances by logistic regression on the documents' margins.
    x, y = np.column_stack([seen["margin"], np.ones(len(seen))]), seen["label"].to_numpy(float)
    w = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - y) + 1e-3 * w)
    model.slope, model.shift = float(max(w[0], 1e-3)), float(w[1])
    model.known.clear()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold``), ``word`` (the most toxic one).

    Only the text counts.  Null and empty texts are scored as texts without words.  Rows are returned as they
    come, repeated ones and those without id too; an empty table gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            margins, words = model.margins(part["text"].tolist())
            yield pd.DataFrame({"doc_id": part["id"].astype("Int64"), "score": model.chance(margins), "word": words})

    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (texts.mapInPandas(run, "doc_id long, score double, word string")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "word"))
