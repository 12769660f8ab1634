"""Language identification with string kernels.

Two texts are as alike as the character n-grams (1 to 3 characters) that both
hold: the presence kernel is the number of shared n-grams over the geometric
mean of both numbers. A Nyström map from a few landmark texts makes the kernel
explicit, and ridge regression in that space gives one score per language. A
block of documents is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import labelled_sample

#: N-grams are told apart by 13 bits of a hash.
BUCKET_BITS = 13
ORDERS = 3
BLOCK = 256
UNDETERMINED = "und"


def ngrams(text: str) -> np.ndarray:
    """Which n-gram buckets a text holds, as a boolean vector."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    held = np.zeros(1 << BUCKET_BITS, bool)
    rolled = np.zeros(len(letters), np.uint64)
    for n in range(1, ORDERS + 1):
        rolled = rolled[:len(letters) - n + 1] * np.uint64(1_000_003) + letters[n - 1:] + np.uint64(1)
        held[(rolled * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)] = True
        if len(letters) <= n:
            break
    return held


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Landmarks (n-gram buckets by landmark, scaled) and the weight of each landmark for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, held: np.ndarray) -> np.ndarray:
        """A score for each text and language from the texts' n-gram buckets."""
        return kernel(held, self.landmarks) @ self.weights


def kernel(held: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Presence kernel of texts (rows of buckets) with landmarks."""
    texts = held.astype(np.float32)
    return (texts @ landmarks) / np.sqrt(np.maximum(texts.sum(axis=1, keepdims=True), 1))


def fit(held: np.ndarray, languages: np.ndarray, landmarks_each: int, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, in the space of the landmarks."""
    names = sorted(set(languages))
    chosen = np.concatenate([np.flatnonzero(languages == name)[:landmarks_each] for name in names])
    marks = held[chosen].astype(np.float32)
    marks = (marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))).T
    values, vectors = np.linalg.eigh(kernel(held[chosen], marks).astype(np.float64))
    useful = values > 1e-6 * values.max()
    to_space = vectors[:, useful] / np.sqrt(values[useful])
    space = kernel(held, marks) @ to_space
    targets = (languages[:, None] == np.array(names)).astype(float)
    balance = (1 / targets.sum(axis=0))[targets.argmax(axis=1)][:, None]  # each language counts alike
    solved = np.linalg.solve(space.T @ (space * balance) + ridge * np.eye(space.shape[1]),
                             space.T @ (targets * balance))
    return LanguageModel(names, marks, (to_space @ solved).astype(np.float32))


def train(docs: DataFrame, examples: int = 400, landmarks: int = 48) -> LanguageModel | None:
    """A model of the languages in ``lang``, from at most ``examples`` documents of each.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Rows with a null id or
    language and texts without a letter teach nothing; None if nothing is left.
    """

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows[rows["text"].map(has_letter)]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "label": rows["label"],
                                "held": [np.packbits(ngrams(t)).tobytes() for t in rows["text"]]})

    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), examples)
    rows = sample.mapInPandas(buckets, "doc_id long, label string, held binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values("doc_id")
    held = np.unpackbits(np.frombuffer(b"".join(rows["held"]), np.uint8)).reshape(len(rows), -1).astype(bool)
    return fit(held, rows["label"].to_numpy(), landmarks)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Documents with ``lang_pred`` and its ``score`` (0 to 1), from whole texts alone.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text without a model. Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the landmarks

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            found = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            readable = [] if model is None else [k for k, t in enumerate(texts) if has_letter(t)]
            for at in range(0, len(readable), BLOCK):
                block = readable[at:at + BLOCK]
                scores = model.scores(np.stack([ngrams(texts.iloc[k]) for k in block]))
                best = scores.argmax(axis=1)
                found.loc[block, "lang"] = [model.languages[b] for b in best]
                found.loc[block, "score"] = np.clip(scores[np.arange(len(block)), best], 0, 1).astype(float)
            yield found

    guess = F.pandas_udf(predict, "lang string, score double")(F.col("text"))
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, guess.alias("_guess")).select(
        *others, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score"))
