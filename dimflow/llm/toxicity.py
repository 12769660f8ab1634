"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all terms of the
examples. A term weighs more, the more its share differs between toxic and clean
examples, so that a few insults outweigh what else two texts have in common,
rare ones too.

Examples lie in an inverted index whose posting lists are cut into blocks with
the largest weight of each. A search looks into the most promising blocks, then
into those that can still beat what it found; the neighbours are exact. They
vote with their cosine as weight. A part of the labelled sample stays outside
the index and shows what a vote is worth, so a score estimates how likely a text
like this one is toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import labelled_sample

terms_of = re.compile(r"[^\W\d_]+").findall
POSTING_BLOCK = 64
FIRST_BLOCKS = 4
#: Cosine that the weakest terms of a text may add up to, to be looked at for few examples only.
SLACK = 0.01
#: Examples that a term's shares start from, so that a single occurrence tells little.
PRIOR_EXAMPLES = 3.0
#: Every fourth example is held back from the index to calibrate votes.
CALIBRATION = 4
#: Votes of either label that each text starts with, of about one cosine in all when there are none.
START_VOTES = 1e-4
#: Texts up to this length serve as examples, which bounds the index.
LONGEST_EXAMPLE = 100_000


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of several ranges in a row, and the range that each comes from."""
    sizes = ends - starts
    own = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), own


class BlockMaxIndex:
    """Finds the examples with the largest cosine by a block-max inverted index."""

    def __init__(self, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_examples: int, n_terms: int):
        """One posting for each example and term; the weights of an example are a unit vector."""
        # Examples with the same strongest term share blocks, which keeps the blocks' bounds tight.
        strongest = np.full(n_examples, n_terms)
        by_weight = np.lexsort((weights, examples))
        strongest[examples[by_weight]] = terms[by_weight]
        self.order = np.argsort(strongest, kind="stable")
        place = np.empty(n_examples, np.int64)
        place[self.order] = np.arange(n_examples)
        self.blocks = -(-n_examples // POSTING_BLOCK)
        by_example = np.argsort(examples, kind="stable")
        self.own_term, self.own_weight = terms[by_example], weights[by_example]
        self.example = np.searchsorted(examples[by_example], np.arange(n_examples + 1))
        self.most = np.zeros(n_terms)
        np.maximum.at(self.most, terms, weights)
        self.asked = np.zeros(n_terms)  # weights of the text just searched for
        by_term = np.lexsort((place[examples], terms))
        self.place, self.weight = place[examples][by_term].astype(np.int32), weights[by_term]
        own = terms[by_term].astype(np.int64) * self.blocks + self.place // POSTING_BLOCK
        self.start = np.flatnonzero(np.diff(own, prepend=-1))  # of each block of a posting list
        self.end = np.append(self.start[1:], len(own))
        self.block = (own[self.start] % self.blocks).astype(np.int32) if len(own) else np.empty(0, np.int32)
        self.largest = np.maximum.reduceat(self.weight, self.start) if len(own) else np.empty(0)
        self.list = np.searchsorted(own[self.start] // max(self.blocks, 1), np.arange(n_terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, slack: float = SLACK) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest positive cosine and that cosine; ties go to the smaller number.

        Terms that together can't add more than ``slack`` to a cosine are left
        to the end, when few examples can still be among the best.
        """
        most = weights * self.most[terms]
        order = np.argsort(most)
        strong = order[np.cumsum(most[order]) > slack]
        parts, own = ranges(self.list[terms[strong]], self.list[terms[strong] + 1])
        by = weights[strong][own]
        blocks = self.block[parts]
        bounds = np.bincount(blocks, by * self.largest[parts], self.blocks) + slack
        cosines = np.zeros(self.blocks * POSTING_BLOCK)

        def look(chosen: np.ndarray, least: float) -> float:
            """Add up the postings in these blocks; the least cosine that can still count."""
            chosen = np.flatnonzero(chosen[blocks])
            postings, part = ranges(self.start[parts[chosen]], self.end[parts[chosen]])
            np.add(cosines, np.bincount(self.place[postings], by[chosen][part] * self.weight[postings], len(cosines)), out=cosines)
            good = cosines[cosines > least]
            return np.partition(good, -k)[-k] if len(good) >= k else least

        first = np.zeros(self.blocks, bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        least = look(first, 0.0)
        least = look(~first & (bounds >= least - 1e-9), least)
        if slack and least <= slack:  # examples without any of the strong terms could count
            return self.nearest(terms, weights, k, 0.0)
        found = self.order[np.flatnonzero((cosines > 0) & (cosines >= least - slack - 1e-9))]
        asked = self.asked
        asked[terms] = weights
        postings, part = ranges(self.example[found], self.example[found + 1])
        cosines = np.bincount(part, asked[self.own_term[postings]] * self.own_weight[postings], len(found))
        asked[terms] = 0
        best = np.lexsort((found, -np.round(cosines, 12)))[:k]
        return found[best], cosines[best]


@dataclass
class ToxicityModel:
    """Labelled examples, the weights of their terms, and what votes are worth."""

    terms: dict[str, int]
    weights: np.ndarray  # of each term
    postings: tuple[np.ndarray, np.ndarray, np.ndarray]
    toxic: np.ndarray
    example_ids: list[int]
    slope: float = 1.0
    shift: float = 0.0

    def index(self) -> BlockMaxIndex:
        return BlockMaxIndex(*self.postings, len(self.toxic), len(self.terms))

    def vote(self, index: BlockMaxIndex, text: str | None, k: int) -> tuple[float, list[int]]:
        """Log-odds of a toxic text by the neighbours' votes, if both labels were as frequent, and the nearest examples' ids."""
        near, cosines = index.nearest(*vector(text, self.terms, self.weights), k)
        number = max(self.toxic.sum(), 1), max((1 - self.toxic).sum(), 1)
        toxic, clean = (cosines @ side[near] / n * len(self.toxic) / 2 + START_VOTES
                        for side, n in zip((self.toxic, 1 - self.toxic), number))
        return math.log(toxic / clean), [self.example_ids[n] for n in near[:3]]

    def score(self, vote: float) -> float:
        return 1 / (1 + math.exp(-min(max(self.slope * vote + self.shift, -50), 50)))


def counted(text: str | None, terms: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the known terms in a text, and how often each occurs."""
    found = terms_of((text or "").lower())
    numbers, times = np.unique(np.fromiter(map(terms.get, found, repeat(-1)), np.int64, len(found)), return_counts=True)
    return (numbers[1:], times[1:]) if len(numbers) and numbers[0] < 0 else (numbers, times)


def vector(text: str | None, terms: dict[str, int], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted TF-IDF values of a text's known terms, scaled to length 1."""
    numbers, times = counted(text, terms)
    values = (1 + np.log(times)) * weights[numbers]
    length = math.sqrt(values @ values)
    return numbers, values / length if length else values


def leanings(texts: list[str], toxic: np.ndarray, terms: dict[str, int]) -> np.ndarray:
    """How far each term's share differs between toxic and clean texts: its log ratio, cubed.

    A term counts once for each different word that it follows, at most once a
    text: in copies of one text it always follows the same.
    """
    held = []
    for text, label in zip(texts, toxic):
        numbers = np.fromiter(map(terms.__getitem__, terms_of(text.lower())), np.int64)
        own, at = np.unique(numbers, return_index=True)
        held.append(np.stack((np.full(len(own), int(label)), own, np.append(-1, numbers)[at])))
    label, term, before = np.concatenate(held, axis=1) if held else np.empty((3, 0), np.int64)
    distinct = np.unique((label * len(terms) + term) * (len(terms) + 1) + before + 1) // (len(terms) + 1)
    times = np.bincount(distinct, minlength=2 * len(terms)).reshape(2, -1)
    sizes = np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]])
    expected = PRIOR_EXAMPLES * sizes / max(len(texts), 1)
    shares = np.log((times + expected) / (sizes + PRIOR_EXAMPLES))
    return abs(shares[1] - shares[0]) ** 3


def document_frequencies(docs: DataFrame, terms: dict[str, int]) -> tuple[int, np.ndarray]:
    """The number of all documents, and of those that hold each of the terms."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # bounded by the examples

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(shared.value) + 1, np.int64)
        for rows in batches:
            held[-1] += len(rows)
            for text in rows["text"]:
                held[counted(text, shared.value)[0]] += 1
        found = np.flatnonzero(held)
        yield pd.DataFrame({"term": found, "n": held[found]})

    counts = docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(len(terms) + 1, np.int64)
    held[counts["term"].to_numpy()] = counts["n"]
    return int(held[-1]), held[:-1]


def calibrated(votes: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift that turn votes into log-odds, by logistic regression.

    Starts from slope 1 and the odds of all labelled rows (``share`` of toxic
    ones), which few examples can't move far. Examples count by how frequent
    their label is.
    """
    start = np.array([1.0, math.log(share / (1 - share))])
    at, x = start.copy(), np.stack((votes, np.ones(len(votes))), axis=1)
    number = np.array([max((toxic == 0).sum(), 1), max((toxic == 1).sum(), 1)])
    weight = (np.array([1 - share, share]) / number)[toxic.astype(int)] * len(votes)
    loss = lambda at: weight @ np.logaddexp(0, (1 - 2 * toxic) * (x @ at)) + ((at - start) ** 2).sum() / 2
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
        gradient = x.T @ (weight * (p - toxic)) + at - start
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
        while loss(at - step) > loss(at) + 1e-12:  # a full step can go too far
            step /= 2
        at = at - step
        if abs(step).max() < 1e-9:
            break
    return float(max(at[0], 0.1)), float(at[1])  # more toxic votes never lower a score


def train(docs: DataFrame, labels: DataFrame, examples: int = 4000, neighbours: int = 25) -> ToxicityModel:
    """A model from at most ``examples`` documents of each label, of up to ``LONGEST_EXAMPLE`` characters.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). All terms of the examples
    are used; their document frequencies are those in all of ``docs``. Null
    labels and ids teach nothing; equal rows count as often as they stand.
    Without examples of both labels, or for an empty table, every score is the
    share of toxic ones.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).filter("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    short = docs.filter(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_EXAMPLE)
    sample = labelled_sample(short, marked, examples).toPandas().sort_values("doc_id", ignore_index=True)  # bounded
    sample["text"] = sample["text"].fillna("")
    labelled = sum(sizes.values())
    share = min(max(sizes.get(1, 0) / labelled if labelled else 0.0, 1e-9), 1 - 1e-9)
    if sample["label"].nunique() < 2:
        return ToxicityModel({}, np.empty(0), (np.empty(0, int),) * 3, np.empty(0), [], 1.0, math.log(share / (1 - share)))

    place = sample.groupby("label").cumcount()
    held_back = (place % CALIBRATION == CALIBRATION - 1).to_numpy()
    own, rest = sample[~held_back], sample[held_back]
    texts, toxic = own["text"].to_list(), own["label"].to_numpy(float)
    terms: dict[str, int] = {}
    for text in texts:
        for term in terms_of(text.lower()):
            terms.setdefault(term, len(terms))
    total, held = document_frequencies(docs, terms)
    weights = (np.log((1 + total) / (1 + held)) + 1) * leanings(texts, toxic, terms)
    vectors = [vector(text, terms, weights) for text in texts]
    postings = (np.repeat(np.arange(len(texts)), [len(t) for t, _ in vectors]),
                np.concatenate([t for t, _ in vectors]), np.concatenate([w for _, w in vectors]))
    model = ToxicityModel(terms, weights, postings, toxic, own["doc_id"].to_list())
    index = model.index()
    votes = np.array([model.vote(index, text, neighbours)[0] for text in rest["text"]])
    model.slope, model.shift = calibrated(votes, rest["label"].to_numpy(float), share)
    return model


def score(docs: DataFrame, model: ToxicityModel, neighbours: int = 25) -> DataFrame:
    """Documents with their toxicity ``score`` (0 to 1) and ``evidence``, the ids of the three nearest examples.

    Scores depend on the whole text alone, so equal texts score the same. Texts
    without a known term, null and empty ones too, get about the share of toxic
    texts, and no evidence. Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the examples

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        index = model.index()
        for texts in batches:
            votes = [model.vote(index, text, neighbours) for text in texts]
            yield pd.DataFrame({"score": [model.score(vote) for vote, _ in votes], "evidence": [near for _, near in votes]})

    rated = F.pandas_udf(rate, "score double, evidence array<long>")(F.col("text"))
    others = [c for c in docs.columns if c not in ("score", "evidence")]
    return docs.select(*others, rated.alias("_rated")).select(*others, "_rated.score", "_rated.evidence")
