"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are dealt to posting lists around centroids. A vector near the boundary
of several lists is put into each of them. The centroids' graph of near
neighbours is held in memory and walked to find these lists. How many lists a
query needs depends on the vectors and grows with them, so it is measured: a
fixed number of queries is compared with all vectors, and as many lists are
searched as hold the wanted share of what these should find. Long lists are
cut into blocks, each searched by its own task, so lists are balanced however
the vectors are spread.

The inner product turns into a distance by one more component, which brings
all vectors to the same length. Equal vectors are searched as one: the best
``k + 1`` ids of each stand for all of them without loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.common import stored

LIST_SIZE = 400
BLOCK_SIZE = 4096
GRAPH_DEGREE = 24
WALK_WIDTH = 64
#: Queries compared with all vectors, and the share of their neighbours that the searched lists must hold.
PROBES = 256
RECALL = 0.97


@dataclass
class Centroids:
    """Centroids of the posting lists and the graph of their near neighbours."""

    points: np.ndarray
    links: np.ndarray
    length: float  # of every vector, with its added component

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that brings them to the common length."""
        rest = np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.hstack((vectors, np.sqrt(rest)[:, None]))

    def near(self, vectors: np.ndarray, ratio: float, most: int) -> list[np.ndarray]:
        """The lists near each vector, nearest first: those within ``ratio`` times the least distance.

        All vectors walk the graph together: each step visits the neighbours of
        the nearest centroid not yet visited from, until the nearest
        ``WALK_WIDTH`` have all been.
        """
        n, width = len(vectors), min(WALK_WIDTH, len(self.points))
        rows = np.arange(n)
        distance = np.full((n, len(self.points)), np.inf)
        left = np.zeros((n, len(self.points)), bool)  # visited from
        entry = np.linspace(0, len(self.points) - 1, min(8, len(self.points))).astype(int)
        distance[:, entry] = np.sqrt(((vectors[:, None] - self.points[entry]) ** 2).sum(axis=2))
        active = rows
        while len(active):
            open_ = np.where(left[active], np.inf, distance[active])
            best = open_.argmin(axis=1)
            edge = np.partition(distance[active], width - 1, axis=1)[:, width - 1]
            going = open_[np.arange(len(active)), best] <= edge
            going &= np.isfinite(open_[np.arange(len(active)), best])
            active, best = active[going], best[going]
            left[active, best] = True
            next_ = self.links[best]
            distance[active[:, None], next_] = np.sqrt(
                ((vectors[active][:, None] - self.points[next_]) ** 2).sum(axis=2))
        order = np.argsort(distance, axis=1)[:, :most]
        close = np.take_along_axis(distance, order, axis=1)
        kept = close <= ratio * close[:, :1] + 1e-9
        return [own[k] for own, k in zip(order, kept)]

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All lists for each query, nearest first. A query's length doesn't matter: it is brought to the common one."""
        scaled = vectors * (self.length / np.sqrt((vectors ** 2).sum(axis=1)))[:, None]
        squares = (self.points ** 2).sum(axis=1) - 2 * self.extended(scaled) @ self.points.T
        return np.argsort(squares, axis=1, kind="stable")


def fit_centroids(sample: np.ndarray, length: float, lists: int, rounds: int = 12, seed: int = 7) -> Centroids:
    """Centroids by k-means on a sample; a list that stays empty restarts at the vector farthest from its own."""
    index = Centroids(np.empty(0), np.empty(0), length)
    points = index.extended(sample)
    lists = min(lists, len(points))
    centres = points[np.random.default_rng(seed).choice(len(points), lists, replace=False)]
    for _ in range(rounds):
        squares = (centres ** 2).sum(axis=1) - 2 * points @ centres.T
        own = squares.argmin(axis=1)
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = sums / np.maximum(sizes, 1)[:, None]
        empty = np.flatnonzero(sizes == 0)
        centres[empty] = points[np.argsort(-squares.min(axis=1) - (points ** 2).sum(axis=1))[:len(empty)]]
    squares = (centres ** 2).sum(axis=1) - 2 * centres @ centres.T
    links = np.argsort(squares, axis=1, kind="stable")[:, :min(GRAPH_DEGREE, lists)]
    return Centroids(centres, links, length)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: not null or zero, all components finite, of the most common length."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "embedding").filter(
        v.isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    sizes = good.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return good.filter(F.size(v) == (sizes[0]["n"] if sizes else 0))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def best_products(asked: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the ``k`` best points for each query; ties go to the first."""
    best = np.argsort(-(asked @ points.T), axis=1, kind="stable")[:, :k]
    scores = np.zeros(best.shape)
    for own, other in zip(asked.T, points.T):  # summed in one order, so that a pair scores the same in every list
        scores += own[:, None] * other[best]
    return best, scores


def lists_needed(index: Centroids, vectors: DataFrame, dealt: DataFrame, queries: DataFrame, k: int) -> int:
    """How many lists must be searched to find the share ``RECALL`` of the true neighbours of ``PROBES`` queries."""
    probes = queries.orderBy(F.xxhash64("asked_id"), "asked_id").limit(PROBES).toPandas()
    if probes.empty:
        return 1
    asked, asked_ids = matrix(probes["embedding"]), probes["asked_id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            best, scores = best_products(asked, matrix(rows["embedding"]), k + 1)
            yield pd.DataFrame({"probe": np.repeat(np.arange(len(asked)), best.shape[1]),
                                "asked_id": np.repeat(asked_ids, best.shape[1]),
                                "vec_id": rows["vec_id"].to_numpy()[best].ravel(), "score": scores.ravel()})

    order = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    true = (vectors.select("vec_id", "embedding").mapInPandas(
        compare, "probe int, asked_id long, vec_id long, score double").filter("asked_id <> vec_id")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
    held = dealt.select("vec_id", "list").join(F.broadcast(true), "vec_id").select("probe", "rank", "list").toPandas()
    if held.empty:
        return 1
    places = np.argsort(index.ranked(asked), axis=1)  # of each list in a query's order
    held["place"] = places[held["probe"], held["list"]]
    needed = np.sort(held.groupby(["probe", "rank"])["place"].min().to_numpy()) + 1
    return int(needed[math.ceil(RECALL * len(needed)) - 1])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = 20_000, most_lists: int = 4096,
            search_lists: int = 48) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; a vector
    with the query's own id is no neighbour of it. Scores are exact, in double
    precision, and ties go to the smaller id. Centroids are fitted on at most
    ``sample`` vectors, all vectors are indexed. Vectors that are null, zero,
    of another length or not finite take no part. Each query searches at least
    ``search_lists`` lists, and more where a sample of the queries needs them.
    It has fewer than ``k`` neighbours only if these lists hold too few vectors.
    """
    v = F.col("embedding")
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    good = stored(usable(vectors).withColumn("place", F.row_number().over(by_vector)).filter(F.col("place") <= k + 1),
                  "vectors")  # equal vectors: the first k + 1 ids are all that a result can need
    asked = usable(queries)
    count, norm = good.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        v, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))))).first()
    spark = vectors.sparkSession
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toPandas()
    index = fit_centroids(matrix(drawn["embedding"]), norm * (1 + 1e-9),
                          max(1, min(most_lists, math.ceil(count / LIST_SIZE))))
    shared = spark.sparkContext.broadcast(index)  # bounded by most_lists

    def lists_for(choose: Callable[[Centroids, np.ndarray], Iterable[np.ndarray]]):
        def assign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = shared.value
            for batch in batches:
                found: list[np.ndarray] = []
                for at in range(0, len(batch), 1024):
                    found.extend(choose(index, matrix(batch.iloc[at:at + 1024])))
                yield pd.Series(found, dtype=object)
        return F.pandas_udf(assign, "array<int>")

    own_lists = lists_for(lambda index, points: index.near(index.extended(points), 1.1, 4))
    dealt = stored(good.select("vec_id", "embedding", F.explode(own_lists(v)).alias("list")), "lists")
    blocks = dealt.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)  # one row a list
    filed = dealt.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("asked_id"))
    if len(index.points) > search_lists:
        search_lists = max(search_lists, lists_needed(index, good, dealt, distinct, k))
    searched = lists_for(lambda index, points: index.ranked(points)[:, :search_lists])
    sought = stored(
        distinct.select("asked_id", "embedding", F.explode(searched(v)).alias("list"))
        .join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))), "sought")

    def search(own: pd.DataFrame, sought: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("vec_id")
        ids, points = own["vec_id"].to_numpy(), matrix(own["embedding"]) if len(own) else None
        found = []
        for at in range(0, len(sought) if len(own) else 0, 512):
            part = sought.iloc[at:at + 512]
            best, scores = best_products(matrix(part["embedding"]), points, k + 1)
            found.append(pd.DataFrame({"asked_id": np.repeat(part["asked_id"].to_numpy(), best.shape[1]),
                                       "vec_id": ids[best].ravel(), "score": scores.ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"asked_id": [], "vec_id": [], "score": []})

    pairs = (filed.groupBy("list", "block").cogroup(sought.groupBy("list", "block"))
             .applyInPandas(search, "asked_id long, vec_id long, score double").distinct())
    best = Window.partitionBy("asked_id").orderBy(F.desc("score"), "vec_id")
    near = (pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k + 1)
            .join(distinct.withColumnRenamed("embedding", "_asked"), "asked_id").select("_asked", "vec_id", "score"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), "embedding")
            .join(near, F.col("embedding") == F.col("_asked")).filter("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
