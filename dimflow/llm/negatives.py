"""Hard negatives for contrastive training, by maximum inner product search with shared lists.

An anchor's positives are the rows of its label with the largest inner
products. A row of another label that scores nearly as high as a positive, but
not above it, is a hard negative.

Anchors with similar directions form clusters. No row can score higher with a
member than the angle between the row and the cluster's centre, less the
cluster's own width, allows. So the rows are sorted by this bound once for a
cluster, and all members walk down the one list. A member is done when the
bound of the next rows is below all that it still looks for, which proves its
result complete.

Rows are dealt to blocks and anchors to parts, each of bounded size. Every
part meets every block in a task of its own, which sorts the block for each
cluster of the part. The best rows of the blocks are then ranked for each
anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.common import stored

#: Components of all vectors in a block of rows or a part of the anchors.
BLOCK_VALUES = 1 << 21
#: Anchors of a cluster on average, clusters at most, and anchors that centres are fitted on.
CLUSTER_SIZE = 128
MOST_CLUSTERS = 2048
CENTRE_SAMPLE = 20_000
#: Scores worked out at a time.
SCORES_AT_ONCE = 1 << 21


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.array(vectors.to_list(), float).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def directions(points: np.ndarray) -> np.ndarray:
    """Vectors at length 1; zero vectors stay zero."""
    length = np.linalg.norm(points, axis=1, keepdims=True)
    return np.divide(points, length, out=np.zeros_like(points), where=length > 0)


def centres_of(sample: np.ndarray, clusters: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Directions of cluster centres, by k-means on the angles."""
    points = directions(sample)
    centres = points[np.random.default_rng(seed).choice(len(points), min(clusters, len(points)), replace=False)]
    for _ in range(rounds):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(np.bincount(own, minlength=len(centres))[:, None] > 0, directions(sums), centres)
    return centres


def sorted_by_bound(rows: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' order for a cluster, and the most that each can score with a member of length 1, descending."""
    own = directions(members)
    centre = directions(own.sum(axis=0, keepdims=True))[0]
    width = np.arccos(np.clip(own @ centre, -1, 1)).max()
    length = np.linalg.norm(rows, axis=1)
    angle = np.arccos(np.clip(directions(rows) @ centre, -1, 1))
    bound = length * np.cos(np.maximum(angle - width, 0)) + 1e-6 * (length + 1)  # more than rounding can take away
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(rows: pd.DataFrame, points: np.ndarray, sought: pd.DataFrame, members: np.ndarray, same_label: bool,
         k: int) -> pd.DataFrame:
    """The ``k`` best rows for each of ``sought``, found in the list that their cluster shares.

    ``sought`` has ``anchor_id``, ``label``, and the least and the largest
    score looked for (``floor``, ``ceiling``). Result: ``place`` in
    ``sought``, ``vec_id``, ``score``; ties go to the smaller id.
    """
    order, bound = sorted_by_bound(points, members)
    points, ids, labels = points[order], rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
    length = np.linalg.norm(members, axis=1)
    own_id, own_label = sought["anchor_id"].to_numpy(), sought["label"].to_numpy()
    floor, ceiling = sought["floor"].to_numpy(), sought["ceiling"].to_numpy()
    found = pd.DataFrame({"place": np.empty(0, int), "vec_id": np.empty(0, int), "score": np.empty(0)})
    least = floor.copy()  # rises to the k-th best score once there are k
    at, step, active = 0, 256, np.arange(len(sought))
    while at < len(points):
        active = active[bound[at] * length[active] >= least[active]]
        if not len(active):
            break
        step = min(2 * step, max(256, SCORES_AT_ONCE // len(active)))
        part = slice(at, at + step)
        scores = members[active] @ points[part].T
        fits = ((labels[part] == own_label[active, None]) == same_label) & (ids[part] != own_id[active, None])
        fits &= (scores >= least[active, None]) & (scores <= ceiling[active, None])
        scores[~fits] = -np.inf
        if scores.shape[1] > k:
            fits &= scores >= -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        place, column = np.nonzero(fits)
        new = pd.DataFrame({"place": active[place], "vec_id": ids[part][column], "score": scores[place, column]})
        found = pd.concat((found, new)).sort_values(["place", "score", "vec_id"], ascending=[True, False, True])
        rank = found.groupby("place").cumcount()
        found, rank = found[rank < k], rank[rank < k]
        last = found[rank == k - 1]
        least[last["place"]] = last["score"]
        at += step
    return found


def search(rows: DataFrame, sought: DataFrame, parts: int, blocks: int, width: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each of ``sought``: its columns ``anchor_id`` and ``positive_id``, ``rank``, ``vec_id``, ``score``."""
    def meet(sought: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": np.empty(0, int), "positive_id": np.empty(0, int),
                               "vec_id": np.empty(0, int), "score": np.empty(0)})]
        points = matrix(rows["embedding"], width)
        for _, cluster in sought.groupby("cluster") if len(rows) else ():
            for at in range(0, len(cluster), 4096):
                own = cluster.iloc[at:at + 4096].reset_index(drop=True)
                best = walk(rows, points, own, matrix(own["embedding"], width), same_label, k)
                found.append(pd.concat((own[["anchor_id", "positive_id"]].iloc[best["place"]].reset_index(drop=True),
                                        best[["vec_id", "score"]].reset_index(drop=True)), axis=1))
        return pd.concat(found)

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    found = (sought.select("*", every_block).groupBy("part", "block")
             .cogroup(rows.select("*", every_part).groupBy("part", "block"))
             .applyInPandas(meet, "anchor_id long, positive_id long, vec_id long, score double"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` holds
    the ids (``vec_id``) of those to mine for. Positives are the first
    ``positives`` other rows of the anchor's label by inner product, negatives
    the first rows of other labels that reach ``percent`` percent of the
    positive's score and don't exceed it. Ties go to the smaller id. Scores
    are doubles: exact for vectors of whole numbers up to sums of 2^53 / 100.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. An id that repeats counts once, with its smallest
    label and vector. Shorter vectors count as filled up with zeros. An empty
    table has no negatives; other columns are ignored.
    """
    spark = vectors.sparkSession
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    one = F.min(F.struct("label", v.cast("array<double>").alias("embedding"))).alias("one")
    good = stored(vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & finite)
                  .groupBy("vec_id").agg(one).select("vec_id", "one.*"), "vectors")
    chosen = good.join(anchors.select("vec_id"), "vec_id", "left_semi").withColumnRenamed("vec_id", "anchor_id")
    count, width = good.agg(F.count("*"), F.max(F.size("embedding"))).first()
    asked = chosen.count()
    if not asked:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score double, negative_score double")
    width = max(width, 1)
    fill = max(BLOCK_VALUES // width, 1)
    blocks = max(math.ceil(count / fill), min(12, math.ceil(count / 1024)))  # small tables use several tasks too
    parts = math.ceil(asked * positives / fill)

    drawn = chosen.orderBy(F.xxhash64("anchor_id"), "anchor_id").limit(CENTRE_SAMPLE).toPandas()
    centres = spark.sparkContext.broadcast(  # bounded by MOST_CLUSTERS
        centres_of(matrix(drawn["embedding"], width), min(MOST_CLUSTERS, math.ceil(asked / CLUSTER_SIZE))))

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series((matrix(batch, width) @ centres.value.T).argmax(axis=1))

    clustered = stored(chosen.withColumn("cluster", F.pandas_udf(nearest, "int")("embedding")), "anchors")
    # A cluster stays in one part unless it is large, so that its members share their lists.
    pieces = clustered.groupBy("cluster").agg(F.ceil(F.count("*") * positives / fill).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("anchor_id"), F.col("pieces")).cast("int")
    clustered = clustered.join(F.broadcast(pieces), "cluster").withColumn(
        "part", F.pmod(F.xxhash64("cluster") + piece, F.lit(parts)).cast("int")).drop("pieces")
    # Of equal rows, those with the smallest ids are all that a result can hold.
    equal = Window.partitionBy("label", "embedding").orderBy("vec_id")
    rows = stored(good.withColumn("_place", F.row_number().over(equal))
                  .filter(F.col("_place") <= max(positives + 1, negatives)).drop("_place")
                  .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), "rows")

    everything = clustered.select("*", F.lit(None).cast("long").alias("positive_id"),
                                  F.lit(float("-inf")).alias("floor"), F.lit(float("inf")).alias("ceiling"))
    near = stored(search(rows, everything, parts, blocks, width, True, positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("ceiling")), "positives")
    # The largest double below the share, so that rounding can't exclude a score that reaches it.
    banded = clustered.join(near.filter("ceiling >= 0"), "anchor_id").withColumn(
        "floor", F.col("ceiling") * (percent / 100) - F.col("ceiling") * 1e-12)
    hard = search(rows, banded, parts, blocks, width, False, negatives)
    return (hard.join(near, ["anchor_id", "positive_id"]).filter(F.col("ceiling") * percent <= F.col("score") * 100)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    F.col("ceiling").alias("positive_score"), F.col("score").alias("negative_score")))
