"""Mixing document sources to target weights.

Every source gets a budget of words. Budgets share a total by the sources'
weights, and no source is repeated more than ``max_epochs`` times: what it
can't use is shared among the others. A source's whole epochs come first; the
rest of its budget is drawn without replacement by exponential keys
``-ln(u) / weight`` (Efraimidis and Spirakis), so that better documents are
likelier to be drawn.

No source is ever sorted as a whole. Keys fall into ordered buckets, a small
table of words by source and bucket is summed up to find the bucket in which
the budget ends, and only that bucket is sorted. A source of any size thus
spreads over all tasks, and the result is one threshold a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.common import stored, text_key, word_count

KEY_BUCKETS = 4096


def draw_key(doc_id: Column, text: Column, weight: Column, seed: int) -> Column:
    """The exponential key of a document: a function of its id, its text and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text_key(text)), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def key_bucket(key: Column) -> Column:
    return F.floor((F.lit(1.0) - F.exp(-key)) * KEY_BUCKETS).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, max_epochs: float) -> DataFrame:
    """Word budgets from one row per source (``source``, ``source_size``).

    Sources in code point order (null last) get ``weights`` in turn. Budgets
    are ``min(max_epochs * source_size, level * weight)``. The level at which
    they add up to ``total * all words`` is the largest of the levels found
    when the first k sources to reach their limit are held at it.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy((F.col("limit") / F.col("weight")), F.asc_nulls_last("source"))
    up_to = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    levels = (sizes.withColumn("weight", turn)
              .withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
              .withColumn("level", (F.lit(float(total)) * F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("limit").over(up_to), F.lit(0.0)))
                          / F.sum("weight").over(onward)))
    return levels.select(
        "source", "source_size",
        F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix(docs: DataFrame, weight: Column | None = None, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
        total: float = 1.5, max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """Documents with the number of copies that the mix takes of each.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weight`` is a positive
    quality weight of a row (1 if not given). Adds ``size`` (words),
    ``source_size``, ``target`` (the source's budget) and ``copies``; columns
    with these names are replaced. The last document drawn from a source is
    the one that brings its words closest to the budget.

    A null text has size 0. A null source is a source of its own. Documents
    without words are copied with the whole epochs. Rows equal in id and text
    are drawn alike. An empty table gives an empty result.
    """
    weight = F.lit(1.0) if weight is None else weight.cast("double")
    docs = docs.drop("size", "source_size", "target", "copies", "_mix_key", "_mix_bucket").withColumns({
        "size": word_count(F.col("text")),
        "_mix_key": draw_key(F.col("doc_id"), F.col("text"), weight, seed)})
    docs = docs.withColumn("_mix_bucket", key_bucket(F.col("_mix_key")))
    rows = stored(docs.select("source", "size", "_mix_key", "_mix_bucket"), "mix-keys")

    words = rows.groupBy("source", "_mix_bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, total, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    budgets = targets.withColumn("epochs", epochs.cast("int")).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    in_order = Window.partitionBy("source").orderBy("_mix_bucket")
    ends = (words.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
            .withColumnRenamed("source", "_source"))
    ends = (ends.join(budgets, F.col("_source").eqNullSafe(F.col("source")))
            .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select("_source", F.col("_mix_bucket").alias("last_bucket"), "before", "rest"))
    last = rows.join(ends, F.col("source").eqNullSafe(F.col("_source"))
                     & (F.col("_mix_bucket") == F.col("last_bucket")))
    drawn = F.sum("size").over(Window.partitionBy("_source").orderBy("_mix_key")
                               .rowsBetween(Window.unboundedPreceding, 0))
    cut = (last.withColumn("drawn", drawn)
           .groupBy("_source", "last_bucket")
           .agg(F.max(F.when(F.col("before") + F.col("drawn") - F.col("size") / 2 <= F.col("rest"),
                             F.col("_mix_key"))).alias("last_key")))
    plan = stored(budgets.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "epochs", "rest", "last_bucket", "last_key"),
        "mix-plan")

    # Without a last bucket the rest is nothing, or (by rounding) the whole source.
    extra = F.when(F.col("last_bucket").isNull(), (F.col("rest") > 0) & (F.col("size") > 0)).otherwise(
        (F.col("_mix_bucket") < F.col("last_bucket"))
        | F.coalesce((F.col("_mix_bucket") == F.col("last_bucket")) & (F.col("_mix_key") <= F.col("last_key")),
                     F.lit(False)))
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("epochs") + extra.cast("int"))
            .drop("_source", "epochs", "rest", "last_bucket", "last_key", "_mix_key", "_mix_bucket"))


def repeat(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: every document as often as ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))) \
        .filter(F.col("copies") > 0).drop("_copy")


def text_quality(text: Column) -> Column:
    """Quality weight of a text: 1 for prose-like word lengths (3 to 10 characters), else 0.25."""
    mean = F.length(text) / F.greatest(word_count(text), F.lit(1))
    return F.when(mean.between(3, 10), 1.0).otherwise(0.25)
