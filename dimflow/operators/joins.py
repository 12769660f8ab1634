"""Joins of large fact tables to dimensions: point-in-time, as-of, sized and salted.

Skew is the main risk at scale: one account may hold a large share of the
facts. Three defences are offered and can be combined:

* :func:`sized_join` broadcasts the dimension only below a size that is
  checked against Catalyst's estimate, and otherwise shuffles (where AQE can
  still switch to a broadcast on the measured runtime size, and split a
  skewed partition);
* :func:`salted_join` spreads each hot key over several tasks, with the
  dimension rows of that key replicated once per salt; the salt comes from a
  hash of the fact row, never from ``rand()``, so a retried task puts every
  row in the same place;
* the salt plan (:func:`dimflow.operators.profile.plan_salts`) is bounded by
  construction: a key with share ``s`` exists at most ``1 / s`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.scd2 import Scd2Spec

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
NULL_KEY_SALTS = 1 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (file sizes scaled by projection and filters)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """``df`` marked for broadcast only when Catalyst's size estimate is within the limit.

    Beyond the limit the join is left to the planner, where AQE can still
    broadcast on the measured runtime size.
    """
    limit = DEFAULT_MAX_BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def sized_join(fact: DataFrame, dim: DataFrame, on: Sequence[str] | Column, how: str = "inner",
               strategy: str = "auto", max_broadcast_bytes: int | None = None) -> DataFrame:
    """Join ``dim`` to ``fact``, broadcasting it only while its checked size is small.

    ``auto`` broadcasts when the estimated size of ``dim`` is at most
    ``max_broadcast_bytes`` and otherwise leaves the choice to the planner, so
    that AQE can broadcast on the measured size or split a skewed partition;
    ``broadcast``, ``shuffle_hash`` and ``merge`` force a strategy. The rows
    never depend on the choice.
    """
    limit = DEFAULT_MAX_BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
    if strategy == "auto":
        strategy = "broadcast" if estimated_bytes(dim) <= limit else "planner"
    if strategy == "broadcast":
        if how in ("right", "right_outer", "full", "full_outer", "outer"):
            raise ValueError("the preserved side of a join cannot be broadcast")
        right = F.broadcast(dim)
    elif strategy in ("shuffle_hash", "merge"):
        right = dim.hint(strategy)
    elif strategy == "planner":
        right = dim
    else:
        raise ValueError(f"unknown join strategy {strategy!r}")
    on_arg = list(on) if not isinstance(on, Column) else on
    return fact.join(right, on_arg, how)


def salt_facts(fact: DataFrame, keys: Sequence[str], salt_plan: DataFrame,
               salt_by: Sequence[str] | None = None) -> DataFrame:
    """Add ``_salt``: ``pmod(xxhash64(salt_by), salts)`` for rows of hot keys, 0 for the rest.

    Rows with a null key match nothing, so each takes a salt from a wide range
    and none of them meet in one task.

    The plan (keys and ``salts``, hot keys only) is broadcast: it holds at most
    1 / hot-share keys, whatever the size of the data.
    """
    keys = list(keys)
    plan = F.broadcast(salt_plan.select(*keys, F.col("salts").cast("int").alias("_salts")))
    hash_cols = [F.col(c) for c in (salt_by or fact.columns)]
    no_match = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    return (fact.join(plan, keys, "left")
            .withColumn("_salt", F.when(no_match, F.pmod(F.xxhash64(*hash_cols), F.lit(NULL_KEY_SALTS)).cast("int"))
                        .when(F.col("_salts").isNull(), F.lit(0))
                        .otherwise(F.pmod(F.xxhash64(*hash_cols), F.col("_salts")).cast("int")))
            .drop("_salts"))


def replicate_for_salts(dim: DataFrame, keys: Sequence[str], salt_plan: DataFrame) -> DataFrame:
    """Add ``_salt``: one copy of each row of a hot key per salt, salt 0 for the rest."""
    keys = list(keys)
    plan = F.broadcast(salt_plan.select(*keys, F.col("salts").cast("int").alias("_salts")))
    return (dim.join(plan, keys, "left")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
            .drop("_salts"))


def salted_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], salt_plan: DataFrame,
                how: str = "inner", salt_by: Sequence[str] | None = None) -> DataFrame:
    """Equi-join with hot keys spread over several tasks; equals the plain join.

    A hot fact row meets exactly one copy of each matching dimension row, so
    inner and left joins keep their multiplicities. Right and full joins would
    duplicate unmatched replicated rows and are refused.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError("a salted join preserves only the fact side: use 'inner' or 'left'")
    keys = list(keys)
    joined = salt_facts(fact, keys, salt_plan, salt_by).join(
        replicate_for_salts(dim, keys, salt_plan), keys + ["_salt"], how)
    return joined.drop("_salt")


def join_point_in_time(fact: DataFrame, dim: DataFrame, spec: Scd2Spec, date_col: str,
                       how: str = "left", dim_prefix: str = "", salt_plan: DataFrame | None = None,
                       salt_by: Sequence[str] | None = None) -> DataFrame:
    """Give each fact row the version valid on its own date.

    An equi-join on the key with a ``from <= date <= to`` residual: Spark plans
    a hash or sort-merge join on the key (never a nested loop), and AQE can
    split a hot key's partition. With a ``salt_plan`` the hot keys are also
    salted explicitly (see :func:`salted_join`). Dimension columns other than
    the keys may be prefixed to avoid name clashes.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError("a point-in-time join preserves only the fact side: use 'inner' or 'left'")
    keys = list(spec.keys)
    d = dim.select(*keys, *[F.col(c).alias(f"{dim_prefix}{c}") for c in dim.columns if c not in keys])
    out_cols = [c for c in d.columns if c not in keys]
    f = fact
    if salt_plan is not None:
        f = salt_facts(fact, keys, salt_plan, salt_by)
        d = replicate_for_salts(d, keys, salt_plan)
    fk, dk = f.alias("_f"), d.alias("_d")
    cond = [F.col(f"_f.{k}") == F.col(f"_d.{k}") for k in keys + (["_salt"] if salt_plan is not None else [])]
    cond.append(F.col(f"_f.{date_col}").between(F.col(f"_d.{dim_prefix}{spec.from_col}"),
                                                F.col(f"_d.{dim_prefix}{spec.to_col}")))
    joined = fk.join(dk, cond, how)
    return joined.select(*[F.col(f"_f.{c}") for c in fact.columns], *[F.col(f"_d.{c}") for c in out_cols])


def join_time_sliced(fact: DataFrame, dim: DataFrame, spec: Scd2Spec, date_col: str, how: str = "left",
                     dim_prefix: str = "", tasks: DataFrame | None = None, slices: int = 16) -> DataFrame:
    """As :func:`join_point_in_time`, with facts and versions of a key split by time.

    The range of the facts' dates is cut into slices. A version is copied into
    each slice it is valid in, and a fact looks only there. So facts of a key
    with many versions are spread over several tasks, and none is compared
    with versions of other times. A salt would spread them too, but with every
    version copied to each task.

    ``tasks`` (keys and ``salts``, the tasks that each hot key needs, see
    :func:`dimflow.operators.profile.plan_salts`) limits this to hot keys:
    other keys stay whole, and their versions are not copied. Without it every
    key gets ``slices``.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError("a point-in-time join preserves only the fact side: use 'inner' or 'left'")
    keys = list(spec.keys)
    first, last = fact.agg(F.min(date_col), F.max(date_col)).first()
    days = (last - first).days + 1 if first is not None else 1

    def with_slices(df: DataFrame) -> DataFrame:
        if tasks is None:
            return df.withColumn("_slices", F.lit(slices))
        plan = F.broadcast(tasks.select(*keys, F.col("salts").cast("int").alias("_slices")))  # 1 / hot share keys at most
        return df.join(plan, keys, "left").fillna(1, ["_slices"])

    def slice_of(date: Column) -> Column:
        return F.floor(F.datediff(date, F.lit(first).cast("date")) * F.col("_slices") / F.lit(days)).cast("int")

    start, end = F.col(f"{dim_prefix}{spec.from_col}"), F.col(f"{dim_prefix}{spec.to_col}")
    d = dim.select(*keys, *[F.col(c).alias(f"{dim_prefix}{c}") for c in dim.columns if c not in keys])
    out_cols = [c for c in d.columns if c not in keys]
    seen = d.filter((start <= end) & (start <= F.lit(last)) & (end >= F.lit(first)))
    d = with_slices(seen).withColumn("_slice", F.explode(F.sequence(
        slice_of(F.greatest(start, F.lit(first))), slice_of(F.least(end, F.lit(last))))))
    # rows with a null key match nothing, so each takes a slice from a wide range and none of them meet
    no_match = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    f = with_slices(fact).withColumn("_slice", F.when(
        no_match, F.pmod(F.xxhash64(*fact.columns), F.lit(NULL_KEY_SALTS)).cast("int")).otherwise(slice_of(F.col(date_col))))
    fk, dk = f.alias("_f"), d.alias("_d")
    cond = [F.col(f"_f.{k}") == F.col(f"_d.{k}") for k in [*keys, "_slice"]]
    cond.append(F.col(f"_f.{date_col}").between(F.col(f"_d.{dim_prefix}{spec.from_col}"),
                                                F.col(f"_d.{dim_prefix}{spec.to_col}")))
    return fk.join(dk, cond, how).select(*[F.col(f"_f.{c}") for c in fact.columns], *[F.col(f"_d.{c}") for c in out_cols])
