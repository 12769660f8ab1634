"""Data-quality controls: key checks, history audits, reconciliation and load timeliness.

Each control returns its violations or its report as a DataFrame, built from
aggregations with map-side combining and joins on keys; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.scd2 import ACTIVE, CLOSED, OPEN_END, Scd2Spec


def rule_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], keep: Sequence[str]) -> DataFrame:
    """One row per (row, broken rule): the rule names of the true conditions, exploded."""
    names = F.array(*[F.when(cond.eqNullSafe(True), F.lit(name)) for name, cond in rules])
    return (df.select(*keep, F.explode(F.array_compact(names)).alias("rule")))


def validate_keys(df: DataFrame, group_cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """NULL and repeated business keys per group (for extracts: per extract date).

    Rules: ``null_key`` (one row per group, key NULL, counting those rows);
    ``exact_repeat`` when a key has several rows that are all identical;
    ``conflicting_duplicate`` when they are not.
    """
    group_cols, keys = list(group_cols), list(keys)
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    nulls = (df.filter(null_key).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"))
             .select(*group_cols, *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
                     F.lit("null_key").alias("rule"), "rows"))
    distinct_rows = df.filter(~null_key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (distinct_rows.groupBy(*group_cols, *keys)
               .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
               .filter(F.col("rows") > 1))
    repeats = per_key.select(*group_cols, *keys,
                             F.when(F.col("_distinct") == 1, F.lit("exact_repeat"))
                             .otherwise(F.lit("conflicting_duplicate")).alias("rule"),
                             F.col("rows").cast("bigint").alias("rows"))
    return nulls.unionByName(repeats)


def validate_history(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Audit a stored type 2 history; one row per (key, load_seq, rule) broken.

    Repeated rows count once except for ``repeated_row``. Versions of a key are
    ordered by start, then load_seq; ``next_from`` is the next version's start.
    """
    keys, seq = list(spec.keys), spec.seq_col or "load_seq"
    f, t, a = F.col(spec.from_col), F.col(spec.to_col), F.col(spec.active_col)
    distinct_rows = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(f, F.col(seq))
    v = (distinct_rows
         .withColumn("next_from", F.lead(f).over(ordered))
         .withColumn("_actives", F.count_if(a == ACTIVE).over(by_key)))
    nf = F.col("next_from")
    rules = [
        ("two_active", F.col("_actives") > 1),
        ("inverted", t < f),
        ("overlap", t >= nf),
        ("gap", F.date_add(t, 1) < nf),
        ("flag_mismatch", ((a == ACTIVE) & (t != F.lit(OPEN_END))) | ((a == CLOSED) & (t == F.lit(OPEN_END)))),
        ("repeated_row", F.col("_copies") > 1),
    ]
    out = rule_rows(v, rules, keep=[*keys, seq, spec.from_col, spec.to_col, "next_from"])
    return out.select(*keys, seq, "rule", spec.from_col, spec.to_col, "next_from")


@dataclass
class Reconciliation:
    """Differences per key, and the row count and measure total of each side."""

    differences: DataFrame
    totals: DataFrame


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str], compare: Sequence[str],
              measure: str) -> Reconciliation:
    """Compare two tables by key: 'missing' (source only), 'extra' (target only), 'different'.

    Compared columns match NULL to NULL. One full outer join on the key; both
    sides ship only the key, the compared columns and the measure.
    """
    keys, compare = list(keys), list(compare)
    cols = list(dict.fromkeys(compare + [measure]))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    j = s.join(t, keys, "full")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}"))
    diff = (F.when(F.col("_in_t").isNull(), F.lit("missing"))
            .when(F.col("_in_s").isNull(), F.lit("extra"))
            .when(differs, F.lit("different")))
    differences = (j.withColumn("diff", diff).filter(F.col("diff").isNotNull())
                   .select(*keys, "diff", F.col(f"_s_{measure}").alias(f"source_{measure}"),
                           F.col(f"_t_{measure}").alias(f"target_{measure}")))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(measure).alias(f"{measure}_total")) \
            .select(F.lit(name).alias("side"), "rows", f"{measure}_total")

    return Reconciliation(differences, side(source, "source").unionByName(side(target, "target")))


def reconcile_by_digest(source: DataFrame, target: DataFrame, keys: Sequence[str], compare: Sequence[str],
                        measure: str, buckets: int = 1 << 16) -> Reconciliation:
    """As :func:`reconcile`, joining only rows of key buckets whose digests differ.

    Keys are dealt to ``buckets`` by their hash. Each side is summed up to one
    row a bucket: the number of rows, the total of the measure, and sums and
    exclusive ors of row hashes. Where both sides agree in all of them, the
    bucket's rows are equal and stay out of the join; an unequal bucket is
    missed with a chance below 2^-64. Copies that differ in few keys are thus
    compared without shuffling either table. Rows with a NULL key match
    nothing and are always compared.
    """
    keys, compare = list(keys), list(compare)
    no_key = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    bucket = F.when(no_key, F.lit(-1)).otherwise(F.pmod(F.xxhash64(*keys), F.lit(buckets))).cast("int")
    columns = list(dict.fromkeys([*keys, *compare, measure]))
    # the hash skips NULLs, so which columns are NULL is hashed as well
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])

    def digests(df: DataFrame, side: str) -> DataFrame:
        return df.select(bucket.alias("_bucket"), measure, row.alias("_row")).groupBy("_bucket").agg(
            F.count("*").alias(f"{side}_rows"), F.sum(measure).alias(f"{side}_total"),
            F.struct(F.bit_xor("_row"), F.sum(F.shiftright("_row", 32)), F.sum(F.col("_row").bitwiseAND(0xffffffff)))
            .alias(f"{side}_digest"))

    with_digests = digests(source, "source").join(digests(target, "target"), "_bucket", "full")  # one row a bucket
    same = (F.col("source_rows").eqNullSafe(F.col("target_rows")) & F.col("source_digest").eqNullSafe(F.col("target_digest"))
            & (F.col("_bucket") >= 0))
    unequal = F.broadcast(with_digests.filter(~same).select("_bucket"))
    compared = [df.withColumn("_bucket", bucket).join(unequal, "_bucket", "left_semi").drop("_bucket") for df in (source, target)]
    totals = [with_digests.agg(F.coalesce(F.sum(f"{side}_rows"), F.lit(0)).alias("rows"), F.sum(f"{side}_total").alias(f"{measure}_total"))
              .select(F.lit(side).alias("side"), "rows", f"{measure}_total") for side in ("source", "target")]
    return Reconciliation(reconcile(*compared, keys, compare, measure).differences, totals[0].unionByName(totals[1]))


def sla_report(runs: DataFrame, sla_seconds: int = 300) -> DataFrame:
    """Load timeliness per job and business date from a run log.

    A unit is a (job, batch), or a single run when the batch is NULL. It
    completes at the finish of its earliest-finishing successful run; its lag
    is that time minus the run's data cutoff. Reports units, completed, late
    (lag over the SLA), open (no successful run), retried (more than one run)
    and the worst lag.
    """
    unit = F.coalesce(F.col("batch_id"), F.concat(F.lit("run:"), F.col("run_id").cast("string")))
    ok = F.col("status") == "SUCCEEDED"
    lag = (F.unix_micros("finished_at") - F.unix_micros("data_cutoff")) / F.lit(1_000_000.0)
    runs = runs.withColumn("_unit", unit).withColumn("_lag", F.when(ok, lag))
    first_ok = F.min_by(F.col("_lag"), F.when(ok, F.col("finished_at")))
    units = runs.groupBy("job_name", "business_date", "_unit").agg(
        F.count(F.lit(1)).alias("_runs"),
        F.count_if(ok).alias("_ok"),
        first_ok.alias("_unit_lag"))
    completed = F.col("_ok") > 0
    return (units.groupBy("job_name", "business_date").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(completed).alias("completed"),
        F.count_if(completed & (F.col("_unit_lag") > sla_seconds)).alias("late"),
        F.count_if(~completed).alias("open"),
        F.count_if(F.col("_runs") > 1).alias("retried"),
        F.max(F.when(completed, F.col("_unit_lag"))).cast("double").alias("max_lag_seconds"))
        .select("job_name", "business_date", *[F.col(c).cast("bigint").alias(c) for c in (
            "units", "completed", "late", "open", "retried")], "max_lag_seconds"))


def latest_runs(runs: DataFrame, unit_cols: Sequence[str]) -> DataFrame:
    """Per unit: the latest run (highest attempt, then latest start, then highest run id) and the run count."""
    order = F.struct("attempt", "started_at", "run_id")
    latest = F.max_by(F.struct("status", "started_at", "rows_read"), order)
    return (runs.groupBy(*unit_cols)
            .agg(latest.alias("_last"), F.count(F.lit(1)).alias("attempts"))
            .select(*unit_cols, F.col("_last.status").alias("last_status"), "attempts",
                    F.col("_last.started_at").alias("last_started_at"),
                    F.col("_last.rows_read").alias("rows_read")))
