"""Jobs on the posting feed: replays and versions, arrival lag, validation, controls, skew and joins.

Postings arrive in batches and may be replayed (exact repeats) or corrected
(a later ``source_seq`` of the same ``posting_id``). Rows equal in
(``posting_id``, ``source_seq``) are identical, so that pair identifies a row.
One account (internal clearing) holds a large share of all postings: every
job here either aggregates with map-side combining or joins with a strategy
that survives that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.operators.dedup import drop_exact_repeats, latest_per_key
from dimflow.operators.joins import broadcast_if_small, salted_join, sized_join
from dimflow.operators.profile import (
    frequent_keys_trailing,
    heavy_hitters,
    plan_salts,
    profile_keys,
    profile_keys_per,
    profile_partitions,
    summarise_keys,
)
from dimflow.operators.quality import rule_rows, latest_runs, sla_report
from dimflow.plans.common import (
    extract_order,
    POSTING_COLUMNS,
    day,
    normalize_code,
    seconds_between,
    table,
    utc_date,
)
from dimflow.session import new_run_dir
from dimflow.sources.tables import PartitionedAppendTable, partition_values

POSTING_IDENTITY = ("posting_id", "source_seq")
HOT_SHARE = 0.05
ROWS_PER_TASK = 20_000
MAX_SALTS = 64
WATCH_DAYS = 7
LATE_SECONDS = 3_600
LOAD_SLA_SECONDS = 300
ACCOUNT_TABLE_DATE = "2026-03-23"


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "postings")


def drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (posting_id, source_seq): replayed copies removed, corrections kept."""
    return drop_exact_repeats(postings(spark, data_dir), POSTING_IDENTITY).select(*POSTING_COLUMNS)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting ids landed more than once: rows, versions, exact repeats, highest version, batches.

    Most ids land once. They are dropped before versions and batches are
    counted, as counting distinct values takes several rows of memory for each.
    """
    p = postings(spark, data_dir).select("posting_id", "source_seq", "batch_id").repartition("posting_id")
    landed = F.count(F.lit(1)).over(Window.partitionBy("posting_id"))
    return (p.withColumn("_landed", landed).filter(F.col("_landed") > 1).groupBy("posting_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_seq").alias("versions"),
        F.max("source_seq").alias("max_seq"),
        F.count_distinct("batch_id").alias("batches"))
        # rows equal in (posting_id, source_seq) are identical: distinct rows = versions
        .select("posting_id", "rows", F.col("versions").cast("bigint").alias("versions"),
                (F.col("rows") - F.col("versions")).cast("bigint").alias("exact_repeats"),
                "max_seq", F.col("batches").cast("bigint").alias("batches")))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag per source system and UTC booking day: rows, late rows, worst lag, back-valued rows."""
    p = postings(spark, data_dir).select(
        "source_system", utc_date(F.col("posted_at")).alias("posted_day"), "value_date",
        seconds_between(F.col("loaded_at"), F.col("posted_at")).alias("_lag"))
    return (p.groupBy("source_system", "posted_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > LATE_SECONDS).alias("late_rows"),
        F.max("_lag").cast("double").alias("max_lag_seconds"),
        F.count_if(F.col("value_date") < F.col("posted_day")).alias("back_valued")))


def arrival_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of arrival lag per source, from a bounded-memory sketch.

    ``percentile_approx`` keeps a mergeable quantile summary of relative rank
    error ``1 / accuracy`` per group, and always returns a value of the data.
    """
    p = postings(spark, data_dir).select(
        "source_system", seconds_between(F.col("loaded_at"), F.col("posted_at")).alias("_lag"))
    q = F.percentile_approx("_lag", [0.5, 0.95, 0.99], accuracy)
    return (p.groupBy("source_system").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("source_system", "rows", *[F.col("_q")[i].cast("double").alias(n)
                                                for i, n in enumerate(("p50", "p95", "p99"))]))


def posting_rules(p: DataFrame, known_accounts: DataFrame, branch_codes: DataFrame) -> DataFrame:
    """Each posting with ``_known_account`` and ``_known_branch`` flags for rule checks.

    The account list is joined by key (shuffled, or broadcast by AQE when
    small); the branch table is broadcast while its checked size is small.
    """
    accounts = known_accounts.select("account_id").distinct().withColumn("_known_account", F.lit(True))
    branches = broadcast_if_small(branch_codes.select(F.col("branch_code").alias("_code"))
                                  .distinct().withColumn("_known_branch", F.lit(True)))
    out = p.join(accounts, "account_id", "left")
    return out.join(branches, normalize_code(F.col("branch_code")) == F.col("_code"), "left").drop("_code")


def validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken rule of every distinct landed posting."""
    p = drop_exact_repeats(postings(spark, data_dir), POSTING_IDENTITY)
    checked = posting_rules(p, table(spark, data_dir, "account_snapshots"), table(spark, data_dir, "branches"))
    amount, dr_cr, cur = F.col("amount"), F.col("dr_cr"), F.col("currency")
    rules = [
        ("null_account", F.col("account_id").isNull()),
        ("unknown_account", F.col("account_id").isNotNull() & F.col("_known_account").isNull()),
        ("bad_currency", cur.isNull() | ~cur.rlike(r"\A[A-Z]{3}\z")),
        ("sign_mismatch", ((dr_cr == "D") & (amount >= 0)) | ((dr_cr == "C") & (amount < 0))),
        ("unknown_branch", F.col("branch_code").isNotNull() & F.col("_known_branch").isNull()),
        ("late_value_date", F.col("value_date") > utc_date(F.col("posted_at"))),
    ]
    return rule_rows(checked, rules, keep=["posting_id", "source_seq"])


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed batches against upstream manifests: counts and amounts per batch, with a status."""
    manifests = latest_per_key(table(spark, data_dir, "control_totals"), ["batch_id"],
                               [F.col("sent_at").desc()]).select(
        "batch_id", F.col("row_count").alias("declared_rows"), F.col("amount_total").alias("declared_amount"),
        F.lit(True).alias("_has_manifest"))
    landed_rows = postings(spark, data_dir).groupBy(*POSTING_IDENTITY, "batch_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("amount").alias("amount"))
    landed = landed_rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.sum("amount").cast("decimal(28,2)").alias("landed_amount"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("replayed_rows"))
    j = manifests.join(landed, "batch_id", "full")
    status = (F.when(F.col("_has_manifest").isNull(), F.lit("missing_manifest"))
              .when(F.col("landed_rows").isNull(), F.lit("missing_batch"))
              .when(F.col("declared_rows") != F.col("landed_rows"), F.lit("count_mismatch"))
              .when(F.col("declared_amount") != F.col("landed_amount"), F.lit("amount_mismatch"))
              .otherwise(F.lit("match")))
    return j.select("batch_id", "declared_rows", "declared_amount",
                    F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
                    "landed_amount",
                    F.coalesce("replayed_rows", F.lit(0)).cast("bigint").alias("replayed_rows"),
                    status.alias("status"))


def reconciliation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each landed batch waited until it agreed with its manifest, and whether it agrees now.

    Landed rows and manifests are summed up to one row per batch and moment
    before they are put in order, so a batch's postings never meet in one task.
    """
    landed = (postings(spark, data_dir).select(*POSTING_IDENTITY, "batch_id", "loaded_at", "amount").distinct()
              .groupBy("batch_id", F.col("loaded_at").alias("_at"))
              .agg(F.count("*").alias("_rows"), F.sum("amount").alias("_amount")))
    manifests = (table(spark, data_dir, "control_totals").groupBy("batch_id", F.col("sent_at").alias("_at"))
                 .agg(F.max(F.struct("row_count", "amount_total")).alias("_declared")))  # equal moments are copies
    up_to = Window.partitionBy("batch_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = landed.join(manifests, ["batch_id", "_at"], "full").select(
        "batch_id", "_at", F.sum("_rows").over(up_to).alias("_rows"), F.sum("_amount").over(up_to).alias("_amount"),
        F.last("_declared", ignorenulls=True).over(up_to).alias("_declared"),
        F.max(F.when(F.col("_rows").isNotNull(), F.col("_at"))).over(up_to).alias("_landed_at"))
    agrees = F.coalesce((F.col("_rows") == F.col("_declared.row_count"))
                        & (F.col("_amount") == F.col("_declared.amount_total")), F.lit(False))
    first = F.min(F.when(agrees, F.struct("_at", "_landed_at")))
    return (moments.filter(F.col("_rows").isNotNull()).groupBy("batch_id")
            .agg(first.alias("_first"), F.max_by(agrees, "_at").alias("reconciled_now"))
            .select("batch_id", F.col("_first._at").alias("reconciled_at"),
                    seconds_between(F.col("_first._at"), F.col("_first._landed_at")).alias("lag_seconds"), "reconciled_now"))


def load_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load timeliness per job and business date against a 5-minute SLA."""
    return sla_report(table(spark, data_dir, "load_runs"), LOAD_SLA_SECONDS)


def failed_runs_to_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch loads whose latest run did not succeed: the restart worklist."""
    runs = table(spark, data_dir, "load_runs").filter(F.col("batch_id").isNotNull())
    return latest_runs(runs, ["job_name", "batch_id"]).filter(F.col("last_status") != "SUCCEEDED")


# -- skew -------------------------------------------------------------------------------

def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share and hot flag per posting account."""
    return profile_keys(postings(spark, data_dir), ["account_id"], HOT_SHARE) \
        .select("account_id", "rows", "share", "hot")


def key_profile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per value date, the accounts holding at least 5% of that day's postings, and on how many days."""
    return profile_keys_per(postings(spark, data_dir), ["account_id"], "value_date", HOT_SHARE)


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value date against the median, with the largest single-account share."""
    return profile_partitions(postings(spark, data_dir), "value_date", "account_id")


def salt_plan(p: DataFrame) -> DataFrame:
    """Salts for each hot (non-NULL) account of a posting set."""
    hot = profile_keys(p, ["account_id"], HOT_SHARE).filter(F.col("hot") & F.col("account_id").isNotNull())
    return plan_salts(hot.select("account_id", "rows"), ROWS_PER_TASK, MAX_SALTS)


def salt_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salt count per hot posting account: ceil(rows / 20,000), capped at 64."""
    return salt_plan(postings(spark, data_dir))


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy posting accounts (share >= 5%) from one bounded-memory pass, each within 1% of all rows."""
    return heavy_hitters(postings(spark, data_dir), "account_id", HOT_SHARE, 0.01)


def skew_watch(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accounts that dominate the postings loaded in each trailing week, from one small summary stored per load day.

    With ``root``, the folder of an earlier run, only days without a stored
    summary are read. A day must be complete when it is summarised.
    """
    store = PartitionedAppendTable(spark, (root or new_run_dir(spark, "skew-watch")) + "/summaries", "load_day")
    rows = postings(spark, data_dir).select("account_id", utc_date(F.col("loaded_at")).alias("load_day"))
    done = [day(d) for d in store.unit_values()]
    staging = store.stage(summarise_keys(rows.filter(~F.col("load_day").isin(done)), "account_id", "load_day"))
    for value in partition_values(spark, staging, "load_day"):
        store.commit_unit(staging, value)
    store.discard(staging)
    return (frequent_keys_trailing(store.read(), "account_id", "load_day", WATCH_DAYS, HOT_SHARE)
            .select("window_end", "account_id", "window_rows", "est_rows"))


# -- joins --------------------------------------------------------------------------------

def account_table(spark: SparkSession, data_dir: str, date: str = ACCOUNT_TABLE_DATE) -> DataFrame:
    """The account extract of one date, one row per non-NULL key (latest extraction)."""
    rows = table(spark, data_dir, "account_snapshots").filter(
        (F.col("snapshot_date") == F.lit(day(date))) & F.col("account_id").isNotNull())
    return latest_per_key(rows, ["account_id"], extract_order()).select(
        "account_id", "segment", F.col("branch_code").alias("account_branch"))


def _posting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings(spark, data_dir).select("posting_id", "source_seq", "account_id", "amount")


JOIN_COLUMNS = ["posting_id", "source_seq", "account_id", "amount", "segment", "account_branch"]


def join_branches(spark: SparkSession, data_dir: str, strategy: str = "auto") -> DataFrame:
    """Every posting with its branch, codes matched after trimming and upper-casing."""
    p = postings(spark, data_dir).select("posting_id", "source_seq",
                                         normalize_code(F.col("branch_code")).alias("branch_code"))
    b = table(spark, data_dir, "branches").select("branch_code", "branch_name", "region_name", "country_code")
    out = sized_join(p, b, ["branch_code"], "left", strategy=strategy)
    return out.select("posting_id", "source_seq", "branch_code", "branch_name", "region_name", "country_code")


def join_accounts_sized(spark: SparkSession, data_dir: str, strategy: str = "auto",
                        max_broadcast_bytes: int | None = None) -> DataFrame:
    """Every posting with a matching account; broadcast below the size limit, shuffled above."""
    out = sized_join(_posting_keys(spark, data_dir), account_table(spark, data_dir), ["account_id"], "inner",
                     strategy=strategy, max_broadcast_bytes=max_broadcast_bytes)
    return out.select(*JOIN_COLUMNS)


def _salted(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    p = _posting_keys(spark, data_dir)
    plan = salt_plan(postings(spark, data_dir))
    out = salted_join(p, account_table(spark, data_dir), ["account_id"], plan, how,
                      salt_by=["posting_id", "source_seq"])
    return out.select(*JOIN_COLUMNS)


def join_salted_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of postings to accounts with hot accounts spread over salted tasks."""
    return _salted(spark, data_dir, "inner")


def join_salted_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join of postings to accounts with hot accounts salted; every posting kept once."""
    return _salted(spark, data_dir, "left")


def amount_sign_ok(amount: Column, dr_cr: Column) -> Column:
    """'D' for negative amounts, 'C' otherwise."""
    return F.when(amount < 0, dr_cr == "D").otherwise(dr_cr == "C")


def join_task_balance(spark: SparkSession, data_dir: str, tasks: int = 200) -> DataFrame:
    """Rows per reduce task of the posting-account join, plain and salted, over ``tasks`` tasks.

    Facts are hash-partitioned the way a shuffled join distributes them (by
    key, or by key and salt) and the rows of each task are counted: the
    largest task against the median shows whether salting balanced the work.
    """
    from dimflow.operators.joins import salt_facts

    p = _posting_keys(spark, data_dir)
    matched = p.join(account_table(spark, data_dir).select("account_id"), "account_id", "left_semi")
    salted = salt_facts(matched, ["account_id"], salt_plan(postings(spark, data_dir)), ["posting_id", "source_seq"])

    def balance(df: DataFrame, cols: list[str], name: str) -> DataFrame:
        per_task = (df.repartition(tasks, *cols).groupBy(F.spark_partition_id().alias("_task"))
                    .agg(F.count(F.lit(1)).alias("_rows")))
        return per_task.agg(F.lit(name).alias("strategy"), F.count(F.lit(1)).alias("busy_tasks"),
                            F.sum("_rows").alias("rows"), F.max("_rows").alias("max_task_rows"),
                            F.median("_rows").cast("double").alias("median_task_rows"))

    out = balance(matched, ["account_id"], "plain").unionByName(
        balance(salted, ["account_id", "_salt"], "salted"))
    return out.withColumn("max_to_median", F.col("max_task_rows") / F.col("median_task_rows"))
