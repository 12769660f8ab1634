"""The layered flow: bronze (raw, as landed), silver (typed, cleaned, validated), gold (reports).

* bronze keeps every landed posting row unchanged, with its ingest time,
  appended one batch at a time and partitioned by load date;
* silver postings keep each posting's latest version with cleaned codes; rows
  breaking a rule are held back in quarantine with their rules, in the same
  stored table, so each posting id is in exactly one of the two;
* silver accounts keep one row per account and extract date, with the
  segment in its canonical spelling;
* gold aggregates silver: daily totals, amounts by the segment held on the
  value date, balances by segment.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.functions.tasks import nfc
from dimflow.operators.dedup import latest_of_few_repeated, latest_per_key, latest_version
from dimflow.operators.joins import broadcast_if_small, join_point_in_time
from dimflow.operators.scd2 import versions_of_extracts
from dimflow.operators.scd2_loads import MergeLoader, extracts_by_date
from dimflow.plans.common import (
    ACCOUNT_SPEC,
    extract_order,
    POSTING_COLUMNS,
    normalize_code,
    table,
    utc_date,
)
from dimflow.plans.postings import salt_plan
from dimflow.session import FileSystem, new_run_dir
from dimflow.sources.tables import (
    BatchTable,
    CurrentStateTable,
    PartitionedAppendTable,
    PartitionedTable,
    VersionedTable,
    commit_label,
    overwrite_partitions,
    write_partitioned,
)

# The canonical segment spellings, matched case-insensitively after white space is normalized.
CANONICAL_SEGMENTS = ("Retail", "SME", "Corporate", "Private", "Wealth", "Public Sector")

SILVER_ACCOUNT_COLUMNS = ["snapshot_date", "account_id", "account_name", "segment", "city", "branch_code",
                          "balance", "risk_rating", "opened_on"]

WS = r"[\s\p{Z}]"


def strip_unicode(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def canonical_segment(c: Column) -> Column:
    """Trim, make inner white-space runs one space, and map case-insensitively to the canonical spelling.

    NULL, empty or unknown values give NULL.
    """
    folded = F.lower(F.regexp_replace(strip_unicode(c), rf"{WS}+", " "))
    out = F.lit(None).cast("string")
    for name in reversed(CANONICAL_SEGMENTS):
        out = F.when(folded == name.lower(), F.lit(name)).otherwise(out)
    return out


nfc_udf = F.pandas_udf(nfc, T.StringType())


def silver_accounts_of(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver accounts, quarantined rows with a NULL key)."""
    keyed = snapshots.filter(F.col("account_id").isNotNull())
    latest = latest_per_key(keyed, ["snapshot_date", "account_id"], extract_order())
    silver = (latest.withColumn("segment", canonical_segment(F.col("segment")))
              .withColumn("account_name", nfc_udf(strip_unicode(F.col("account_name"))))
              .withColumn("branch_code", normalize_code(F.col("branch_code"))))
    quarantine = snapshots.filter(F.col("account_id").isNull()).withColumn("rule", F.lit("null_account_id"))
    return silver.select(*SILVER_ACCOUNT_COLUMNS), quarantine


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean account extracts: one row per account and date, canonical segment, trimmed text."""
    silver, quarantine = silver_accounts_of(table(spark, data_dir, "account_snapshots"))
    run = new_run_dir(spark, "silver-accounts")
    quarantine.write.parquet(f"{run}/quarantine")
    write_partitioned(silver, f"{run}/accounts", ["snapshot_date"])
    return spark.read.parquet(f"{run}/accounts").select(*SILVER_ACCOUNT_COLUMNS)


def checked_postings(postings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each posting's latest version with cleaned codes and the ``rules`` it breaks."""
    # Few postings have more than one version: dealt by id first, they are not sorted by whole input splits.
    return with_rules(latest_version(postings.select(*POSTING_COLUMNS).repartition("posting_id")), snapshots)


def with_rules(latest: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Postings with cleaned codes and the ``rules`` they break."""
    cleaned = (latest.withColumn("currency", normalize_code(F.col("currency")))
               .withColumn("branch_code", normalize_code(F.col("branch_code"))))
    known = snapshots.select("account_id").filter(F.col("account_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    checked = cleaned.join(broadcast_if_small(known), "account_id", "left")
    amount, dr_cr = F.col("amount"), F.col("dr_cr")
    rules = [
        ("null_account", F.col("account_id").isNull()),
        ("unknown_account", F.col("account_id").isNotNull() & F.col("_known").isNull()),
        ("bad_currency", F.col("currency").isNull() | ~F.col("currency").rlike(r"\A[A-Z]{3}\z")),
        ("sign_mismatch", ~F.coalesce(F.when(amount < 0, dr_cr == "D").otherwise(dr_cr == "C"), F.lit(False))),
    ]
    broken = F.array_compact(F.array(*[F.when(cond.eqNullSafe(True), F.lit(name)) for name, cond in rules]))
    return checked.withColumn("rules", broken).select(*POSTING_COLUMNS, "rules")


def silver_state(spark: SparkSession, root: str) -> CurrentStateTable:
    """The stored silver layer, by value date: clean postings, and with their broken rules those in quarantine.

    Both share one table, so a posting is in exactly one of them whatever a correction changes.
    """
    return CurrentStateTable(spark, f"{root}/postings", "posting_id", "source_seq", F.col("value_date"))


def clean(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("rules") == 0).select(*POSTING_COLUMNS)


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("rules") > 0)


def merge_silver(state: CurrentStateTable, postings: DataFrame, snapshots: DataFrame, labels: list[str]) -> DataFrame:
    """Fold newly landed postings into silver; returns its clean postings.

    Postings held back for an unknown account are checked again once that account has come. The others
    stay where they are, so that their value dates are not rewritten.
    """
    stored, postings = state.read(), postings.select(*POSTING_COLUMNS)
    if not set(labels) <= state.log.committed():
        if stored is not None:
            known = broadcast_if_small(snapshots.select("account_id").distinct())
            released = stored.filter(F.array_contains("rules", "unknown_account")).join(known, "account_id", "left_semi")
            postings = postings.unionByName(released.select(*POSTING_COLUMNS))
        with latest_of_few_repeated(postings) as latest:
            state.merge(with_rules(latest, snapshots), *labels, one_per_key=True)
        stored = state.read()
    return clean(stored) if stored is not None else postings.limit(0)


def silver_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned, deduplicated and validated postings; rule breakers quarantined."""
    state = silver_state(spark, new_run_dir(spark, "silver-postings"))
    return merge_silver(state, table(spark, data_dir, "postings"), table(spark, data_dir, "account_snapshots"), ["all"])


def gold_daily_totals_of(silver: DataFrame) -> DataFrame:
    debit = F.col("amount") < 0
    return (silver.groupBy("value_date", "source_system", "currency").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum(F.when(debit, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("debit"),
        F.coalesce(F.sum(F.when(~debit, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("credit"),
        F.count_if(F.col("status") == "REVERSED").alias("reversed")))


def check_totals_reconcile(silver: DataFrame, gold: DataFrame) -> None:
    """Gold daily totals must hold silver's row count and net amount exactly (one summary row each)."""
    s = silver.agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("net")).first()
    g = gold.agg(F.sum("postings").alias("n"), F.sum(F.col("debit") + F.col("credit")).alias("net")).first()
    if (s["n"], s["net"] or 0) != (g["n"] or 0, g["net"] or 0):
        raise AssertionError(f"gold totals {tuple(g)} do not reconcile with silver {tuple(s)}")


def gold_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of silver postings per value date, source and currency; reconciles with silver."""
    run = new_run_dir(spark, "gold-daily-totals")
    silver = merge_silver(silver_state(spark, f"{run}/silver"), table(spark, data_dir, "postings"),
                          table(spark, data_dir, "account_snapshots"), ["all"])
    overwrite_partitions(gold_daily_totals_of(silver), f"{run}/gold", ["value_date"])
    gold = spark.read.parquet(f"{run}/gold")
    check_totals_reconcile(silver, gold)
    return gold.select("value_date", "source_system", "currency", "postings", "debit", "credit", "reversed")


def silver_dimension(spark: SparkSession, silver_accounts_df: DataFrame, root: str) -> DataFrame:
    """The account dimension merge-loaded from silver accounts (canonical segments)."""
    loader = MergeLoader(spark, root, ACCOUNT_SPEC, [F.col("account_id")])
    loader.load_all(extracts_by_date(silver_accounts_df, "snapshot_date"))
    return loader.current()


def gold_segment_amounts_of(silver: DataFrame, dim: DataFrame, salts: DataFrame | None = None) -> DataFrame:
    """Silver amounts per value date and segment held that day; ``salts`` spreads hot accounts."""
    versions = dim.select("account_id", "segment", "effective_from", "effective_to")
    facts = silver.select("posting_id", "account_id", "value_date", "amount")
    joined = join_point_in_time(facts, versions, ACCOUNT_SPEC, "value_date", "left", dim_prefix="_v_",
                                salt_plan=salts, salt_by=["posting_id"])
    seg = F.coalesce(F.col("_v_segment"), F.lit("UNKNOWN"))
    return (joined.groupBy("value_date", seg.alias("segment"))
            .agg(F.count(F.lit(1)).alias("postings"), F.sum("amount").cast("decimal(28,2)").alias("amount")))


def gold_segment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver amounts per value date by the canonical segment each account held that day."""
    snapshots = table(spark, data_dir, "account_snapshots")
    silver = clean(checked_postings(table(spark, data_dir, "postings"), snapshots))
    accounts, _ = silver_accounts_of(snapshots)
    dim = versions_of_extracts(accounts, ACCOUNT_SPEC, "snapshot_date", [F.col("account_id")])
    return gold_segment_amounts_of(silver, dim, salt_plan(table(spark, data_dir, "postings")))


def gold_segment_balances_of(accounts: DataFrame) -> DataFrame:
    return (accounts.groupBy("snapshot_date", F.coalesce(F.col("segment"), F.lit("UNKNOWN")).alias("segment"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("balance").cast("decimal(28,2)").alias("balance"),
                 F.count_if(F.col("balance") < 0).alias("negative")))


def gold_segment_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account balances by canonical segment on every extract date."""
    accounts, _ = silver_accounts_of(table(spark, data_dir, "account_snapshots"))
    return gold_segment_balances_of(accounts)


BRONZE_SCHEMA_EXTRA = [T.StructField("ingested_at", T.TimestampType()), T.StructField("load_date", T.DateType())]


def land_bronze(spark: SparkSession, postings: DataFrame, root: str, one_by_one: bool = True) -> DataFrame:
    """Append landed batches to bronze, each batch once, partitioned by load date.

    ``one_by_one`` False commits all new batches by one rename, which is
    quicker when there are thousands of them.
    """
    from dimflow.plans.tables import batch_order

    bronze = BatchTable(spark, root, "batch_id", ["load_date"], one_by_one)
    bronze.append(postings.withColumn("ingested_at", F.current_timestamp())
                  .withColumn("load_date", utc_date(F.col("loaded_at"))), batch_order(postings))
    schema = T.StructType(list(postings.schema.fields) + BRONZE_SCHEMA_EXTRA)
    return bronze.read(schema).select(*POSTING_COLUMNS, "ingested_at")


def bronze_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings in bronze: every landed row unchanged, with its ingest time."""
    postings = table(spark, data_dir, "postings").select(*POSTING_COLUMNS)
    return land_bronze(spark, postings, new_run_dir(spark, "bronze") + "/postings")


def merge_new_batches(spark: SparkSession, bronze: DataFrame, snapshots: DataFrame, root: str) -> DataFrame:
    """Fold the bronze batches that silver has not seen yet into it; returns its clean postings."""
    state = silver_state(spark, root)
    landed = [r[0] for r in bronze.select("batch_id").distinct().collect()]
    done = state.log.committed()
    new = [b for b in landed if commit_label(b) not in done]
    keys = spark.createDataFrame([(b,) for b in new], "batch_id string")
    rows = bronze.join(broadcast_if_small(keys), "batch_id", "left_semi")
    # Without new batches, new account extracts can still release postings held back.
    accounts = snapshots.agg(F.max("snapshot_date")).first()[0]
    return merge_silver(state, rows, snapshots, [*map(commit_label, new), f"accounts-{accounts}"])


def daily_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole daily flow, restartable: bronze, silver, dimension, gold, reconciliation.

    Bronze, silver and the dimension take in only batches and extracts that
    they have not seen; gold tables are worked out from silver and replaced as
    a whole, so no day that became empty stays behind. Rerunning after a stop
    repeats no committed work. Returns one row per step with the rows of its
    output as stored.
    """
    from dimflow.plans.postings import reconcile_control_totals

    root = root or new_run_dir(spark, "daily-run")
    postings = table(spark, data_dir, "postings").select(*POSTING_COLUMNS)
    snapshots = table(spark, data_dir, "account_snapshots")
    bronze = land_bronze(spark, postings, f"{root}/bronze/postings", one_by_one=False)
    silver = merge_new_batches(spark, bronze, snapshots, f"{root}/silver")
    accounts, _ = silver_accounts_of(snapshots)
    overwrite_partitions(accounts, f"{root}/silver/accounts", ["snapshot_date"])
    stored_accounts = spark.read.schema(accounts.schema).parquet(f"{root}/silver/accounts")
    dim = silver_dimension(spark, stored_accounts, f"{root}/dimension")
    gold = {
        "daily_totals": gold_daily_totals_of(silver),
        "segment_amounts": gold_segment_amounts_of(silver, dim, salt_plan(postings)),
        "segment_balances": gold_segment_balances_of(stored_accounts),
        "batch_reconciliation": reconcile_control_totals(spark, data_dir),
    }
    steps = [("bronze_postings", bronze), ("silver_postings", silver), ("silver_accounts", stored_accounts),
             ("account_dimension", dim)]
    for name, df in gold.items():
        stored = VersionedTable(spark, f"{root}/gold/{name}")
        stored.commit(df, "run")
        steps.append((f"gold_{name}", stored.read()))
    check_totals_reconcile(silver, steps[4][1])
    out = None
    for name, df in steps:
        part = df.select(F.lit(name).alias("step"), F.count(F.lit(1)).alias("rows"))
        out = part if out is None else out.unionByName(part)
    FileSystem(spark, root).write_text(f"{root}/_run_complete", "ok")
    return out


FIRST_RUN = dt.date(2026, 3, 23)


def value_date_totals(silver: DataFrame) -> DataFrame:
    """Rows and amount of each value date, with a mark that changes with the set of posting versions."""
    version = F.xxhash64("posting_id", "source_seq")
    return silver.groupBy("value_date").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.bit_xor(version).alias("mark"))


def changed_totals(before: DataFrame | None, after: DataFrame, run_date: dt.date) -> DataFrame:
    """Value dates whose posting versions differ between two states of the totals, with the new ``mark``."""
    before = after.limit(0) if before is None else before
    b, a = before.alias("b"), after.alias("a")
    none = F.lit(0).cast("decimal(28,2)")
    return (b.join(a, F.col("b.value_date").eqNullSafe(F.col("a.value_date")), "full")
            .filter(~F.struct("b.postings", "b.mark").eqNullSafe(F.struct("a.postings", "a.mark")))
            .select(F.lit(run_date).alias("run_date"), F.coalesce("b.value_date", "a.value_date").alias("value_date"),
                    F.coalesce("b.postings", F.lit(0)).alias("postings_before"),
                    F.coalesce("b.amount", none).alias("amount_before"),
                    F.coalesce("a.postings", F.lit(0)).alias("postings_after"),
                    F.coalesce("a.amount", none).alias("amount_after"), F.col("a.mark").alias("mark")))


def incremental_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The posting flow day by day on one store, and the published daily totals that each run changed.

    The first run takes all rows loaded up to its date, each later one the rows
    of its day. Bronze gets them once, silver takes in only them, and totals
    are worked out again and replaced only for value dates that silver rewrote.
    With the ``root`` of an earlier call, finished runs are skipped and a
    stopped one is finished.
    """
    root = root or new_run_dir(spark, "incremental-run")
    run_date = F.greatest(utc_date(F.col("loaded_at")), F.lit(FIRST_RUN))
    postings = table(spark, data_dir, "postings").select(*POSTING_COLUMNS).withColumn("run_date", run_date)
    snapshots = table(spark, data_dir, "account_snapshots")
    bronze, changes = (PartitionedAppendTable(spark, f"{root}/{name}", "run_date") for name in ("bronze", "changes"))
    state, totals = silver_state(spark, f"{root}/silver"), PartitionedTable(spark, f"{root}/gold", "value_date")
    totals.finish_stopped()
    done = totals.log.committed()
    days = dict(sorted(postings.groupBy("run_date").count().collect()))
    for day, count in days.items():
        label = str(day)
        if label in done:
            continue
        if label not in bronze.unit_values():
            # a day with most of the rows fills the files of its tasks as it is
            append_day(bronze, postings.filter(F.col("run_date") == day), label, rebalance=2 * count < sum(days.values()))
        merge_silver(state, bronze.read(postings.schema).filter(F.col("run_date") == day), snapshots, [label])
        if label not in changes.unit_values():
            rewritten = state.changed_by(label)
            before = totals.read()
            if before is not None:
                before = before.filter(F.col("value_date").cast("string").isin(rewritten))
            after = value_date_totals(clean(state.read(rewritten)))
            append_day(changes, changed_totals(before, after, day), label)
        changed = changes.read().filter(F.col("run_date") == day)
        totals.replace(
            changed.filter("postings_after > 0").select(
                "value_date", F.col("postings_after").alias("postings"), F.col("amount_after").alias("amount"), "mark"),
            [str(r[0]) for r in changed.select("value_date").collect()], [label])
    if not days:
        return changed_totals(None, value_date_totals(postings), FIRST_RUN).drop("mark")
    return changes.read().select("run_date", "value_date", "postings_before", "amount_before", "postings_after", "amount_after")


def append_day(target: PartitionedAppendTable, rows: DataFrame, day: str, rebalance: bool = True) -> None:
    """Append the rows of one day as a unit."""
    staging = target.stage(rows, rebalance=rebalance)
    target.commit_unit(staging, day)
    target.discard(staging)


#: What each group of rows adds to the stages between declared and reported postings.
BRIDGE = {
    "manifests": {"declared": 1, "not_landed": 1},
    "landed": {"not_landed": -1, "superseded": 1},
    "landed_undeclared": {"undeclared": 1, "superseded": 1},
    "held_back": {"superseded": -1, "quarantined": 1},
    "silver": {"superseded": -1, "reported": 1},
}
BRIDGE_STAGES = ("declared", "undeclared", "not_landed", "superseded", "quarantined", "reported")


def submission_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the rows and amounts declared upstream to those reported, per source system and stage.

    Per source, declared and undeclared rows equal those of the other four
    stages together. Each table is summed up once per source; stages are then
    sums and differences of these few rows.
    """
    postings = table(spark, data_dir, "postings").select(*POSTING_COLUMNS).dropDuplicates(["posting_id", "source_seq"])
    manifests = latest_per_key(table(spark, data_dir, "control_totals"), ["batch_id"], [F.col("sent_at").desc()])
    landed = postings.join(manifests.select("batch_id", F.lit("landed").alias("_declared")), "batch_id", "left")
    checked = checked_postings(postings, table(spark, data_dir, "account_snapshots"))

    def summed(df: DataFrame, group: Column, rows: Column, amount: str) -> DataFrame:
        return df.groupBy("source_system", group.alias("group")).agg(
            F.sum(rows).alias("rows"), F.sum(amount).cast("decimal(28,2)").alias("amount"))

    groups = (summed(manifests, F.lit("manifests"), F.col("row_count"), "amount_total")
              .unionByName(summed(landed, F.coalesce("_declared", F.lit("landed_undeclared")), F.lit(1), "amount"))
              .unionByName(summed(checked, F.when(F.size("rules") > 0, "held_back").otherwise("silver"), F.lit(1),
                                  "amount")))
    signs = F.create_map(*[F.lit(x) for group, signs in BRIDGE.items() for x in (
        group, [signs.get(stage, 0) for stage in BRIDGE_STAGES])])
    stages = groups.select("*", F.posexplode(signs[F.col("group")]).alias("place", "sign"))
    return stages.groupBy("source_system", F.element_at(F.lit(list(BRIDGE_STAGES)), F.col("place") + 1).alias("stage")).agg(
        F.sum(F.col("sign") * F.col("rows")).cast("bigint").alias("rows"),
        F.sum(F.col("sign") * F.col("amount")).cast("decimal(28,2)").alias("amount"))
