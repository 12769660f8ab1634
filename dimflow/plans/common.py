"""Shared pieces of the jobs: table access, the account dimension's spec, date helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.scd2 import Scd2Spec

SNAPSHOT_DATE = "snapshot_date"


def extract_order() -> list[Column]:
    """Order of rows of one key within an extract: the latest extraction first."""
    return [F.col("extracted_at").desc()]


ACCOUNT_SPEC = Scd2Spec(
    keys=("account_id",),
    tracked=("segment",),
    columns=("segment", "account_name", "city", "branch_code", "balance"),
)
ACCOUNT_DIM_COLUMNS = ["account_id", "segment", "account_name", "city", "branch_code", "balance",
                       "hash_val", "effective_from", "effective_to", "is_active"]

HISTORY_SPEC = Scd2Spec(
    keys=("account_id",),
    tracked=("segment",),
    columns=("segment", "account_name", "city"),
    seq_col="load_seq",
)
HISTORY_COLUMNS = ["account_id", "segment", "account_name", "city", "hash_val",
                   "effective_from", "effective_to", "is_active", "load_seq"]

POSTING_COLUMNS = ["posting_id", "account_id", "posted_at", "value_date", "amount", "currency", "dr_cr",
                   "status", "source_seq", "channel", "branch_code", "narrative", "source_system",
                   "batch_id", "loaded_at"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def normalize_code(c: Column) -> Column:
    """Codes compared after removing surrounding white space and upper-casing."""
    return F.upper(strip_ws(c))
