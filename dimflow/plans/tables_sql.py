"""Reference SQL (DuckDB dialect) for the stored-table and streaming jobs on postings."""

from dimflow.plans.accounts_sql import LATEST_POSTINGS_SQL
from dimflow.plans.postings_sql import POSTING_COLUMNS_SQL

ALL_POSTINGS_SQL = f"SELECT {POSTING_COLUMNS_SQL} FROM postings"

LATEST_POSTINGS_TABLE_SQL = f"SELECT {POSTING_COLUMNS_SQL} FROM ({LATEST_POSTINGS_SQL})"

MERGE_UPDATE_SQL = f"""
WITH t AS (SELECT * EXCLUDE (rn) FROM (
             SELECT p.*, row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC) AS rn
             FROM postings p WHERE source_seq = 1) WHERE rn = 1),
u AS (SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, row_number() OVER (PARTITION BY posting_id ORDER BY source_seq DESC) AS rn
        FROM postings p WHERE source_seq > 1) WHERE rn = 1)
SELECT t.posting_id, t.account_id, t.posted_at, t.value_date,
       coalesce(u.amount, t.amount) AS amount, t.currency,
       CASE WHEN u.posting_id IS NULL THEN t.dr_cr ELSE u.dr_cr END AS dr_cr,
       CASE WHEN u.posting_id IS NULL THEN t.status ELSE u.status END AS status,
       CASE WHEN u.posting_id IS NULL THEN t.source_seq ELSE u.source_seq END AS source_seq,
       t.channel, t.branch_code, t.narrative, t.source_system, t.batch_id,
       CASE WHEN u.posting_id IS NULL THEN t.loaded_at ELSE u.loaded_at END AS loaded_at
FROM t LEFT JOIN u ON u.posting_id = t.posting_id
"""

_LATEST_OF = """
SELECT * EXCLUDE (rn) FROM (
  SELECT p.*, row_number() OVER (PARTITION BY posting_id ORDER BY source_seq DESC) AS rn
  FROM postings p WHERE {cond}) WHERE rn = 1
"""

PARTITION_OVERWRITE_SQL = f"""
WITH early AS ({_LATEST_OF.format(cond="loaded_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'")}),
late AS ({_LATEST_OF.format(cond="loaded_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'")})
SELECT {POSTING_COLUMNS_SQL} FROM early WHERE value_date NOT IN (SELECT value_date FROM late)
UNION ALL
SELECT {POSTING_COLUMNS_SQL} FROM late
"""

REBALANCE_WRITE_SQL = f"""
SELECT value_date, count(*) AS rows, CAST(ceil(count(*) / 50000) AS BIGINT) AS files
FROM ({LATEST_POSTINGS_SQL}) GROUP BY 1
"""

DAILY_TOTALS_SQL = f"""
SELECT value_date, source_system, count(*) AS postings, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       count(*) FILTER (WHERE status = 'REVERSED') AS reversed
FROM ({LATEST_POSTINGS_SQL}) GROUP BY ALL
"""

# Per value date, what a migration that lost and doubled nothing has copied before and after the cut-off.
MIGRATION_SQL = """
SELECT value_date, count(*) FILTER (loaded_at < TIMESTAMPTZ '2026-03-01 00:00:00+00') AS copied_rows,
       count(*) FILTER (loaded_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00') AS added_rows,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, true AS matched
FROM postings GROUP BY value_date
"""
