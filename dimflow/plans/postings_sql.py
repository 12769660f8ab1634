"""Reference SQL (DuckDB dialect) for the posting jobs; tables are views under their own names."""

from dimflow.plans.accounts_sql import LATEST_POSTINGS_SQL

POSTING_COLUMNS_SQL = ("posting_id, account_id, posted_at, value_date, amount, currency, dr_cr, status, "
                       "source_seq, channel, branch_code, narrative, source_system, batch_id, loaded_at")

DROP_REPLAYS_SQL = f"SELECT DISTINCT {POSTING_COLUMNS_SQL} FROM postings"

DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT posting_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM postings) GROUP BY 1)
SELECT p.posting_id, count(*) AS rows, count(DISTINCT source_seq) AS versions,
       count(*) - any_value(d.distinct_rows) AS exact_repeats,
       max(source_seq) AS max_seq, count(DISTINCT batch_id) AS batches
FROM postings p JOIN d USING (posting_id) GROUP BY p.posting_id HAVING count(*) > 1
"""

# UTC day and lag in seconds, whatever the session time zone
_UTC_DAY = "CAST(timezone('UTC', posted_at) AS DATE)"
_LAG = "(epoch_us(loaded_at) - epoch_us(posted_at)) / 1e6"

ARRIVAL_LAG_SQL = f"""
SELECT source_system, {_UTC_DAY} AS posted_day, count(*) AS rows,
       count(*) FILTER (WHERE {_LAG} > 3600) AS late_rows,
       max({_LAG}) AS max_lag_seconds,
       count(*) FILTER (WHERE value_date < {_UTC_DAY}) AS back_valued
FROM postings GROUP BY ALL
"""

POSTING_VALIDATION_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM postings),
acc AS (SELECT DISTINCT account_id FROM account_snapshots WHERE account_id IS NOT NULL),
br AS (SELECT DISTINCT branch_code FROM branches)
SELECT posting_id, source_seq, rule FROM (
  SELECT posting_id, source_seq, 'null_account' AS rule FROM p WHERE account_id IS NULL
  UNION ALL SELECT posting_id, source_seq, 'unknown_account' FROM p
    WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc)
  UNION ALL SELECT posting_id, source_seq, 'bad_currency' FROM p
    WHERE currency IS NULL OR NOT regexp_full_match(currency, '[A-Z]{{3}}')
  UNION ALL SELECT posting_id, source_seq, 'sign_mismatch' FROM p
    WHERE (dr_cr = 'D' AND amount >= 0) OR (dr_cr = 'C' AND amount < 0)
  UNION ALL SELECT posting_id, source_seq, 'unknown_branch' FROM p
    WHERE branch_code IS NOT NULL
      AND upper(regexp_replace(branch_code, '^\\s+|\\s+$', '', 'g')) NOT IN (SELECT branch_code FROM br)
  UNION ALL SELECT posting_id, source_seq, 'late_value_date' FROM p WHERE value_date > {_UTC_DAY})
"""

RECONCILE_CONTROL_TOTALS_SQL = """
WITH m AS (SELECT * EXCLUDE (rn) FROM (
             SELECT c.*, row_number() OVER (PARTITION BY batch_id ORDER BY sent_at DESC) AS rn FROM control_totals c)
           WHERE rn = 1),
d AS (SELECT batch_id, count(*) AS landed_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS landed_amount
      FROM (SELECT DISTINCT * FROM postings) GROUP BY 1),
a AS (SELECT batch_id, count(*) AS all_rows FROM postings GROUP BY 1)
SELECT coalesce(m.batch_id, d.batch_id) AS batch_id, m.row_count AS declared_rows,
       m.amount_total AS declared_amount, coalesce(d.landed_rows, 0) AS landed_rows, d.landed_amount,
       coalesce(a.all_rows - d.landed_rows, 0) AS replayed_rows,
       CASE WHEN m.batch_id IS NULL THEN 'missing_manifest'
            WHEN d.batch_id IS NULL THEN 'missing_batch'
            WHEN m.row_count <> d.landed_rows THEN 'count_mismatch'
            WHEN m.amount_total <> d.landed_amount THEN 'amount_mismatch'
            ELSE 'match' END AS status
FROM m FULL JOIN d ON m.batch_id = d.batch_id LEFT JOIN a ON a.batch_id = d.batch_id
"""

LOAD_SLA_SQL = """
WITH u AS (
  SELECT job_name, business_date, coalesce(batch_id, 'run:' || CAST(run_id AS VARCHAR)) AS unit,
         count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCEEDED') AS ok,
         arg_min((epoch_us(finished_at) - epoch_us(data_cutoff)) / 1e6, finished_at)
           FILTER (WHERE status = 'SUCCEEDED') AS lag
  FROM load_runs GROUP BY ALL)
SELECT job_name, business_date, count(*) AS units, count(*) FILTER (WHERE ok > 0) AS completed,
       count(*) FILTER (WHERE ok > 0 AND lag > 300) AS late, count(*) FILTER (WHERE ok = 0) AS open,
       count(*) FILTER (WHERE runs > 1) AS retried, max(lag) FILTER (WHERE ok > 0) AS max_lag_seconds
FROM u GROUP BY ALL
"""

FAILED_RUNS_SQL = """
SELECT job_name, batch_id, last_status, attempts, last_started_at, rows_read FROM (
  SELECT job_name, batch_id, status AS last_status, count(*) OVER w2 AS attempts,
         started_at AS last_started_at, rows_read,
         row_number() OVER (PARTITION BY job_name, batch_id ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn
  FROM load_runs WHERE batch_id IS NOT NULL
  WINDOW w2 AS (PARTITION BY job_name, batch_id))
WHERE rn = 1 AND last_status <> 'SUCCEEDED'
"""

KEY_PROFILE_SQL = """
SELECT account_id, count(*) AS rows, count(*) / (SELECT count(*) FROM postings) AS share,
       count(*) / (SELECT count(*) FROM postings) >= 0.05 AS hot
FROM postings GROUP BY account_id
"""

KEY_PROFILE_DAILY_SQL = """
WITH pairs AS (SELECT value_date, account_id, count(*) AS rows,
                      count(*) / sum(count(*)) OVER (PARTITION BY value_date) AS share
               FROM postings GROUP BY value_date, account_id),
hot AS (SELECT * FROM pairs WHERE share >= 0.05)
SELECT h.value_date, h.account_id, h.rows, h.share,
       count(*) OVER (PARTITION BY h.account_id) AS hot_days
FROM hot h
"""

# Every moment at which a batch or its manifest changed, with what had landed and was declared by then.
RECONCILIATION_LAG_SQL = """
WITH p AS (SELECT DISTINCT posting_id, source_seq, batch_id, loaded_at, amount FROM postings),
m AS (SELECT DISTINCT batch_id, sent_at, row_count, amount_total FROM control_totals),
moments AS (SELECT batch_id, loaded_at AS moment FROM p UNION SELECT batch_id, sent_at FROM m),
landed AS (SELECT k.batch_id, k.moment, count(*) AS n, sum(p.amount) AS amount, max(p.loaded_at) AS last_load
           FROM moments k JOIN p ON p.batch_id = k.batch_id AND p.loaded_at <= k.moment GROUP BY ALL),
states AS (SELECT l.*, coalesce(l.n = m.row_count AND l.amount = m.amount_total, false) AS agrees
           FROM landed l ASOF LEFT JOIN m ON l.batch_id = m.batch_id AND l.moment >= m.sent_at)
SELECT batch_id, min(moment) FILTER (agrees) AS reconciled_at,
       (epoch_us(min(moment) FILTER (agrees)) - epoch_us(arg_min(last_load, moment) FILTER (agrees))) / 1e6 AS lag_seconds,
       arg_max(agrees, moment) AS reconciled_now
FROM states GROUP BY batch_id
"""

PARTITION_PROFILE_SQL = """
WITH pairs AS (SELECT value_date, account_id, count(*) AS n FROM postings GROUP BY ALL),
parts AS (SELECT value_date, sum(n) AS rows, max(n) AS top FROM pairs GROUP BY 1)
SELECT value_date, CAST(rows AS BIGINT) AS rows, rows / (SELECT median(rows) FROM parts) AS to_median,
       top / rows AS top_key_share
FROM parts
"""

SALT_PLAN_SQL = """
SELECT account_id, count(*) AS rows, CAST(greatest(least(ceil(count(*) / 20000), 64), 1) AS INTEGER) AS salts
FROM postings WHERE account_id IS NOT NULL GROUP BY 1
HAVING count(*) / (SELECT count(*) FROM postings) >= 0.05
"""

ACCOUNT_TABLE_SQL = """
SELECT account_id, segment, branch_code AS account_branch FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY extracted_at DESC) AS rn
  FROM account_snapshots WHERE snapshot_date = DATE '2026-03-23' AND account_id IS NOT NULL) WHERE rn = 1
"""

JOIN_ACCOUNTS_INNER_SQL = f"""
SELECT p.posting_id, p.source_seq, p.account_id, p.amount, a.segment, a.account_branch
FROM postings p JOIN ({ACCOUNT_TABLE_SQL}) a ON a.account_id = p.account_id
"""

JOIN_ACCOUNTS_LEFT_SQL = f"""
SELECT p.posting_id, p.source_seq, p.account_id, p.amount, a.segment, a.account_branch
FROM postings p LEFT JOIN ({ACCOUNT_TABLE_SQL}) a ON a.account_id = p.account_id
"""

JOIN_BRANCHES_SQL = """
SELECT p.posting_id, p.source_seq, p.code AS branch_code, b.branch_name, b.region_name, b.country_code
FROM (SELECT posting_id, source_seq, upper(regexp_replace(branch_code, '^\\s+|\\s+$', '', 'g')) AS code
      FROM postings) p
LEFT JOIN branches b ON b.branch_code = p.code
"""

LATEST_POSTINGS = LATEST_POSTINGS_SQL
