"""Reference SQL (DuckDB dialect) for the layered flow."""

from dimflow.plans.accounts_sql import LATEST_POSTINGS_SQL, dimension_sql
from dimflow.plans.postings_sql import POSTING_COLUMNS_SQL

_WS = r"[\s\p{Z}]"

CANONICAL_SEGMENT_SQL = f"""
CASE lower(regexp_replace(regexp_replace(segment, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'))
  WHEN 'retail' THEN 'Retail' WHEN 'sme' THEN 'SME' WHEN 'corporate' THEN 'Corporate'
  WHEN 'private' THEN 'Private' WHEN 'wealth' THEN 'Wealth' WHEN 'public sector' THEN 'Public Sector' END
"""

SILVER_ACCOUNTS_SQL = f"""
SELECT snapshot_date, account_id,
       nfc_normalize(regexp_replace(account_name, '^{_WS}+|{_WS}+$', '', 'g')) AS account_name,
       {CANONICAL_SEGMENT_SQL} AS segment, city,
       upper(regexp_replace(branch_code, '^{_WS}+|{_WS}+$', '', 'g')) AS branch_code,
       balance, risk_rating, opened_on
FROM (SELECT s.*, row_number() OVER (PARTITION BY snapshot_date, account_id ORDER BY extracted_at DESC) AS rn
      FROM account_snapshots s WHERE account_id IS NOT NULL) WHERE rn = 1
"""

SILVER_POSTINGS_SQL = f"""
WITH p AS (SELECT * REPLACE (upper(regexp_replace(currency, '^{_WS}+|{_WS}+$', '', 'g')) AS currency,
                             upper(regexp_replace(branch_code, '^{_WS}+|{_WS}+$', '', 'g')) AS branch_code)
           FROM ({LATEST_POSTINGS_SQL}))
SELECT {POSTING_COLUMNS_SQL} FROM p
WHERE account_id IN (SELECT account_id FROM account_snapshots WHERE account_id IS NOT NULL)
  AND currency IS NOT NULL AND regexp_full_match(currency, '[A-Z]{{3}}')
  AND dr_cr = CASE WHEN amount < 0 THEN 'D' ELSE 'C' END
"""

GOLD_DAILY_TOTALS_SQL = f"""
SELECT value_date, source_system, currency, count(*) AS postings,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS debit,
       CAST(coalesce(sum(amount) FILTER (WHERE amount >= 0), 0) AS DECIMAL(28,2)) AS credit,
       count(*) FILTER (WHERE status = 'REVERSED') AS reversed
FROM ({SILVER_POSTINGS_SQL}) GROUP BY ALL
"""

GOLD_SEGMENT_BALANCES_SQL = f"""
SELECT snapshot_date, coalesce(segment, 'UNKNOWN') AS segment, count(*) AS accounts,
       CAST(sum(balance) AS DECIMAL(28,2)) AS balance, count(*) FILTER (WHERE balance < 0) AS negative
FROM ({SILVER_ACCOUNTS_SQL}) GROUP BY ALL
"""

SILVER_DIMENSION_SQL = dimension_sql(extracts=SILVER_ACCOUNTS_SQL)

GOLD_SEGMENT_AMOUNTS_SQL = f"""
WITH dim AS ({SILVER_DIMENSION_SQL}), s AS ({SILVER_POSTINGS_SQL})
SELECT s.value_date, coalesce(d.segment, 'UNKNOWN') AS segment, count(*) AS postings,
       CAST(sum(s.amount) AS DECIMAL(28,2)) AS amount
FROM s LEFT JOIN dim d ON d.account_id = s.account_id AND s.value_date BETWEEN d.effective_from AND d.effective_to
GROUP BY ALL
"""

# Rows and amounts declared upstream, bridged to those reported.
SUBMISSION_BRIDGE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM postings),
m AS (SELECT * FROM control_totals QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY sent_at DESC) = 1),
seq AS (SELECT *, max(source_seq) OVER (PARTITION BY posting_id) AS last_seq FROM p),
silver AS ({SILVER_POSTINGS_SQL}),
parts AS (
  SELECT source_system, 'declared' AS stage, row_count AS n, amount_total AS a FROM m
  UNION ALL SELECT source_system, 'undeclared', 1, amount FROM p WHERE batch_id NOT IN (SELECT batch_id FROM m)
  UNION ALL SELECT source_system, 'not_landed', row_count, amount_total FROM m
  UNION ALL SELECT source_system, 'not_landed', -1, -amount FROM p WHERE batch_id IN (SELECT batch_id FROM m)
  UNION ALL SELECT source_system, 'superseded', 1, amount FROM seq WHERE source_seq < last_seq
  UNION ALL SELECT source_system, 'quarantined', 1, amount FROM seq
    WHERE source_seq = last_seq AND posting_id NOT IN (SELECT posting_id FROM silver)
  UNION ALL SELECT source_system, 'reported', 1, amount FROM silver),
grid AS (
  SELECT source_system, stage FROM (SELECT source_system FROM p UNION SELECT source_system FROM m),
  (SELECT unnest(['declared', 'undeclared', 'not_landed', 'superseded', 'quarantined', 'reported']) AS stage))
SELECT source_system, stage, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(a), 0) AS DECIMAL(28,2)) AS amount
FROM grid LEFT JOIN parts USING (source_system, stage) GROUP BY ALL
"""
