"""Reference SQL (DuckDB dialect) for the account-dimension jobs.

Each statement states what a job returns by a different method than the job
itself: the type 2 history is derived in one pass over all extracts with
``lag``/``lead`` instead of by incremental loads. Tables are expected as views
under their own names. Tests compare the jobs with these statements.
"""

# Latest extraction per (date, key), non-NULL keys: the source of every load.
RESOLVED_EXTRACTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT s.*, row_number() OVER (PARTITION BY snapshot_date, account_id ORDER BY extracted_at DESC) AS rn
  FROM account_snapshots s WHERE account_id IS NOT NULL) WHERE rn = 1
"""

# Collision-safe hash of one text column: sha256 of '<length>:<text>' or 'N'.
SAFE_SEGMENT_HASH = ("sha256(CASE WHEN segment IS NULL THEN 'N' "
                     "ELSE CAST(length(segment) AS VARCHAR) || ':' || segment END)")


def dimension_sql(extracts: str = RESOLVED_EXTRACTS_SQL, tracked: str = "segment",
                  hash_expr: str = SAFE_SEGMENT_HASH, extra: str = "") -> str:
    """Type 2 history: a version starts at every extract whose tracked values differ from the key's previous one."""
    return f"""
WITH src AS ({extracts}),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY snapshot_date) AS pos,
         lag(struct_pack({tracked})) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS prev
  FROM src),
kept AS (SELECT * FROM marked WHERE pos = 1 OR prev IS DISTINCT FROM struct_pack({tracked}))
SELECT account_id, segment, account_name, city, branch_code, balance,
       {hash_expr} AS hash_val,
       snapshot_date AS effective_from,
       coalesce(CAST(lead(snapshot_date) OVER w - 1 AS DATE), DATE '9999-12-31') AS effective_to,
       CASE WHEN lead(snapshot_date) OVER w IS NULL THEN 'Y' ELSE 'N' END AS is_active{extra}
FROM kept
WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date)
"""


ACCOUNT_DIMENSION_SQL = dimension_sql()

TWO_TRACKED_DIMENSION_SQL = dimension_sql(
    tracked="segment, city",
    hash_expr=("sha256((CASE WHEN segment IS NULL THEN 'N' ELSE CAST(length(segment) AS VARCHAR) || ':' || segment END)"
               " || (CASE WHEN city IS NULL THEN 'N' ELSE CAST(length(city) AS VARCHAR) || ':' || city END))"))

AS_OF_READ_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY effective_from DESC) AS rn
  FROM dim WHERE effective_from <= DATE '2026-02-25' AND effective_to >= DATE '2026-02-25') WHERE rn = 1
"""

AS_OF_READ_EXCLUSIVE_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY effective_from DESC) AS rn
  FROM dim WHERE effective_from <= DATE '2026-02-24' AND effective_to > DATE '2026-02-24') WHERE rn = 1
"""

ACTIVE_VERSIONS_SQL = "SELECT * FROM account_history WHERE is_active = 'Y'"

HISTORY_AS_OF_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY effective_from DESC, load_seq DESC) AS rn
  FROM account_history WHERE effective_from <= DATE '2025-06-30' AND effective_to >= DATE '2025-06-30')
WHERE rn = 1
"""

# The dimension before the 2026-02-25 load and that load's source.
_BEFORE_REPORTING = f"""
dim AS (SELECT * FROM ({dimension_sql(extracts=RESOLVED_EXTRACTS_SQL + " AND snapshot_date < DATE '2026-02-25'")})),
src AS (SELECT * FROM ({RESOLVED_EXTRACTS_SQL}) WHERE snapshot_date = DATE '2026-02-25'),
act AS (SELECT * FROM dim WHERE is_active = 'Y')
"""

NEW_KEYS_SQL = f"""
WITH {_BEFORE_REPORTING}
SELECT account_id, account_name, segment, city, branch_code, balance, {SAFE_SEGMENT_HASH} AS hash_val
FROM src WHERE NOT EXISTS (SELECT 1 FROM act WHERE act.account_id = src.account_id)
"""

CHANGED_KEYS_SQL = f"""
WITH {_BEFORE_REPORTING}
SELECT src.account_id, src.account_name, src.segment, src.city, src.branch_code, src.balance,
       {SAFE_SEGMENT_HASH.replace('segment', 'src.segment')} AS hash_val, act.segment AS previous_segment
FROM src JOIN act ON act.account_id = src.account_id
WHERE src.segment IS DISTINCT FROM act.segment
"""

OPEN_VERSIONS_SQL = f"""
WITH {_BEFORE_REPORTING}
SELECT src.account_id, src.segment, src.account_name, src.city, src.branch_code, src.balance,
       {SAFE_SEGMENT_HASH.replace('segment', 'src.segment')} AS hash_val,
       DATE '2026-02-25' AS effective_from, DATE '9999-12-31' AS effective_to, 'Y' AS is_active
FROM src LEFT JOIN act ON act.account_id = src.account_id
WHERE act.account_id IS NULL OR src.segment IS DISTINCT FROM act.segment
"""

CLOSURE_ROWS_SQL = f"""
WITH {_BEFORE_REPORTING}
SELECT act.account_id, act.segment, act.account_name, act.city, act.branch_code, act.balance, act.hash_val,
       act.effective_from, DATE '2026-02-24' AS effective_to, 'N' AS is_active
FROM act JOIN src ON act.account_id = src.account_id
WHERE src.segment IS DISTINCT FROM act.segment
"""

SNAPSHOT_REBUILD_SQL = f"SELECT * FROM ({ACCOUNT_DIMENSION_SQL}) WHERE is_active = 'Y'"

INSERT_ONLY_LOG_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL}),
dates AS (SELECT snapshot_date, CAST(row_number() OVER (ORDER BY snapshot_date) AS BIGINT) AS load_seq
          FROM (SELECT DISTINCT snapshot_date FROM account_snapshots))
SELECT dim.account_id, dim.segment, dim.account_name, dim.city, dim.branch_code, dim.balance, dim.hash_val,
       dim.effective_from, DATE '9999-12-31' AS effective_to, 'Y' AS is_active, d.load_seq
FROM dim JOIN dates d ON d.snapshot_date = dim.effective_from
UNION ALL
SELECT dim.account_id, dim.segment, dim.account_name, dim.city, dim.branch_code, dim.balance, dim.hash_val,
       dim.effective_from, dim.effective_to, 'N' AS is_active, d.load_seq
FROM dim JOIN dates d ON d.snapshot_date = CAST(dim.effective_to + 1 AS DATE)
WHERE dim.is_active = 'N'
"""

# The same log, without the rows that loads up to the reporting date had superseded by then.
COMPACTED_LOG_SQL = f"""
WITH log AS ({INSERT_ONLY_LOG_SQL}),
compacted AS (SELECT count(DISTINCT snapshot_date) AS loads FROM account_snapshots WHERE snapshot_date <= DATE '2026-02-25')
SELECT log.* FROM log, compacted
WHERE load_seq > loads OR NOT EXISTS (
  SELECT 1 FROM log later WHERE later.account_id = log.account_id AND later.effective_from = log.effective_from
                            AND later.load_seq > log.load_seq AND later.load_seq <= loads)
"""

REPAIRED_HISTORY_SQL = f"""
WITH kept AS (
  SELECT * FROM (SELECT DISTINCT * FROM account_history) h
  WHERE load_seq = (SELECT max(load_seq) FROM account_history o
                    WHERE o.account_id = h.account_id AND o.effective_from = h.effective_from)),
ends AS (
  SELECT k.*, (SELECT min(n.effective_from) FROM kept n
               WHERE n.account_id = k.account_id AND n.effective_from > k.effective_from) AS next_from,
         is_active = 'N' AND effective_from <= effective_to AND effective_to < DATE '9999-12-31' AS ended
  FROM kept k),
repaired AS (
  SELECT *, CAST(CASE WHEN next_from IS NOT NULL THEN next_from - 1 WHEN ended THEN effective_to
                      ELSE DATE '9999-12-31' END AS DATE) AS new_to,
         CASE WHEN next_from IS NOT NULL OR ended THEN 'N' ELSE 'Y' END AS new_flag
  FROM ends)
SELECT account_id, segment, account_name, city, {SAFE_SEGMENT_HASH} AS hash_val, effective_from,
       new_to AS effective_to, new_flag AS is_active, load_seq,
       new_to <> effective_to OR new_flag <> is_active AS repaired
FROM repaired
"""

ROW_HASH_SQL = f"""
SELECT snapshot_date, account_id, extracted_at, segment,
       {SAFE_SEGMENT_HASH} AS hash_safe, sha256(coalesce(segment, '')) AS hash_plain
FROM account_snapshots
"""

SOURCE_VALIDATION_SQL = """
SELECT snapshot_date, CAST(NULL AS BIGINT) AS account_id, 'null_key' AS rule, count(*) AS rows
FROM account_snapshots WHERE account_id IS NULL GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, account_id,
       CASE WHEN count(DISTINCT s) = 1 THEN 'exact_repeat' ELSE 'conflicting_duplicate' END AS rule,
       count(*) AS rows
FROM (SELECT snapshot_date, account_id, s FROM account_snapshots s WHERE account_id IS NOT NULL)
GROUP BY snapshot_date, account_id HAVING count(*) > 1
"""

HISTORY_VALIDATION_SQL = """
WITH d AS (SELECT account_id, segment, account_name, city, hash_val, effective_from, effective_to,
                  is_active, load_seq, count(*) AS copies
           FROM account_history GROUP BY ALL),
v AS (SELECT *, lead(effective_from) OVER (PARTITION BY account_id ORDER BY effective_from, load_seq) AS next_from,
             count(*) FILTER (WHERE is_active = 'Y') OVER (PARTITION BY account_id) AS actives
      FROM d)
SELECT account_id, load_seq, rule, effective_from, effective_to, next_from FROM (
  SELECT *, 'two_active' AS rule FROM v WHERE actives > 1
  UNION ALL SELECT *, 'inverted' FROM v WHERE effective_to < effective_from
  UNION ALL SELECT *, 'overlap' FROM v WHERE effective_to >= next_from
  UNION ALL SELECT *, 'gap' FROM v WHERE CAST(effective_to + 1 AS DATE) < next_from
  UNION ALL SELECT *, 'flag_mismatch' FROM v
    WHERE (is_active = 'Y' AND effective_to <> DATE '9999-12-31') OR (is_active = 'N' AND effective_to = DATE '9999-12-31')
  UNION ALL SELECT *, 'repeated_row' FROM v WHERE copies > 1)
"""

RETENTION_ARCHIVE_SQL = """
SELECT * FROM account_history WHERE is_active = 'N' AND effective_to < DATE '2025-01-01'
"""

FACT_JOIN_AS_OF_SQL = f"""
WITH r AS ({AS_OF_READ_SQL})
SELECT p.posting_id, p.source_seq, p.account_id, p.amount, r.segment, r.account_id IS NOT NULL AS matched
FROM postings p LEFT JOIN r ON r.account_id = p.account_id
"""

POINT_IN_TIME_JOIN_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL})
SELECT p.posting_id, p.source_seq, p.account_id, p.value_date, p.amount, d.segment, d.effective_from AS version_from
FROM postings p LEFT JOIN dim d
  ON d.account_id = p.account_id AND p.value_date BETWEEN d.effective_from AND d.effective_to
"""

LATEST_POSTINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT p.*, row_number() OVER (PARTITION BY posting_id ORDER BY source_seq DESC) AS rn FROM postings p)
WHERE rn = 1
"""

AMOUNT_BY_SEGMENT_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL}), p AS ({LATEST_POSTINGS_SQL})
SELECT CASE WHEN d.account_id IS NULL THEN 'UNKNOWN' ELSE d.segment END AS segment,
       count(*) AS postings, CAST(sum(p.amount) AS DECIMAL(28,2)) AS amount
FROM p LEFT JOIN dim d ON d.account_id = p.account_id AND p.value_date BETWEEN d.effective_from AND d.effective_to
GROUP BY 1
"""

SEGMENT_MIGRATION_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL}),
a AS (SELECT account_id, segment FROM dim WHERE DATE '2026-01-05' BETWEEN effective_from AND effective_to),
b AS (SELECT account_id, segment FROM dim WHERE DATE '2026-03-23' BETWEEN effective_from AND effective_to)
SELECT a.segment AS from_segment, a.account_id IS NOT NULL AS from_present,
       b.segment AS to_segment, b.account_id IS NOT NULL AS to_present, count(*) AS accounts
FROM a FULL JOIN b ON a.account_id = b.account_id
GROUP BY ALL
"""

UNTRACKED_CHANGES_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL}), src AS ({RESOLVED_EXTRACTS_SQL})
SELECT s.snapshot_date, s.account_id, d.account_name AS old_name, s.account_name AS new_name,
       d.city AS old_city, s.city AS new_city
FROM src s JOIN dim d ON d.account_id = s.account_id
 AND CAST(s.snapshot_date - 1 AS DATE) BETWEEN d.effective_from AND d.effective_to
WHERE s.segment IS NOT DISTINCT FROM d.segment
  AND (s.account_name IS DISTINCT FROM d.account_name OR s.city IS DISTINCT FROM d.city)
"""

LOAD_SUMMARY_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL}), src AS ({RESOLVED_EXTRACTS_SQL}),
dates AS (SELECT DISTINCT snapshot_date FROM account_snapshots),
firsts AS (SELECT account_id, min(snapshot_date) AS first_date FROM src GROUP BY 1),
prev AS (SELECT s.snapshot_date, s.account_id, s.segment,
                lag(s.segment) OVER (PARTITION BY s.account_id ORDER BY s.snapshot_date) AS prev_seg,
                s.snapshot_date = f.first_date AS is_first
         FROM src s JOIN firsts f USING (account_id)),
cls AS (SELECT snapshot_date,
               count(*) FILTER (WHERE is_first) AS new_keys,
               count(*) FILTER (WHERE NOT is_first AND prev_seg IS DISTINCT FROM segment) AS changed_keys,
               count(*) FILTER (WHERE NOT is_first AND prev_seg IS NOT DISTINCT FROM segment) AS unchanged_keys,
               count(*) AS present
        FROM prev GROUP BY 1),
raw AS (SELECT snapshot_date, count(*) AS rows_in, count(*) FILTER (WHERE account_id IS NULL) AS null_key_rows
        FROM account_snapshots GROUP BY 1)
SELECT d.snapshot_date, r.rows_in, r.null_key_rows,
       r.rows_in - r.null_key_rows - c.present AS surplus_rows,
       c.new_keys, c.changed_keys, c.unchanged_keys,
       (SELECT count(*) FROM firsts f WHERE f.first_date < d.snapshot_date) - c.changed_keys - c.unchanged_keys
         AS missing_keys,
       (SELECT count(*) FROM firsts f WHERE f.first_date <= d.snapshot_date) AS active_after
FROM dates d JOIN raw r USING (snapshot_date) JOIN cls c USING (snapshot_date)
"""

WRITE_AMPLIFICATION_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL}),
f AS (SELECT account_id, min(effective_from) AS first_date FROM dim GROUP BY 1),
d AS (SELECT DISTINCT snapshot_date FROM account_snapshots)
SELECT d.snapshot_date,
       (SELECT count(*) FROM f WHERE f.first_date = d.snapshot_date) AS new_keys,
       (SELECT count(*) FROM dim JOIN f USING (account_id)
         WHERE dim.effective_from = d.snapshot_date AND dim.effective_from > f.first_date) AS changed_keys,
       (SELECT count(*) FROM dim WHERE dim.effective_from <= d.snapshot_date) AS merge_rows_written,
       (SELECT count(*) FROM f WHERE f.first_date = d.snapshot_date)
         + 2 * (SELECT count(*) FROM dim JOIN f USING (account_id)
                WHERE dim.effective_from = d.snapshot_date AND dim.effective_from > f.first_date)
         AS insert_only_rows_written,
       (SELECT count(*) FROM f WHERE f.first_date <= d.snapshot_date) AS snapshot_rows_written
FROM d
"""

# Versions that the extract of 2026-02-16 corrects when it comes after all others.
BACKFILL_SQL = f"""
WITH before AS ({dimension_sql(extracts=RESOLVED_EXTRACTS_SQL + " AND snapshot_date <> DATE '2026-02-16'")}),
after AS ({ACCOUNT_DIMENSION_SQL})
SELECT account_id, effective_from,
       CASE WHEN b.is_active IS NULL THEN 'added' WHEN a.is_active IS NULL THEN 'removed' ELSE 'redated' END AS change,
       CASE WHEN a.is_active IS NULL THEN b.segment ELSE a.segment END AS segment,
       b.effective_to AS old_effective_to, a.effective_to AS new_effective_to
FROM before b FULL JOIN after a USING (account_id, effective_from)
WHERE b.effective_to IS DISTINCT FROM a.effective_to
"""
