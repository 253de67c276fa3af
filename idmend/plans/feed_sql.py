"""The change-feed queries restated in plain SQL (DuckDB dialect, session time zone UTC).

Written the direct way (windows per record, EXISTS for ordering tests, a days x versions
join for the backlog) to check the DataFrame code on small tables.
"""

from __future__ import annotations

from idmend.plans.backfill_sql import SNAPSHOT_CTE

_VALUES = (
    "customer_id, name, customer_type, national_id, personal_code, reg_place, reg_no, legal_account, "
    "legal_bank, cert_place, cert_no, natural_account, natural_bank"
)

FEED_CTE = (
    "WITH"
    + SNAPSHOT_CTE
    + f""",
ch AS (SELECT DISTINCT * FROM customer_changes),
known AS (SELECT pk FROM snap UNION SELECT pk FROM ch WHERE op = 'I'),
orph AS (SELECT * FROM ch WHERE op IN ('U', 'D') AND pk NOT IN (SELECT pk FROM known)),
app AS (SELECT * FROM ch WHERE pk IN (SELECT pk FROM known)),
last AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY pk ORDER BY changed_at DESC, change_id DESC) AS rn FROM app) WHERE rn = 1),
cur AS (
  SELECT pk, {_VALUES} FROM snap WHERE pk NOT IN (SELECT pk FROM last)
  UNION ALL SELECT pk, {_VALUES} FROM last WHERE op <> 'D'),
vers AS (
  SELECT pk, 'S' AS op, NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS valid_from, {_VALUES} FROM snap
  UNION ALL SELECT pk, op, change_id, changed_at, {_VALUES} FROM app),
num AS (
  SELECT *,
    row_number() OVER w AS version,
    lead(valid_from) OVER w AS valid_to,
    lag(op) OVER w AS prev_op,
    lag(national_id) OVER w AS prev_national_id,
    count(*) OVER (PARTITION BY pk) AS versions
  FROM vers WINDOW w AS (PARTITION BY pk ORDER BY valid_from NULLS FIRST, change_id NULLS FIRST))
"""
)

CUSTOMER_CURRENT_STATE_SQL = FEED_CTE + "SELECT * FROM cur"

CHANGE_ORPHANS_SQL = FEED_CTE + "SELECT change_id, pk, op, changed_at, received_at FROM orph"

OUT_OF_ORDER_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM customer_changes)
SELECT c.change_id, c.pk, c.op, c.changed_at, c.received_at,
       CAST(floor((epoch_us(c.received_at) - epoch_us(c.changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM ch c
WHERE EXISTS (SELECT 1 FROM ch o WHERE o.pk = c.pk AND o.changed_at > c.changed_at
              AND (o.received_at < c.received_at OR (o.received_at = c.received_at AND o.change_id < c.change_id)))"""

CUSTOMER_HISTORY_SQL = FEED_CTE + """
SELECT pk, version, op, change_id, valid_from, valid_to, name, national_id,
       (version = versions AND op <> 'D') AS is_current
FROM num"""

ID_OVERWRITES_SQL = FEED_CTE + """
SELECT change_id, pk, valid_from AS changed_at, prev_national_id AS old_national_id, national_id AS new_national_id
FROM num
WHERE op IN ('U', 'I') AND prev_op IS NOT NULL AND prev_op <> 'D'
  AND length(prev_national_id) >= 10 AND length(national_id) >= 10 AND prev_national_id <> national_id"""

ID_REPAIRS_FROM_FEED_SQL = FEED_CTE + """
SELECT s.pk, s.national_id AS old_national_id, c.national_id AS new_national_id, l.changed_at AS repaired_at
FROM snap s JOIN cur c USING (pk) JOIN last l USING (pk)
WHERE (s.national_id IS NULL OR length(s.national_id) < 10) AND length(c.national_id) >= 10"""

HOT_RECORDS_BY_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM customer_changes)
SELECT pk, count(*) AS changes, count(*) FILTER (WHERE op = 'D') AS deletes,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       row_number() OVER (ORDER BY count(*) DESC, pk) AS rank
FROM ch GROUP BY pk ORDER BY changes DESC, pk LIMIT 100"""

RECIPIENT_BACKLOG_DAILY_SQL = FEED_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(
  (SELECT min(CAST(changed_at AS DATE)) FROM ch)::TIMESTAMP,
  (SELECT max(CAST(changed_at AS DATE)) FROM ch)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
state AS (
  SELECT d.day, v.* FROM days d JOIN num v
    ON v.valid_from IS NULL OR v.valid_from < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY d.day, v.pk ORDER BY v.version DESC) = 1),
counts AS (
  SELECT day, customer_type, count(*) AS records,
         count(*) FILTER (WHERE national_id IS NULL OR length(national_id) < 10) AS backlog
  FROM state WHERE op <> 'D' AND customer_type IN (1, 3) GROUP BY day, customer_type)
SELECT g.day, g.customer_type, coalesce(c.records, 0) AS records, coalesce(c.backlog, 0) AS backlog
FROM (SELECT day, t AS customer_type FROM days, (VALUES (1), (3)) v(t)) g
LEFT JOIN counts c USING (day, customer_type)"""

# The corrected jobs over the current table, put in the place of ``customer_master``.
from idmend.plans import backfill_sql as _b


def _on_current(job_sql: str) -> str:
    return job_sql.replace("FROM customer_master", f"FROM ({CUSTOMER_CURRENT_STATE_SQL}) AS cur_master")


CURRENT_STATE_BACKFILL_SQL = (
    f"SELECT *, 'legal' AS job FROM ({_on_current(_b.LEGAL_BACKFILL_STRICT_SQL)})\n"
    f"UNION ALL SELECT *, 'natural' FROM ({_on_current(_b.NATURAL_BACKFILL_STRICT_SQL)})"
)

BACKFILL_DELTA_SQL = f"""
WITH b AS (SELECT * FROM ({_b.LEGAL_BACKFILL_STRICT_SQL}) UNION ALL SELECT * FROM ({_b.NATURAL_BACKFILL_STRICT_SQL})),
a AS ({CURRENT_STATE_BACKFILL_SQL}),
j AS (SELECT coalesce(b.pk, a.pk) AS pk, b.national_id AS before_national_id, b.stage AS before_stage,
             a.national_id AS after_national_id, a.stage AS after_stage
      FROM b FULL OUTER JOIN a ON a.pk = b.pk)
SELECT pk, CASE WHEN before_stage IS NULL THEN 'added' WHEN after_stage IS NULL THEN 'removed' ELSE 'changed' END AS change,
       before_national_id, before_stage, after_national_id, after_stage
FROM j WHERE before_stage IS NULL OR after_stage IS NULL
   OR before_national_id IS DISTINCT FROM after_national_id OR before_stage <> after_stage"""

STALE_ACCEPTED_REVIEWS_SQL = FEED_CTE + """,
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY pk, proposed_national_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM match_reviews) WHERE rn = 1)
SELECT l.pk, l.proposed_national_id, c.national_id AS current_national_id,
       CASE WHEN c.pk IS NULL THEN 'deleted_or_unknown' ELSE 'different_id' END AS state
FROM latest l LEFT JOIN cur c ON c.pk = l.pk
WHERE l.verdict = 'accepted' AND l.proposed_national_id IS NOT NULL
  AND (c.pk IS NULL OR (length(c.national_id) >= 10 AND c.national_id <> l.proposed_national_id))"""

CHANGES_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM customer_changes"

DAILY_CHANGE_COUNTS_SQL = """
SELECT CAST(changed_at AS DATE) AS day, op, count(*) AS changes, count(DISTINCT pk) AS records
FROM (SELECT DISTINCT * FROM customer_changes) GROUP BY ALL"""

REVIEWS_VS_LATER_REPAIRS_SQL = FEED_CTE + """,
state AS (SELECT pk, coalesce(valid_from, '-infinity'::TIMESTAMPTZ) AS since, valid_from, version,
                 CASE WHEN op <> 'D' AND length(national_id) >= 10 THEN national_id END AS id FROM num),
force AS (
  SELECT r.review_id, arg_max(coalesce(s.id, ''), s.version) AS id
  FROM match_reviews r JOIN state s ON s.pk = r.pk AND s.since <= r.reviewed_at GROUP BY ALL),
repair AS (
  SELECT r.review_id, arg_min(s.id, s.version) AS id, arg_min(s.valid_from, s.version) AS at
  FROM match_reviews r JOIN state s ON s.pk = r.pk AND s.since > r.reviewed_at AND s.id IS NOT NULL GROUP BY ALL)
SELECT r.review_id, r.pk, r.stage, r.verdict, r.reviewer, r.proposed_national_id, p.id AS source_national_id,
       p.at AS repaired_at, p.id = r.proposed_national_id AS matches
FROM match_reviews r JOIN repair p USING (review_id) LEFT JOIN force f USING (review_id)
WHERE r.proposed_national_id IS NOT NULL AND coalesce(f.id, '') = ''
"""
