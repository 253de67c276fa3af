"""The review-log queries restated in plain SQL (DuckDB dialect), to check the DataFrame code."""

from __future__ import annotations

from idmend.plans import backfill_sql

_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY pk, proposed_national_id) AS reviews,
           row_number() OVER (PARTITION BY pk, proposed_national_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM match_reviews) WHERE rn = 1)"""

LATEST_REVIEW_VERDICTS_SQL = f"""WITH {_LATEST}
SELECT pk, proposed_national_id, verdict, how, stage, reviewer, reviewed_at, reviews FROM latest"""

REVIEW_ACCEPTANCE_BY_RULE_SQL = f"""WITH {_LATEST}
SELECT how, stage, count(*) FILTER (WHERE verdict IN ('accepted', 'rejected')) AS decided,
       count(*) FILTER (WHERE verdict = 'accepted') AS accepted,
       count(*) FILTER (WHERE verdict = 'deferred') AS deferred,
       CASE WHEN count(*) FILTER (WHERE verdict IN ('accepted', 'rejected')) > 0
            THEN (count(*) FILTER (WHERE verdict = 'accepted'))::DOUBLE
                 / count(*) FILTER (WHERE verdict IN ('accepted', 'rejected')) END AS rate
FROM latest GROUP BY how, stage"""

REVIEWER_ACTIVITY_SQL = f"""WITH {_LATEST}
SELECT r.reviewer, count(*) AS reviews,
       count(*) FILTER (WHERE r.verdict = 'accepted') AS accepted,
       count(*) FILTER (WHERE r.verdict = 'rejected') AS rejected,
       count(*) FILTER (WHERE r.verdict = 'deferred') AS deferred,
       count(*) FILTER (WHERE r.verdict <> l.verdict) AS overturned,
       min(r.reviewed_at) AS first_at, max(r.reviewed_at) AS last_at
FROM match_reviews r JOIN latest l
  ON r.pk = l.pk AND r.proposed_national_id IS NOT DISTINCT FROM l.proposed_national_id
GROUP BY r.reviewer"""

REVIEW_FLIPS_SQL = """
SELECT pk, proposed_national_id, count(*) AS reviews,
       arg_min(verdict, (reviewed_at, review_id)) AS first_verdict,
       arg_max(verdict, (reviewed_at, review_id)) AS last_verdict,
       count(DISTINCT reviewer) AS reviewers
FROM match_reviews GROUP BY pk, proposed_national_id HAVING count(DISTINCT verdict) >= 2"""

_PROPOSALS = f"""
proposals AS (
  SELECT 'legal' AS pipeline, * FROM ({backfill_sql.LEGAL_BACKFILL_STRICT_SQL})
  UNION ALL SELECT 'natural', * FROM ({backfill_sql.NATURAL_BACKFILL_STRICT_SQL}))"""

UNREVIEWED_PROPOSALS_SQL = f"""WITH {_PROPOSALS}
SELECT pipeline, pk, national_id, how, stage FROM proposals p
WHERE NOT EXISTS (SELECT 1 FROM match_reviews r
                  WHERE r.pk = p.pk AND r.proposed_national_id IS NOT DISTINCT FROM p.national_id)"""

BACKFILL_MINUS_REJECTED_SQL = f"""WITH {_PROPOSALS}, {_LATEST}
SELECT p.pipeline, p.pk, p.national_id, p.stage, coalesce(l.verdict, 'unreviewed') AS review_state
FROM proposals p LEFT JOIN latest l ON l.pk = p.pk AND l.proposed_national_id IS NOT DISTINCT FROM p.national_id
WHERE coalesce(l.verdict, 'unreviewed') <> 'rejected'"""

APPLY_ACCEPTED_FILLS_SQL = (
    "WITH"
    + backfill_sql.SNAPSHOT_CTE
    + f""", {_LATEST},
acc AS (SELECT pk, arg_max(proposed_national_id, (reviewed_at, review_id)) AS aid FROM latest
        WHERE verdict = 'accepted' AND proposed_national_id IS NOT NULL GROUP BY pk)
SELECT s.pk,
       CASE WHEN a.aid IS NOT NULL AND (s.national_id IS NULL OR length(s.national_id) < 10) THEN a.aid ELSE s.national_id END AS national_id,
       coalesce(a.aid IS NOT NULL AND (s.national_id IS NULL OR length(s.national_id) < 10), false) AS applied
FROM snap s LEFT JOIN acc a USING (pk)"""
)

REVIEW_LOG_INGEST_SQL = (
    "WITH"
    + backfill_sql.SNAPSHOT_CTE
    + """
SELECT review_id, pk, proposed_national_id, how, stage, verdict, reviewer, reviewed_at FROM match_reviews
WHERE verdict IN ('accepted', 'rejected', 'deferred') AND stage BETWEEN 1 AND 4
  AND ((stage IN (1, 2) AND how = 'code/shenaseMelli')
       OR (stage = 3 AND how IN ('shomare & mahale sabt', 'shomare shenasname & mahale sodoor'))
       OR (stage = 4 AND how = 'shomare & nam bank'))
  AND pk IN (SELECT pk FROM snap)"""
)

REVIEW_AGREEMENT_SQL = f"""WITH {_PROPOSALS}, {_LATEST}
SELECT l.stage, l.verdict,
       CASE WHEN p.national_id IS NULL THEN 'none' WHEN p.national_id = l.proposed_national_id THEN 'same'
            ELSE 'different' END AS outcome,
       count(*) AS groups
FROM latest l LEFT JOIN proposals p ON p.pk = l.pk
WHERE l.verdict IN ('accepted', 'rejected') GROUP BY ALL"""
