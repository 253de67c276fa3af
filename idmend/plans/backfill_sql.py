"""The backfill jobs restated in plain SQL (DuckDB dialect) over the raw tables.

These statements check the Spark jobs on small tables: they build every candidate pair and
then pick, the slow way, so they share no shortcut with the DataFrame code. Each is a
complete query over a view named ``customer_master``.
"""

from __future__ import annotations

# The checked snapshot (one row per pk, exact repeats collapsed, conflicting pks dropped)
# with the name key and the domestic test.
SNAPSHOT_CTE = """
dist AS (SELECT DISTINCT * FROM customer_master WHERE pk IS NOT NULL),
snap AS (SELECT * FROM dist WHERE pk IN (SELECT pk FROM dist GROUP BY pk HAVING count(*) = 1)),
cls AS (
  SELECT *, replace(name, ' ', '') AS name_key,
         coalesce(regexp_matches(replace(name, ' ', ''), '^[^a-zA-Z?]'), false) AS domestic
  FROM snap)"""

_ROLES = """
rec AS (
  SELECT *, national_id IS NOT NULL AS short FROM cls
  WHERE domestic AND customer_type IS NOT DISTINCT FROM {ctype}
    AND (national_id IS NULL OR length(national_id) < 10)),
don AS (SELECT * FROM cls WHERE domestic AND pk NOT IN (SELECT pk FROM rec))"""

_COMPAT_KEY_STAGE = """
p{n} AS (
  SELECT r.pk AS rpk, r.short, r.{a} AS ka, r.{b} AS kb, d.pk AS dpk, d.national_id AS dnid
  FROM r{m} r JOIN don d ON r.{a} = d.{a} AND r.{b} = d.{b}),
s{n} AS (
  SELECT f.rpk AS pk, v.nid AS national_id
  FROM (SELECT ka, kb, rpk FROM (
          SELECT ka, kb, rpk, row_number() OVER (PARTITION BY ka, kb ORDER BY short, rpk) AS rn
          FROM (SELECT DISTINCT ka, kb, rpk, short FROM p{n})) WHERE rn = 1) f
  JOIN (SELECT ka, kb, arg_min(dnid, dpk) FILTER (WHERE dnid IS NOT NULL) AS nid
        FROM p{n} GROUP BY ka, kb) v USING (ka, kb)),
r{n} AS (SELECT * FROM r{m} WHERE pk NOT IN (SELECT pk FROM s{n}))"""

_COMPAT = (
    "WITH"
    + SNAPSHOT_CTE
    + ","
    + _ROLES
    + """,
s1 AS (
  SELECT r.pk, arg_min(d.national_id, d.pk) AS national_id
  FROM rec r JOIN don d ON r.name_key = d.name_key
  WHERE d.national_id IS NOT NULL AND d.national_id <> ''
  GROUP BY r.pk),
r1 AS (SELECT * FROM rec WHERE pk NOT IN (SELECT pk FROM s1)),
s2 AS (
  SELECT r.pk, r.national_id
  FROM r1 r JOIN (SELECT DISTINCT name_key, personal_code FROM don
                  WHERE personal_code IS NOT NULL AND personal_code <> '') d
    ON r.name_key = d.name_key),
r2 AS (SELECT * FROM r1 WHERE pk NOT IN (SELECT pk FROM s2)),"""
    + _COMPAT_KEY_STAGE.replace("{n}", "3").replace("{m}", "2").replace("{a}", "{a3}").replace("{b}", "{b3}")
    + ","
    + _COMPAT_KEY_STAGE.replace("{n}", "4").replace("{m}", "3").replace("{a}", "{a4}").replace("{b}", "{b4}")
)

_STRICT_KEY_STAGE = """
s{n} AS (
  SELECT r.pk, arg_min(d.national_id, d.pk) AS national_id, min(d.pk) AS donor_pk
  FROM r{m} r JOIN don d ON r.{a} = d.{a} AND r.{b} = d.{b}
  WHERE r.{a} <> '' AND r.{b} <> '' AND length(d.national_id) >= 10
  GROUP BY r.pk),
r{n} AS (SELECT * FROM r{m} WHERE pk NOT IN (SELECT pk FROM s{n}))"""

_STRICT = (
    "WITH"
    + SNAPSHOT_CTE
    + ","
    + _ROLES
    + """,
s1 AS (
  SELECT r.pk, arg_min(d.national_id, d.pk) AS national_id, min(d.pk) AS donor_pk
  FROM rec r JOIN don d ON r.name_key = d.name_key
  WHERE length(d.national_id) >= 10
  GROUP BY r.pk),
r1 AS (SELECT * FROM rec WHERE pk NOT IN (SELECT pk FROM s1)),
s2 AS (
  SELECT r.pk, arg_min(d.personal_code, d.pk) AS national_id, min(d.pk) AS donor_pk
  FROM r1 r JOIN don d ON r.name_key = d.name_key
  WHERE length(d.personal_code) >= 10
  GROUP BY r.pk),
r2 AS (SELECT * FROM r1 WHERE pk NOT IN (SELECT pk FROM s2)),"""
    + _STRICT_KEY_STAGE.replace("{n}", "3").replace("{m}", "2").replace("{a}", "{a3}").replace("{b}", "{b3}")
    + ","
    + _STRICT_KEY_STAGE.replace("{n}", "4").replace("{m}", "3").replace("{a}", "{a4}").replace("{b}", "{b4}")
)

_FILLED = """
SELECT pk, national_id, 'code/shenaseMelli' AS how, 1 AS stage FROM s1
UNION ALL SELECT pk, national_id, 'code/shenaseMelli', 2 FROM s2
UNION ALL SELECT pk, national_id, '{label3}', 3 FROM s3
UNION ALL SELECT pk, national_id, 'shomare & nam bank', 4 FROM s4"""

_UNRESOLVED = """
SELECT pk, national_id, CASE WHEN national_id IS NULL THEN 'missing' ELSE 'short' END AS reason FROM r4"""

_LEGAL = dict(ctype=1, a3="reg_place", b3="reg_no", a4="legal_account", b4="legal_bank", label3="shomare & mahale sabt")
_NATURAL = dict(
    ctype=3, a3="cert_place", b3="cert_no", a4="natural_account", b4="natural_bank", label3="shomare shenasname & mahale sodoor"
)


def _fill(template: str, params: dict) -> str:
    out = template
    for k, v in params.items():
        out = out.replace("{" + k + "}", str(v))
    return out


# Company job, reference mode: every proposal row.
LEGAL_BACKFILL_SQL = _fill(_COMPAT + _FILLED, _LEGAL)
# Person job, reference mode.
NATURAL_BACKFILL_SQL = _fill(_COMPAT + _FILLED, _NATURAL)
# Company job, corrected mode.
LEGAL_BACKFILL_STRICT_SQL = _fill(_STRICT + _FILLED, _LEGAL)
# Person job, corrected mode.
NATURAL_BACKFILL_STRICT_SQL = _fill(_STRICT + _FILLED, _NATURAL)
# Recipients the reference-mode jobs leave unresolved.
LEGAL_UNRESOLVED_SQL = _fill(_COMPAT + _UNRESOLVED, _LEGAL)
NATURAL_UNRESOLVED_SQL = _fill(_COMPAT + _UNRESOLVED, _NATURAL)


def stage_sql(job_sql: str, stage: int) -> str:
    """The rows of one stage of a job, as ``pk, national_id, how``."""
    return f"SELECT pk, national_id, how FROM ({job_sql}) WHERE stage = {stage}"

_COMBOS = """(SELECT * FROM (VALUES ('legal', 'compat'), ('legal', 'strict'), ('natural', 'compat'), ('natural', 'strict')) t(pipeline, mode))"""


def _tagged(kind: str) -> str:
    jobs = [
        ("legal", "compat", LEGAL_BACKFILL_SQL, LEGAL_UNRESOLVED_SQL),
        ("legal", "strict", LEGAL_BACKFILL_STRICT_SQL, _fill(_STRICT + _UNRESOLVED, _LEGAL)),
        ("natural", "compat", NATURAL_BACKFILL_SQL, NATURAL_UNRESOLVED_SQL),
        ("natural", "strict", NATURAL_BACKFILL_STRICT_SQL, _fill(_STRICT + _UNRESOLVED, _NATURAL)),
    ]
    index = 2 if kind == "filled" else 3
    return "\nUNION ALL\n".join(f"SELECT '{j[0]}' AS pipeline, '{j[1]}' AS mode, * FROM ({j[index]})" for j in jobs)


# Unresolved recipients per job and mode.
BACKFILL_UNRESOLVED_COUNTS_SQL = f"""
SELECT c.pipeline, c.mode, coalesce(u.n, 0) AS unresolved
FROM {_COMBOS} c LEFT JOIN (SELECT pipeline, mode, count(DISTINCT pk) AS n FROM ({_tagged('unresolved')}) GROUP BY ALL) u
USING (pipeline, mode)"""

# Proposal rows, distinct pks and null or empty fills per job, mode and stage.
BACKFILL_STAGE_SUMMARY_SQL = f"""
SELECT c.pipeline, c.mode, s.stage, coalesce(f.filled_rows, 0) AS filled_rows,
       coalesce(f.distinct_pks, 0) AS distinct_pks, coalesce(f.null_fills, 0) AS null_fills
FROM {_COMBOS} c CROSS JOIN (SELECT * FROM range(1, 5) r(stage)) s
LEFT JOIN (SELECT pipeline, mode, stage, count(*) AS filled_rows, count(DISTINCT pk) AS distinct_pks,
                  count(*) FILTER (WHERE national_id IS NULL OR national_id = '') AS null_fills
           FROM ({_tagged('filled')}) GROUP BY ALL) f
  ON f.pipeline = c.pipeline AND f.mode = c.mode AND f.stage = s.stage"""

_RECIPIENT_SETS = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS pipeline, '{m}' AS mode, pk FROM (" + _fill("WITH" + SNAPSHOT_CTE + "," + _ROLES + " SELECT pk FROM rec", prm) + ")"
    for p, prm in (("legal", _LEGAL), ("natural", _NATURAL))
    for m in ("compat", "strict")
)

# Share of recipients each job and mode fills with a qualifying ID.
FILL_RATE_BY_TYPE_SQL = f"""
SELECT c.pipeline, c.mode, coalesce(r.n, 0) AS recipients, coalesce(f.n, 0) AS filled,
       CASE WHEN coalesce(r.n, 0) > 0 THEN coalesce(f.n, 0) / r.n END AS rate
FROM {_COMBOS} c
LEFT JOIN (SELECT pipeline, mode, count(DISTINCT pk) AS n FROM ({_RECIPIENT_SETS}) GROUP BY ALL) r USING (pipeline, mode)
LEFT JOIN (SELECT pipeline, mode, count(DISTINCT pk) AS n FROM ({_tagged('filled')})
           WHERE length(national_id) >= 10 GROUP BY ALL) f USING (pipeline, mode)"""

_RANKED = """
SELECT pk, national_id, CASE WHEN short THEN 'short' ELSE 'missing' END AS reason,
       row_number() OVER (ORDER BY short, pk) AS rank FROM rec"""

# Recipients in the order the cascade serves them.
LEGAL_RECIPIENTS_SQL = _fill("WITH" + SNAPSHOT_CTE + "," + _ROLES + _RANKED, _LEGAL)
NATURAL_RECIPIENTS_SQL = _fill("WITH" + SNAPSHOT_CTE + "," + _ROLES + _RANKED, _NATURAL)

# Donor records of each job.
LEGAL_DONORS_SQL = _fill("WITH" + SNAPSHOT_CTE + "," + _ROLES + " SELECT pk, name_key FROM don", _LEGAL)
NATURAL_DONORS_SQL = _fill("WITH" + SNAPSHOT_CTE + "," + _ROLES + " SELECT pk, name_key FROM don", _NATURAL)


_LINEAGE = """
SELECT s.pk, '{job}' AS job, s.stage, s.national_id, s.donor_pk, c.customer_type AS donor_type,
       (c.customer_type IS NULL OR c.customer_type <> {ctype}) AS cross_type
FROM (SELECT *, 1 AS stage FROM s1 UNION ALL SELECT *, 2 FROM s2 UNION ALL SELECT *, 3 FROM s3
      UNION ALL SELECT *, 4 FROM s4) s
JOIN cls c ON c.pk = s.donor_pk"""

# Each corrected proposal with its donor record.
PROPOSAL_DONOR_LINEAGE_SQL = (
    "SELECT * FROM (" + _fill(_STRICT + _LINEAGE.replace("{job}", "legal"), _LEGAL) + ")"
    + "\nUNION ALL\n"
    + "SELECT * FROM (" + _fill(_STRICT + _LINEAGE.replace("{job}", "natural"), _NATURAL) + ")"
)

_ALONE = """
c1 AS (SELECT r.pk, arg_min(d.national_id, d.pk) AS national_id FROM rec r JOIN don d ON r.name_key = d.name_key
       WHERE length(d.national_id) >= 10 GROUP BY r.pk),
c2 AS (SELECT r.pk, arg_min(d.personal_code, d.pk) AS national_id FROM rec r JOIN don d ON r.name_key = d.name_key
       WHERE length(d.personal_code) >= 10 GROUP BY r.pk),
c3 AS (SELECT r.pk, arg_min(d.national_id, d.pk) AS national_id FROM rec r JOIN don d ON r.{a3} = d.{a3} AND r.{b3} = d.{b3}
       WHERE r.{a3} <> '' AND r.{b3} <> '' AND length(d.national_id) >= 10 GROUP BY r.pk),
c4 AS (SELECT r.pk, arg_min(d.national_id, d.pk) AS national_id FROM rec r JOIN don d ON r.{a4} = d.{a4} AND r.{b4} = d.{b4}
       WHERE r.{a4} <> '' AND r.{b4} <> '' AND length(d.national_id) >= 10 GROUP BY r.pk)
SELECT '{job}' AS pipeline, 1 AS stage, pk, national_id FROM c1 UNION ALL SELECT '{job}', 2, pk, national_id FROM c2
UNION ALL SELECT '{job}', 3, pk, national_id FROM c3 UNION ALL SELECT '{job}', 4, pk, national_id FROM c4"""

# What each corrected rule alone would propose for every recipient.
RULE_CANDIDATES_SQL = (
    "SELECT * FROM (" + _fill("WITH" + SNAPSHOT_CTE + "," + _ROLES + "," + _ALONE.replace("{job}", "legal"), _LEGAL) + ")"
    + "\nUNION ALL\n"
    + "SELECT * FROM (" + _fill("WITH" + SNAPSHOT_CTE + "," + _ROLES + "," + _ALONE.replace("{job}", "natural"), _NATURAL) + ")"
)

RULE_DISAGREEMENTS_SQL = f"""
SELECT pipeline, pk, count(DISTINCT national_id) AS distinct_ids, list_sort(list(stage)) AS stages,
       arg_min(national_id, stage) AS cascade_id
FROM ({RULE_CANDIDATES_SQL}) GROUP BY pipeline, pk HAVING count(DISTINCT national_id) >= 2"""

_COMPAT_ONE = "SELECT pk, min(stage) AS stage, min(national_id) AS national_id FROM ({sql}) GROUP BY pk"

# Recipients whose outcome differs between the two modes.
BACKFILL_MODE_DIFF_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{job}' AS pipeline, coalesce(c.pk, s.pk) AS pk, c.stage AS compat_stage, c.national_id AS compat_id,
       s.stage AS strict_stage, s.national_id AS strict_id
FROM ({_COMPAT_ONE.format(sql=compat)}) c FULL OUTER JOIN ({strict}) s ON c.pk = s.pk
WHERE c.stage IS DISTINCT FROM s.stage OR c.national_id IS DISTINCT FROM s.national_id"""
    for job, compat, strict in (
        ("legal", LEGAL_BACKFILL_SQL, LEGAL_BACKFILL_STRICT_SQL),
        ("natural", NATURAL_BACKFILL_SQL, NATURAL_BACKFILL_STRICT_SQL),
    )
)

# The corrected proposals of both jobs with a pipeline column.
CORRECTED_PROPOSALS_SQL = (
    f"SELECT 'legal' AS pipeline, pk, national_id, how, stage FROM ({LEGAL_BACKFILL_STRICT_SQL})\n"
    f"UNION ALL SELECT 'natural', pk, national_id, how, stage FROM ({NATURAL_BACKFILL_STRICT_SQL})"
)

# The snapshot with the corrected proposals written in.
APPLY_BACKFILL_UPSERT_SQL = (
    "WITH"
    + SNAPSHOT_CTE
    + f""",
p AS ({CORRECTED_PROPOSALS_SQL})
SELECT s.pk, s.name, s.customer_type, coalesce(p.national_id, s.national_id) AS national_id, p.pk IS NOT NULL AS backfilled
FROM snap s LEFT JOIN p ON p.pk = s.pk"""
)

# Corrected jobs, one known ID hidden at a time: the rule that fills it and what it gives.
_HIDDEN_ID = (
    "WITH"
    + SNAPSHOT_CTE
    + ","
    + _ROLES
    + """,
tested AS (SELECT * FROM don WHERE customer_type IS NOT DISTINCT FROM {ctype} AND length(national_id) >= 10),
offers AS (
  SELECT t.pk, 1 AS stage, d.pk AS dpk, d.national_id AS value FROM tested t JOIN don d USING (name_key)
  UNION ALL SELECT t.pk, 2, d.pk, d.personal_code FROM tested t JOIN don d USING (name_key)
  UNION ALL SELECT t.pk, 3, d.pk, d.national_id FROM tested t JOIN don d USING ({a3}, {b3}) WHERE t.{a3} <> '' AND t.{b3} <> ''
  UNION ALL SELECT t.pk, 4, d.pk, d.national_id FROM tested t JOIN don d USING ({a4}, {b4}) WHERE t.{a4} <> '' AND t.{b4} <> ''),
best AS (SELECT pk, min((stage, dpk, value)) AS b FROM offers WHERE dpk <> pk AND length(value) >= 10 GROUP BY pk)
SELECT pk, '{job}' AS job, coalesce(b[1], 0) AS stage, b[3] = t.national_id AS correct FROM tested t LEFT JOIN best USING (pk)"""
)

BACKFILL_ACCURACY_BY_RULE_SQL = f"""
WITH tests AS (
  SELECT * FROM ({_fill(_HIDDEN_ID, _LEGAL | {"job": "legal"})})
  UNION ALL SELECT * FROM ({_fill(_HIDDEN_ID, _NATURAL | {"job": "natural"})}))
SELECT job, stage::INTEGER AS stage, count(pk) AS records, count(*) FILTER (correct) AS correct,
       CASE WHEN stage > 0 AND count(pk) > 0 THEN count_if(correct) / count(pk) END AS precision
FROM (SELECT unnest(['legal', 'natural']) AS job) CROSS JOIN (SELECT unnest(range(5)) AS stage) LEFT JOIN tests USING (job, stage)
GROUP BY job, stage"""

_GRAMS = "CASE WHEN length({k}) < 3 THEN [{k}] ELSE list_distinct([substring({k}, i::INTEGER, 3) FOR i IN range(1, length({k}) - 1)]) END"

# Open recipients of both corrected jobs against all donors with an ID, name by name.
SIMILAR_NAME_BACKFILL_SQL = f"""
WITH{SNAPSHOT_CTE},
open AS (
  SELECT * FROM ({_fill(_STRICT + " SELECT pk, 'legal' AS job, name_key FROM r4", _LEGAL)})
  UNION ALL SELECT * FROM ({_fill(_STRICT + " SELECT pk, 'natural' AS job, name_key FROM r4", _NATURAL)})),
donor AS (
  SELECT name_key, arg_min(national_id, pk) AS national_id, min(pk) AS donor_pk FROM cls
  WHERE domestic AND length(national_id) >= 10 GROUP BY name_key),
a AS (SELECT name_key, {_GRAMS.format(k="name_key")} AS g FROM (SELECT DISTINCT name_key FROM open)),
b AS (SELECT *, {_GRAMS.format(k="name_key")} AS g FROM donor),
pairs AS (
  SELECT a.name_key, b.national_id, b.donor_pk,
         len(list_intersect(a.g, b.g)) / (len(a.g) + len(b.g) - len(list_intersect(a.g, b.g))) AS similarity
  FROM a JOIN b ON len(a.g) >= 0.8 * len(b.g) AND len(b.g) >= 0.8 * len(a.g)),
best AS (SELECT name_key, min((-similarity, donor_pk, national_id)) AS m FROM pairs WHERE similarity >= 0.8 GROUP BY name_key)
SELECT pk, job, m[3] AS national_id, m[2] AS donor_pk, -m[1] AS similarity FROM open JOIN best USING (name_key)"""
