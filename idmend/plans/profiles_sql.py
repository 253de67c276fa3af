"""The snapshot profiles restated in plain SQL (DuckDB dialect) over ``customer_master``.

They check the DataFrame queries on small tables.
"""

from __future__ import annotations

from idmend.functions.columns import WHITE_SPACE
from idmend.plans.backfill_sql import SNAPSHOT_CTE

_WS = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITE_SPACE) + "]"
_WITH = "WITH" + SNAPSHOT_CTE + ",\ncls2 AS (SELECT *, CASE WHEN national_id IS NULL THEN 'missing' WHEN length(national_id) < 10 THEN 'short' ELSE 'valid' END AS id_status FROM cls)\n"

CUSTOMER_SNAPSHOT_INGEST_SQL = "WITH" + SNAPSHOT_CTE + "\nSELECT * EXCLUDE (name_key, domestic) FROM cls"

CUSTOMER_QUARANTINE_SQL = """
WITH dist AS (SELECT DISTINCT * FROM customer_master)
SELECT pk, name, national_id, 'null_pk' AS reason FROM dist WHERE pk IS NULL
UNION ALL
SELECT pk, name, national_id, 'conflicting_pk' FROM dist
WHERE pk IN (SELECT pk FROM dist WHERE pk IS NOT NULL GROUP BY pk HAVING count(*) > 1)"""

CUSTOMER_CLASSIFY_SQL = _WITH + "SELECT pk, name_key, domestic, id_status FROM cls2"

ID_STATUS_PROFILE_SQL = _WITH + """
SELECT customer_type, domestic, id_status, count(DISTINCT pk) AS rows FROM cls2
GROUP BY customer_type, domestic, id_status"""

NON_DOMESTIC_CUSTOMERS_SQL = _WITH + """
SELECT pk, name, customer_type,
       CASE WHEN name IS NULL THEN 'null_name' WHEN name_key = '' THEN 'empty_key'
            WHEN starts_with(name_key, '?') THEN 'question_mark' ELSE 'latin_letter' END AS reason
FROM cls2 WHERE NOT domestic"""

NAME_KEY_SKEW_SQL = _WITH + """
SELECT name_key, count(DISTINCT pk) AS rows,
       sum(CASE WHEN id_status <> 'valid' THEN 1 ELSE 0 END) AS missing_or_short,
       count(DISTINCT customer_type) AS types
FROM cls2 WHERE domestic GROUP BY name_key ORDER BY rows DESC, name_key LIMIT 20"""

DONOR_CONFLICTS_SQL = _WITH + """
SELECT name_key, count(DISTINCT national_id) AS distinct_ids, count(*) AS donors,
       arg_min(national_id, pk) AS first_id
FROM cls2 WHERE domestic AND length(national_id) >= 10
GROUP BY name_key HAVING count(DISTINCT national_id) >= 2"""

_KEYS = [
    ("legal", 1, 3, "reg_place", "reg_no"),
    ("legal", 1, 4, "legal_account", "legal_bank"),
    ("natural", 3, 3, "cert_place", "cert_no"),
    ("natural", 3, 4, "natural_account", "natural_bank"),
]


def _roles(ctype: int) -> str:
    return f"""(SELECT *, CASE WHEN customer_type IS NOT DISTINCT FROM {ctype}
                   AND (national_id IS NULL OR length(national_id) < 10) THEN 'recipient' ELSE 'donor' END AS role
            FROM cls2 WHERE domestic)"""


SHARED_KEY_RECIPIENTS_SQL = _WITH + "\nUNION ALL\n".join(
    f"""SELECT '{p}' AS pipeline, {stage} AS stage, {a} AS part_a, {b} AS part_b,
       count(*) FILTER (WHERE role = 'recipient') AS recipients, count(*) FILTER (WHERE role = 'donor') AS donors
FROM {_roles(t)} WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}
HAVING count(*) FILTER (WHERE role = 'recipient') >= 2 AND count(*) FILTER (WHERE role = 'donor') >= 1"""
    for p, t, stage, a, b in _KEYS
)

EMPTY_KEY_LINKS_SQL = _WITH + "\nUNION ALL\n".join(
    f"""SELECT '{p}' AS pipeline, {stage} AS stage, r.pk, count(*) AS donors
FROM {_roles(t)} r JOIN {_roles(t)} d ON r.{a} = d.{a} AND r.{b} = d.{b}
WHERE r.role = 'recipient' AND d.role = 'donor' AND (r.{a} = '' OR r.{b} = '')
GROUP BY r.pk"""
    for p, t, stage, a, b in _KEYS
)

NAME_VARIANT_COLLISIONS_SQL = _WITH + f"""
SELECT folded_key, count(DISTINCT name_key) AS name_keys, count(DISTINCT pk) AS rows
FROM (SELECT *, regexp_replace(replace(replace(name_key, chr(1610), chr(1740)), chr(1603), chr(1705)),
                               '{_WS[:-1]}\\x{{200c}}\\x{{200b}}]', '', 'g') AS folded_key
      FROM cls2 WHERE domestic)
GROUP BY folded_key HAVING count(DISTINCT name_key) >= 2"""

ID_FORMAT_AUDIT_SQL = _WITH + f"""
SELECT customer_type,
       CASE WHEN national_id = '' THEN 'empty'
            WHEN regexp_full_match(national_id, '[0-9]+') THEN 'ascii_digits'
            WHEN regexp_full_match(national_id, '\\p{{Nd}}+') THEN 'other_digits'
            WHEN regexp_matches(national_id, '{_WS}') THEN 'has_space'
            ELSE 'other' END AS format,
       length(national_id) AS length, count(DISTINCT pk) AS rows
FROM cls2 WHERE national_id IS NOT NULL GROUP BY ALL"""

REPEATED_CUSTOMER_ROWS_SQL = """
SELECT c.pk, c.copies, d.distinct_rows
FROM (SELECT pk, count(*) AS copies FROM customer_master GROUP BY pk HAVING count(*) >= 2) c
JOIN (SELECT pk, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM customer_master) GROUP BY pk) d
  ON c.pk IS NOT DISTINCT FROM d.pk"""

BANK_NAME_VARIANTS_SQL = _WITH + f"""
SELECT folded, count(DISTINCT bank) AS variants, count(*) AS rows FROM (
  SELECT bank, regexp_replace(regexp_replace(replace(replace(bank, chr(1610), chr(1740)), chr(1603), chr(1705)),
                                             '^بانک ', ''), '^{_WS}+|{_WS}+$', '', 'g') AS folded
  FROM (SELECT legal_bank AS bank FROM cls2 UNION ALL SELECT natural_bank FROM cls2)
  WHERE bank IS NOT NULL AND bank <> '')
GROUP BY folded HAVING count(DISTINCT bank) >= 2"""

NATIONAL_ID_SHARED_BY_NAMES_SQL = _WITH + """
SELECT national_id, count(DISTINCT name_key) AS name_keys, count(DISTINCT pk) AS rows,
       count(DISTINCT customer_type) AS types
FROM cls2 WHERE domestic AND length(national_id) >= 10
GROUP BY national_id HAVING count(DISTINCT name_key) >= 2"""
