"""The second passes over recipients in plain SQL (DuckDB dialect), pair by pair, for the tests."""

from __future__ import annotations

from idmend.plans.backfill_sql import _FILLED, _LEGAL, _NATURAL, _ROLES, _STRICT, SNAPSHOT_CTE, _fill
from idmend.plans.profiles_sql import _WS


def _both_jobs(template: str) -> str:
    jobs = (("legal", _LEGAL), ("natural", _NATURAL))
    return "\nUNION ALL\n".join(f"SELECT * FROM ({_fill(template, params | {'job': job})})" for job, params in jobs)


# Short IDs against every donor linked by name, document or bank account.
SHORT_ID_BACKFILL_SQL = _both_jobs(
    f"""{_STRICT},
filled AS ({_FILLED}),
linked AS (
  SELECT r.pk, r.national_id AS short_id, d.pk AS dpk, d.national_id FROM rec r JOIN don d USING (name_key)
  UNION SELECT r.pk, r.national_id, d.pk, d.national_id FROM rec r JOIN don d USING ({{a3}}, {{b3}}) WHERE r.{{a3}} <> '' AND r.{{b3}} <> ''
  UNION SELECT r.pk, r.national_id, d.pk, d.national_id FROM rec r JOIN don d USING ({{a4}}, {{b4}}) WHERE r.{{a4}} <> '' AND r.{{b4}} <> ''),
complete AS (
  SELECT * FROM linked
  WHERE short_id <> '' AND length(national_id) >= 10
    AND (starts_with(national_id, short_id)
         OR national_id = repeat('0', (length(national_id) - length(short_id))::INTEGER) || short_id))
SELECT c.pk, '{{job}}' AS job, short_id, min(c.national_id) AS national_id, count(*) AS donors, any_value(f.national_id) AS cascade_national_id
FROM complete c LEFT JOIN filled f USING (pk) GROUP BY c.pk, short_id HAVING count(DISTINCT c.national_id) = 1"""
)


def _letters(column: str) -> str:
    return f"replace(replace({column}, chr(1610), chr(1740)), chr(1603), chr(1705))"


def _trimmed(value: str) -> str:
    return f"regexp_replace({value}, '^{_WS}+|{_WS}+$', '', 'g')"


_FOLDED = f"""* REPLACE (
    nullif(regexp_replace({_letters("name_key")}, '{_WS[:-1]}\\x{{200c}}\\x{{200b}}]', '', 'g'), '') AS name_key,
    {_trimmed(_letters("{a3}"))} AS {{a3}},
    {_trimmed(_letters("{b3}"))} AS {{b3}},
    {_trimmed(f"replace({_letters('{a4}')}, '-', '')")} AS {{a4}},
    {_trimmed(f"regexp_replace({_letters('{b4}')}, '^بانک ', '')")} AS {{b4}})"""

# The corrected stages once more, on what they left open and with folded keys.
FOLDED_KEY_BACKFILL_SQL = _both_jobs(
    f"""{_STRICT},
open AS (SELECT * FROM r4),
lenders AS (SELECT * FROM don)
SELECT *, '{{job}}' AS job FROM (
WITH rec AS (SELECT {_FOLDED} FROM open), don AS (SELECT {_FOLDED} FROM lenders){_STRICT.removeprefix("WITH" + SNAPSHOT_CTE + "," + _ROLES)}
{_FILLED})"""
)
