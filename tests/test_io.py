"""Round trips through the sinks keep nulls, empty strings, spaces, zeros and Persian text."""

from idmend.plans.proposals import EXPORT_SCHEMA, export_csv
from idmend.schema import CUSTOMER_SCHEMA, SchemaError, conform
from idmend.sources.customers import key_check

import pytest

# Made-up proposal rows with awkward values.
AWKWARD = [
    ("legal", 1, None, "code/shenaseMelli", 1),
    ("legal", 2, "", "shomare & nam bank", 4),
    ("natural", 3, " 0012345678 ", "shomare shenasname & mahale sodoor", 3),
    ("natural", 4, "۰۱۲۳۴۵۶۷۸۹", 'he said "hi", twice', 2),
    ("legal", 5, "0", "x,y\nz", 1),
]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, EXPORT_SCHEMA)
    back = export_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(AWKWARD, key=str)


def test_csv_export_refuses_the_null_marker(spark, tmp_path):
    df = spark.createDataFrame([("legal", 1, "\\N", "code/shenaseMelli", 1)], EXPORT_SCHEMA)
    with pytest.raises(ValueError):
        export_csv(df, str(tmp_path / "out"))


def test_key_check(spark):
    base = (None,) * 12
    rows = [
        (1, "a", "x") + base[1:],
        (1, "a", "x") + base[1:],
        (2, "b", "y") + base[1:],
        (2, "b", "z") + base[1:],
        (None, "c", "w") + base[1:],
        (3, "d", "v") + base[1:],
    ]
    checked = key_check(spark.createDataFrame(rows, CUSTOMER_SCHEMA))
    assert sorted(r.pk for r in checked.rows.collect()) == [1, 3]
    q = sorted(((r.pk, r.reason) for r in checked.quarantine.collect()), key=str)
    assert q == sorted([(2, "conflicting_pk"), (2, "conflicting_pk"), (None, "null_pk")], key=str)


def test_schema_check_rejects_numeric_ids(spark):
    df = spark.createDataFrame([(1, 123)], "pk bigint, national_id bigint")
    with pytest.raises(SchemaError):
        conform(df, CUSTOMER_SCHEMA)
