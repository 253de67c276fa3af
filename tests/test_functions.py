from idmend.functions import domestic, id_status, name_key

# Name key and domestic test on edge cases: letter variants, invisible spaces, anchoring.
NAME_CASES = [
    ("عل ی", "علی", True),
    ("علي", "علي", True),
    ("α‌β", "α‌β", True),
    (" Acme", " Acme", True),
    ("\tAcme", "\tAcme", True),
    (" Acme", "Acme", False),
    ("Aα", "Aα", False),
    ("A\nα", "A\nα", False),
    ("αA", "αA", True),
    ("Émile", "Émile", True),
    ("???", "???", False),
    ("؟", "؟", True),
    ("", "", False),
    (None, None, False),
]


def test_name_key_and_domestic(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAME_CASES], "name string")
    got = df.select(name_key("name").alias("k")).select("k", domestic("k").alias("d")).collect()
    assert [(r.k, r.d) for r in got] == [(k, d) for _, k, d in NAME_CASES]


def test_id_status_is_length_only(spark):
    cases = [(None, "missing"), ("", "short"), ("123456789", "short"), ("0000000000", "valid"), ("abcdefghij", "valid"), (" " * 10, "valid"), ("۰۱۲۳۴۵۶۷۸۹", "valid")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "national_id string")
    assert [r.s for r in df.select(id_status("national_id").alias("s")).collect()] == [s for _, s in cases]
