"""Late changes, chains of links and fills, deletes with values, and tables with other column names."""

from fixtures import change, customers
from pyspark.sql import functions as F

from idmend.operators.components import link_components
from idmend.plans import clusters, profiles, proposals
from idmend.schema import CHANGE_SCHEMA
from idmend.sources.customers import read_customers
from idmend.streaming import history
from idmend.streaming.apply import apply_change_stream
from idmend.streaming.daily_counts import maintain_daily_counts
from idmend.streaming.ingest import ingest_changes


def land(spark, landing, *rows):
    spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_changes_that_land_months_late_all_arrive(spark, tmp_path):
    landing, snapshot = str(tmp_path / "landing"), customers(spark, {"pk": 1, "name": "old"}, {"pk": 2, "name": "old"})
    paths = [str(tmp_path / x) for x in "abcdef"]

    def run():
        landed = ingest_changes(spark, landing, paths[0], paths[1])
        days = maintain_daily_counts(spark, landing, paths[2], paths[3])
        table = apply_change_stream(spark, snapshot, landing, paths[4], paths[5])
        return (
            sorted(r.change_id for r in landed.collect()),
            {(str(r.day), r.op): (r.changes, r.records) for r in days.collect()},
            {r.pk: r.name for r in table.collect()},
        )

    land(spark, landing, change(5, 1, 200, name="newest"), change(5, 1, 200, name="newest"), change(6, 3, 201, "I", name="third"))
    assert run()[0] == [5, 6]
    land(spark, landing, change(1, 1, 2, name="older"), change(2, 2, 2, name="second"), change(5, 1, 200, name="newest"))
    ids, days, names = run()
    assert ids == [1, 2, 5, 6]
    assert days == {("2024-01-03", "U"): (2, 2), ("2024-07-19", "U"): (1, 1), ("2024-07-20", "I"): (1, 1)}
    assert names == {1: "newest", 2: "second", 3: "third"}


def test_long_chain_is_one_component_in_few_rounds(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = link_components(chain.unionByName(spark.createDataFrame([(1000, 1001), (7, 7)], "a long, b long"))).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 400)} | {1001: 1000}


def test_cluster_keys_do_not_run_together(spark):
    rows = [
        {"pk": 1, "reg_place": "a\0b", "reg_no": "c"},
        {"pk": 2, "reg_place": "a", "reg_no": "b\0c"},
        {"pk": 3, "reg_place": "a", "reg_no": "b\0c"},
    ]
    found = clusters.clusters(spark, customers(spark, *rows)).collect()
    assert {r.pk: r.cluster_id for r in found} == {1: 1, 2: 2, 3: 2}


def test_fills_travel_along_a_chain(spark):
    """Record n shares its registration with one neighbour and its bank account with the other."""
    rows = [{"pk": 0, "name": "ن0", "customer_type": 1, "national_id": "12345678901", "legal_account": "0", "legal_bank": "b"}]
    for n in range(1, 5):
        bank, reg = (n - 1, n) if n % 2 else (n, n - 1)
        rows.append(
            {"pk": n, "name": f"ن{n}", "customer_type": 1, "legal_account": str(bank), "legal_bank": "b", "reg_place": "p", "reg_no": str(reg)}
        )
    found = proposals.fill_to_fixpoint(customers(spark, *rows)).collect()
    assert {r.pk: (r.round, r.national_id) for r in found} == {n: (n, "12345678901") for n in range(1, 5)}


def test_deleted_versions_have_no_values(spark, tmp_path):
    customers(spark, {"pk": 1, "name": "a", "national_id": "1"}).write.parquet(str(tmp_path / "customer_master.parquet"))
    rows = [change(1, 1, 3, "D", name="still here", national_id="1")]
    spark.createDataFrame(rows, CHANGE_SCHEMA).write.parquet(str(tmp_path / "customer_changes.parquet"))
    found = {r.op: r for r in history.customer_history(spark, str(tmp_path)).collect()}
    assert (found["S"].name, found["D"].name, found["D"].national_id) == ("a", None, None)


def test_digits_before_a_line_break_are_not_digits_only(spark, tmp_path):
    rows = [{"pk": 1, "national_id": "0123456789\n"}, {"pk": 2, "national_id": "0123456789"}]
    customers(spark, *rows).write.parquet(str(tmp_path / "customer_master.parquet"))
    found = {r.length: r.format for r in profiles.id_format_audit(spark, str(tmp_path)).collect()}
    assert found[10] == "ascii_digits" and found[11] != "ascii_digits"


def test_source_with_its_own_column_names(spark, tmp_path):
    table = customers(spark, {"pk": 4, "name": "n"})
    named = {c: c for c in table.columns} | {"pk": "Cust.Key", "name": "CustName"}
    table.withColumnsRenamed(named).write.parquet(str(tmp_path / "t"))
    assert read_customers(spark, str(tmp_path / "t"), named).collect() == table.collect()
