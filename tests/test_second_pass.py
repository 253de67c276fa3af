"""Second passes over recipients, on small tables made up for the tests and on the samples."""

import pytest
from fixtures import customers
from pyspark.sql import functions as F

from idmend.plans import second_pass
from idmend.plans.backfill import LEGAL
from idmend.plans.second_pass_sql import FOLDED_KEY_BACKFILL_SQL, SHORT_ID_BACKFILL_SQL
from tests.oracle import assert_same

ID, OTHER = "10000000001", "10000000002"


def save(spark, folder, *rows):
    customers(spark, *({"customer_type": 1} | r for r in rows)).write.parquet(str(folder / "customer_master.parquet"))
    return str(folder)


def test_spelling_variants_of_keys_match(spark, tmp_path):
    bank = {"legal_account": "12-3", "legal_bank": "بانك ملي"}
    data = save(
        spark,
        tmp_path,
        {"pk": 1, "name": "علي‌رضا", "national_id": ID} | bank,
        {"pk": 2, "name": "علی رضا"},
        {"pk": 3, "name": "ب", "legal_account": "123 ", "legal_bank": "ملی"},
        {"pk": 4, "name": "علي‌رضا"},
        {"pk": 5, "name": "پ", "national_id": OTHER, "reg_place": " ", "reg_no": "1"},
        {"pk": 6, "name": "ت", "reg_place": " ", "reg_no": "1"},
        {"pk": 7, "name": "ث", "reg_place": None, "reg_no": "1"},
    )
    found = {r.pk: (r.national_id, r.stage, r.job) for r in second_pass.folded_key_backfill(spark, data).collect()}
    # Record 4 matches as it is spelled, so the first pass fills it; blank places match nothing.
    assert found == {2: (ID, 1, "legal"), 3: (ID, 4, "legal")}


def test_cluster_and_rules_are_compared(spark, tmp_path):
    reg = {"reg_place": "p", "reg_no": "1"}
    data = save(
        spark,
        tmp_path,
        {"pk": 1, "name": "الف", "national_id": ID} | reg,
        {"pk": 2, "name": "ب"} | reg,
        {"pk": 3, "name": "پ", "national_id": OTHER},
        {"pk": 4, "name": "پ"} | reg,
        {"pk": 5, "name": "پ"},
        {"pk": 6, "name": "ت", "personal_code": "1234567890"} | reg,
        {"pk": 7, "name": "ث", "personal_code": "1234567890"},
        {"pk": 8, "name": "ج"},
    )
    found = {r.pk: r.outcome for r in second_pass.cluster_backfill_strict_compare(spark, data).collect()}
    assert found == {2: "same", 4: "different", 5: "cascade_only", 6: "same", 7: "cluster_only", 8: "none"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equal_to_the_search_of_all_pairs(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_same(second_pass.short_id_backfill(spark, data), data, SHORT_ID_BACKFILL_SQL)
    assert_same(second_pass.folded_key_backfill(spark, data), data, FOLDED_KEY_BACKFILL_SQL)


def test_short_id_needs_one_completion(spark, tmp_path):
    bank = {"legal_account": "1", "legal_bank": "b"}
    data = save(
        spark,
        tmp_path,
        {"pk": 1, "name": "الف", "national_id": "00123456789"} | bank,
        {"pk": 2, "name": "الف", "national_id": "00123456789"},
        {"pk": 3, "name": "الف", "national_id": "12345678901"},
        {"pk": 4, "name": "الف", "national_id": "123456789"} | bank,
        {"pk": 5, "name": "الف", "national_id": "0012"} | bank,
        {"pk": 6, "name": "الف", "national_id": "0123456789"},
        {"pk": 7, "name": "ب", "national_id": "123456789"} | bank,
    )
    found = {r.pk: (r.national_id, r.donors) for r in second_pass.short_id_backfill(spark, data).collect()}
    assert found == {5: ("00123456789", 2), 7: ("00123456789", 1)}


def test_only_ids_linked_to_a_short_one_are_spelled_in_short(spark):
    made = customers(spark, *({"pk": i, "national_id": f"{10000000000 + i}"} for i in range(50)))
    lenders = made.withColumn("name_key", F.concat(F.lit("n"), "pk"))
    link = second_pass._links(LEGAL, 1)[0]
    keyed = lenders.filter("pk = 7").select(link.alias("link"))
    found = second_pass.short_forms(keyed, lenders, LEGAL)
    assert {r.national_id for r in found.collect()} == {"10000000007"}
