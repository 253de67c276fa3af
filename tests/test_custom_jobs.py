"""Custom cascades, change delays and the review queue on small tables worked out by hand."""

import datetime as dt

from fixtures import change, customers

from idmend.plans import learn, proposals, sketches
from idmend.schema import CHANGE_SCHEMA, REVIEW_SCHEMA

FIRST, SECOND = "11111111111", "22222222222"


def save_customers(spark, folder, *rows):
    customers(spark, *rows).write.parquet(f"{folder}/customer_master.parquet")


def test_rules_apply_in_the_order_given(spark, tmp_path):
    bank, registration = {"legal_account": "A", "legal_bank": "B"}, {"reg_place": "P", "reg_no": "R"}
    save_customers(
        spark,
        tmp_path,
        {"pk": 1, "name": "ا", "customer_type": 1, "national_id": FIRST} | bank,
        {"pk": 2, "name": "ب", "customer_type": 1, "national_id": SECOND} | registration,
        {"pk": 3, "name": "ب", "customer_type": 1} | bank | registration,
        {"pk": 4, "name": "ا", "customer_type": 1, "national_id": "12"} | registration,
        {"pk": 5, "name": "ب", "customer_type": 1},
        {"pk": 6, "name": "پ", "customer_type": 1, "legal_account": "A"},
        {"pk": 7, "name": "ا", "customer_type": 3},
    )
    found = proposals.custom_rule_cascade(spark, str(tmp_path)).collect()
    assert {r.pk: (r.stage, r.national_id) for r in found} == {3: (1, FIRST), 4: (2, SECOND), 5: (3, SECOND)}


def test_personal_codes_are_filled_from_matches(spark, tmp_path):
    certificate = {"cert_place": "P", "cert_no": "7"}
    save_customers(
        spark,
        tmp_path,
        {"pk": 1, "name": "ا", "customer_type": 3, "personal_code": "1234567890"},
        {"pk": 2, "name": "ب", "customer_type": 3, "personal_code": "0987654321"} | certificate,
        {"pk": 3, "name": " ا ", "customer_type": 3, "national_id": "5555555555"} | certificate,
        {"pk": 4, "name": "پ", "customer_type": 3, "personal_code": "12"} | certificate,
        {"pk": 5, "name": "ت", "customer_type": 3},
    )
    found = proposals.natural_personal_code_backfill(spark, str(tmp_path)).collect()
    assert {r.pk: (r.stage, r.personal_code) for r in found} == {3: (1, "1234567890"), 4: (2, "0987654321")}


def test_delays_are_counted_per_operation(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    rows = [change(i, i, 0, received_at=start + dt.timedelta(seconds=i)) for i in range(1, 101)]
    rows.append(change(101, 1, 0, "D", received_at=start + dt.timedelta(days=90)))
    spark.createDataFrame(rows, CHANGE_SCHEMA).write.parquet(f"{tmp_path}/customer_changes.parquet")
    found = {r.op: tuple(r)[1:] for r in sketches.approx_change_delay_quantiles(spark, str(tmp_path)).collect()}
    assert found == {"U": (100, 100.0, 50.0, 95.0, 99.0), "D": (1, 7776000.0, 7776000.0, 7776000.0, 7776000.0)}


def test_queue_holds_unreviewed_proposals_with_learned_scores(spark, tmp_path):
    """Reviewers accepted the identifier that the name's donor has, and rejected one that nobody has."""
    named = {"name": "ا", "customer_type": 1}
    save_customers(spark, tmp_path, {"pk": 1, "national_id": FIRST} | named, *({"pk": i} | named for i in range(2, 32)))
    reviews = []
    for pk in range(2, 30):
        accepted = pk % 2 == 0
        held = {
            "review_id": pk,
            "pk": pk,
            "proposed_national_id": FIRST if accepted else SECOND,
            "how": "code/shenaseMelli",
            "stage": 1,
            "verdict": "accepted" if accepted else "rejected",
            "reviewer": "r",
            "reviewed_at": dt.datetime(2024, 5, 1),
        }
        reviews.append(tuple(held.get(f.name) for f in REVIEW_SCHEMA.fields))
    spark.createDataFrame(reviews, REVIEW_SCHEMA).write.parquet(f"{tmp_path}/match_reviews.parquet")
    found = learn.proposal_priority_scores(spark, str(tmp_path)).collect()
    assert sorted(r.pk for r in found) == [*range(3, 30, 2), 30, 31]
    assert {(r.national_id, r.job) for r in found} == {(FIRST, "legal")}
    assert all(r.score > 0.5 for r in found)
