"""Scheduled jobs: a stopped run goes on where it ended, and a new output replaces the last one."""

import os

import pytest
from fixtures import change, customers, traced_frame

from idmend import jobs
from idmend.operators import cascade
from idmend.plans import backfill_queries, learn, reviews
from idmend.schema import CHANGE_SCHEMA, CUSTOMER_COLUMNS, REVIEW_SCHEMA, SchemaError
from idmend.sources.customers import map_columns
from idmend.session import work_dir
from idmend.streaming.apply import stream_apply_changes
from tests.oracle import rows


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def runs(spark, job):
    home = f"{work_dir(spark).removeprefix('file://').removeprefix('file:')}/idmend/jobs/{job}"
    return sorted(os.path.join(home, r) for r in os.listdir(home))


def test_a_stopped_job_keeps_its_finished_stages(spark, tmp_path, monkeypatch):
    traced_frame(spark).write.parquet(f"{tmp_path}/customer_master.parquet")
    data, real = str(tmp_path), cascade.apply_rule

    def stops_at_stage_3(rule, *args):
        if rule.stage == 3:
            raise RuntimeError("stopped")
        return real(rule, *args)

    monkeypatch.setattr(cascade, "apply_rule", stops_at_stage_3)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill_queries.legal_backfill(spark, data)
    stopped = runs(spark, "legal_compat")[-1]
    assert jobs.current_run(spark, "legal_compat") != stopped
    finished = files(f"{stopped}/stages/stage_1") | files(f"{stopped}/stages/stage_2") | files(f"{stopped}/input")
    assert finished
    # Only the later stages are computed when the job starts again.
    monkeypatch.setattr(cascade, "apply_rule", lambda rule, *a: real(rule, *a) if rule.stage > 2 else pytest.fail("ran again"))
    filled = backfill_queries.legal_backfill(spark, data)
    assert {k: v for k, v in files(stopped).items() if k in finished} == finished
    monkeypatch.setattr(cascade, "apply_rule", real)
    assert rows(filled) == rows(backfill_queries.backfill(spark, data, backfill_queries.LEGAL, "compat").filled())
    assert jobs.current_run(spark, "legal_compat").endswith(os.path.basename(stopped))


def test_changed_input_starts_a_new_run(spark, tmp_path):
    source = f"{tmp_path}/table"
    traced_frame(spark).write.parquet(source)
    first = jobs.start_or_resume(spark, "trial", [source])
    spark.range(1).write.parquet(f"{first}/step")
    assert jobs.start_or_resume(spark, "trial", [source]) == first
    assert jobs.current_run(spark, "trial") is None
    traced_frame(spark).limit(3).write.mode("append").parquet(source)
    second = jobs.start_or_resume(spark, "trial", [source])
    assert second != first
    jobs.finish(spark, second)
    third = jobs.start_or_resume(spark, "trial", [source])
    assert third not in (first, second) and jobs.current_run(spark, "trial") == second


def test_output_is_replaced_when_complete(spark, tmp_path):
    source = f"{tmp_path}/table"
    spark.range(3).write.parquet(source)
    build = lambda run_dir: spark.read.parquet(source)
    assert jobs.replace_output(spark, "copy", [source], build).count() == 3
    spark.range(2).write.mode("append").parquet(source)
    with pytest.raises(ZeroDivisionError):
        jobs.replace_output(spark, "copy", [source], lambda run_dir: 1 / 0)
    assert spark.read.parquet(f"{jobs.current_run(spark, 'copy')}/output").count() == 3
    assert jobs.replace_output(spark, "copy", [source], build).count() == 5
    assert spark.read.parquet(f"{jobs.current_run(spark, 'copy')}/output").count() == 5


def review(i, pk, proposed, day=0):
    values = {"review_id": i, "pk": pk, "proposed_national_id": proposed, "how": "code/shenaseMelli", "stage": 1, "verdict": "accepted"}
    values |= {"reviewer": "r", "reviewed_at": change(0, 0, day)[3]}
    return tuple(values.get(f.name) for f in REVIEW_SCHEMA.fields)


def test_tables_that_follow_a_feed_are_extended(spark, tmp_path):
    customers(spark, {"pk": 1, "name": "ا"}, {"pk": 2, "name": "ب"}).write.parquet(f"{tmp_path}/customer_master.parquet")
    log, feed = f"{tmp_path}/match_reviews.parquet", f"{tmp_path}/customer_changes.parquet"
    spark.createDataFrame([review(1, 1, "1")], REVIEW_SCHEMA).write.parquet(log)
    assert reviews.review_log_ingest(spark, str(tmp_path)).count() == 1
    spark.createDataFrame([review(2, 2, "2"), review(3, 9, "2")], REVIEW_SCHEMA).write.mode("append").parquet(log)
    table = reviews.review_log_ingest(spark, str(tmp_path))
    assert sorted(r.review_id for r in table.collect()) == [1, 2]
    spark.createDataFrame([change(1, 1, 1, name="پ")], CHANGE_SCHEMA).write.parquet(feed)
    assert {r.pk: r.name for r in stream_apply_changes(spark, str(tmp_path)).collect()} == {1: "پ", 2: "ب"}
    assert {r.pk: r.name for r in stream_apply_changes(spark, str(tmp_path)).collect()} == {1: "پ", 2: "ب"}


def test_repairs_after_reviews(spark):
    # Made-up states: (pk, day, change, ID). Reviews at day 5 of records without an ID.
    at = lambda day: None if day is None else change(0, 0, day)[3]
    valid, other = "11111111111", "22222222222"
    states = [
        (1, None, None, None), (1, 5, 1, "12"), (1, 7, 2, None), (1, 8, 3, valid), (1, 9, 4, other),
        (2, None, None, None), (2, 5, 1, valid), (2, 6, 2, other),
        (3, 6, 1, other),
        (4, None, None, "3"), (4, 4, 1, valid), (4, 5, 2, None), (4, 5, 3, "7"), (4, 6, 5, valid), (4, 6, 4, other),
        (5, None, None, None),
    ]
    df = spark.createDataFrame([(p, at(d), c, i) for p, d, c, i in states], "pk long, valid_from timestamp, change_id long, national_id string")
    log = [review(i, p, valid, 5) for i, p in enumerate([1, 1, 2, 3, 4, 5, 6])] + [review(7, 3, None, 5)]
    found = reviews.reviews_against_repairs(spark.createDataFrame(log, REVIEW_SCHEMA), df).collect()
    assert {r.review_id: (r.pk, r.source_national_id, r.matches) for r in found} == {
        0: (1, valid, True), 1: (1, valid, True), 3: (3, other, False), 4: (4, other, False)
    }


def test_a_mapping_names_every_column(spark):
    table = customers(spark, {"pk": 1, "name": "ا"}).withColumnRenamed("name", "title").selectExpr("*", "'unrelated' AS name")
    names = {c: c for c in CUSTOMER_COLUMNS} | {"name": "title"}
    assert map_columns(table, names).first().name == "ا"
    with pytest.raises(SchemaError, match="name"):
        map_columns(table, {c: n for c, n in names.items() if c != "name"})
    with pytest.raises(SchemaError, match="heading"):
        map_columns(table, names | {"name": "heading"})


def test_trained_model_can_be_loaded(spark, sf001):
    scored = learn.review_acceptance_model(spark, sf001)
    assert learn.saved_model(spark).stages[-1].featureImportances.size > 0 and scored.count() > 0
