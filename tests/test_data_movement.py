"""How the checked snapshot and the jobs' input are read."""

from idmend.operators import cascade, components
from idmend.operators.lookups import sharing_keys
from idmend.operators.rules import Rule
from idmend.plans import inputs, learn
from idmend.plans.backfill_queries import all_runs
from idmend.sources.customers import key_check
from idmend.streaming.apply import initial_state, merge_changes
from tests.oracle import rows


def test_snapshot_is_read_without_a_shuffle(spark, odd):
    found = inputs.snapshot(spark, odd)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == rows(key_check(inputs.customers_raw(spark, odd)).rows)


def test_modes_of_a_job_share_their_input(spark, sf0001):
    runs = all_runs(spark, sf0001)
    for job in ("legal", "natural"):
        compat, strict = (set(runs[job, mode].recipients().inputFiles()) for mode in ("compat", "strict"))
        assert compat == strict


def test_filter_keeps_every_row_with_a_partner(spark):
    rows = spark.range(20_000).selectExpr("id", "IF(id % 5 = 0, NULL, id % 7) AS kind", "CAST(id AS string) AS name")
    others = rows.filter("id % 20 = 1")
    kept, left = (sharing_keys(rows, ["kind", "name"], others, how) for how in ("left_semi", "left_anti"))
    assert kept.join(others, ["kind", "name"]).count() == 1_000 and kept.count() < 5_000
    assert kept.count() + left.count() == 20_000
    assert sharing_keys(rows, ["name"], others.limit(0)).count() == 0


def test_only_donors_that_share_a_key_are_matched(spark, tmp_path, monkeypatch):
    matched, apply_rule = [], cascade.apply_rule

    def watched(rule, remaining, donors, target):
        matched.append(donors.count())
        return apply_rule(rule, remaining, donors, target)

    monkeypatch.setattr(cascade, "apply_rule", watched)
    donors = spark.range(2_000).selectExpr("id AS pk", "concat('name ', id) AS name_key", "concat('1234567890', id) AS national_id")
    recipients = spark.sql("SELECT 5000L AS pk, 'name 7' AS name_key, CAST(NULL AS string) AS national_id, false AS short")
    run = cascade.run_cascade(spark, recipients, donors, [Rule(1, "name", ("name_key",), "national_id")], str(tmp_path))
    assert [tuple(r) for r in run.filled().collect()] == [(5000, "12345678907", "name", 1, 7)]
    assert matched[0] < 200


def test_features_are_computed_once(spark, sf0001):
    found = learn.features(learn.labelled_groups(inputs.reviews(spark, sf0001)), inputs.snapshot(spark, sf0001))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_groups_still_to_be_merged_are_moved_again(spark, monkeypatch):
    written, materialize = {}, components.materialize

    def watched(df, path):
        table = materialize(df, path)
        written[path.rsplit("/", 1)[1]] = table.count()
        return table

    monkeypatch.setattr(components, "materialize", watched)
    pairs = spark.range(1_000).selectExpr("100 + 2 * id AS a", "101 + 2 * id AS b")
    found = components.link_components(pairs.unionByName(spark.range(40).selectExpr("id AS a", "id + 1 AS b"))).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(1, 41)] + [(101 + 2 * i, 100 + 2 * i) for i in range(1_000)]
    assert written["links-0"] == 1_040 and written["links-1"] < 100


def test_records_without_a_change_are_not_joined(spark, sf0001):
    snapshot = inputs.snapshot(spark, sf0001)
    state, few = initial_state(snapshot), inputs.changes(spark, sf0001).filter("pk % 20 = 0")
    merged = merge_changes(state, few)
    joined, passed = merged._jdf.queryExecution().optimizedPlan().toString().split("Join FullOuter")
    assert "LeftSemi" in passed and "LeftAnti" in passed and "Union" in joined
    changed = few.select("pk").distinct()
    assert rows(merged.join(changed, "pk", "left_anti")) == rows(state.join(changed, "pk", "left_anti"))
    assert merged.count() == state.select("pk").union(changed).distinct().count()
