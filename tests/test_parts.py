"""Tables that change in part, and the history kept in one. All records are made up for the tests."""

import datetime as dt

from fixtures import change, customers

from idmend.schema import CHANGE_SCHEMA
from idmend.sources.parts import PartTable
from idmend.streaming.apply import apply_change_stream, initial_state
from idmend.streaming.history import follow_history


def land(spark, landing, *rows):
    spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_a_batch_writes_only_the_parts_it_touches(spark, tmp_path):
    landing, path, progress = (str(tmp_path / x) for x in ("landing", "table", "progress"))
    snapshot = customers(spark, *({"pk": pk, "name": "old"} for pk in range(200)))
    land(spark, landing, change(1, 7, 1, name="new"))
    found = apply_change_stream(spark, snapshot, landing, path, progress)
    assert {r.pk: r.name for r in found.collect()} == dict.fromkeys(range(200), "old") | {7: "new"}
    table = PartTable(spark, path, initial_state(snapshot).schema)
    before, after = table.written_by(0), table.written_by(1)
    assert set(before.values()) == {0} and sorted(after.values()) == [0] * (len(before) - 1) + [1]
    assert table.read(0).filter("name = 'new'").count() == 0


def test_parts_can_empty_and_fill_again(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "pk long, v string")
    table = PartTable(spark, str(tmp_path / "t"), rows.schema)
    assert table.latest() is None
    table.create(rows.limit(0))
    assert table.latest() == 0 and table.read().count() == 0
    parts = table.touched(0, rows)
    table.replace(0, 1, parts, rows)
    assert sorted(table.read().collect()) == sorted(rows.collect())
    table.replace(1, 2, parts, rows.limit(0))
    assert (table.latest(), table.read().count(), table.read(1).count()) == (2, 0, 2)


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "pk long, v string")
    table = PartTable(spark, str(tmp_path / "t"), rows.schema)
    table.create(rows)
    (tmp_path / "t" / "rows" / "v=1").mkdir()
    (tmp_path / "t" / "parts" / "v=1").mkdir()
    assert table.latest() == 0 and table.read().count() == 1


def test_history_takes_late_and_repeated_changes(spark, tmp_path):
    landing, path, progress = (str(tmp_path / x) for x in ("landing", "table", "progress"))
    snapshot = customers(spark, {"pk": 1, "name": "first"})

    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    def run():
        rows = follow_history(spark, snapshot, landing, path, progress).collect()
        return sorted((r.pk, r.version, r.op, r.name, r.valid_from, r.valid_to, r.is_current) for r in rows)

    # Record 2 is updated before anyone knows it.
    land(spark, landing, change(10, 1, 9, name="third"), change(11, 2, 5, name="unknown"))
    assert run() == [(1, 1, "S", "first", None, day(9), False), (1, 2, "U", "third", day(9), None, True)]
    land(spark, landing, change(10, 1, 9, name="third"), change(4, 1, 3, name="second"), change(3, 2, 2, "I", name="new"), change(12, 2, 8, "D", name="x"))
    expected = [
        (1, 1, "S", "first", None, day(3), False),
        (1, 2, "U", "second", day(3), day(9), False),
        (1, 3, "U", "third", day(9), None, True),
        (2, 1, "I", "new", day(2), day(5), False),
        (2, 2, "U", "unknown", day(5), day(8), False),
        (2, 3, "D", None, day(8), None, False),
    ]
    assert run() == expected
    assert run() == expected
