"""Streaming jobs: a restart in the middle of the feed gives the same final table."""

import os

import pyarrow.parquet as pq
import pytest

from idmend.plans import feed, inputs
from idmend.streaming.apply import apply_change_stream
from idmend.streaming.daily_counts import maintain_daily_counts
from idmend.streaming.ingest import ingest_changes
from tests.oracle import rows


def _land(src: str, landing: str, parts: int) -> list[str]:
    """Split the feed into ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(src).sort_by("received_at")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_ingest_survives_restart(spark, sf0001, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(f"{sf0001}/customer_changes.parquet", str(staged), 4)
    table, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    for f in files[:2]:
        os.link(f, landing / os.path.basename(f))
    ingest_changes(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, landing / os.path.basename(f))
    result = ingest_changes(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    assert rows(result) == rows(inputs.changes(spark, sf0001))


def test_apply_and_counts_follow_the_feed(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(f"{sf0001}/customer_changes.parquet", str(landing), 3)
    snap = inputs.snapshot(spark, sf0001)
    current = apply_change_stream(spark, snap, str(landing), str(tmp_path / "t"), str(tmp_path / "c"), max_files_per_trigger=1)
    assert rows(current) == rows(feed.current_state(snap, inputs.changes(spark, sf0001)))
    counts = maintain_daily_counts(spark, str(landing), str(tmp_path / "d"), str(tmp_path / "dc"), max_files_per_trigger=1)
    from pyspark.sql import functions as F

    from idmend.functions import utc_day

    exact = inputs.changes(spark, sf0001).groupBy(utc_day("changed_at").alias("day"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("pk").alias("records")
    )
    assert rows(counts) == rows(exact)


@pytest.mark.parametrize("whole_run_share", [0, 1])
def test_streamed_proposals_equal_a_full_run(spark, sf0001, tmp_path, whole_run_share):
    from idmend.plans.feed_sql import CURRENT_STATE_BACKFILL_SQL
    from idmend.streaming.backfill import stream_proposals
    from tests.oracle import sql_rows

    landing = tmp_path / "landing"
    landing.mkdir()
    _land(f"{sf0001}/customer_changes.parquet", str(landing), 3)
    out = stream_proposals(spark, inputs.snapshot(spark, sf0001), str(landing), str(tmp_path / "root"), max_files_per_trigger=1, whole_run_share=whole_run_share)
    assert rows(out) == sql_rows(sf0001, CURRENT_STATE_BACKFILL_SQL)
