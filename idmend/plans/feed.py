"""The customer change feed: current state, version history, orphans, late and hot records.

Changes are distinct by ``change_id``. Per record, the change with the latest ``changed_at``
(ties: larger ``change_id``) decides the current row, whatever order the changes arrived in.
An update or delete is an orphan when its pk is neither in the snapshot nor inserted by the
feed; orphans never touch the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from idmend.functions import qualifies, utc_day
from idmend.jobs import replace_output
from idmend.operators.lookups import per_key, sharing_keys
from idmend.operators.sequence import neighbour, number_within, prior_min
from idmend.plans import inputs
from idmend.schema import CUSTOMER_COLUMNS
from idmend.session import new_run_dir
from idmend.sources.tables import read_or_build, write_parquet

_VALUES = list(CUSTOMER_COLUMNS[1:])



def known_pks(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Pks that the snapshot holds or an insert creates, once each, with ``_known`` set."""
    held = snapshot.select("pk").unionByName(changes.filter(F.col("op") == "I").select("pk"))
    return per_key(held, ["pk"], F.bool_or(F.lit(True)).alias("_known"))


def orphan_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Updates and deletes of pks nobody knows."""
    known = known_pks(snapshot, changes)
    # One record may carry very many changes; the other side has one row per pk.
    flagged = changes.filter(F.col("op").isin("U", "D")).join(known, ["pk"], "left")
    return flagged.filter(F.col("_known").isNull()).drop("_known")


def applicable_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that are not orphans."""
    known = known_pks(snapshot, changes)
    return changes.join(known, ["pk"], "inner").drop("_known")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per pk, the deciding change and whether the feed inserted the pk."""
    after = F.struct("op", "change_id", "changed_at", *_VALUES)
    return changes.groupBy("pk").agg(
        F.max_by(after, F.struct("changed_at", "change_id")).alias("_last"),
        F.max(F.when(F.col("op") == "I", True).otherwise(False)).alias("_inserted"),
    )


def current_state(snapshot: DataFrame, changes: DataFrame, with_change: bool = False) -> DataFrame:
    """The snapshot with every applicable change applied: one row per surviving pk.

    One aggregation picks each pk's deciding change (partial aggregation first, so a record
    with many changes costs little shuffle) and one full outer join on the unique pk applies it.
    """
    latest = latest_changes(changes)
    s = snapshot.alias("s")
    l = latest.alias("l")
    joined = s.join(l, F.col("s.pk") == F.col("l.pk"), "full_outer")
    pk = F.coalesce(F.col("s.pk"), F.col("l.pk"))
    has_change = F.col("l.pk").isNotNull()
    known = F.col("s.pk").isNotNull() | F.coalesce(F.col("l._inserted"), F.lit(False))
    from_change = has_change & known
    keep = (~has_change & F.col("s.pk").isNotNull()) | (from_change & (F.col("l._last.op") != "D"))
    values = [F.when(from_change, F.col(f"l._last.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in _VALUES]
    extra = []
    if with_change:
        extra = [
            F.when(from_change, F.col("l._last.change_id")).alias("change_id"),
            F.when(from_change, F.col("l._last.changed_at")).alias("changed_at"),
        ]
    return joined.filter(keep).select(pk.alias("pk"), *values, *extra)


def _feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return inputs.snapshot(spark, data_dir), inputs.changes(spark, data_dir)


def customer_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customer table; orphan changes are written to a quarantine folder."""
    snap, changes = _feed(spark, data_dir)
    run = new_run_dir(spark, "current_state")
    write_parquet(orphan_changes(snap, changes), f"{run}/orphans")
    write_parquet(current_state(snap, changes), f"{run}/customers")
    return spark.read.parquet(f"{run}/customers")


def change_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes of unknown records, written to a quarantine table."""
    snap, changes = _feed(spark, data_dir)
    path = f"{new_run_dir(spark, 'orphans')}/orphans"
    write_parquet(orphan_changes(snap, changes).select("change_id", "pk", "op", "changed_at", "received_at"), path)
    return spark.read.parquet(path)


def out_of_order(changes: DataFrame) -> DataFrame:
    """Changes that arrived after a change of the same pk committed later.

    For each ``(pk, changed_at)`` the earliest arrival of any change committed strictly later
    is found with an ordered scan that splits hot pks across tasks.
    """
    arrival = F.struct("received_at", "change_id")
    groups = changes.groupBy("pk", "changed_at").agg(F.min(arrival).alias("_arrival"))
    # Scanning in descending commit order makes "committed later" mean "comes before".
    scanned = prior_min(groups, "pk", -F.unix_micros("changed_at"), F.col("_arrival"), "_later_arrival")
    later = scanned.select("pk", "changed_at", "_later_arrival")
    joined = changes.join(later, ["pk", "changed_at"], "inner")
    return joined.filter(F.col("_later_arrival") < arrival).select(
        "change_id",
        "pk",
        "op",
        "changed_at",
        "received_at",
        F.floor((F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_of_order(inputs.changes(spark, data_dir))


def record_states(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot row of every record (op 'S', no ``valid_from``) and each applicable change."""
    base = snapshot.select(
        "pk",
        F.lit("S").alias("op"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        *_VALUES,
    )
    applied = applicable_changes(snapshot, changes).select(
        "pk", "op", "change_id", F.col("changed_at").alias("valid_from"), *_VALUES
    )
    return base.unionByName(applied)


def versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every record: the snapshot row (op 'S') then each applicable change.

    Columns: pk, version, op, change_id, valid_from, valid_to, the record values, is_current,
    and ``_seq`` (consecutive within a pk).
    """
    rows = record_states(snapshot, changes)
    numbered = number_within(rows, "pk", [F.col("valid_from").asc_nulls_first(), F.col("change_id").asc_nulls_first()])
    with_next = neighbour(numbered, "pk", ["valid_from"], 1, "next_")
    return with_next.select(
        "pk",
        "version",
        "op",
        "change_id",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        *_VALUES,
        F.col("next_valid_from").isNull().alias("_last"),
        "_seq",
    )


def id_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that replaced one valid national ID with a different valid one."""
    snap, changes = _feed(spark, data_dir)
    v = versions(snap, changes)
    with_prev = neighbour(v, "pk", ["op", "national_id"], -1, "prev_")
    return with_prev.filter(
        F.col("op").isin("U", "I")
        & F.col("prev_op").isNotNull()
        & (F.col("prev_op") != "D")
        & qualifies("prev_national_id")
        & qualifies("national_id")
        & (F.col("prev_national_id") != F.col("national_id"))
    ).select(
        "change_id",
        "pk",
        F.col("valid_from").alias("changed_at"),
        F.col("prev_national_id").alias("old_national_id"),
        F.col("national_id").alias("new_national_id"),
    )


def id_repairs_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose missing or short national ID the feed replaced with a valid one."""
    snap, changes = _feed(spark, data_dir)
    now = current_state(snap, changes, with_change=True)
    before = snap.select("pk", F.col("national_id").alias("old_national_id")).filter(~qualifies("old_national_id"))
    return (
        before.join(now, "pk", "inner")
        .filter(qualifies("national_id"))
        .select("pk", "old_national_id", F.col("national_id").alias("new_national_id"), F.col("changed_at").alias("repaired_at"))
    )


def hot_records_by_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 records with the most changes (ties by pk), ranked."""
    top = (
        inputs.changes(spark, data_dir)
        .groupBy("pk")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.sum(F.when(F.col("op") == "D", 1).otherwise(0)).cast("bigint").alias("deletes"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
        .orderBy(F.col("changes").desc(), F.col("pk").asc())
        .limit(100)
    )
    # The window runs over at most 100 rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("pk").asc())))


def backlog_by_day(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """End-of-day record and backlog counts per day and type (1 and 3).

    Each live version adds one to its type's counters from the day it starts and removes one
    on the day the next version starts, so the counts are running sums of small per-day
    deltas rather than a join of every day with every record.
    """
    spark = snapshot.sparkSession
    bounds = changes.agg(F.min(utc_day("changed_at")).alias("lo"), F.max(utc_day("changed_at")).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "day date, customer_type int, records bigint, backlog bigint")
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    live = versions(snapshot, changes).filter((F.col("op") != "D") & F.col("customer_type").isin(1, 3))
    backlog = (~qualifies("national_id")).cast("int")
    start = F.greatest(F.coalesce(utc_day("valid_from"), lo), lo)
    events = live.select(
        "customer_type",
        F.explode(
            F.array(
                F.struct(start.alias("day"), F.lit(1).alias("d"), backlog.alias("b")),
                F.struct(utc_day("valid_to").alias("day"), F.lit(-1).alias("d"), (-backlog).alias("b")),
            )
        ).alias("e"),
    ).filter(F.col("e.day").isNotNull() & (F.col("e.day") <= hi))
    deltas = events.groupBy(F.col("e.day").alias("day"), "customer_type").agg(
        F.sum("e.d").alias("d"), F.sum("e.b").alias("b")
    )
    # The calendar: one row per day of the feed and type, a few hundred rows.
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day")).select(
        "day", F.explode(F.array(F.lit(1), F.lit(3))).alias("customer_type")
    )
    grid = days.join(deltas, ["day", "customer_type"], "left").fillna(0, ["d", "b"])
    running = Window.partitionBy("customer_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        "day",
        "customer_type",
        F.sum("d").over(running).cast("bigint").alias("records"),
        F.sum("b").over(running).cast("bigint").alias("backlog"),
    )


def recipient_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    snap, changes = _feed(spark, data_dir)
    return backlog_by_day(snap, changes)


def current_state_proposals(
    spark: SparkSession, snapshot: DataFrame, changes: DataFrame, run_dir: str | None = None
) -> DataFrame:
    """Both corrected jobs on the current customer table: ``pk, national_id, how, stage, job``."""
    from idmend.plans.backfill import PIPELINES, STRICT, run_backfill

    run = run_dir or new_run_dir(spark, "current_state_backfill")
    delivered = changes
    changes = read_or_build(spark, f"{run}/changes", lambda: delivered)

    def build_customers() -> DataFrame:
        # Records without a change stay as they are and need no shuffle.
        unchanged = sharing_keys(snapshot, ["pk"], changes, "left_anti")
        return current_state(sharing_keys(snapshot, ["pk"], changes), changes).unionByName(unchanged)

    now = read_or_build(spark, f"{run}/customers", build_customers)
    parts = [
        run_backfill(spark, now, p, STRICT, run_dir=f"{run}/{p.name}").filled().withColumn("job", F.lit(p.name))
        for p in PIPELINES
    ]
    return parts[0].unionByName(parts[1])


def current_state_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected proposals of both jobs computed on the current customer table."""
    snap, changes = _feed(spark, data_dir)
    sources = [inputs.table_path(data_dir, t) for t in ("customer_master", "customer_changes")]
    return replace_output(
        spark, "current_state_backfill", sources, lambda run_dir: current_state_proposals(spark, snap, changes, run_dir)
    )


def backfill_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposals added, removed or changed between the snapshot run and the current-state run."""
    from idmend.plans.backfill_queries import corrected_proposals

    snap, changes = _feed(spark, data_dir)
    before = corrected_proposals(spark, data_dir, snap).select(
        "pk", F.col("national_id").alias("before_national_id"), F.col("stage").alias("before_stage")
    )
    after = current_state_proposals(spark, snap, changes).select(
        "pk", F.col("national_id").alias("after_national_id"), F.col("stage").alias("after_stage")
    )
    joined = before.join(after, "pk", "full_outer")
    change = (
        F.when(F.col("before_stage").isNull(), F.lit("added"))
        .when(F.col("after_stage").isNull(), F.lit("removed"))
        .when(
            ~F.col("before_national_id").eqNullSafe(F.col("after_national_id")) | (F.col("before_stage") != F.col("after_stage")),
            F.lit("changed"),
        )
    )
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "pk", "change", "before_national_id", "before_stage", "after_national_id", "after_stage"
    )


def stale_accepted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted proposals that the current table contradicts (record gone, or another valid ID)."""
    from idmend.plans.reviews import latest_verdicts

    snap, changes = _feed(spark, data_dir)
    accepted = latest_verdicts(inputs.reviews(spark, data_dir)).filter(
        (F.col("verdict") == "accepted") & F.col("proposed_national_id").isNotNull()
    )
    now = current_state(snap, changes).select("pk", F.col("national_id").alias("current_national_id"), F.lit(True).alias("_live"))
    joined = accepted.join(now, "pk", "left")
    state = (
        F.when(F.col("_live").isNull(), F.lit("deleted_or_unknown"))
        .when(qualifies("current_national_id") & (F.col("current_national_id") != F.col("proposed_national_id")), F.lit("different_id"))
    )
    return joined.withColumn("state", state).filter(F.col("state").isNotNull()).select(
        "pk",
        "proposed_national_id",
        F.when(F.col("_live").isNotNull(), F.col("current_national_id")).alias("current_national_id"),
        "state",
    )
