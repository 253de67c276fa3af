"""Match rules as data, and how one rule turns recipients and donors into proposals.

A rule names its match key, the donor column that supplies the value, which donor values
may be chosen, its output grain and whose value it emits. Every rule is computed by
reducing each side per key before joining, so a key shared by d donors and r recipients
costs d + r rows of shuffle, never d x r pairs. The donor side then has one row per key, so a key
that most recipients share is skewed on one side only, which adaptive execution splits over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from idmend.functions import MIN_ID_LENGTH, qualifies, usable
from idmend.operators.lookups import per_key

# Donor-value conditions.
NON_NULL = "non_null"  # any non-null value, the empty string included
USABLE = "usable"  # neither null nor empty
QUALIFIES = "qualifies"  # at least the minimum length

# Output grains.
PER_RECIPIENT = "recipient"  # every recipient with a match gets the first donor's value
PER_VALUE = "value"  # one row per recipient and distinct donor value
PER_KEY = "key"  # only the first recipient of each key gets the first donor's value

# Emitted values.
DONOR = "donor"  # the donor's value
OWN = "own"  # the recipient's own stored value (it counts as resolved, but nothing changes)

# Key-part conditions.
PARTS_NON_NULL = "non_null"  # null parts never match; empty parts match each other
PARTS_NON_EMPTY = "non_empty"  # null and empty parts never match


@dataclass(frozen=True)
class Rule:
    """One match rule of a cascade."""

    stage: int
    label: str
    keys: tuple[str, ...]
    value: str
    value_condition: str = USABLE
    grain: str = PER_RECIPIENT
    emit: str = DONOR
    key_parts: str = PARTS_NON_NULL
    # When false, a key match fills even if no donor offers a value (the value is null).
    require_value: bool = True
    min_length: int = MIN_ID_LENGTH

    def __post_init__(self) -> None:
        if self.value_condition not in (NON_NULL, USABLE, QUALIFIES):
            raise ValueError(f"unknown value condition {self.value_condition!r}")
        if self.grain not in (PER_RECIPIENT, PER_VALUE, PER_KEY):
            raise ValueError(f"unknown grain {self.grain!r}")
        if self.emit not in (DONOR, OWN):
            raise ValueError(f"unknown emitted value {self.emit!r}")
        if self.key_parts not in (PARTS_NON_NULL, PARTS_NON_EMPTY):
            raise ValueError(f"unknown key-part condition {self.key_parts!r}")
        if not self.keys:
            raise ValueError("a rule needs at least one key column")

    def accepts_value(self, column: str) -> Column:
        c = F.col(column)
        if self.value_condition == NON_NULL:
            return c.isNotNull()
        if self.value_condition == USABLE:
            return usable(c)
        return qualifies(c, self.min_length)

    def key_complete(self) -> Column:
        test = F.lit(True)
        for k in self.keys:
            part = F.col(k).isNotNull() if self.key_parts == PARTS_NON_NULL else usable(k)
            test = test & part
        return test

    @staticmethod
    def from_dict(d: dict) -> "Rule":
        """Build a rule from plain data, as a user supplies it (keys given as a list)."""
        values = dict(d)
        values["keys"] = tuple(values["keys"])
        return Rule(**values)


def apply_rule(rule: Rule, remaining: DataFrame, donors: DataFrame, target: str = "national_id") -> DataFrame:
    """The stage table of one rule: every remaining recipient, with its fill where it has one.

    Returns the recipient columns plus ``hit`` (whether the rule resolved the recipient),
    ``fill`` (the emitted value) and ``donor_pk`` (the donor whose value was copied, when
    one was). A recipient can appear several times with ``hit`` only for the per-value grain.
    """
    keys = list(rule.keys)
    eligible = remaining.filter(rule.key_complete())
    ineligible = remaining.filter(~rule.key_complete())
    pool = donors.filter(rule.key_complete())

    if rule.grain == PER_RECIPIENT:
        first = F.min(F.struct(F.col("pk").alias("p"), F.col(rule.value).alias("v")))
        lookup = per_key(pool.filter(rule.accepts_value(rule.value)), keys, first.alias("_d")).select(
            *keys, F.col("_d.v").alias("_value"), F.col("_d.p").alias("_donor"), F.lit(True).alias("_match")
        )
        joined = eligible.join(lookup, keys, "left")
        fill = F.col(target) if rule.emit == OWN else F.col("_value")
        staged = joined.select(
            *remaining.columns,
            F.col("_match").isNotNull().alias("hit"),
            fill.alias("fill"),
            F.col("_donor").alias("donor_pk"),
        )
    elif rule.grain == PER_VALUE:
        accepted = pool.filter(rule.accepts_value(rule.value))
        if rule.emit == OWN:
            # n distinct donor values give n identical rows: join a count, then repeat.
            lookup = per_key(accepted, keys, F.count_distinct(rule.value).alias("_n"))
            joined = eligible.join(lookup, keys, "left")
            hit = F.col("_n").isNotNull()
            staged = (
                joined.withColumn("_copies", F.explode(F.array_repeat(F.lit(1), F.coalesce(F.col("_n"), F.lit(1)).cast("int"))))
                .select(
                    *remaining.columns,
                    hit.alias("hit"),
                    F.when(hit, F.col(target)).alias("fill"),
                    F.lit(None).cast("bigint").alias("donor_pk"),
                )
            )
        else:
            values = accepted.groupBy(*keys, F.col(rule.value).alias("_value")).agg(F.min("pk").alias("_donor"))
            joined = eligible.join(values, keys, "left")
            staged = joined.select(
                *remaining.columns,
                F.col("_value").isNotNull().alias("hit"),
                F.col("_value").alias("fill"),
                F.col("_donor").alias("donor_pk"),
            )
    else:
        chosen = F.when(rule.accepts_value(rule.value), F.col("pk"))
        donor_keys = pool.groupBy(*keys).agg(
            F.min_by(F.col(rule.value), chosen).alias("_value"), F.min(chosen).alias("_donor")
        )
        if rule.require_value:
            donor_keys = donor_keys.filter(F.col("_donor").isNotNull())
        order = F.struct(F.col("short"), F.col("pk"))
        first = eligible.groupBy(*keys).agg(
            F.min_by(F.struct(F.col("pk").alias("p"), F.col(target).alias("own")), order).alias("_r")
        )
        winners = first.join(donor_keys, keys, "inner").select(
            F.col("_r.p").alias("pk"),
            (F.col("_r.own") if rule.emit == OWN else F.col("_value")).alias("fill"),
            F.col("_donor").alias("donor_pk"),
            F.lit(True).alias("_match"),
        )
        joined = eligible.join(winners, "pk", "left")
        staged = joined.select(
            *remaining.columns,
            F.col("_match").isNotNull().alias("hit"),
            F.col("fill"),
            F.col("donor_pk"),
        )

    untouched = ineligible.select(
        *remaining.columns,
        F.lit(False).alias("hit"),
        F.lit(None).cast("string").alias("fill"),
        F.lit(None).cast("bigint").alias("donor_pk"),
    )
    return staged.unionByName(untouched)
