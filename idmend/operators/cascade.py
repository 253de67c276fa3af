"""The cascade: rules in priority order over a shrinking set of recipients.

Donors are fixed for the whole cascade; a recipient resolved by one rule leaves the later
ones. Each stage is written as a table in the run folder before the next starts. That keeps
every stage's plan one step deep, and it makes the cascade resumable: a rerun on the same
run folder reads the finished stages back and continues with the first unfinished one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.operators.lookups import sharing_keys
from idmend.operators.rules import Rule, apply_rule
from idmend.sources.tables import read_or_build

STAGE_COLUMNS = ("hit", "fill", "donor_pk")


def _apply(rule: Rule, remaining: DataFrame, donors: DataFrame, target: str) -> DataFrame:
    """The stage table of ``rule``; donors that share no key with a remaining recipient are not shuffled."""
    asked = remaining.filter(rule.key_complete())
    return apply_rule(rule, remaining, sharing_keys(donors, rule.keys, asked), target)


@dataclass
class CascadeRun:
    """The stage tables of one cascade run."""

    spark: SparkSession
    run_dir: str
    rules: tuple[Rule, ...]
    recipients: DataFrame
    target: str
    stages: list[DataFrame] = field(default_factory=list)

    def stage_path(self, index: int) -> str:
        return f"{self.run_dir}/stage_{index + 1}"

    def stage_table(self, index: int) -> DataFrame:
        return self.stages[index]

    def filled(self) -> DataFrame:
        """Every proposal: ``pk``, the target column, ``how``, ``stage`` and ``donor_pk``."""
        parts = [
            self.stage_table(i)
            .filter(F.col("hit"))
            .select(
                "pk",
                F.col("fill").alias(self.target),
                F.lit(rule.label).alias("how"),
                F.lit(rule.stage).cast("int").alias("stage"),
                "donor_pk",
            )
            for i, rule in enumerate(self.rules)
        ]
        if not parts:
            return self.recipients.limit(0).select(
                "pk",
                F.col(self.target),
                F.lit(None).cast("string").alias("how"),
                F.lit(None).cast("int").alias("stage"),
                F.lit(None).cast("bigint").alias("donor_pk"),
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def unresolved(self) -> DataFrame:
        """Recipients that no rule resolved, with their stored columns."""
        if not self.rules:
            return self.recipients
        return self.stage_table(len(self.rules) - 1).filter(~F.col("hit")).drop(*STAGE_COLUMNS)


def run_cascade(
    spark: SparkSession,
    recipients: DataFrame,
    donors: DataFrame,
    rules: Sequence[Rule],
    run_dir: str,
    target: str = "national_id",
) -> CascadeRun:
    """Run ``rules`` in order, writing one stage table per rule under ``run_dir``.

    ``recipients`` needs ``pk``, ``short``, ``target`` and every rule key; ``donors`` needs
    ``pk``, every rule key and every rule's value column. Finished stages found in
    ``run_dir`` are reused, which is how a stopped run resumes with the same result.
    """
    rules = tuple(rules)
    remaining = recipients
    run = CascadeRun(spark, run_dir, rules, recipients, target)
    for index, rule in enumerate(rules):
        staged = read_or_build(
            spark,
            run.stage_path(index),
            lambda rule=rule, remaining=remaining: _apply(rule, remaining, donors, target),
        )
        run.stages.append(staged)
        # Stage tables may repeat a recipient only on resolved rows, so the unresolved rows
        # are exactly the recipients left for the next rule.
        remaining = staged.filter(~F.col("hit")).drop(*STAGE_COLUMNS)
    return run
