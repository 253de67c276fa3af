"""The company and person backfill jobs, in the reference mode and the corrected mode.

``compat`` reproduces the long-standing behaviour of the job exactly, including results that
look like defects: stage 2 reports the recipient's own value once per distinct donor code,
stages 3 and 4 fill only the first recipient of each key and may fill a null, and empty key
parts match each other. ``strict`` proposes at most one usable value (10 or more code points)
per recipient and never matches on empty parts. Both modes break ties the same way: donors
by lowest ``pk``, recipients missing before short, then by ``pk``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from idmend.functions import MIN_ID_LENGTH
from idmend.operators.cascade import CascadeRun, run_cascade
from idmend.operators.classify import classify, with_roles
from idmend.operators.rules import (
    NON_NULL,
    OWN,
    PARTS_NON_EMPTY,
    PER_KEY,
    PER_RECIPIENT,
    PER_VALUE,
    QUALIFIES,
    USABLE,
    Rule,
)
from idmend.session import new_run_dir
from idmend.sources.tables import materialize, read_or_build

log = logging.getLogger(__name__)

# Rule labels, as the proposals have always been labelled.
LABEL_NAME = "code/shenaseMelli"
LABEL_REGISTRATION = "shomare & mahale sabt"
LABEL_CERTIFICATE = "shomare shenasname & mahale sodoor"
LABEL_BANK = "shomare & nam bank"

COMPAT = "compat"
STRICT = "strict"
MODES = (COMPAT, STRICT)


@dataclass(frozen=True)
class Pipeline:
    """What distinguishes the company job from the person job."""

    name: str
    customer_type: int
    document_keys: tuple[str, str]
    document_label: str
    bank_keys: tuple[str, str]


LEGAL = Pipeline("legal", 1, ("reg_place", "reg_no"), LABEL_REGISTRATION, ("legal_account", "legal_bank"))
NATURAL = Pipeline("natural", 3, ("cert_place", "cert_no"), LABEL_CERTIFICATE, ("natural_account", "natural_bank"))
PIPELINES = (LEGAL, NATURAL)


def compat_rules(p: Pipeline, target: str = "national_id") -> tuple[Rule, ...]:
    """The four rules as the job has always run them."""
    return (
        Rule(1, LABEL_NAME, ("name_key",), target, USABLE, PER_RECIPIENT),
        Rule(2, LABEL_NAME, ("name_key",), "personal_code", USABLE, PER_VALUE, emit=OWN),
        Rule(3, p.document_label, p.document_keys, target, NON_NULL, PER_KEY, require_value=False),
        Rule(4, LABEL_BANK, p.bank_keys, target, NON_NULL, PER_KEY, require_value=False),
    )


def strict_rules(p: Pipeline, target: str = "national_id", min_length: int = MIN_ID_LENGTH) -> tuple[Rule, ...]:
    """The corrected rules: one qualifying value per recipient; empty key parts never match."""
    return (
        Rule(1, LABEL_NAME, ("name_key",), target, QUALIFIES, PER_RECIPIENT, min_length=min_length),
        Rule(2, LABEL_NAME, ("name_key",), "personal_code", QUALIFIES, PER_RECIPIENT, min_length=min_length),
        Rule(3, p.document_label, p.document_keys, target, QUALIFIES, PER_RECIPIENT, key_parts=PARTS_NON_EMPTY, min_length=min_length),
        Rule(4, LABEL_BANK, p.bank_keys, target, QUALIFIES, PER_RECIPIENT, key_parts=PARTS_NON_EMPTY, min_length=min_length),
    )


def rules_for(p: Pipeline, mode: str, target: str = "national_id") -> tuple[Rule, ...]:
    if mode == COMPAT:
        return compat_rules(p, target)
    if mode == STRICT:
        return strict_rules(p, target)
    raise ValueError(f"unknown mode {mode!r}")


def _input_columns(rules: tuple[Rule, ...], target: str) -> list[str]:
    columns = ["pk", "customer_type", "name_key", "short", "role", target]
    for rule in rules:
        for c in (*rule.keys, rule.value):
            if c not in columns:
                columns.append(c)
    return columns


@dataclass
class BackfillRun:
    """A finished backfill run: its proposals, its unresolved recipients and where they live."""

    pipeline: Pipeline
    mode: str
    target: str
    cascade: CascadeRun
    output_path: str
    output_schema: StructType

    @property
    def spark(self) -> SparkSession:
        return self.cascade.spark

    def filled(self) -> DataFrame:
        """The proposals: ``pk``, target, ``how``, ``stage`` (the written output)."""
        return self.spark.read.schema(self.output_schema).parquet(self.output_path)

    def filled_with_donors(self) -> DataFrame:
        """The proposals with ``donor_pk``, the donor whose value was copied."""
        return self.cascade.filled()

    def recipients(self) -> DataFrame:
        return self.cascade.recipients

    def unresolved(self) -> DataFrame:
        """One row per unresolved recipient: ``pk``, stored target value and reason."""
        return self.cascade.unresolved().select(
            "pk",
            F.col(self.target),
            F.when(F.col(self.target).isNull(), F.lit("missing")).otherwise(F.lit("short")).alias("reason"),
        )

    def unresolved_count(self) -> int:
        return self.cascade.unresolved().count()


def run_backfill(
    spark: SparkSession,
    snapshot: DataFrame,
    pipeline: Pipeline,
    mode: str = COMPAT,
    run_dir: str | None = None,
    output_path: str | None = None,
    target: str = "national_id",
    rules: tuple[Rule, ...] | None = None,
    min_length: int = MIN_ID_LENGTH,
    report: bool = True,
    input_path: str | None = None,
) -> BackfillRun:
    """Run one backfill job over a checked snapshot (one row per ``pk``).

    The classified input is written once to the run folder, so every stage reads the same
    rows even when the source is a live database. Each stage is then written in turn; given
    the same ``run_dir``, a stopped run resumes from its last finished stage. The proposals
    are written as Parquet to ``output_path`` (default: the run folder), replacing what was
    there, and the number of unresolved recipients is logged. Runs of one pipeline that differ only
    in their mode can share the classified input at ``input_path`` (default: the run folder).
    """
    rules = tuple(rules) if rules is not None else rules_for(pipeline, mode, target)
    run_dir = run_dir or new_run_dir(spark, f"{pipeline.name}_{mode}")
    output_path = output_path or f"{run_dir}/output"

    def build_input() -> DataFrame:
        roles = with_roles(classify(snapshot, target, min_length), pipeline.customer_type, target, min_length)
        return roles.select(*_input_columns(rules, target))

    prepared = read_or_build(spark, input_path or f"{run_dir}/input", build_input, partition_by=("role",))
    recipients = prepared.filter(F.col("role") == "recipient").drop("role")
    donors = prepared.filter(F.col("role") == "donor").drop("role", "short")
    cascade = run_cascade(spark, recipients, donors, rules, f"{run_dir}/stages", target)
    output = materialize(cascade.filled().drop("donor_pk"), output_path)
    run = BackfillRun(pipeline, mode, target, cascade, output_path, output.schema)
    if report:
        log.warning("%s %s backfill: %d recipients unresolved", pipeline.name, mode, run.unresolved_count())
    return run
