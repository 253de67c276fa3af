"""Mixing a corpus to target shares of sources, languages and topics by iterative proportional fitting.

Only the table of cells (one row per source, language and topic that occurs together) is raked;
the texts are read once to count their tokens. Each sweep scales the cells' weights so that one
dimension after the other meets its target shares, until all of them hold at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from idmend.llm.inputs import read_table
from idmend.session import new_run_dir
from idmend.sources.tables import materialize

DIMENSIONS = ("source", "lang", "topic")
#: How far target shares keep the corpus's own proportions: 1 keeps them, 0 makes all values equal.
TEMPERATURE = {"source": 0.5, "lang": 0.7, "topic": 0.8}
#: The sweeps end when no share is off its target by more than this fraction.
TOLERANCE = 1e-4
#: Sweeps in a row that bring the shares less than a hundredth closer before the targets count as contradictory.
PATIENCE = 3
#: Topics by what a text contains; the first rule that holds names the topic, else it is prose.
TOPICS = (("legal", r"(?i)licen[sc]e"), ("contacts", r"\S@\S|\(\d{3}\) ?\d{3}"), ("tables", r" \| "), ("markup", r"</?\w+>"))


def topic_of(text: Column) -> Column:
    """The topic of a text by ``TOPICS``; a null text is prose."""
    return F.coalesce(*(F.when(text.rlike(p), F.lit(name)) for name, p in TOPICS), F.lit("prose"))


def token_count(text: Column) -> Column:
    """White-space separated tokens; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def tempered_targets(cells: DataFrame, temperature: dict[str, float]) -> dict[str, DataFrame]:
    """Target share of each value of each dimension: its token share to the power of the temperature."""
    out = {}
    for name, power in temperature.items():
        sums = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
        total = sums.agg(F.sum("size")).first()[0] or 1.0
        out[name] = sums.select(name, (F.col("size") / total).alias("share"))
    return out


def _shares(cells: DataFrame, name: str, target: DataFrame, total: int) -> DataFrame:
    """``value, factor``: by how much the weighted tokens of each value miss their target share."""
    held = cells.groupBy(F.col(name).alias("value")).agg((F.sum(F.col("weight") * F.col("tokens")) / total).alias("held"))
    wanted = target.select(F.col(name).alias("wanted"), "share")
    joined = held.join(wanted, F.col("value").eqNullSafe(F.col("wanted")), "left")
    return joined.select("value", F.when(F.col("held") > 0, F.coalesce(F.col("share") / F.col("held"), F.lit(0.0))).otherwise(0.0).alias("factor"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (dimensions, tokens) with ``weight``, the factor on tokens that meets all targets.

    ``targets`` has (value, share) for each dimension; a value without a target gets weight 0.
    Weights keep the total number of tokens. Targets can contradict each other because cells are
    missing. Then no weights meet them all, and those of the sweep that came closest are returned,
    once ``PATIENCE`` sweeps in a row have hardly come closer.
    """
    run = new_run_dir(cells.sparkSession, "mixing")
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    targets = {k: materialize(t, f"{run}/target-{k}") for k, t in targets.items()}
    current, best, least, stalled, sweep = cells.withColumn("weight", F.lit(1.0)), None, float("inf"), 0, 0
    while True:
        for name, target in targets.items():
            factors = _shares(current, name, target, total)
            joined = current.join(factors, current[name].eqNullSafe(factors["value"])).drop("value")
            current = joined.withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
        current = materialize(current, f"{run}/sweep-{sweep}")
        missed = [_shares(current, name, t, total).select("factor") for name, t in targets.items()]
        gap = reduce(DataFrame.unionAll, missed).filter("factor > 0").agg(F.max(F.abs(F.log("factor")))).first()[0] or 0.0
        stalled = stalled + 1 if gap > 0.99 * least else 0
        if gap < least:
            best, least = current, gap
        if least <= tolerance or stalled == PATIENCE:
            return best
        sweep += 1


def mix_documents(
    documents: DataFrame,
    temperature: dict[str, float] | None = None,
    size: float = 1.0,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The documents of the mixture, with the columns ``keep`` and their sampling figures.

    The mixture has about ``size`` times the tokens of ``documents`` (doc_id, text, source, lang).
    ``weight`` is how often a document is wanted on average, and ``copies`` how often it is drawn:
    the whole part of the weight, and one more with the probability of the rest. Documents drawn
    no time are left out. Null sources and languages are values of their own; empty texts weigh
    nothing but are drawn like others of their cell; equal rows are drawn together.
    """
    spark = documents.sparkSession
    counted = documents.select(
        *(documents[c] for c in keep),
        F.struct("source", "lang", topic_of(F.col("text")).alias("topic")).alias("__cell"),
        token_count(F.col("text")).alias("__tokens"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("__draw"),
    )
    cells = counted.groupBy("__cell").agg(F.sum("__tokens").alias("tokens")).select("__cell.*", "tokens")
    cells = materialize(cells, new_run_dir(spark, "mixing-cells"))
    weights = rake(cells.filter("tokens > 0"), tempered_targets(cells.filter("tokens > 0"), temperature or TEMPERATURE))
    weights = weights.select(*(F.col(d).alias(f"__{d}") for d in DIMENSIONS), F.col("weight").alias("__weight"))
    same = reduce(lambda a, b: a & b, (F.col(f"__cell.{d}").eqNullSafe(F.col(f"__{d}")) for d in DIMENSIONS))
    # Cells of empty texts only have no weight from raking; they keep their documents.
    weight = F.coalesce("__weight", F.lit(1.0)) * size
    chance = F.pmod("__draw", F.lit(1 << 30)) / float(1 << 30)
    return (
        counted.join(weights, same, "left")
        .select(
            *keep,
            F.col("__cell.topic").alias("mix_topic"),
            F.col("__tokens").alias("mix_tokens"),
            weight.alias("mix_weight"),
            (F.floor(weight) + (chance < weight - F.floor(weight)).cast("long")).alias("mix_copies"),
        )
        .filter("mix_copies > 0")
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus's documents drawn for a mixture with evened-out sources, languages and topics."""
    return mix_documents(read_table(spark, data_dir, "documents"), keep=("doc_id", "source", "lang"))
