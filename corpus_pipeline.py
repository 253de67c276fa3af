"""From raw documents to a training mixture: filter, de-duplicate, decontaminate and mix a corpus.

Each stage takes what the one before it kept. All stages but the last return the columns of the
documents table; the last adds how often a document is wanted in the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.llm.byte_repeats import drop_repeated_bytes
from idmend.llm.decontamination import drop_leaks
from idmend.llm.inputs import read_table
from idmend.llm.mixing import mix_documents
from idmend.llm.near_duplicates import drop_near_duplicates
from idmend.llm.toxicity import drop_toxic
from idmend.session import new_run_dir
from idmend.sources.tables import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labels table calls toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; ``n_chars`` follows the text."""
    cut = drop_repeated_bytes(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the documents of the mixture; ``mix_copies`` says how often each is used."""
    return mix_documents(docs, keep=docs.columns)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``, each written before the next starts."""
    path = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{path}/{name}")
    return docs
