"""Finding benchmark passages in documents by spaced-seed hashing.

A seed hashes the words at the marked positions of a fixed mask and ignores the others, so a
replaced word breaks only the seeds that look at it. Documents that share a seed with a benchmark
item are compared word by word along that alignment, and count as contaminated when a stretch
agrees well enough. Everything is a native expression or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from idmend.llm.inputs import read_table
from idmend.session import new_run_dir
from idmend.sources.tables import materialize

#: Positions that each mask looks at, as offsets; the ignored ones differ between the masks.
MASKS = ((0, 1, 3, 4, 7), (0, 2, 3, 6, 7))
SPAN = 8
#: A stretch scores 1 for each equal word and loses this much for each replaced one.
REPLACED = 1.5
MIN_SCORE = 9.0
#: Benchmark seeds that are sent to every task at most (12 bytes each before hashing overhead);
#: a larger benchmark is joined by a shuffle instead, with the same result.
MAX_BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case runs of letters and digits; a null text has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(hashes: Column) -> Column:
    """(at, seed) for each mask at each position of an array of word hashes."""

    def at(i: Column, h: Column) -> Column:
        return F.array(
            *(
                F.struct(i.alias("at"), F.xxhash64(F.lit(m), *(F.get(h, i + o) for o in mask)).alias("seed"))
                for m, mask in enumerate(MASKS)
            )
        )

    # Binding the array to a lambda's variable computes it once, not again for every position.
    return F.flatten(
        F.flatten(
            F.transform(
                F.array(hashes),
                lambda h: F.when(
                    F.size(h) >= SPAN, F.transform(F.sequence(F.lit(0), F.size(h) - SPAN), lambda i: at(i, h))
                ).otherwise(F.array()),
            )
        )
    )


def stretch_score(item: Column, window: Column) -> Column:
    """Best score of a stretch of ``item`` against the document's words beside it."""
    start = F.struct(F.lit(0.0).alias("now"), F.lit(0.0).alias("best"))

    def step(acc: Column, same: Column) -> Column:
        now = F.greatest(F.lit(0.0), acc["now"] + F.when(same, F.lit(1.0)).otherwise(F.lit(-REPLACED)))
        return F.struct(now.alias("now"), F.greatest(acc["best"], now).alias("best"))

    return F.aggregate(F.zip_with(item, window, lambda a, b: a.eqNullSafe(b)), start, step, lambda acc: acc["best"])


def windows(hashes: Column, hits: Column) -> Column:
    """Each hit with the words that stand beside its item: null where the document has none."""

    def beside(h: Column, hit: Column) -> Column:
        at = F.sequence(hit["shift"], hit["shift"] + hit["words"] - 1)
        words = F.transform(at, lambda i: F.when(i >= 0, F.get(h, i)))
        return F.struct(hit["item"].alias("item"), words.alias("window"))

    return F.flatten(F.transform(F.array(hashes), lambda h: F.transform(hits, lambda hit: beside(h, hit))))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs of ``documents`` (doc_id, text) and ``benchmark`` items (item_id, text) that share a passage.

    ``overlap`` is the score of the best common stretch. Texts of fewer than ``SPAN`` words,
    null ones included, match nothing. Rows with one doc_id (or a null one) are compared one by
    one and reported once per item; so are repeated benchmark rows. Other columns are ignored.
    """
    run = new_run_dir(documents.sparkSession, "decontamination")
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).distinct()
    items = materialize(items.withColumn("item", F.xxhash64("item_id", "words")), f"{run}/items")
    known = items.select("item", F.size("words").alias("words"), F.explode(seeds(F.col("words"))).alias("s"))
    known = known.select("item", "words", F.col("s.at").alias("item_at"), "s.seed").distinct()
    known = materialize(known, f"{run}/seeds")
    if known.count() <= MAX_BROADCAST_SEEDS:
        known = F.broadcast(known)
    found = documents.select("doc_id", F.explode(seeds(word_hashes(F.col("text")))).alias("s"))
    hits = (
        found.select("doc_id", "s.at", "s.seed")
        .join(known, "seed")
        .select("doc_id", "item", "words", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item", "words", "shift")).alias("hits"))
    )
    hits = materialize(hits, f"{run}/hits").withColumnRenamed("doc_id", "hit_id")
    suspects = documents.select("doc_id", "text").join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")))
    beside = suspects.select("doc_id", F.inline(windows(word_hashes(F.col("text")), F.col("hits"))))
    return (
        beside.join(items, "item")
        .withColumn("overlap", stretch_score(F.col("words"), F.col("window")))
        .filter(F.col("overlap") >= min_score)
        .groupBy("doc_id", "item_id")
        .agg(F.max("overlap").alias("overlap"))
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that share no passage with ``benchmark``, with their own columns."""
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(documents.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leak"))
    return documents.join(leaks, key == leaks["leak"], "left_anti")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the corpus that hold passages of its benchmark table, one row per pair."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
