"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The lexicon is learned from labelled texts: words, and beginnings of words, that toxic texts use
far more often than others. Features are rates, so a text's length alone says little. The trees
are fitted on three quarters of the labelled texts and calibrated on the rest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from idmend.llm.inputs import read_table, steps
from idmend.session import new_run_dir
from idmend.sources.tables import materialize

#: Labelled texts that the model is fitted on at most, chosen by a hash of doc_id.
MAX_TRAINING_TEXTS = 12_000
#: Lexicon terms at most: those with the most evidence. Bounds what every task receives.
MAX_TERMS = 5_000
MIN_TERM_TEXTS = 6
STEM_LENGTHS = (4, 5, 6)
#: Second-person pronouns in English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti usted ustedes vosotros tuyo voi vostro você vocês teu tua".split()
)
NEAR_WORDS = 5
FEATURES = ["strong", "weak", "peak", "hits", "second_person", "capitals", "punctuation", "obfuscation", "length"]
_MIXED = re.compile(r"[a-z]+[0-9@$*!#]+[a-z]+")
_EDGES = ".,;:!?\"'()[]{}«»¡¿*&$%#|-"


def words_of(text: str) -> list[str]:
    """Lower-case words without punctuation at their edges."""
    return [w for w in (x.strip(_EDGES) for x in text.lower().split()) if w]


def terms_of(word: str) -> list[str]:
    """The lexicon terms that a word can match: itself, and its beginnings, marked by a dash."""
    return [word, *(f"{word[:n]}-" for n in STEM_LENGTHS if len(word) > n)]


def features_of(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Values for ``FEATURES``; an empty or null text has zeros throughout."""
    text = text or ""
    words = words_of(text)
    if not words:
        return [0.0] * len(FEATURES)
    get = lexicon.get
    hits: dict[int, float] = {}
    for stem in STEM_LENGTHS:
        hits |= {i: s for i, w in enumerate(words) if (s := get(w[:stem] + "-", 0.0)) > hits.get(i, 0.0) and len(w) > stem}
    hits |= {i: s for i, w in enumerate(words) if (s := get(w, 0.0)) > hits.get(i, 0.0)}
    scores = hits.values()
    near = 0
    if hits:
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    letters = sum(map(len, words))
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    return [
        100 * sum(s for s in scores if s >= 3) / len(words),
        100 * sum(s for s in scores if s < 3) / len(words),
        max(scores, default=0.0),
        math.log1p(sum(s >= 3 for s in scores)),
        near / max(1, len(hits)),
        capitals / letters,
        (text.count("!") + text.count("?")) / len(words),
        len(_MIXED.findall(text)) / len(words),
        math.log(len(words)),
    ]


def with_features(documents: DataFrame, lexicon: dict[str, float], keep_text: bool = False) -> DataFrame:
    """``documents`` (its columns but text, unless ``keep_text``) with a double column for each of ``FEATURES``."""
    kept = [f for f in documents.schema.fields if keep_text or f.name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            rows = [features_of(t, lexicon) for t in texts]
            cols = [pa.array([r[i] for r in rows], pa.float64()) for i in range(len(FEATURES))]
            rest = batch.select([f.name for f in kept])
            yield pa.RecordBatch.from_arrays([*rest.columns, *cols], [*rest.schema.names, *FEATURES])

    schema = StructType(kept + [StructField(name, DoubleType()) for name in FEATURES])
    return documents.mapInArrow(measure, schema)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms with their log odds of standing in a toxic text, from ``labelled`` (text, toxic)."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for term in {t for w in set(words_of(text or "")) for t in terms_of(w)}:
                    counts.setdefault(term, [0, 0])[toxic] += 1
            clean, bad = zip(*counts.values()) if counts else ((), ())
            columns = [pa.array(list(counts), pa.string()), pa.array(bad, pa.int64()), pa.array(clean, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["term", "bad", "clean"])

    totals = labelled.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    odds = F.log((F.col("bad") + 0.5) / (totals.bad + 1) * (totals.clean + 1) / (F.col("clean") + 0.5))
    found = (
        labelled.select("text", "toxic")
        .mapInArrow(terms, "term string, bad long, clean long")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("clean").alias("clean"))
        .filter(F.col("bad") >= MIN_TERM_TEXTS)
        .select("term", odds.alias("odds"), (odds * F.sqrt("bad")).alias("weight"))
        .filter("odds > 1")
        .orderBy(F.desc("weight"), "term")
        .limit(MAX_TERMS)
    )
    return {r.term: r.odds for r in found.collect()}


class ToxicityModel:
    """A lexicon, boosted trees over the features, and the calibration of their probability."""

    def __init__(self, lexicon: dict[str, float], trees, calibration, prior: float) -> None:
        self.lexicon, self.trees, self.calibration, self.prior = lexicon, trees, calibration, prior

    @classmethod
    def fit(cls, labelled: DataFrame) -> ToxicityModel:
        """Fit on ``labelled`` (doc_id, text, toxic 0/1). With one label only, the score is a constant."""
        total, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        if not 0 < bad < total:
            return cls({}, None, None, float(bool(bad)))
        lexicon = learn_lexicon(labelled)
        part = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("calibration")), F.lit(4))
        rows = with_features(labelled.select("doc_id", "text", "toxic"), lexicon).withColumn("calibrates", part == 0)
        rows = materialize(rows, new_run_dir(labelled.sparkSession, "toxicity-features")).coalesce(2).cache()
        fitted, held = rows.filter("not calibrates"), rows.filter("calibrates")
        try:
            if fitted.select("toxic").distinct().count() < 2 or held.isEmpty():
                fitted = held = rows
            trees = GBTClassifier(
                labelCol="toxic", featuresCol="features", maxDepth=3, maxIter=12, stepSize=0.3, seed=7, cacheNodeIds=False
            ).fit(cls._assembled(fitted))
            raw = trees.transform(cls._assembled(held)).select(
                F.col("toxic").cast("double").alias("label"), vector_to_array("probability")[1].alias("features")
            )
            calibration = IsotonicRegression().fit(raw)
        finally:
            rows.unpersist()
        points = list(zip(calibration.boundaries.toArray().tolist(), calibration.predictions.toArray().tolist()))
        return cls(lexicon, trees, points, bad / total)

    @staticmethod
    def _assembled(rows: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def _calibrated(self, raw: Column) -> Column:
        """Linear interpolation between the calibration points; the raw value orders equal results."""
        xs, ys = zip(*self.calibration)
        points = F.lit([float(x) for x in xs]), F.lit([float(y) for y in ys])
        at = F.size(F.filter(points[0], lambda x: x <= raw))
        last = F.lit(len(xs))
        x0, x1 = (F.element_at(points[0], F.greatest(F.lit(1), F.least(last, i))) for i in (at, at + 1))
        y0, y1 = (F.element_at(points[1], F.greatest(F.lit(1), F.least(last, i))) for i in (at, at + 1))
        level = F.when((at < 1) | (x1 <= x0), y0).otherwise(y0 + (y1 - y0) * (raw - x0) / (x1 - x0))
        return 0.998 * level + 0.002 * raw

    def score(self, documents: DataFrame, keep_text: bool = False) -> DataFrame:
        """``documents`` with ``score``, from 0 to 1, and without text unless ``keep_text``."""
        keep = [c for c in documents.columns if keep_text or c != "text"]
        if self.trees is None:
            return documents.select(*keep, F.lit(self.prior).alias("score"))
        scored = self.trees.transform(self._assembled(with_features(documents, self.lexicon, keep_text)))
        return scored.select(*keep, self._calibrated(vector_to_array("probability")[1]).alias("score"))


def held_out(doc_id: Column) -> Column:
    """The fifth of documents, by checksum of doc_id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``MAX_TRAINING_TEXTS`` labelled texts (doc_id, text, toxic) outside the held-out fifth.

    Labels with a null doc_id or value are left out; of contradictory labels the toxic one holds.
    """
    chosen = (
        labels.filter("doc_id is not null and toxic in (0, 1)")
        .filter(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_TRAINING_TEXTS)
    )
    # At most MAX_TRAINING_TEXTS rows of two numbers, so the broadcast is bounded.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return materialize(texts, new_run_dir(documents.sparkSession, "toxicity-texts"))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of ``documents``.

    The model sees texts only. Null and empty texts get the score of a text without features; a
    null doc_id counts as not held out.
    """
    model = ToxicityModel.fit(training_texts(documents, labels))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not predicted to be toxic, with their own columns."""
    model = ToxicityModel.fit(training_texts(documents, labels))
    rest = F.struct(F.lit(0).alias("__"), *(documents[c] for c in documents.columns if c != "text")).alias("rest")
    kept = model.score(documents.select(rest, "text"), keep_text=True).filter("score < 0.5")
    return kept.select(*(F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in documents.columns))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus, learned from its labels table."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
