"""How far the sources of a language differ in their wording, and which terms set each source apart.

Texts are cut into terms by one pass of ``bytes.translate``, which lowers A-Z and blanks every other
ASCII character but letters, and ``bytes.split``. Each document is counted on its own, so counts of
occurrences and of documents come from the same pass; only the terms that occur are sent on.

A source is compared with every other source of its language over all terms that the language keeps.
The sums of these comparisons are formed in cells of bounded size: a few thousand terms and at most
two slots of sources at a time, however many terms and sources there are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from idmend.llm.inputs import read_table, steps
from idmend.llm.scratch import Scratch

#: A term counts when this many documents of its language hold it.
MIN_DOCUMENTS = 30
#: Terms reported for each source.
TOP_TERMS = 50
#: Occurrences added to each kept term, so that a term that a source lacks has a small share, not none.
SMOOTHING = 5
#: Shares are whole numbers of billionths, so that all sums are exact.
SCALE_STEPS, SCALE_STEP = 3, 1000

#: Letters A-Z become a-z; other ASCII characters than letters become spaces; all other bytes stay.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
#: Terms that a task gathers before it sends them on, over all its sources.
_HELD_TERMS = 1 << 17
#: Kept terms and sources that one cell compares; a cell holds at most two slots of sources.
_CELL_TERMS, _SLOT_SOURCES = 4096, 256

_COUNTS = "lang string, source string, term binary, count long, documents long"


def term_frequencies(text: bytes | None) -> Counter[bytes]:
    """The terms of one UTF-8 text and how often each occurs; a null text has none."""
    return Counter((text or b"").translate(FOLD).split())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, Counter[bytes]] = defaultdict(Counter)
    documents: dict[tuple, Counter[bytes]] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            n, holders = len(found), documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * n, pa.string()),
                    pa.array([source] * n, pa.string()),
                    pa.array(list(found), pa.binary()),
                    pa.array(list(found.values()), pa.int64()),
                    pa.array([holders[t] for t in found], pa.int64()),
                ],
                ["lang", "source", "term", "count", "documents"],
            )

    for batch in steps(batches):
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = term_frequencies(text)
            counts[lang, source].update(found)
            documents[lang, source].update(found.keys())
        if sum(map(len, counts.values())) > _HELD_TERMS:
            yield from rows()
            counts.clear()
            documents.clear()
    yield from rows()


def share(count: Column, total: Column, kept_terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1 up, rounded down without any error."""
    wide = lambda c: c.cast("decimal(19,0)")
    scale = F.lit(SCALE_STEP**SCALE_STEPS).cast("decimal(10,0)")
    part = scale * wide(count + SMOOTHING)
    whole = wide(F.greatest(total + SMOOTHING * kept_terms, F.lit(1)))
    return F.call_function("div", part, whole) + 1


def shares(counts: np.ndarray, totals: np.ndarray, kept_terms: int) -> np.ndarray:
    """``share`` for a matrix of terms by sources, by long division in steps that fit 64 bits."""
    whole = np.maximum(totals + SMOOTHING * kept_terms, 1)
    rest, out = counts + SMOOTHING, np.zeros_like(counts)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * SCALE_STEP, whole)
        out = out * SCALE_STEP + digits
    return out + 1


def _compare(cell: pa.Table) -> pa.Table:
    """Differences between the sources of a cell, summed over its terms.

    Kept terms that no source of the cell has are not among its rows. They add the same amount
    for each pair, so the cell with part 0 counts all kept terms that way, and every cell takes
    this amount off again for the terms that it compares.
    """
    lang, part, low, high = (cell.column(c)[0].as_py() for c in ("lang", "part", "low", "high"))
    is_source = pa.compute.is_null(cell.column("term"))
    sources, terms = cell.filter(is_source), cell.filter(pa.compute.invert(is_source))
    names, slots = sources.column("source").to_pylist(), np.array(sources.column("slot"))
    totals, kept_terms = np.array(sources.column("total")), sources.column("kept_terms")[0].as_py()
    place = {s: i for i, s in enumerate(names)}
    coded = pa.compute.dictionary_encode(terms.column("term")).combine_chunks()
    counts = np.zeros((len(coded.dictionary), len(names)), np.int64)
    at = np.array([place[s] for s in terms.column("source").to_pylist()], np.int64)
    counts[np.array(coded.indices, np.int64), at] = np.array(terms.column("count"))
    found = shares(counts, totals, kept_terms)
    absent = shares(np.zeros((1, len(names)), np.int64), totals, kept_terms)[0]
    unseen = (kept_terms if part == 0 else 0) - len(counts)
    out_a, out_b, values = [], [], []
    for i in np.flatnonzero(slots == low):
        others = np.flatnonzero((slots == high) & ((low != high) | (np.arange(len(names)) > i)))
        total = np.abs(found[:, others] - found[:, [i]]).sum(axis=0) + unseen * np.abs(absent[others] - absent[i])
        out_a += [names[i]] * len(others)
        out_b += [names[j] for j in others]
        values += total.tolist()
    return pa.table(
        [pa.array([lang] * len(values), pa.string()), pa.array(out_a, pa.string()), pa.array(out_b, pa.string()), pa.array(values, pa.int64())],
        ["lang", "a", "b", "value"],
    )


def _source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every ordered pair of sources of a language."""
    slots = groups.groupBy("lang").agg(F.ceil(F.count("*") / _SLOT_SOURCES).alias("slots"))
    placed = groups.join(slots, "lang").select(
        "lang", "source", "total", "kept_terms", "slots",
        F.pmod(F.xxhash64("source"), "slots").alias("slot"),
        F.greatest(F.ceil(F.col("kept_terms") / _CELL_TERMS), F.lit(1)).alias("parts"),
    )
    columns = ["lang", "part", "source", "term", "count", "total", "kept_terms", "slot", "slots"]
    of_terms = kept.join(placed, ["lang", "source"]).withColumn("part", F.pmod(F.xxhash64("term"), "parts"))
    of_sources = placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    of_sources = of_sources.withColumns({"term": F.lit(None).cast("string"), "count": F.lit(0).cast("long")})
    cells = (
        of_terms.select(columns)
        .unionByName(of_sources.select(columns))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)))
        .withColumns({"low": F.least("slot", "other"), "high": F.greatest("slot", "other")})
    )
    sums = cells.groupBy("lang", "part", "low", "high").applyInArrow(_compare, "lang string, a string, b string, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return sums.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").unionByName(
        sums.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value")
    )


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def compare_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language, and the terms typical of each source.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty strings, so a missing
    source is a source of its own, and repeated rows count as often as they occur. Other columns
    are ignored. A language keeps the terms that at least ``min_documents`` of its documents hold.

    Returns ``lang, source, part, item, value, rank``. For part 'pair', ``item`` is another source
    of the language and ``value`` the summed difference of the two sources' term shares in
    billionths; every pair is there, also for sources without terms. For part 'term', ``item`` is a
    term whose share in the source exceeds that in the whole language by ``value``; at most
    ``top_terms`` of them. An empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "source-divergence")
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    texts = documents.select(*named, F.col("text").cast("binary").alias("text"))
    of_term = Window.partitionBy("lang", "term")
    kept = (
        texts.mapInArrow(_count, _COUNTS)
        # Terms are dealt out once; sums per source and per language both use this partitioning.
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns({
            "lang_count": F.sum("count").over(of_term),
            "documents": F.sum("documents").over(of_term),
            "is_first": F.col("source") == F.min("source").over(of_term),
        })
        .filter(F.col("documents") >= min_documents)
        .select("lang", "source", F.col("term").cast("string").alias("term"), "count", "lang_count", "is_first")
    )
    kept = scratch.write(kept, "terms")
    langs = kept.groupBy("lang").agg(F.count_if("is_first").alias("kept_terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = scratch.write(groups, "sources")

    own = share(F.col("count"), F.col("total"), F.col("kept_terms"))
    usual = share(F.col("lang_count"), F.col("lang_total"), F.col("kept_terms"))
    typical = (
        kept.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), (own - usual).alias("value"))
        .filter("value > 0")
    )
    terms = _ranked(typical, "term").filter(F.col("rank") <= top_terms)
    result = scratch.write(_ranked(_source_distances(kept, groups), "pair").unionByName(terms), "result")
    scratch.remove("terms", "sources")
    return result


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in wording between all sources of the corpus, per language."""
    return compare_sources(read_table(spark, data_dir, "documents"))


#: The same result in DuckDB SQL.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), found AS (
  SELECT d, lang, source, translate(unnest(terms), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM docs
), kept AS (
  SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT d) >= 30
), langs AS (
  SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY ALL
), own AS (
  SELECT lang, source, term, count(*) AS n FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
  SELECT lang, source, coalesce(any_value(t.n), 0) AS total
  FROM docs LEFT JOIN (SELECT lang, source, sum(n) AS n FROM own GROUP BY ALL) t USING (lang, source) GROUP BY ALL
), p AS (
  SELECT s.lang, s.source, k.term, coalesce(o.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(o.n, 0) + 5)) // (s.total + 5 * l.v) AS p,
         1 + (1000000000::HUGEINT * (k.n + 5)) // (l.total + 5 * l.v) AS q
  FROM sources s JOIN langs l USING (lang) JOIN kept k USING (lang)
  LEFT JOIN own o ON o.lang = s.lang AND o.source = s.source AND o.term = k.term
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(any_value(x.value), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT a.lang, a.source AS a, b.source AS b, sum(abs(a.p - b.p)) AS value
    FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL
  ) x ON x.lang = a.lang AND x.a = a.source AND x.b = b.source
  GROUP BY ALL
), ranked AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 50
"""
