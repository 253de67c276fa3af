"""The whole chain and the per-document results, on odd rows and on empty tables made up for the tests."""

import hashlib
import re
from collections import Counter

from corpus import odd_rows, prose, shared_passages

import corpus_pipeline
from idmend.llm.byte_repeats import document_byte_repeats
from idmend.llm.quality import document_quality
from idmend.llm.substrings import document_word_repeats

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def save(spark, folder, texts, labels=(), benchmark=()):
    rows = [(i, t, "en" if n % 2 else None, "hot" if n % 3 else None, None if t is None else len(t)) for n, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_chain_on_odd_rows(spark, tmp_path):
    leaked, clean = prose(60, "leaked"), prose(200, "clean")
    texts = odd_rows() + [(20, leaked + " " + prose(40, "rest")), (21, clean), (22, clean), (23, clean + " tail")]
    data = save(spark, tmp_path, texts, [(21, 1, 0), (None, None, None)], [(1, leaked), (None, None)])
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert 20 not in kept and len(kept.keys() & {21, 22, 23}) == 1


def test_chain_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, save(spark, tmp_path, [])).count() == 0


def removed(units, size, seen):
    """Which units a window of ``size`` covers that also starts in an earlier document; adds own windows to ``seen``."""
    windows = [tuple(units[i : i + size]) for i in range(len(units) - size + 1)]
    gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + size)}
    seen.update(windows)
    return gone


def test_digests_of_repeats(spark, tmp_path):
    texts = sorted({i: t for i, t in shared_passages(40, seed=5)}.items()) + [(10**7, None), (10**7 + 1, "")]
    data = save(spark, tmp_path, texts)
    by_byte = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in document_byte_repeats(spark, data).collect()}
    by_word = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in document_word_repeats(spark, data).collect()}
    bytes_seen, words_seen = set(), set()
    for doc_id, text in texts:
        raw, words = (text or "").encode(), re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = removed(raw, 50, bytes_seen)
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        assert by_byte[doc_id] == (len(raw), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
        gone = removed(words, 13, words_seen)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone).encode()
        assert by_word[doc_id] == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


def test_counts_of_quality(spark, tmp_path):
    texts = [(1, "a b c a b c\nx #$\n\nx #$\nx #$"), (2, None), (3, prose(80, 3)), (4, "a b c " * 40)]
    found = {r.doc_id: r for r in document_quality(spark, save(spark, tmp_path, texts)).collect()}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)})
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = found[doc_id]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
