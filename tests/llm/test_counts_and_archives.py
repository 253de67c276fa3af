"""Token counts against the tokenizer, quality rules against plain Python, archives by a round trip."""

import base64
import hashlib
import os
import re

import pytest
from corpus import odd_rows, prose

from idmend.llm.quality import apply_quality_rules, remove_common_lines
from idmend.llm.token_counts import count_tokens
from idmend.llm.warc import read_archives, write_archives
from idmend.session import new_run_dir


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [t for _, t in odd_rows()] + [
        "I'm sure they'll say it's 12,345.67 (or so)…\r\n\r\n   indented\t\ttabs  ",
        "<|endoftext|> in the middle <|endoftext|>",
        "नमस्ते दुनिया 你好，世界 こんにちは Привет ﷽ é ​﻿ \x00\x01",
        "DON'T don’t ''s 's've " * 5,
    ]
    rows = [(i if i % 3 else None, t) for i, t in enumerate(texts)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), path).collect()
    tokenizer = Tokenizer.from_file(path)
    assert [r.n_tokens for r in got] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in got] == [r.n_tokens > 1024 for r in got]
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark):
    texts = [t for _, t in odd_rows() if len(t or "") < 20_000] + ["# a|b\n# a|b\r\n$5 & 5%\n# a|b\n \n\n", "a b c a b c a b", "aa a a a"]
    rows = [(i, t, "h") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, t, _ in rows:
        r, (n, *_, repeated) = got[i], plain_counts(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(t), t
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.base_failed and r.kept)


def test_common_lines_go(spark):
    footer = "Subscribe to the letter of this site, it is free"
    rows = [(i, f"{prose(60, i)}\n{footer}\n{prose(12, -i - 1)}", "blog") for i in range(40)]
    rows += [(100 + i, "\n".join([footer] * 1 + [prose(50, f"x{i}")]), "news") for i in range(5)]
    # Documents that consist of such lines lose them all, and are rejected.
    menu = [f"Menu entry {c} of the site with a number of further words in it" for c in "abcdefgh"]
    rows += [(200 + i, "\n".join(menu[i % 7 :] + menu[: i % 7]) + f"\n{prose(4, f'm{i}')}", "shop") for i in range(400)]
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = apply_quality_rules(docs).cache()
    kept = {r.doc_id for r in verdicts.filter("kept").collect()}
    assert set(range(40)) <= kept and 900 not in kept
    cleaned = {r.doc_id: r.text for r in remove_common_lines(docs, verdicts).collect()}
    assert all(footer not in cleaned[i] and prose(60, i) in cleaned[i] for i in range(40))
    assert all(footer in cleaned[100 + i] for i in range(5))


def test_fixed_blocks_of_common_lines_go_whole(spark):
    menu = [f"{x} and all that belongs to it" for x in ("Home", "News", "Shop")]
    footer = [f"Paragraph {c} of the terms that every page ends with" for c in "abcdefghij"]
    rows = [(i, "\n".join([*menu, prose(150, i), *footer]), "shop") for i in range(21)]
    # Mostly boilerplate: little is left of these pages.
    rows += [(100 + i, "\n".join([*menu, prose(12, f"short{i}"), *footer]), "shop") for i in range(3)]
    # Twenty documents are not enough, however often their rows are repeated.
    rows += [(200 + i % 20, "\n".join([*menu, prose(150, i % 20)]), "few") for i in range(40)]
    # Without a doc_id each row is a document.
    rows += [(None, "\n".join([*menu, prose(150, f"n{i}")]), "unnamed") for i in range(21)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = apply_quality_rules(docs).cache()
    common = {(r.doc_id, len(r.common_lines), r.kept) for r in verdicts.collect()}
    assert common == (
        {(i, 13, True) for i in range(21)}
        | {(100 + i, 13, False) for i in range(3)}
        | {(200 + i, 0, True) for i in range(20)}
        | {(None, 3, True)}
    )
    cleaned = {r.doc_id: r.text for r in remove_common_lines(docs.filter("doc_id < 200"), verdicts.filter("doc_id < 200")).collect()}
    assert cleaned == {i: prose(150, i) for i in range(21)}


def test_archives_round_trip(spark):
    html = ["<p>one</p>", "<p>one</p>", None, "", "ä\r\n\r\nWARC/1.1\r\n\r\n", "<p>two</p>\n", "<p>one</p>", "x\r\n\r\n" * 3, "\x00\x1f"]
    rows = [(i * 3, None if i == 5 else f"http://a.example/ {i}\r\nX: y", h, 1) for i, h in enumerate(html)]
    path = new_run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), path)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    last = {h or "": i for i, _, h, _ in rows}
    assert len(got) == len(rows)
    for i, _, h, _ in rows:
        payload, original = (h or "").encode(), last[h or ""]
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == original else ("revisit", original))


def test_archives_of_no_pages(spark):
    path = new_run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
