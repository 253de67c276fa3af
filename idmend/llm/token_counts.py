"""Exact token counts without tokenizing most of the text.

A byte-level BPE vocabulary is tested once, offline from the data: each of its strings that the
tokenizer itself encodes as one token gets the count 1. A text is then only split into
pre-tokens, which are looked up; the tokenizer merges just the pre-tokens that the table lacks,
each once per task while it stays in the cache.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from idmend.llm.inputs import read_table, steps

MAX_TOKENS = 1024
#: The pre-token pattern of the byte-level BPE family.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters outside these ranges may belong to different classes in two Unicode versions, so
#: the tokenizer itself splits texts that hold any.
UNSETTLED = r"[^\x00-՗ -⁰ぁ-ゖァ-ヺ一-龥]"
#: Merged pre-tokens that a task remembers before it starts afresh.
CACHE_SIZE = 400_000


class TokenCounter:
    """Counts tokens as ``tokenizers`` does for one byte-level BPE file, added tokens included."""

    def __init__(self, tokenizer_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsettled = regex.compile("|".join([*map(regex.escape, added), UNSETTLED]))
        self.split = regex.compile(PRE_TOKENS).findall
        self.whole = self._whole_tokens()
        self.counts = dict(self.whole)

    def _whole_tokens(self) -> dict[str, int]:
        """Vocabulary strings that are one pre-token and that the tokenizer encodes as one token."""
        ids = sorted(self.tokenizer.get_vocab(with_added_tokens=False).values())
        strings = self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
        found = self.tokenizer.encode_batch(strings, add_special_tokens=False)
        return {s: 1 for s, i, e in zip(strings, ids, found) if e.ids == [i] and self.split(s) == [s]}

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null text has none."""
        out: list[int] = [0] * len(texts)
        plain: list[tuple[int, list[str]]] = []
        for i, text in enumerate(texts):
            if text and self.unsettled.search(text):
                out[i] = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
            elif text:
                plain.append((i, self.split(text)))
        if len(self.counts) > CACHE_SIZE + len(self.whole):
            self.counts = dict(self.whole)
        missing = list(set().union(*(p for _, p in plain)).difference(self.counts)) if plain else []
        for start in range(0, len(missing), 10_000):
            part = missing[start : start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.counts.update(zip(part, map(len, encoded)))
        for i, pieces in plain:
            out[i] = sum(map(self.counts.__getitem__, pieces))
        return out


def count_tokens(documents: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Bytes and tokens of each row of ``documents`` (doc_id, text), and whether it is over the limit.

    ``tokenizer_path`` names a byte-level BPE file that every executor can read. A null text
    counts as empty. Rows with a null or repeated doc_id are counted like any other; further
    columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_path)
        for batch in steps(batches):
            ids, texts = batch.columns
            n = pa.array(counter.count(texts.to_pylist()), pa.int64())
            size = pa.compute.fill_null(pa.compute.binary_length(texts), 0).cast(pa.int64())
            over = pa.compute.greater(n, max_tokens)
            yield pa.RecordBatch.from_arrays([ids, size, n, over], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return documents.select("doc_id", "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
