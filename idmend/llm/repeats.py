"""Passages that several documents share, found without comparing documents.

A *window* is a fixed number of consecutive units (words or bytes) of one text. Each window is
represented by its *anchor*, the smallest hash among its shorter grams, so equal windows have
equal anchors. Neighbouring windows with one anchor form a *run*.

1. Texts are dealt into blocks. Each block sends its distinct anchors, once each, to the task
   that owns them, and learns which of them other documents have too.
2. Runs with such an anchor become rows. An anchor whose runs all read the same is settled at
   once: its windows belong to the document with the smallest id.
3. Anchors whose runs differ branch. Their runs come back with their content, for the caller to
   resolve window by window.

However many documents share a passage, a block sends its anchors once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from idmend.llm.hashing import RangeHashes, Words, byte_values, text_bytes
from idmend.llm.inputs import steps
from idmend.llm.scratch import Scratch

#: Bytes of text in a block, and of text for each task that owns anchors.
BLOCK_BYTES = 2 << 20
BYTES_PER_OWNER = 4 << 20
#: Bits of a row number that count the rows of one block; ``steps`` gives fewer rows.
ROW_BITS = 14
#: Bits that count the rows of a bundle of eight blocks, which tasks read as one, and bytes of
#: text for each bucket of the written table.
BUNDLE_BITS = ROW_BITS + 3
BUCKET_BYTES = 16 << 20


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: windows of ``size`` units, anchored by grams of ``gram`` units."""

    size: int
    gram: int
    words: bool

    @property
    def longest_run(self) -> int:
        return self.size - self.gram + 1

    def runs(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Text number, first unit, number of windows, anchor and digest of each run of ``texts``."""
        if self.words:
            units = Words(texts)
            values, text, firsts = units.hashes, units.text, units.text_starts
            grams = units.rolling(self.gram)
        else:
            data, firsts = text_bytes(texts)
            values, text = byte_values(data), np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(firsts))
        hashes = RangeHashes(values)
        if len(values) < self.size:
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
        if not self.words:
            grams = hashes(slice(0, len(values) - self.gram + 1), slice(self.gram, None))
        anchors = _sliding_minimum(grams, self.longest_run)
        at = np.flatnonzero(text[: len(anchors)] == text[self.size - 1 :])
        anchors = anchors[at]
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (anchors[1:] != anchors[:-1])
        # A run in periodic text is cut, so that no run is longer than the grams allow.
        place = np.arange(len(at))
        new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % self.longest_run == 0
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(at)))
        start = at[first]
        digest = hashes(start, start + count + self.size - 1)
        return text[start].astype(np.int64), start - firsts[text[start]], count, anchors[first], digest

    def content(self, text: bytes, at: int, windows: int) -> bytes:
        """The units of a run: its bytes, or its words joined by one space."""
        return text[at : at + windows + self.size - 1]


def _distinct(anchors: np.ndarray, ids: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors by owner: owner, 32-bit key whose last bit says 'in several documents', and
    for each given anchor its place among them."""
    order = np.argsort(anchors, kind="stable")
    held, who = anchors[order], ids[order]
    new = np.ones(len(held), bool)
    new[1:] = held[1:] != held[:-1]
    first = np.flatnonzero(new)
    shared = np.minimum.reduceat(who, first) != np.maximum.reduceat(who, first) if len(first) else np.zeros(0, bool)
    held = held[first]
    owner = (held % np.uint64(owners)).astype(np.int32)
    key = ((held // np.uint64(owners)).astype(np.uint32) << np.uint32(1)) | shared.astype(np.uint32)
    by_owner = np.argsort(owner, kind="stable")
    place = np.empty(len(held), np.int64)
    place[by_owner] = np.arange(len(held))
    where = np.empty(len(anchors), np.int64)
    where[order] = place[np.cumsum(new) - 1]
    return owner[by_owner], key[by_owner], where, by_owner


def _shared_anchors(messages: pa.Table) -> pa.Table:
    """For the anchors that each block sent to one owner: one bit each, set if documents share it."""
    keys = [np.frombuffer(k.as_buffer(), np.uint32) for k in messages.column("keys")]
    joined = np.concatenate(keys)
    _, where, count = np.unique(joined >> np.uint32(1), return_inverse=True, return_counts=True)
    marked = np.bincount(where, weights=joined & np.uint32(1))
    shared = ((count > 1) | (marked > 0))[where]
    parts = np.split(shared, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table(
        {
            "block": messages.column("block"),
            "owner": messages.column("owner"),
            "shared": pa.array([p.tobytes() for p in parts], pa.binary()),
        }
    )


def _neighbours(digest: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the runs right before and after each run in its text; 0 where the text ends."""
    before, after = np.zeros_like(digest), np.zeros_like(digest)
    same = text[1:] == text[:-1]
    before[1:][same] = digest[:-1][same]
    after[:-1][same] = digest[1:][same]
    return before, after


def _with_fields(schema: StructType, added: str) -> StructType:
    """``schema`` with the fields of a DDL string after it."""
    return StructType(schema.fields + StructType.fromDDL(added).fields)


def _bundle(row: str) -> Column:
    return F.shiftright(row, BUNDLE_BITS)


def _blocks(texts: pa.Table) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The blocks of a bundle by number, each with its rows in the order in which they were dealt."""
    texts = texts.sort_by("row")
    blocks = np.array(texts.column("row")) >> ROW_BITS
    for block in np.unique(blocks):
        low, high = np.searchsorted(blocks, [block, block + 1])
        yield int(block), texts.slice(low, high - low).combine_chunks().to_batches()[0]


class Repeats:
    """The runs of ``documents`` that other documents may share, by steps 1 to 3 of this module.

    ``documents`` has doc_id and text; further columns are carried along. Texts are compared as
    they are; null counts as empty. A null doc_id takes no part: nothing is removed from it or
    because of it. Rows that share a doc_id are one document and do not affect each other.
    """

    def __init__(self, documents: DataFrame, windows: Windows) -> None:
        self.windows = windows
        self.scratch = Scratch(documents.sparkSession, "repeats")
        self.columns = documents.columns
        size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        owners = max(16, size // BYTES_PER_OWNER)
        rest = [documents[c] for c in documents.columns if c not in ("doc_id", "text")]
        packed = documents.select("doc_id", "text", F.struct(F.lit(0).alias("__"), *rest).alias("rest"))
        # The only copy of the texts. Its bundles stay where they are from here on: anchors, runs
        # and spans come to them.
        dealt = self._deal(packed, owners).withColumn("bundle", _bundle("row"))
        dealt = self.scratch.write_buckets(dealt, "texts", "bundle", max(16, size // BUCKET_BYTES))
        messages = dealt.select(F.shiftright("row", ROW_BITS).alias("block"), F.inline("messages"))
        answers = messages.groupBy("owner").applyInArrow(_shared_anchors, "block long, owner int, shared binary")
        self.texts = dealt.drop("messages")
        self.runs = self.scratch.write(self._mark(answers, owners), "runs")

    def _with_bundles(self, columns: list[str], met: DataFrame, apply, schema: str | StructType) -> DataFrame:
        """Call ``apply`` for each bundle of texts with the rows of ``met`` that have its ``bundle``."""
        texts = self.texts.select("bundle", "row", *columns)
        return texts.groupBy("bundle").cogroup(met.groupBy("bundle")).applyInArrow(apply, schema)

    def _deal(self, packed: DataFrame, owners: int) -> DataFrame:
        windows = self.windows
        message = pa.list_(pa.struct([("owner", pa.int32()), ("keys", pa.binary())]))

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = TaskContext.get().partitionId() << 40
            for block, batch in enumerate(steps(batches, most=BLOCK_BYTES)):
                text, _, _, anchors, _ = windows.runs(batch.column(1))
                known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
                ids = batch.column(0).fill_null(0).to_numpy()
                real = known[text]
                owner, keys, _, _ = _distinct(anchors[real], ids[text[real]], owners)
                found, at = np.unique(owner, return_index=True)
                parts = np.split(keys, at[1:]) if len(at) else []
                sent = [{"owner": o, "keys": k.tobytes()} for o, k in zip(found.tolist(), parts)]
                rows = first + (block << ROW_BITS) + np.arange(batch.num_rows)
                column = pa.array([sent] + [[]] * (batch.num_rows - 1), message)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows), column], [*batch.schema.names, "row", "messages"])

        schema = _with_fields(packed.schema, "row long, messages array<struct<owner:int,keys:binary>>")
        return packed.mapInArrow(deal, schema)

    def _mark(self, answers: DataFrame, owners: int) -> DataFrame:
        windows = self.windows
        names = ["row", "doc_id", "at", "windows", "anchor", "digest"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        if windows.words:
            names, kinds = [*names, "before", "after"], [*kinds, pa.int64(), pa.int64()]

        def mark(texts: pa.Table, answer: pa.Table) -> pa.Table:
            """The runs of a bundle whose anchors other documents have too."""
            answer, found = answer.sort_by([("block", "ascending"), ("owner", "ascending")]), []
            answered = np.array(answer.column("block"))
            for block, part in _blocks(texts):
                text, at, count, anchors, digest = windows.runs(part.column("text"))
                ids = part.column("doc_id")
                real = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False)[text])
                text, at, count, anchors, digest = (x[real] for x in (text, at, count, anchors, digest))
                ids = ids.fill_null(0).to_numpy()[text]
                _, _, where, _ = _distinct(anchors, ids, owners)
                low, high = np.searchsorted(answered, [block, block + 1])
                shared = np.frombuffer(b"".join(answer.column("shared")[low:high].to_pylist()), bool)
                keep = np.flatnonzero(shared[where]) if len(where) else where
                rows = part.column("row").to_numpy()[text]
                fields = [rows, ids, at, count, anchors.view(np.int64), digest.view(np.int64)]
                if windows.words:
                    fields += [x.view(np.int64) for x in _neighbours(digest, text)]
                found.append([pa.array(x[keep], k) for x, k in zip(fields, kinds)])
            return pa.concat_tables([pa.table(x, names) for x in found] or [pa.table([pa.array([], k) for k in kinds], names)])

        answers = answers.withColumn("bundle", F.shiftright("block", BUNDLE_BITS - ROW_BITS))
        schema = "row long, doc_id long, at int, windows int, anchor long, digest long"
        schema += ", before long, after long" if windows.words else ""
        return self._with_bundles(["doc_id", "text"], answers, mark, schema)

    def settle(self) -> tuple[DataFrame, DataFrame]:
        """Repeated runs that are settled (row, at, windows), and the runs of branching anchors.

        The latter have row, doc_id, at, windows, anchor, digest and ``content``.
        """
        owned = self.runs.groupBy("anchor").agg(
            F.min("digest").alias("low"),
            F.max("digest").alias("high"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
        )
        # Written first, so that the join below reads plain shuffles: adaptive execution can then
        # split the runs of an anchor that very many documents share over several tasks.
        owned = self.scratch.write(owned.filter("first < last").drop("last"), "owned")
        met = self.runs.join(owned, "anchor")
        met = self.scratch.write(met.filter("low < high or doc_id > first"), "met")
        self.scratch.remove("runs", "owned")
        settled = met.filter("low = high").select("row", "at", "windows")
        open_runs = met.filter("low < high").select("row", "doc_id", "at", "windows", "anchor", "digest")
        return settled, self.scratch.write(self.with_content(open_runs), "open")

    def edges(self, runs: DataFrame) -> DataFrame:
        """Each window of ``runs`` of words as a run of its own: row, doc_id, at, windows, digest, before, after."""
        size = self.windows.size
        names = ["row", "doc_id", "at", "windows", "digest", "before", "after"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

        def cut(texts: pa.Table, runs: pa.Table) -> pa.Table:
            runs, found = runs.sort_by("row"), [pa.table([pa.array([], k) for k in kinds], names)]
            rows, ids, at, count = (np.array(runs.column(c)) for c in ("row", "doc_id", "at", "windows"))
            for _, part in _blocks(texts.filter(pa.compute.is_in(texts.column("row"), pa.array(np.unique(rows))))):
                held = part.column("row").to_numpy()
                low, high = np.searchsorted(rows, [held[0], held[-1] + 1])
                words = Words(part.column("text"))
                run = np.repeat(np.arange(low, high), count[low:high])
                place = at[run] + np.arange(len(run)) - np.repeat(np.cumsum(count[low:high]) - count[low:high], count[low:high])
                digest = words.rolling(size)[words.text_starts[np.searchsorted(held, rows[run])] + place]
                fields = rows[run], ids[run], place, np.ones(len(run)), *(x.view(np.int64) for x in (digest, *_neighbours(digest, run)))
                found.append(pa.table([pa.array(x.astype(k.to_pandas_dtype()), k) for x, k in zip(fields, kinds)], names))
            return pa.concat_tables(found)

        runs = runs.select(_bundle("row").alias("bundle"), "row", "doc_id", "at", "windows")
        schema = "row long, doc_id long, at int, windows int, digest long, before long, after long"
        return self._with_bundles(["text"], runs, cut, schema)

    def with_content(self, runs: DataFrame) -> DataFrame:
        """``runs`` (row, at, windows and more) with ``content``: their bytes, or their words joined by one space."""
        schema = _with_fields(runs.schema, "content binary")
        return self._with_bundles(["text"], runs.select(_bundle("row").alias("bundle"), "*"), self._contents(), schema)

    def _contents(self):
        windows = self.windows

        def contents(texts: pa.Table, runs: pa.Table) -> pa.Table:
            held = dict(zip(texts.column("row").to_pylist(), texts.column("text")))
            runs, last, units, found = runs.drop_columns(["bundle"]).sort_by("row"), None, None, []
            for row, at, count in zip(*(runs.column(c).to_pylist() for c in ("row", "at", "windows"))):
                if row != last:
                    last, units = row, held[row].as_py().encode()
                    units = units.split() if windows.words else units
                content = windows.content(units, at, count)
                found.append(b" ".join(content) if windows.words else content)
            return runs.append_column("content", pa.array(found, pa.binary()))

        return contents

    def remove(self, spans: DataFrame) -> DataFrame:
        """The documents without the units that ``spans`` (row, at, windows) cover.

        If ``spans`` has ``md5`` too, a span only counts where its content has that checksum.

        Beside the documents' columns there are ``n_units``, ``n_removed`` and ``n_spans``, and
        ``kept``, the bytes that stay; for words, those that stay joined by one space.
        """
        windows = self.windows
        columns = ["doc_id", "text", "rest"]

        def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
            spans = spans.sort_by("row")
            rows, at, count = (np.array(spans.column(c)) for c in ("row", "at", "windows"))
            sums = spans.column("md5").to_pylist() if "md5" in spans.column_names else None
            out = []
            for row, text in zip(texts.column("row").to_pylist(), texts.column("text")):
                data = (text.as_py() or "").encode()
                units = data.split() if windows.words else data
                low, high = np.searchsorted(rows, [row, row + 1])
                if low == high:
                    out.append((len(units), 0, 0, b" ".join(units) if windows.words else data))
                    continue
                these = np.arange(low, high)
                if sums is not None:
                    read = (b" ".join(windows.content(units, at[i], count[i])) for i in these)
                    these = these[[hashlib.md5(x).hexdigest() == sums[i] for i, x in zip(these, read)]]
                edge = np.zeros(len(units) + 1, np.int64)
                np.add.at(edge, at[these], 1)
                np.add.at(edge, at[these] + count[these] + windows.size - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                starts = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                if windows.words:
                    kept = b" ".join([units[i] for i in np.flatnonzero(~gone)])
                else:
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((len(units), int(gone.sum()), starts, kept))
            n_units, n_removed, n_spans, kept = zip(*out) if out else ((),) * 4
            made = [pa.array(x, pa.int64()) for x in (n_units, n_removed, n_spans)] + [pa.array(kept, pa.binary())]
            return pa.table([*texts.select(columns).columns, *made], [*columns, "n_units", "n_removed", "n_spans", "kept"])

        schema = _with_fields(self.texts.select(columns).schema, "n_units long, n_removed long, n_spans long, kept binary")
        spans = spans.select(_bundle("row").alias("bundle"), "*")
        return self._with_bundles(columns, spans, cut, schema)
