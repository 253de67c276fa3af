"""Log-probabilities of texts from word counts and context mixing, learned from the corpus itself.

1. Texts are dealt into blocks. Each block sends its distinct words, pairs and triples of words,
   once each, to the task that owns them, and gets back how often the training texts have them.
   These counts grow with the corpus; no task and no broadcast holds them all.
2. Leaf and letter counts of all training texts are summed into a table of fixed size.
3. Mixing weights are fitted online on all training texts: each half of them is predicted from the
   table of the other half, and what the tasks learned is averaged.
4. Each block is measured once with its words' counts, the table and the weights. How far to trust
   pairs and triples is fitted on all training texts, without their own counts, and gives the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from idmend.llm.context_mixing import (
    LEAVES,
    LETTER_CONTEXTS,
    LEVELS,
    ROWS,
    TRUST_PRIOR,
    MAP_SHAPE,
    START_WEIGHTS,
    Mixer,
    MixerFit,
    Tokens,
    count_leaves,
    count_letters,
    fit_trust,
    followers_seen,
    mix_followers,
    predictions,
    refined_costs,
    spelling_bits,
)
from idmend.llm.inputs import read_table, steps
from idmend.llm.scratch import Scratch

BLOCK_BYTES = 4 << 20
#: Bytes of text that mixing weights are fitted on at a time: every bit of every word is held with its inputs.
FIT_BYTES = 1 << 18
BYTES_PER_OWNER = 8 << 20
#: Bytes of text that a task counts, at least, before it hands on its table.
BYTES_PER_COUNT = 128 << 20
#: Table rows that are summed and sent together.
ROWS_PER_PART = 64
LETTER_ROWS = (256 + 2 * LETTER_CONTEXTS) * 256 // LEAVES
#: Training texts are dealt into two halves.
HELD_OUT, HALVES = 0, (1, 2)
SENT = "block long, owner int, words binary, counts binary, grams binary, gram_counts binary"
#: What is measured of each text, and of each of its tokens: bits without followers, and what followers say.
MEASURED = "doc_id long, learned boolean, n_bytes long, n_tokens long, n_known long, train_tokens long, base_score double"
FOLLOWED = "bits binary, level_1 binary, share_1 binary, level_2 binary, share_2 binary"


def _planes(values: np.ndarray) -> bytes:
    """The first byte of every value, then the second of every value, and so on: small values compress well so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes | pa.Buffer, kind: type) -> np.ndarray:
    """What ``_planes`` was given."""
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed(values: np.ndarray | bytes) -> bytes:
    """Values compressed: most counts are small or zero."""
    return pa.compress(values, codec="zstd", asbytes=True) if len(values) else b""


def _unpacked(packed: pa.Buffer) -> bytes:
    """The bytes that ``_packed`` was given."""
    return pa.input_stream(packed, compression="zstd").read() if packed.size else b""


def _distinct(hashes: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes ordered by owner: their owners, themselves, and the place of each given hash."""
    words, where = np.unique(hashes, return_inverse=True)
    owner = (words % np.uint64(owners)).astype(np.int32)
    order = np.argsort(owner, kind="stable")
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    return owner[order], words[order], place[where]


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the texts into numbered blocks."""
    first = TaskContext.get().partitionId() << 32
    for block, batch in enumerate(steps(batches, most=BLOCK_BYTES)):
        number = pa.array(np.full(batch.num_rows, first + block))
        yield pa.RecordBatch.from_arrays([number, *batch.columns], ["block", *batch.schema.names])


def _send(owners: int):
    """Send the distinct words and grams of a block, with their training counts, to their owners."""

    def send(block: pa.Table) -> pa.Table:
        tokens = Tokens(block.column("text").combine_chunks())
        learns = (block.column("role").to_numpy() != HELD_OUT)[tokens.text]
        made, dealt = [], []
        for hashes, learned in ((tokens.hashes, learns), (tokens.grams(), np.tile(learns, 2))):
            owner, distinct, where = _distinct(hashes, owners)
            counts = np.bincount(where[learned], minlength=len(distinct)).astype(np.uint32)
            dealt.append(owner)
            made.append((distinct, counts))
        (words, counts), (grams, gram_counts), sent = *made, []
        # Within an owner, the upper half of a gram's hash tells it apart well enough. Halves are sent as steps.
        grams = (grams >> np.uint64(32)).astype(np.uint32)
        for o in np.unique(np.concatenate(dealt)).tolist():
            w, g = (slice(*np.searchsorted(owner, [o, o + 1])) for owner in dealt)
            steps_up = np.diff(grams[g], prepend=np.uint32(0))
            planes = map(_planes, (counts[w], steps_up, gram_counts[g]))
            sent.append((o, words[w].tobytes(), *map(_packed, planes)))
        owner, *held = zip(*sent)
        number = pa.array(np.full(len(sent), block.column("block")[0].as_py()))
        columns = [number, pa.array(owner, pa.int32()), *(pa.array(x, pa.binary()) for x in held)]
        return pa.table(columns, names=["block", "owner", "words", "counts", "grams", "gram_counts"])

    return send


def _totals(sent: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Total count of each distinct hash, and the totals of the hashes in each message."""
    _, where = np.unique(np.concatenate(sent), return_inverse=True)
    totals = np.bincount(where, weights=np.concatenate(counts)).astype(np.int64)
    return totals, np.split(totals[where], np.cumsum([len(x) for x in sent])[:-1])


def _total_counts(messages: pa.Table) -> pa.Table:
    """Answer each block with the total counts of what it sent; the first answer has the owner's sums of words."""
    words, counts, grams, gram_counts = (
        [read(x.as_buffer()) for x in messages.column(name)]
        for name, read in (
            ("words", lambda x: np.frombuffer(x, np.uint64)),
            *((name, lambda x: _values(_unpacked(x), np.uint32)) for name in ("counts", "grams", "gram_counts")),
        )
    )
    totals, parts = _totals(words, counts)
    _, grams = _totals([np.cumsum(x, dtype=np.uint32) for x in grams], gram_counts)
    sums = [int(x) for x in (totals.sum(), (totals > 0).sum(), (totals == 1).sum())]
    return pa.table(
        {
            "block": messages.column("block"),
            "owner": messages.column("owner"),
            "counts": pa.array([_packed(_planes(p)) for p in parts], pa.binary()),
            "grams": pa.array([_packed(_planes(p)) for p in grams], pa.binary()),
        }
        | {name: pa.array([x] + [0] * (len(parts) - 1)) for name, x in zip(("tokens", "words", "singles"), sums)}
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaf counts and letter counts, in parts that are not empty."""
    counts = np.zeros((ROWS + LETTER_ROWS, LEAVES), np.uint32)
    for batch in steps(batches, most=BLOCK_BYTES):
        tokens = Tokens(batch.column(0))
        count_leaves(tokens, counts)
        # Rare words are what gets spelled, so each word counts once a block.
        _, which = np.unique(tokens.spelled.hashes, return_index=True)
        count_letters(tokens.spelled, which, counts[ROWS:].reshape(-1, 256))
    for part in range(0, len(counts), ROWS_PER_PART):
        held = counts[part : part + ROWS_PER_PART]
        if held.any():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([_packed(held.astype(np.uint64).tobytes())])], ["part", "counts"])


def _sum_parts(counted: DataFrame) -> DataFrame:
    """The sums of packed counts, by part."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(0)
        for batch in batches:
            for part, counts in zip(batch.column("part"), batch.column("counts")):
                counts = np.frombuffer(_unpacked(counts.as_buffer()), np.uint64)
                total = total + counts if len(total) else counts
        yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([_packed(total.tobytes())])], ["part", "counts"])

    return counted.groupBy("part").applyInArrow(add, "part long, counts binary")


def _assembled(parts: DataFrame, rows: int, kind: type) -> np.ndarray:
    """The table whose non-empty parts are given; its size does not depend on the corpus."""
    out = np.zeros((rows, LEAVES), kind)
    for r in parts.toLocalIterator():
        held = np.frombuffer(_unpacked(pa.py_buffer(r[1])), kind).reshape(-1, LEAVES)
        out[r[0] : r[0] + len(held)] = held
    return out


def _predictions(summed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Predictions by context, and tokens by leaf, from summed counts."""
    overall = _assembled(summed.filter("part = 0"), ROWS_PER_PART, np.uint64)[0]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                made = predictions(np.frombuffer(_unpacked(counts.as_buffer()), np.uint64).reshape(-1, LEAVES), overall)
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([_packed(made.tobytes())])], ["part", "made"])

    made = summed.filter(F.col("part") < ROWS).mapInArrow(predict, "part long, made binary")
    table = _assembled(made, ROWS + LETTER_ROWS, np.float16)[:ROWS]
    # Contexts that were never seen predict what is common.
    table[~table.any(axis=1)] = predictions(np.zeros((1, LEAVES)), overall)[0]
    return table, overall


def _learn_tables(texts: DataFrame, tasks: int, scratch: Scratch) -> tuple[list[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Predictions by context of each half of ``texts`` (text, role); those of all, with letter counts and tokens by leaf."""
    halves = []
    for half in HALVES:
        counted = texts.filter(F.col("role") == half).select("text").coalesce(tasks).mapInArrow(_count, "part long, counts binary")
        halves.append(scratch.write(_sum_parts(counted), f"half-{half}"))
    summed = scratch.write(_sum_parts(halves[0].union(halves[1])), "sums")
    letters = _assembled(summed.filter(F.col("part") >= ROWS // ROWS_PER_PART * ROWS_PER_PART), ROWS + LETTER_ROWS, np.uint64)[ROWS:]
    table, leaves = _predictions(summed)
    tables = [_predictions(half)[0] for half in halves]
    scratch.remove(*(f"half-{half}" for half in HALVES), "sums")
    return tables, (table, letters.reshape(-1, 256).astype(np.float32), leaves)


def fit_mixing(texts: DataFrame, tables: list[np.ndarray], tasks: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of tokens of ``texts`` (text, role), and the mixing weights and costs learned from all of them.

    Each half is predicted from the other half's table in ``tables``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = MixerFit()
        for batch in steps(batches, most=FIT_BYTES):
            for half, other in zip(HALVES, reversed(shared.value)):
                fitted.learn(other, batch.column(0).filter(pa.compute.equal(batch.column(1), half)))
        learned = [[fitted.tokens], fitted.tokens * fitted.weights.ravel(), fitted.seen.ravel(), fitted.ones.ravel()]
        values = np.concatenate(learned).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    found = texts.select("text", "role").coalesce(tasks).mapInArrow(fit, "place long, value double")
    sums = np.zeros(1 + START_WEIGHTS.size + 2 * math.prod(MAP_SHAPE))
    for place, value in found.groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    # Every executor keeps a copy on disk until then.
    shared.destroy()
    tokens, weights, *counts = np.split(sums, np.cumsum([1, START_WEIGHTS.size, math.prod(MAP_SHAPE)]))
    weights = (weights / tokens).astype(np.float32).reshape(START_WEIGHTS.shape) if tokens[0] else START_WEIGHTS
    return int(tokens[0]), weights, refined_costs(*(c.reshape(MAP_SHAPE) for c in counts))


def score_texts(documents: DataFrame, learns: Column) -> DataFrame:
    """Base and model scores of each row of ``documents`` (doc_id, text), learned where ``learns`` holds.

    ``base_score`` adds the log10 of each token's smoothed share, ``score`` is the model's log10
    probability, and ``bits_per_byte`` states it by the text's length (null for an empty text).
    Tokens are lower-cased words and the end of the text. The model scores each training text as if
    its own words had not been counted, so that its score compares with those of other texts; a text
    whose copy is among the others scores high. A null text is empty, a null
    in ``learns`` is false, repeated rows and null doc_ids are scored one by one, and other columns
    are ignored. Without training texts every word is spelled.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "language-model")
    chosen = documents.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    texts, size = chosen.agg(F.count_if("learns"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    half = 1 + F.pmod(F.xxhash64("doc_id", "text"), F.lit(len(HALVES))).cast("int")
    owners = max(16, size // BYTES_PER_OWNER)
    chosen = chosen.select("doc_id", "text", F.when(F.col("learns"), half).otherwise(HELD_OUT).alias("role"))
    # The only copy of the texts. Blocks stay where they are from here on: answers come to them.
    blocks = chosen.mapInArrow(_number, "block long, doc_id long, text string, role int")
    blocks = scratch.write_buckets(blocks, "blocks", "block", owners)
    sent = blocks.select("block", "text", "role").groupBy("block").applyInArrow(_send(owners), SENT)
    answers = sent.groupBy("owner").applyInArrow(
        _total_counts, "block long, owner int, counts binary, grams binary, tokens long, words long, singles long"
    )
    answers = scratch.write(answers, "answers")
    sums = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "singles"))).first()

    training = blocks.filter(F.col("role") != HELD_OUT).select("text", "role")
    tasks = max(spark.sparkContext.defaultParallelism, size // BYTES_PER_COUNT)
    halves, learned = _learn_tables(training, tasks, scratch)
    _, weights, costs = fit_mixing(training, halves, tasks)
    shared = spark.sparkContext.broadcast(learned)
    measure = _measure(shared, weights, costs, owners, texts, *sums)
    asked = blocks.select("block", "doc_id", "text", "role").groupBy("block")
    answered = answers.select("block", "owner", "counts", "grams").groupBy("block")
    measured = scratch.write(asked.cogroup(answered).applyInArrow(measure, f"{MEASURED}, {FOLLOWED}"), "measured")
    shared.destroy()
    scratch.remove("blocks", "answers")
    trust = fit_followers(measured)[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "bits"):
            text, bits, followers = _followed(batch)
            for trusted, seen in zip(trust, followers):
                bits = mix_followers(bits, trusted, *seen)
            total, size = np.bincount(text, weights=bits, minlength=batch.num_rows), batch.column("n_bytes").to_numpy()
            found = pa.array(-total * math.log10(2)), pa.array(total / np.maximum(size, 1), mask=size == 0)
            kept = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], [*kept, "score", "bits_per_byte"])

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return measured.mapInArrow(score, schema)


def _followed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Of each token: its text, its bits without followers, and what followers of one and of two words say."""
    text = np.repeat(np.arange(batch.num_rows), batch.column("n_tokens").to_numpy())

    def joined(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(_values(x.as_buffer(), kind) for x in batch.column(name))])

    return text, joined("bits", np.float32), [(joined(f"level_{n}", np.uint8), joined(f"share_{n}", np.float32)) for n in (1, 2)]


def fit_followers(measured: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How far to trust the followers of one and of two words, by level, and the training tokens that tell it."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "bits", BLOCK_BYTES):
            _, bits, followers = _followed(batch)
            for order, seen in enumerate(followers):
                explained, n = fit_trust(bits, *seen)
                bits = mix_followers(bits, explained / (n + TRUST_PRIOR), *seen)
                columns = np.full(LEVELS, order), np.arange(LEVELS), explained, n
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["order", "level", "explained", "tokens"])

    found = measured.filter("learned").mapInArrow(fit, "order long, level long, explained double, tokens long")
    trust, tokens = np.zeros((2, LEVELS)), np.zeros((2, LEVELS), np.int64)
    for order, level, explained, seen in found.groupBy("order", "level").agg(F.sum("explained"), F.sum("tokens")).collect():
        trust[order, level], tokens[order, level] = explained / (seen + TRUST_PRIOR), seen
    return trust, tokens


def _measure(shared, weights: np.ndarray, costs: np.ndarray, owners: int, texts: int, n_tokens: int, n_words: int, n_singles: int):
    """A function that measures blocks: all of a text's score but the trust in followers."""
    #: Words seen once tell how likely the next word is a new one.
    new = (n_singles + 1) / (n_tokens + 2)

    def word_bits(tokens: Tokens, counts: np.ndarray) -> np.ndarray:
        table, letters, leaves = shared.value
        known = counts > 0
        share = np.maximum(counts, 1) / np.maximum(leaves[tokens.leaf], 1)
        bits = Mixer(table, weights, costs).leaf_bits(tokens) - np.log2(share) - math.log2(1 - new)
        strange = np.flatnonzero(~known[tokens.place])
        bits[tokens.place[strange]] = spelling_bits(tokens.spelled, strange, letters) - math.log2(new)
        return bits

    def measure(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, answers = Tokens(block.column("text").combine_chunks()), answers.sort_by("owner")
        counts = [_values(_unpacked(x.as_buffer()), np.int64) for x in answers.column("counts")]
        counts = np.concatenate(counts)[_distinct(tokens.hashes, owners)[2]]
        grams = np.concatenate([_values(_unpacked(x.as_buffer()), np.int64) for x in answers.column("grams")])
        grams = grams[_distinct(tokens.grams(), owners)[2]]
        # No text is predicted from its own counts.
        role = block.column("role").to_numpy()
        learned = (role != HELD_OUT)[tokens.text]
        others = counts - learned * tokens.own_counts(tokens.hashes)
        own = np.concatenate([learned * tokens.own_counts(x) for x in np.split(tokens.grams(), 2)])
        told = {"bits": word_bits(tokens, others).astype(np.float32)}
        for n, (level, share) in enumerate(followers_seen(tokens, others, grams - own, texts - learned), 1):
            told |= {f"level_{n}": level.astype(np.uint8), f"share_{n}": share.astype(np.float32)}
        found = [np.bincount(tokens.text[x], minlength=block.num_rows) for x in (slice(None), counts > 0)]
        base = np.log10((counts + 1) / (n_tokens + n_words + 1))
        sums = np.full(block.num_rows, n_tokens), np.bincount(tokens.text, weights=base, minlength=block.num_rows)
        columns = [role != HELD_OUT, np.diff(tokens.spelled.bounds), *found, *sums]
        names = ["learned", "n_bytes", "n_tokens", "n_known", "train_tokens", "base_score"]
        ends = np.cumsum(found[0])[:-1]
        by_text = {name: pa.array([_planes(x) for x in np.split(values, ends)], pa.binary()) for name, values in told.items()}
        return pa.table({"doc_id": block.column("doc_id")} | dict(zip(names, map(pa.array, columns))) | by_text)

    return measure


def held_out(doc_id: Column) -> Column:
    """The seventh of documents, by checksum of doc_id, that the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document of the corpus, learned from six sevenths of it."""
    held = held_out(F.col("doc_id"))
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held)
    return scored.select("doc_id", held.alias("held_out"), *scored.columns[1:])
