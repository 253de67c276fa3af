"""Predicting words bit by bit: hashed contexts, gated logistic mixing, and an adaptive map.

A word is coded in two parts. The first ``DEPTH`` bits of its hash, its *leaf*, are predicted one
after the other by several contexts: nothing, the word before, the one before that, both, and
what followed the word before when it last stood in the same text. Within its leaf a word has
the share that its count gives it. Words that the training texts lack are spelled. A context is hashed to a bucket that holds the counts of all
leaves, so rare contexts that share a bucket predict what is common, not noise.

What followed exactly the same one or two words in the training texts is then mixed in, gated by
how often these words were seen. These counts have no fixed size: they grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from idmend.llm.hashing import Words, mix

DEPTH = 10
LEAVES = 1 << DEPTH
#: Buckets of each context that reads the words before.
BUCKETS = 1 << 12
CONTEXTS = 3
#: Rows of leaf counts: one for no context, then the buckets of each context.
ROWS = 1 + CONTEXTS * BUCKETS
#: Letters are counted after one letter, and after two and three of them, each hashed to so many values.
LETTER_CONTEXTS = 1 << 13
#: How many sightings the shorter context is worth when words are spelled.
LETTER_PRIOR = 4.0
#: How many sightings the prediction without context is worth in a bucket.
PRIOR = 8.0
#: Mixed values are rounded to this many steps per unit, from -LIMIT to LIMIT.
STEPS, LIMIT = 32, 16
#: Coarse steps of the adaptive map, and the evidence that its starting point is worth.
MAP_STEPS, MAP_PRIOR = 33, 50.0
#: Weights before anything is learned, by gate and input, and the shape of the adaptive map's counts.
START_WEIGHTS, MAP_SHAPE = np.full((2 * DEPTH, CONTEXTS + 2), 0.3, np.float32), (2 * DEPTH, MAP_STEPS)
#: Tokens that are coded at a time.
CACHED_TOKENS = 1 << 13
#: Levels of how often the words before were seen: never, once, twice, four times and so on.
LEVELS = 20
#: Rounds in which the trust in followers is fitted, and the evidence that no trust is worth.
TRUST_ROUNDS, TRUST_PRIOR = 20, 2.0
#: The hash of the empty word that ends a text, and of what stands before its first word.
END, START = np.uint64(0), np.uint64(1)


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tokens:
    """The words of several texts, each text followed by its end, with their leaves and contexts."""

    def __init__(self, texts: pa.Array) -> None:
        self.spelled = Words(texts, fold_case=True)
        n, words = len(texts), self.spelled
        #: Where each word and each end stand among all tokens.
        self.place = np.arange(len(words.text)) + words.text
        self.ends = words.text_starts[1:] + np.arange(n)
        self.hashes, self.text = np.full(len(words.text) + n, END), np.zeros(len(words.text) + n, np.int64)
        self.hashes[self.place], self.text[self.place], self.text[self.ends] = words.hashes, words.text, np.arange(n)
        self.leaf = (mix(self.hashes) >> np.uint64(64 - DEPTH)).astype(np.int64)

    def _before(self, back: int) -> np.ndarray:
        out = np.full(len(self.hashes), START)
        same = self.text[back:] == self.text[:-back]
        out[back:][same] = self.hashes[:-back][same]
        return out

    def grams(self) -> np.ndarray:
        """Hashes of each token with the one before it, then of each token with the two before it."""
        pairs = mix(mix(self._before(1) + np.uint64(3)) + self.hashes)
        return np.concatenate([pairs, mix(pairs + mix(self._before(2) + np.uint64(7)))])

    def preceding(self, values: np.ndarray, at_start: np.ndarray) -> np.ndarray:
        """The value of the token before each token; that of ``at_start`` for the first of a text."""
        out = at_start.copy()
        same = self.text[1:] == self.text[:-1]
        out[1:][same] = values[:-1][same]
        return out

    def own_counts(self, hashes: np.ndarray) -> np.ndarray:
        """How often each of ``hashes``, one a token, stands in its own text."""
        _, where, count = np.unique(hashes + mix(self.text.astype(np.uint64)), return_inverse=True, return_counts=True)
        return count[where]

    def rows(self) -> list[np.ndarray]:
        """The row of leaf counts that each context chooses for each token."""
        one, two = self._before(1), self._before(2)
        keys = [one, two + np.uint64(5), mix(one) + two]
        buckets = [(mix(k + np.uint64(9)) % np.uint64(BUCKETS)).astype(np.int64) for k in keys]
        return [np.zeros(len(one), np.int64), *(1 + i * BUCKETS + b for i, b in enumerate(buckets))]

    def followers(self) -> np.ndarray:
        """The leaf that followed the word before at its last earlier place in the text; -1 if none."""
        key = self._before(1) + mix(self.text.astype(np.uint64))
        order = np.argsort(key, kind="stable")
        again = key[order][1:] == key[order][:-1]
        out = np.full(len(key), -1)
        out[order[1:][again]] = self.leaf[order[:-1][again]]
        return out


def followers_seen(tokens: Tokens, words: np.ndarray, grams: np.ndarray, texts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one and for two words before: how often they were seen, as a level, and what share of the time this token followed.

    ``words`` and ``grams`` count the tokens and ``tokens.grams()`` in the training texts, and
    ``texts`` is the number of these, for each token.
    """
    pairs, triples = np.split(grams, 2)
    out = []
    for context, followed in ((words, pairs), (pairs, triples)):
        seen = tokens.preceding(context, texts)
        level = np.where(seen > 0, 1 + np.log2(np.maximum(seen, 1)).astype(np.int64), 0)
        out.append((np.minimum(level, LEVELS - 1), np.minimum(followed / np.maximum(seen, 1), 1.0) * (seen > 0)))
    return out


def mix_followers(bits: np.ndarray, trust: np.ndarray, level: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Costs after mixing in the ``share`` of a token among followers, with the trust of its level."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp2(np.log2(trust[level] * share), np.log2(1 - trust[level]) - bits)


def fit_trust(bits: np.ndarray, level: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By level: for how many tokens the followers explain the token better, and the number of tokens."""
    tokens = np.bincount(level, minlength=LEVELS)
    explained = tokens / 2
    # Followers explain nothing of a token that is not among them.
    among = np.flatnonzero(share)
    level, share, alone = level[among], share[among].astype(np.float64), np.exp2(-bits[among].astype(np.float64))
    for _ in range(TRUST_ROUNDS):
        trust = (explained / (tokens + TRUST_PRIOR))[level]
        told = trust * share
        explained = np.bincount(level, weights=told / np.maximum(told + (1 - trust) * alone, 2.0**-1000), minlength=LEVELS)
    return explained, tokens


def count_leaves(tokens: Tokens, counts: np.ndarray) -> None:
    """Add the leaves of ``tokens`` to ``counts``, in the row of every context."""
    for row in tokens.rows():
        np.add.at(counts.reshape(-1), row * LEAVES + tokens.leaf, np.uint32(1))


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The bytes of words, each followed by a space: word, byte, and its contexts, shortest first."""
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(word)) - first[word]
    letters = np.full(len(word), 32, np.int64)
    inside = place < sizes[word] - 1
    letters[inside] = data[(starts[word] + place)[inside]]
    letters += 32 * ((letters >= 65) & (letters <= 90))
    contexts, near = [], np.zeros(len(word), np.int64)
    for back in (1, 2, 3):
        earlier = np.zeros(len(word), np.int64)
        earlier[back:] = letters[:-back]
        near = near * 256 + np.where(place >= back, earlier, 0)
        hashed = (mix(near.astype(np.uint64)) % np.uint64(LETTER_CONTEXTS)).astype(np.int64)
        contexts.append(near if back == 1 else 256 + (back - 2) * LETTER_CONTEXTS + hashed)
    return word, letters, contexts


def count_letters(words: Words, which: np.ndarray, counts: np.ndarray) -> None:
    """Add the letters of the words numbered ``which`` to ``counts``, in the row of every context."""
    _, letter, contexts = _letters(words.data, words.starts[which], words.ends[which])
    for context in contexts:
        np.add.at(counts.reshape(-1), context * 256 + letter, np.uint32(1))


def spelling_bits(words: Words, which: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits that it costs to spell each of the words numbered ``which``."""
    word, letter, contexts = _letters(words.data, words.starts[which], words.ends[which])
    sums, share = counts.sum(axis=1, dtype=np.float64), 1 / 256
    for context in contexts:
        share = (counts[context, letter] + LETTER_PRIOR * share) / (sums[context] + LETTER_PRIOR)
    return np.bincount(word, weights=-np.log2(share), minlength=len(which))


def _inner_nodes(leaves: np.ndarray) -> np.ndarray:
    """For each row of leaf counts, those of all nodes of the binary tree above; node 1 is the root."""
    levels = [leaves]
    while levels[-1].shape[1] > 1:
        levels.append(levels[-1].reshape(len(leaves), -1, 2).sum(axis=2))
    return np.concatenate([np.zeros((len(leaves), 1), leaves.dtype), *levels[::-1]], axis=1)


def predictions(leaves: np.ndarray, overall: np.ndarray) -> np.ndarray:
    """Logistic prediction of the next bit at each inner node, for rows of leaf counts.

    ``overall`` has the leaf counts without context, which fill in where a bucket saw little.
    """
    common = _inner_nodes(overall[None].astype(np.float64) + 0.01)
    share = common[:, 3::2] / common[:, 1:LEAVES]
    nodes = _inner_nodes(leaves.astype(np.float64))
    one = (nodes[:, 3::2] + PRIOR * share) / (nodes[:, 1:LEAVES] + PRIOR)
    out = np.zeros((len(leaves), LEAVES), np.float16)
    out[:, 1:] = np.clip(np.log(one) - np.log1p(-one), -LIMIT, LIMIT)
    return out


def mix_inputs(weights: np.ndarray, inputs: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Weighted sums of ``inputs``, by the second row of ``weights`` where the follower was ``right`` so far, else by the first."""
    both = inputs @ weights.swapaxes(-1, -2)
    return np.where(right, both[..., 1], both[..., 0])


@dataclass
class Mixer:
    """Predictions of all contexts, the weights that join them, and what bits cost after that."""

    table: np.ndarray
    #: Weights by gate: how deep the bit is, and whether the follower's bits were right so far.
    weights: np.ndarray
    #: Bits that a next bit of 0 or 1 costs, by gate and mixed value.
    costs: np.ndarray

    def bits(self, leaf: np.ndarray, follower: np.ndarray, *rows: np.ndarray):
        """Inputs of each token's first bit, whether the follower's bits were right so far, and the bit; then of the second, and so on."""
        rows, table = [r * LEAVES for r in rows], self.table.reshape(-1)
        right = follower >= 0
        for depth in range(DEPTH):
            node = (1 << depth) + (leaf >> (DEPTH - depth))
            bit, guess = (x >> (DEPTH - 1 - depth) & 1 for x in (leaf, follower))
            inputs = np.empty((len(node), CONTEXTS + 2), np.float32)
            for i, row in enumerate(rows):
                inputs[:, i] = table.take(row + node)
            inputs[:, -1] = right * (2 * guess - 1)
            yield inputs, right, bit
            right = right & (bit == guess)

    def leaf_bits(self, tokens: Tokens) -> np.ndarray:
        """Bits that the leaf of each token costs."""
        given, costs, out = (tokens.leaf, tokens.followers(), *tokens.rows()), self.costs.reshape(-1), np.zeros(len(tokens.leaf))
        # What a few thousand tokens need stays in a core's cache.
        for start in range(0, len(out), CACHED_TOKENS):
            part = slice(start, start + CACHED_TOKENS)
            for depth, (inputs, right, bit) in enumerate(self.bits(*(x[part] for x in given))):
                mixed = mix_inputs(self.weights[2 * depth : 2 * depth + 2], inputs, right)
                step = np.clip((mixed + LIMIT) * STEPS, 0, 2 * STEPS * LIMIT - 1).astype(np.int64)
                out[part] += costs.take(((depth * 2 + right) * (2 * STEPS * LIMIT) + step) * 2 + bit)
        return out


class MixerFit:
    """Mixing weights and the counts of the adaptive map, learned online from one batch of texts after another."""

    def __init__(self) -> None:
        self.tokens, self._steps = 0, 0
        self.weights = START_WEIGHTS.copy()
        self.seen, self.ones = np.zeros((2, *MAP_SHAPE))

    def learn(self, table: np.ndarray, texts: pa.Array) -> None:
        """Learn from ``texts``, which ``table`` should not count."""
        tokens = Tokens(texts)
        if not len(tokens.leaf):
            return
        order = np.random.default_rng(1).permutation(len(tokens.leaf))
        given = (x[order] for x in (tokens.leaf, tokens.followers(), *tokens.rows()))
        inputs, right, bits = (np.stack(x) for x in zip(*Mixer(table, self.weights, np.empty(0)).bits(*given)))
        # By depth, and by whether the follower was right so far.
        weights = self.weights.reshape(DEPTH, 2, -1)
        chunks = max(1, bits.size // 2048)
        for x, followed, bit in zip(*(np.array_split(a, chunks, axis=1) for a in (inputs, right, bits.astype(np.float32)))):
            error = bit - squash(mix_inputs(weights, x, followed))
            sides = np.stack([~followed, followed], axis=1)
            rate = max(0.002, 0.03 * 0.998**self._steps) / np.sqrt(sides.sum(axis=2) + 1.0)
            weights += rate[..., None] * ((error[:, None] * sides) @ x)
            self._steps += 1
        mixed = mix_inputs(weights, inputs, right)
        near = np.clip(np.rint((mixed + LIMIT) * (MAP_STEPS - 1) / (2 * LIMIT)), 0, MAP_STEPS - 1).astype(np.int64)
        cell = ((2 * np.arange(DEPTH)[:, None] + right) * MAP_STEPS + near).ravel()
        self.seen += np.bincount(cell, minlength=self.seen.size).reshape(MAP_SHAPE)
        self.ones += np.bincount(cell, weights=bits.ravel(), minlength=self.seen.size).reshape(MAP_SHAPE)
        self.tokens += len(tokens.leaf)


def refined_costs(seen: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Costs in bits by gate, rounded mixed value and next bit.

    The adaptive map learns what share of ones followed each mixed value; its answer and the
    mixed probability are averaged.
    """
    centres = np.linspace(-LIMIT, LIMIT, MAP_STEPS)
    share = (ones + MAP_PRIOR * squash(centres)) / (seen + MAP_PRIOR)
    values = (np.arange(2 * STEPS * LIMIT) + 0.5) / STEPS - LIMIT
    refined = squash(np.array([np.interp(values, centres, row) for row in np.log(share) - np.log1p(-share)]))
    one = np.clip((refined + squash(values)) / 2, 2.0**-18, 1 - 2.0**-18)
    return -np.log2(np.stack([1 - one, one], axis=2)).astype(np.float32)
