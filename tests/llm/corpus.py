"""Invented texts for the tests: random prose with copies, shared passages and odd rows."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ste", "vor", "un", "pre", "ða", "gül", "tra") for b in ("n", "ren", "s", "tig", "no", "x9", "lle", "m")]


def prose(n, seed, line=12):
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=n)
    return "\n".join(" ".join(words[i : i + line]) for i in range(0, n, line))


def odd_rows():
    """Null and repeated keys, null, empty and blank texts, unusual white space, and one long text."""
    shared = prose(60, "shared")
    return [
        (None, shared),
        (None, None),
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, shared),
        (5, shared),
        (6, "before " + shared + " after"),
        (7, shared.replace(" ", " ", 3).replace(" ", "\x0b", 2)),
        (8, "ab " * 400),
        (9, "ab " * 300 + "end"),
        (10, prose(20_000, "long")),
        (11, prose(300, "long")[:900] + shared[40:]),
        (12, "😀 €uro ça " * 30),
        (13, "x 😀 €uro ça " * 30),
    ]


def shared_passages(n, seed=0):
    """``n`` rows (doc_id, text) that share passages in every way: whole, cut, nested and branching."""
    rng = random.Random(seed)
    pool = [prose(rng.randint(10, 80), f"pool-{i}") for i in range(6)]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(1, 5)):
            if rng.random() < 0.6:
                words = rng.choice(pool).split(" ")
                a = rng.randrange(len(words))
                parts.append(" ".join(words[a : a + rng.randint(5, 70)]))
            else:
                parts.append(prose(rng.randint(1, 40), f"{seed}-{i}-{rng.random()}"))
        rows.append((rng.randrange(10**6) if i % 7 else i, " ".join(parts)))
    return rows
