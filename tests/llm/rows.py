"""Small document tables for the tests, made up for them."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, key string, size string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "té"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, seed: int = 1):
    """Copies, near copies, shared passages, odd texts, nulls and repeated rows, with columns whose names clash."""
    rng = random.Random(seed)
    base = [sentence(rng, 120) for _ in range(12)]
    passage = sentence(rng, 90)
    texts = [*base, base[0], base[0].upper(), base[1] + " kalo", passage + " " + base[2], base[3] + " " + passage]
    words = base[4].split()
    texts += [" ".join(w if rng.random() > rate else "xx" for w in words) for rate in (0.01, 0.02, 0.03, 0.05, 0.08)]
    texts += ["", " \n\t", None, None, "one", "one two three", "a" * 900, "la " * 400, "\x00\x1c   é漢🙂", sentence(rng, 30_000)]
    rows = [(i, t, "xx", [None, "b", "a", "é", ""][i % 5], len(t or ""), "k", "s") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, base[6], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)
