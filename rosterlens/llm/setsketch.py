"""SetSketch registers of word-shingle sets: numpy functions for one batch of documents.

Register i of a set holds the smallest of the exponential variates that its
i-th hash function gives to the members, on an exponentially spaced, truncated
scale.  Registers of a union are the element-wise maximum, and two sets agree
in a register with about the probability of their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from rosterlens.llm.common import hashed_words, mixed

SHINGLE_WORDS = 5
REGISTERS = 128
#: Base of the scale, rate of the variates and largest register value.
BASE, RATE, TOP = 1.001, 20.0, 65535
_COMBINE = 0xA0761D6478BD642F


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingles of five words as sorted 64-bit hashes.

    With fewer words the whole sequence is one shingle; without words the set
    is empty.
    """
    words, counts = hashed_words(texts)
    factor = [np.uint64(pow(_COMBINE, j + 1, 2**64)) for j in range(SHINGLE_WORDS)]
    full = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for j in range(SHINGLE_WORDS):
        full += words[j:len(full) + j] * factor[j]
    full = mixed(full)
    out, at = [], 0
    for n in counts:
        if n >= SHINGLE_WORDS:
            own = np.sort(full[at:at + n - SHINGLE_WORDS + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            short = (words[at:at + n] * np.array(factor[:n])).sum(dtype=np.uint64, keepdims=True)
            out.append(mixed(short + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set, REGISTERS columns; those of an empty set are 0."""
    low = np.full((len(sets), REGISTERS), 2**64 - 1, np.uint64)
    factors = np.random.default_rng(7).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sizes = np.array([len(s) for s in sets], np.int64)
    some = np.flatnonzero(sizes)
    if not len(some):
        return np.zeros((len(sets), REGISTERS), np.uint16)
    members = np.concatenate([sets[i] for i in some])
    begin = np.concatenate(([0], np.cumsum(sizes[some])))
    first = 0
    while first < len(some):  # blocks of about 16,000 members stay in cache; a larger set is merged from its parts
        last = max(first + 1, int(np.searchsorted(begin, begin[first] + 16384, "right")) - 1)
        for at in range(begin[first], begin[last], 1 << 16):
            part = members[at:min(at + (1 << 16), begin[last])]
            cuts = begin[first:last] - at if last - first > 1 else np.zeros(1, np.int64)
            rows = some[first:last]
            for i, factor in enumerate(factors):
                low[rows, i] = np.minimum(low[rows, i], np.minimum.reduceat(part * factor, cuts))
        first = last
    with np.errstate(divide="ignore"):
        variate = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64) / RATE
        scaled = np.floor(1 - np.log(variate) / np.log(BASE))
    scaled[sizes == 0] = 0
    return np.clip(np.nan_to_num(scaled, neginf=0, posinf=TOP), 0, TOP).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of sets: the likeliest value given how their registers compare.

    Rows of ``a`` and ``b`` are registers; the sizes are exact.  With shares
    u and v of the sizes, a register of ``a`` is larger with probability
    p(u - v J), smaller with p(v - u J), where p(x) = -log_b(1 - x (b - 1) / b).
    The likelihood is concave in J, so a bisection of its slope finds the top.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u = size_a / np.maximum(size_a + size_b, 1)
    v = 1 - u
    c = (BASE - 1) / BASE
    log_base = np.log(BASE)
    low, high = np.zeros(len(a)), np.minimum(u, v) / np.maximum(np.maximum(u, v), 1e-300)
    for _ in range(20):
        j = (low + high) / 2
        x, y = np.maximum(u - v * j, 0), np.maximum(v - u * j, 0)
        p, q = -np.log1p(-x * c) / log_base, -np.log1p(-y * c) / log_base
        dp, dq = -v * c / (1 - x * c) / log_base, -u * c / (1 - y * c) / log_base
        slope = more * dp / np.maximum(p, 1e-12) + less * dq / np.maximum(q, 1e-12)
        slope -= same * (dp + dq) / np.maximum(1 - p - q, 1e-12)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2
