"""The scan of documents for items' terms against a plain scoring of all pairs."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from rosterlens.llm import term_scan as S
from tests.llm.rows import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs: list[tuple], items: dict[int, set[str]], k: int) -> list[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    out = []
    for item, terms in items.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in terms}
        scored = []
        for doc, c in counts:
            norm = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t, w in weight.items())
            scored += [(-score, doc)] if score > 0 and doc is not None else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [(1 << 17, 1 << 20, 1 << 21), (40, 50, 1)])
def test_best_documents_equal_all_pairs(spark, monkeypatch, limits):
    for name, value in zip(("PASS_TERMS", "BLOCK_BYTES", "BLOCK_PAIRS"), limits, strict=True):
        monkeypatch.setattr(S, name, value)
    rows = [(r["doc_id"], r["text"]) for r in documents(spark).collect()] + [(100, "É-é x9 y <B>KA ka</b> 漢 \x85"), (101, "Ka_lo.KA")]
    texts = [t for _, t in rows]
    items = [(1, texts[0][:200]), (2, texts[3]), (3, "É x9 y b"), (4, "nowhere"), (5, None), (6, " .. "), (None, "ka"), (7, "KA ka"), (7, "lo"), (7, "lo"), (2**40, "漢 la")]
    held: dict[int, set[str]] = {}
    for item, text in items:
        if item is not None:
            held.setdefault(item, set()).update(_terms(text))
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id bigint, score int").repartition(4)
    got = S.best_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"), 4)
    assert sorted(map(tuple, got.collect())) == _expected(rows, held, 4)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert S.best_documents(docs, items).collect() == []
    assert S.best_documents(items.toDF("doc_id", "text"), items.limit(0)).collect() == []
