"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterlens.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from rosterlens.llm.repeated_passages import without_repeated_passages
from tests.llm.rows import DOCUMENTS, documents


def shingles(text: str | None) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups(rows) -> list[tuple]:
    """Expected (doc_id, set size, smallest doc_id of the group) by comparing all pairs."""
    sets = [shingles(r.text) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    out = []
    for i, r in enumerate(rows):
        ids = [s.doc_id for s, x in zip(rows, label, strict=True) if x == label[i] and s.doc_id is not None]
        out.append((r.doc_id, len(sets[i]), min(ids, default=None)))
    return sorted(out, key=str)


def test_groups_are_those_of_all_pairs(spark):
    docs = documents(spark)
    found = near_duplicate_groups(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == groups(docs.collect())
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    stay = without_near_duplicates(docs)
    rows = stay.collect()
    assert stay.columns == docs.columns
    texts = [r.text for r in rows if shingles(r.text)]
    expected = {c for d, n, c in groups(docs.collect()) if n}
    assert len(texts) == len(expected)
    assert sum(not shingles(r.text) for r in rows) == sum(not shingles(r.text) for r in docs.collect())


def cut(texts: list[bytes], length: int) -> list[tuple]:
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("length", [50, 400])
def test_every_repeated_byte_goes(spark, length):
    docs = documents(spark, seed=length)
    rows = docs.collect()
    expected = cut([(r.text or "").encode() for r in rows], length)
    found = without_repeated_passages(docs, length).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("digest")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((r.doc_id, *e) for r, e in zip(rows, expected, strict=True)), key=str)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert near_duplicate_groups(empty).count() == 0
    assert without_repeated_passages(empty).count() == 0
