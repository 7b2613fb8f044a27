"""The Merkle manifest against a plain recursive version, on small and odd tables."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rosterlens.llm import merkle_manifest as M
from tests.llm.rows import documents


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each leaf's siblings, computed level by level."""
    proofs, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, at in enumerate(places):
            proofs[i] += [leaves[at ^ 1]] if at ^ 1 < len(leaves) else []
            places[i] = at // 2
        leaves = [_hash(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], proofs


def _expected(rows: list[tuple]) -> dict:
    """(group, key, digest) -> subroot, root, digest of all siblings."""
    groups = sorted({g for g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted(((k, d) for x, k, d in rows if x == g), key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for g in groups}
    trees = {g: _tree([d for _, d in own[g]]) for g in groups}
    root, above = _tree([trees[g][0] for g in groups])
    return {
        (g, k, d): (trees[g][0], root, _hash(*below, *up))
        for g, up in zip(groups, above, strict=True) for (k, d), below in zip(own[g], trees[g][1], strict=True)
    }


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)  # two levels at a time need several rounds
    sizes = {None: 3, "": 1, "a": 37, "b": 64, "é": 2, "漢": 17}
    rows = [(g, i // 2 if g == "a" else i, _hash(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    rows += [("b", None, _hash("x")), ("b", 5, _hash("b", "5"))]  # no key, and a repeated row
    table = spark.createDataFrame(rows, "root string, at bigint, digest string").repartition(5)
    got = M.with_proofs(table.withColumnRenamed("root", "tree"), "digest", "tree", "at")
    got = got.select("tree", "at", "digest", "subroot", "root", M.siblings_digest(F.col("proof")), M.folded(F.col("digest"), F.col("proof"))).collect()
    expected = _expected(rows)
    assert len(got) == len(rows)
    for group, key, own, subroot, root, siblings, folded in got:
        if (group, key) != ("b", 5):  # the repeated row's two leaves have different siblings
            assert (subroot, root, siblings) == expected[group, key, own]
        assert folded == root == expected[group, key, own][1]


def test_documents_with_nulls_and_clashing_columns(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    got = M.document_manifest(spark, scratch).collect()
    assert len(got) == documents(spark).count() and len({r["root"] for r in got}) == 1
    for r in got:
        altered = r["folded_root"] != r["root"]
        assert r["verified"] is not altered
    text = next(r for r in documents(spark).collect() if r["doc_id"] == 26)
    fields = [text["doc_id"], text["source"], text["lang"], text["n_chars"], text["text"]]
    leaf = _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])
    assert leaf in {r["leaf"] for r in got if r["doc_id"] == 26}
    assert any(not r["verified"] for r in got)


def test_empty_table_and_single_row(spark):
    none = spark.createDataFrame([], "lang string, doc_id bigint, leaf string")
    assert M.with_proofs(none, "leaf", "lang", "doc_id").collect() == []
    one = M.with_proofs(spark.createDataFrame([("x", 1, "ab")], none.schema), "leaf", "lang", "doc_id").first()
    assert (one["subroot"], one["root"], one["proof"]) == ("ab", "ab", [])
