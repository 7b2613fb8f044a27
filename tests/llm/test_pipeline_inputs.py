"""Odd columns and values that the corpus stages must carry through unharmed."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as P
from rosterlens.llm.near_duplicates import near_duplicate_groups
from rosterlens.llm.source_mix import with_copies
from tests.llm.rows import documents


def test_large_ids_stay_exact_next_to_a_null(spark):
    rows = [(None, "x y z a b c"), (2**60 + 1, "one two three four five six"), (2**60 + 3, "ein zwei drei vier funf sechs")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert {r["doc_id"] for r in got} == {None, 2**60 + 1, 2**60 + 3}
    assert all(r["component_id"] == r["doc_id"] for r in got)


def test_mix_keeps_columns_named_like_its_own(spark):
    docs = documents(spark).selectExpr("doc_id", "text", "source", "1 as n", "2 as own", "3 as first", "4 as own_size", "5 as own_part")
    rows = with_copies(docs).select("n", "own", "first", "own_size", "own_part").distinct().collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3, 4, 5)]


def test_written_replacement_signs_stay_in_a_cut_text(spark):
    passage = " " + "é" * 200
    # é and ũ end in the same byte, so the repeated passage begins within them
    rows = [(i, start + passage, "xx", "s", 0) for i, start in enumerate(("a\ufffdaé", "b\ufffdbũ"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in P.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: ("a\ufffda", 3), 1: ("b\ufffdb", 3)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_stage_round_trips_whole_texts(spark):
    docs = documents(spark).drop("key", "size")
    rows = P.encode_texts(spark, docs, "").collect()
    assert len(rows) == docs.count() and all(r["intact"] for r in rows)
    assert all(len(r["token_ids"]) == 4 * r["n_tokens"] for r in rows)
    assert P.encode_texts(spark, docs.limit(0), "").count() == 0


def test_mix_and_duplicate_stages_return_the_columns_of_documents(spark):
    docs = documents(spark).drop("key", "size")
    kept = P.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    mixed = P.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= {r["doc_id"] for r in docs.collect()}
    assert P.mix_sources(spark, docs.limit(0), "").count() == 0
