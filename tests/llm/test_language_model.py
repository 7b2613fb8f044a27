"""The language model: counts against a plain version, proper probabilities, and gain on texts it hasn't seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlens.llm import language_model as L
from tests.llm.rows import documents

END = object()


def _tokens(text: str | None) -> list:
    return [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), END]


@pytest.mark.parametrize("common", [1 << 17, 40])
def test_base_scores_equal_a_plain_count(spark, monkeypatch, common):
    monkeypatch.setattr(L, "COMMON", common)  # few common words leave the others to the join
    rows = [(i, r["text"]) for i, r in enumerate(documents(spark).collect())] + [(90, "zz zz never ka"), (93, "la. LA É é")]
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "score int, text string, row int").repartition(5).withColumnRenamed("score", "id")
    got = L.with_language_scores(table, F.col("id") % 3 != 0).collect()
    counts = Counter(w for i, t in rows if i % 3 for w in _tokens(t))
    total, base = counts.total(), math.log10(counts.total() + 0.1 * (len(counts) + 1))
    assert sorted(r["id"] for r in got) == sorted(i for i, _ in rows)
    for r in got:
        words = _tokens(dict(rows)[r["id"]])
        assert (r["row"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (0, len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(counts[w] + 0.1) - base for w in words))
        assert r["score"] < 0


def test_choices_add_up_to_one_and_a_text_scores_alike_anywhere():
    rng = np.random.default_rng(1)
    words = np.append(rng.integers(1, 300, 5000), 0)
    words[::70] = L.RARE
    model = L.LanguageModel.untrained(np.bincount(words, minlength=300)[:300], 70.0)
    training = L.Training(model)
    training.learn(words)
    assert np.abs(model.class_weights).max() > 0.1
    before = words[40:43]
    choices = np.append(np.arange(300), L.RARE)
    texts = np.concatenate([np.append(np.append(before, c), 0) for c in choices])
    chance = 10 ** model.log10_probability(texts)[3::5]
    assert chance.sum() == pytest.approx(1, abs=1e-3)
    assert np.allclose(model.log10_probability(np.concatenate([words, words]))[len(words):], model.log10_probability(words), atol=1e-4)


def test_unseen_texts_gain_from_their_context(spark):
    rng = random.Random(4)
    tongues = [["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(60)] for _ in range(3)]  # made-up languages
    rows = [(i, " ".join(rng.choices(tongues[i % 3], k=600))) for i in range(900)]
    got = L.with_language_scores(spark.createDataFrame(rows, "id int, text string").coalesce(2), F.col("id") < 800, gap=1).filter("id >= 800")
    base, score = got.agg(F.sum("base_score") / F.sum("n_tokens"), F.sum("score") / F.sum("n_tokens")).first()
    assert score > base + 0.2  # knowing the language is worth log10(3) at most


def test_small_parts_of_a_table_learn_together(spark, monkeypatch):
    trained = []  # each task returns a model, so a table in many small files must not have a task for each

    def counted(parts, function, schema, plain=type(spark.range(1)).mapInArrow):
        if function.__name__ == "learn":
            trained.append(parts.rdd.getNumPartitions())
        return plain(parts, function, schema)

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", counted)
    monkeypatch.setattr(L, "TASK_WORDS", 300)
    rows = [(i, "la lo mi " * 30) for i in range(40)]  # 3,640 words, 910 in a round
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))  # every file becomes a part of its own
    try:
        L.with_language_scores(spark.createDataFrame(rows, "id int, text string").repartition(20), F.lit(True)).collect()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert trained == [3] * L.ROUNDS


def test_slopes_of_features_add_up():
    rng = np.random.default_rng(3)
    times = np.append(rng.integers(1, 5, 200), [90, 1, 700])
    slope, word = rng.normal(size=(50, 6)), rng.integers(0, 50, times.sum())
    first = np.cumsum(times) - times
    assert np.allclose(L._added(slope, word, first, times), np.add.reduceat(slope[word], first))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id int, text string")
    assert L.with_language_scores(none, F.lit(True)).collect() == []
    unlearnt = L.with_language_scores(spark.createDataFrame([(1, "a b")], none.schema), F.lit(None).cast("boolean")).first()
    assert (unlearnt["n_tokens"], unlearnt["n_known"], unlearnt["train_tokens"]) == (3, 0, 0)
    assert unlearnt["base_score"] == pytest.approx(0) and math.isfinite(unlearnt["score"])


def test_training_learns_from_every_word():
    words = np.append(np.random.default_rng(2).integers(1, 300, 5000), 0)
    training = L.Training(L.LanguageModel.untrained(np.bincount(words, minlength=300)[:300], 1.0))
    training.learn(words)
    assert training.seen[0].sum() == 4 * len(words)  # each word has four features
