"""Toxicity on held-out texts, source mixing, sharding and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlens.llm.curve_search import hilbert_keys, nearest_vectors
from rosterlens.llm.maxscore import top_inner_products
from rosterlens.llm.shards import with_shards
from rosterlens.llm.source_mix import with_copies
from rosterlens.llm.toxicity import train, with_toxicity
from tests.llm.rows import DOCUMENTS, documents, sentence


def test_toxicity_of_unseen_texts_and_spellings(spark):
    """The insults are invented words."""
    rng = random.Random(2)
    insults = ["grobnax", "grobnaxen", "zwirpolt"]
    texts = [sentence(rng, rng.randint(5, 80)) for _ in range(400)]
    toxic = np.array([i % 3 == 0 for i in range(400)])
    texts = [f"{t} {rng.choice(insults)} {sentence(rng, 9)}" if y else t for t, y in zip(texts, toxic, strict=True)]
    model = train(texts[:300], toxic[:300])
    assert ((model.scores(texts[300:]) >= 0.5) == toxic[300:]).mean() > 0.95
    assert model.scores(["ka lo grobnaxx mi"])[0] > model.scores(["ka lo nemiru mi"])[0]
    rows = with_toxicity(documents(spark), model).collect()
    assert all(0 <= r.score <= 1 for r in rows) and all(r.score < 0.5 for r in rows if not (r.text or "").split())


def test_mix_meets_its_targets(spark):
    docs = documents(spark)
    rows = with_copies(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    weight = dict(zip(sorted({r.source for r in rows if r.source is not None}), [5, 2, 1, 5], strict=True)) | {None: 2}
    own = {s: sum(r.size for r in rows if r.source == s) for s in weight}
    target, free = {}, set(weight)
    while True:  # share by weight until no source is above three times its own
        left = sum(own.values()) - sum(target.values())
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > 3 * own[s]}
        if not above:
            break
        target |= {s: 3 * own[s] for s in above}
        free -= above
    target |= {s: weight[s] * level for s in free}
    for s in weight:
        mine = [r for r in rows if r.source == s]
        assert mine[0].target == pytest.approx(target[s])
        assert sum(r.copies * r.size for r in mine) == pytest.approx(target[s], abs=max(r.size for r in mine) / 2 + 1)
    assert with_copies(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), (F.col("id") / 2).cast("int").cast("string")).alias("text"))
    rows = with_shards(docs, 8).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.text, r.shard) for r in rows}) == 2000
    one = docs.withColumn("text", F.lit("the same"))
    assert max(r["count"] for r in with_shards(one, 8).groupBy("shard").count().collect()) < 520
    assert with_shards(documents(spark), 3).count() == documents(spark).count()
    assert with_shards(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert np.abs(np.diff(path, axis=0)).sum(1).tolist() == [1] * 511


@pytest.mark.parametrize("search", ["curve", "maxscore"])
def test_searches_find_the_nearest(spark, search):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-900, 900, (1500, 12)).astype(float)
    vectors[100:160] = vectors[100]  # equal vectors tie
    ids = [*range(1499), 20]  # a repeated id
    rows = spark.createDataFrame([(i, v, x.tolist()) for i, (v, x) in enumerate(zip(ids, vectors, strict=True))], "row bigint, vec_id bigint, vector array<double>")
    found = nearest_vectors(rows, 20, 5) if search == "curve" else top_inner_products(rows, rows.filter("vec_id % 20 = 0"), 5)
    expected = []
    for i in np.flatnonzero(np.array(ids) % 20 == 0):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        top = np.lexsort((ids, -score))[:5]
        expected += [(ids[i], r + 1, ids[j], score[j]) for r, j in enumerate(top)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert (nearest_vectors(rows.limit(0), 20) if search == "curve" else top_inner_products(rows.limit(0), rows.limit(0))).count() == 0
