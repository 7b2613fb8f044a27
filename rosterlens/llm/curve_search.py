"""Nearest neighbours by shifted Hilbert curves.

Vectors are projected to a few dimensions and put in order along Hilbert
curves, each with its own projection and shift, so that neighbours parted by
one curve's folds stand together on another. Spark range-partitions each
order; successive vectors form windows. A query first ranks the vectors of its
own windows. They give a score that the nearest must reach, and the search then
widens along the first curve to every window that may still reach it, by the
ball around the window's vectors.

Clustered vectors leave few such windows. Vectors without any structure leave
nearly all; the search is then as dear as comparing all, and as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.common import written
from rosterlens.llm.vectors import HITS, best, block_pairs, matrix, packed, ranked, unpacked, usable

NEAREST = 20
CURVES, AXES, BITS = 4, 8, 7
WINDOW = 1024


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each cell (a row of whole coordinates below 2**bits) on the Hilbert curve.

    From the highest bit down, an axis whose bit is set turns the lower bits of
    the first axis over, and one whose bit isn't swaps them with its own; the
    Gray code of the outcome is the position.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            swap = np.where(axis >> bit & 1, 0, (x[0] ^ axis) & low)
            turn = np.where(axis >> bit & 1, low, 0)
            axis ^= swap
            x[0] ^= swap | turn if axis is not x[0] else turn
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def _on_curves(width: int, spread: float):
    """Each vector once for each curve, with its key there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        axes = min(AXES, width)
        for batch in batches:
            vectors = matrix(batch["vector"], width)
            for curve in range(CURVES):
                rng = np.random.default_rng(curve)
                projection = np.linalg.qr(rng.normal(size=(width, axes)))[0]
                place = vectors @ projection / spread / 6 + 0.5 + rng.uniform(-0.1, 0.1, axes)
                cells = np.clip(place * (1 << BITS), 0, (1 << BITS) - 1)
                yield batch.assign(curve=curve, key=hilbert_keys(cells))

    return run


def exact_best(query: np.ndarray, vectors: np.ndarray, rough: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best by inner product. ``rough`` holds the products of a matrix product, whose last digits
    depend on the position; those near the edge are taken again one by one, so equal vectors tie."""
    edge = np.partition(rough, len(rough) - k)[len(rough) - k] if len(rough) > k else -np.inf
    at = np.flatnonzero((rough >= edge - 1e-9 * (1 + abs(edge))) & (rough > -np.inf)) if np.isfinite(edge) else np.flatnonzero(rough > -np.inf)
    score = (vectors[at] * query).sum(1)
    top = best(score, ids[at], k)
    return at[top], score[top]


def _own_windows(every: int, k: int):
    """What each query finds in its own window of one curve."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                rows, ids, vectors = unpacked(b.rows, b.ids, b.vectors)
                asked = np.flatnonzero(ids % every == 0)
                rough = vectors[asked] @ vectors.T
                rough[np.arange(len(asked)), asked] = -np.inf
                for i, products in zip(asked, rough, strict=True):
                    at, score = exact_best(vectors[i], vectors, products, ids, k)
                    yield pd.DataFrame({"query_row": rows[i], "vec_row": rows[at], "score": score})

    return run


def _widened(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                rows, ids, vectors = unpacked(b.rows, b.ids, b.vectors)
                query_rows, query_ids, queries = unpacked(b.query_rows, b.query_ids, b.query_vectors)
                queries, reach = queries[:, :-1], queries[:, -1]
                for first in range(0, len(rows), WINDOW):
                    own, own_ids, own_rows = vectors[first:first + WINDOW], ids[first:first + WINDOW], rows[first:first + WINDOW]
                    middle = own.mean(0)
                    radius = np.sqrt(((own - middle) ** 2).sum(1).max())
                    bound = queries @ middle + np.sqrt((queries**2).sum(1)) * radius
                    may = np.flatnonzero(bound >= reach - 1e-9 * (1 + np.abs(reach)))
                    if not len(may):
                        continue
                    rough = queries[may] @ own.T
                    rough[query_rows[may][:, None] == own_rows] = -np.inf
                    found = []
                    for i, products in zip(may, rough, strict=True):
                        products[products < reach[i] - 1e-9 * (1 + abs(reach[i]))] = -np.inf
                        at, score = exact_best(queries[i], own, products, own_ids, k)
                        found.append((np.full(len(at), i), own_ids[at], score))
                    i, vec_id, score = map(np.concatenate, zip(*found, strict=True))
                    yield pd.DataFrame({"query_row": query_rows[i], "query_id": query_ids[i], "vec_id": vec_id, "score": score})

    return run


def nearest_vectors(vectors: DataFrame, every: int, k: int = NEAREST) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row whose vec_id is divisible by ``every``.

    ``vectors`` has ``row`` (bigint, names the row), ``vec_id`` and ``vector``
    (doubles). A query's own row isn't a candidate; another row with the same
    vec_id is. Shorter vectors count as filled up with zeros. Returns query_id,
    rank, vec_id and score; an empty table gives none.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    about = vectors.agg(F.max(F.size("vector")).alias("width"), F.avg(square).alias("square")).first()
    width = about["width"] or 1
    spread = float(np.sqrt((about["square"] or 1.0) / width)) or 1.0
    curves = vectors.mapInPandas(_on_curves(width, spread), "row bigint, vec_id bigint, vector array<double>, curve int, key bigint")
    curves = written(curves, "curve-keys")

    def windows(curve: int, block: int) -> DataFrame:
        own = curves.filter(F.col("curve") == curve).repartitionByRange("key", "row").sortWithinPartitions("key", "row")
        return packed(own, width, block)

    near = windows(0, WINDOW)
    for curve in range(1, CURVES):
        near = near.unionByName(windows(curve, WINDOW))
    found = near.mapInPandas(_own_windows(every, k), "query_row bigint, vec_row bigint, score double").distinct()
    kth = F.element_at(F.sort_array(F.collect_list("score"), asc=False), k)  # at most k from each curve
    reach = found.groupBy("query_row").agg(F.when(F.count("score") >= k, kth).alias("reach"))

    asked = vectors.filter(F.col("vec_id") % every == 0).join(reach.withColumnRenamed("query_row", "row"), "row", "left")
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    vector = F.concat("vector", zeros, F.array(F.coalesce("reach", F.lit(-1e300))))
    asked = written(packed(asked.select("row", "vec_id", vector.alias("vector")), width + 1), "curve-queries")
    blocks = written(windows(0, 4 * WINDOW), "curve-blocks")
    return ranked(block_pairs(blocks, asked).mapInPandas(_widened(k), HITS.format("double")), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest vectors of every twentieth one in a table folder.

    Zero vectors and rows without a vec_id take no part.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").filter(usable("embedding"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0))
    double = F.transform("embedding", lambda x: x.cast("double"))
    rows = written(rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", double.alias("vector")), "curve-vectors")
    return nearest_vectors(rows, 20)
