"""Exact top-k inner products by MaxScore over postings of vector components.

Components are whole numbers. Each dimension is a term with a posting for each
vector; a query's term can add no more than its bound, taken from the term's
largest and smallest posting in the shard. Terms are split by these bounds:
while the terms with small bounds can't lift a vector over the k-th best score
on their own, only the others (essential) are traversed, and the rest is
probed for the vectors that are still competitive. Shards are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.common import written
from rosterlens.llm.vectors import HITS, best, block_pairs, packed, ranked, unpacked, usable

TOP = 10
SCALE = 1024
#: Vectors that set the first threshold, and terms that are traversed or probed at once.
START, STEP = 256, 16


def search_shard(query: np.ndarray, postings: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], ids: np.ndarray,
                 own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the shard's best vectors for one query.

    ``postings`` has a row for each term; ``bounds`` are each term's least and
    largest posting; ``own`` is the query's own position, or -1.
    """
    most = np.maximum(query * bounds[0], query * bounds[1])
    least = np.minimum(query * bounds[0], query * bounds[1])
    terms = np.argsort(least - most, kind="stable")  # widest range first
    rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0)  # what the terms from here on can add
    score = query @ postings[:, :START]
    if 0 <= own < len(score):
        score[own] = -np.inf
    threshold = np.partition(score, len(score) - k)[len(score) - k] if len(score) > k else -np.inf

    essential = max(int(np.searchsorted(-rest, -threshold)), STEP) if np.isfinite(threshold) else len(terms)
    essential = min(essential, len(terms))
    part = query[terms[:essential]] @ postings[terms[:essential]]
    if own >= 0:
        part[own] = -np.inf
    at = np.flatnonzero(part + rest[essential] >= threshold)
    part = part[at]
    for first in range(essential, len(terms), STEP):  # probe the others while a vector is competitive
        some = terms[first:first + STEP]
        part = part + query[some] @ postings[np.ix_(some, at)]
        stay = part + rest[min(first + STEP, len(terms))] >= threshold
        at, part = at[stay], part[stay]
    top = best(part, ids[at], k)
    return at[top], part[top]


def _search(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                rows, ids, vectors = unpacked(b.rows, b.ids, b.vectors)
                query_rows, query_ids, queries = unpacked(b.query_rows, b.query_ids, b.query_vectors)
                postings = np.ascontiguousarray(vectors.T)
                bounds = postings.min(1), postings.max(1)
                place = {r: i for i, r in enumerate(rows.tolist())}
                for row, query_id, query in zip(query_rows.tolist(), query_ids.tolist(), queries, strict=True):
                    at, score = search_shard(query, postings, bounds, ids, place.get(row, -1), k)
                    yield pd.DataFrame({"query_row": row, "query_id": query_id, "vec_id": ids[at], "score": score.astype(np.int64)})

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for each row of ``queries``.

    Both have ``row`` (bigint, names the row), ``vec_id`` and ``vector`` (whole
    numbers as doubles, exact below 2**53). A query's own row isn't a
    candidate; another row with the same vec_id is. Shorter vectors count as
    filled up with zeros. Returns query_id, rank, vec_id and score.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    shards = written(packed(vectors, width), "maxscore-shards")
    pairs = block_pairs(shards, written(packed(queries, width), "maxscore-queries"))
    return ranked(pairs.mapInPandas(_search(k), HITS.format("bigint")), k)


def integer_search(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest vectors of every hundredth one in a table folder, on components scaled to whole numbers.

    Rows without a vec_id can't be named in a result and take no part.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").filter(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = written(rows.filter("vec_id is not null").select(F.monotonically_increasing_id().alias("row"), "vec_id", whole.alias("vector")), "maxscore-vectors")
    return top_inner_products(rows, rows.filter("vec_id % 100 = 0"))
