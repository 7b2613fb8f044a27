"""Blocks of vectors: what both vector searches share.

A search compares a stated set of query rows with all rows, block by block.
Blocks are rows of packed numpy arrays; Spark joins the blocks that meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block.
BLOCK = 4096
HITS = "query_row bigint, query_id bigint, vec_id bigint, score {0}"


def usable(column: str) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    return F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id; -inf never counts."""
    if len(scores) > 4 * k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= edge)
    else:
        at = np.arange(len(scores))
    at = at[scores[at] > -np.inf]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's hits from all blocks, numbered from 1."""
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def packed(rows: DataFrame, width: int, block: int = BLOCK) -> DataFrame:
    """Pack (row, vec_id, vector) into blocks, in the order that the rows come in."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch])
            while len(held) >= block:
                yield one(held.iloc[:block])
                held = held.iloc[block:]
        if len(held):
            yield one(held)

    def one(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [int(part["row"].iloc[0])], "rows": [part["row"].to_numpy(np.int64).tobytes()],
                             "ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [matrix(part["vector"], width).tobytes()]})

    return rows.select("row", "vec_id", "vector").mapInPandas(pack, "block bigint, rows binary, ids binary, vectors binary")


def unpacked(rows: bytes, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row = np.frombuffer(rows, np.int64)
    return row, np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(len(row), -1)


def block_pairs(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Each block of queries beside each block of vectors, once; the queries' columns begin with ``query_``."""
    number = (F.row_number().over(Window.orderBy("block")) - 1).alias("number")
    names = queries.select("block", number)  # a name for each block of queries, no vectors
    asked = queries.join(names, "block").drop("block")
    asked = asked.withColumnsRenamed({c: f"query_{c}" for c in asked.columns if c != "number"})
    turns = F.explode(F.sequence(F.lit(0), F.lit(max(names.count(), 1) - 1)))
    return blocks.withColumn("number", turns).repartition("block", "number").join(asked, "number").drop("number")
