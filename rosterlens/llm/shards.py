"""Deal documents into shards of nearly equal bytes by histogram sort.

Documents are ordered by a key that keeps equal texts together. The keys that
part the shards are found by counting: each round counts the exact bytes below
some candidate keys in every partition at once and narrows the candidates
around the wanted share, until the share is met. Only then do the documents
move, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.common import written

SHARDS = 16
#: Candidates for each boundary in a round of counting.
PROBES = 64
#: Accepted deviation of a boundary, as a share of a shard; and that for which a group of equal texts stays whole.
TOLERANCE, GROUP_TOLERANCE = 0.002, 0.05
#: Low bits of a key tell equal texts apart by their doc_id.
ID_BITS = 24


def shard_key() -> Column:
    """63 bits: 39 of a hash of the text, then 24 of a hash of doc_id."""
    text = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 25), ID_BITS)
    return text.bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def _bytes_below(sizes: DataFrame, probes: list[int]) -> list[int]:
    """Bytes of the rows whose key is below each of the sorted probes."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(edges, batch["key"].to_numpy(), "right")
            np.add.at(total, at, batch["size"].to_numpy())
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "size": total[at]})

    rows = sizes.mapInPandas(count, "at int, size bigint").groupBy("at").agg(F.sum("size").alias("size")).collect()
    total = np.zeros(len(edges) + 1, np.int64)
    for row in rows:  # one row for each probe at most
        total[row["at"]] = row["size"]
    return np.cumsum(total)[:-1].tolist()


def boundaries(sizes: DataFrame, shards: int = SHARDS) -> list[int]:
    """Keys that part ``sizes`` (key, size) into shards of nearly equal size."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    share, group = total / shards, 1 << ID_BITS
    # for each boundary: the wanted bytes below it, and the keys around it with the bytes below them
    open_ends = {k: (k * share, 0, 0, 1 << 63, total) for k in range(1, shards)}
    found: dict[int, int] = {}
    while open_ends:
        probes = set()
        for _, low, _, high, _ in open_ends.values():
            step = group if high - low > group else 1  # equal texts stay whole while there is a choice
            probes |= {low + (high - low) * i // (PROBES + 1) // step * step for i in range(1, PROBES + 1)}
        at = sorted(probes)
        below = dict(zip(at, _bytes_below(sizes, at), strict=True))
        for k, (wanted, low, under, high, over) in list(open_ends.items()):
            for key in at:
                if low < key < high and below[key] <= wanted:
                    low, under = key, below[key]
                elif low < key < high:
                    high, over = key, below[key]
            error, best = min((wanted - under, low), (over - wanted, high))
            whole = high - low == group and low % group == 0  # one group of equal texts lies between
            near = GROUP_TOLERANCE if whole else TOLERANCE
            if error <= near * share or high - low <= 1:
                found[k] = best
                del open_ends[k]
            else:
                open_ends[k] = (wanted, low, under, high, over)
    return [found[k] for k in sorted(found)]


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text, plus 1), ``shard`` and ``slot`` (from 0 in each shard) to ``docs``.

    Shards differ in size by a fraction of a percent, or by the document at
    their edge. Equal texts share a shard, unless together they exceed a
    twentieth of one: then doc_id parts them. A null text has size 1.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    edges = boundaries(written(docs.select(shard_key().alias("key"), size.alias("size")), "shard-keys"), shards)
    key = shard_key()
    shard = reduce(lambda n, edge: n + (F.col("__key") >= F.lit(edge)).cast("int"), edges, F.lit(0))
    rows = docs.withColumns({"size": size, "__key": key}).withColumn("shard", shard)
    order = Window.partitionBy("shard").orderBy("__key", "doc_id")
    return rows.withColumn("slot", (F.row_number().over(order) - 1).cast("bigint")).drop("__key")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document in a table folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    rows = with_shards(docs.withColumn("text_crc32", crc))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
