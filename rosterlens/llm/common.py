"""Helpers shared by the text operators: written intermediate tables and word hashing.

Spark partitions and shuffles the work; the numpy functions here see one
Arrow batch of texts at a time.
"""

from __future__ import annotations

import ctypes
import re
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.session import new_run_folder

#: Bytes of text that are hashed at once: small enough for the arrays to stay in cache.
BLOCK_BYTES = 1 << 18

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = 0x9E3779B97F4A7C15


def written(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` below the session's shared folder, with Parquet ``options``, and read it back.

    It cuts the lineage: later jobs read files that every executor sees, so a
    lost executor costs its running tasks only.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.options(**options or {}).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def components(links: DataFrame, purpose: str) -> DataFrame:
    """Label the nodes of ``links`` (src, dst: bigint) with one node of their connected set.

    Every round maps a node to the smallest of itself and its neighbours, and
    carries the links over to the mapped nodes; links within one node vanish.
    The rounds' maps are small written tables, chained at the end.
    """
    maps = []
    edges = links.select("src", "dst").filter("src != dst")
    while True:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("to"))
        maps.append(written(least.withColumnRenamed("src", "node"), purpose))
        start, end = maps[-1].toDF("src", "a"), maps[-1].toDF("dst", "b")
        edges = edges.join(start, "src").join(end, "dst").filter("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst"))
        edges = written(edges.distinct(), purpose)
        if edges.isEmpty():
            break
    labels = maps[0].withColumnRenamed("to", "label")
    for later in maps[1:]:
        labels = labels.join(later.toDF("label", "next"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    return labels if len(maps) == 1 else written(labels, purpose)


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, across its tasks.

    Task functions are shipped by value, so their own globals start anew in
    every task.
    """
    holder = sys.modules.setdefault("rosterlens_worker_cache", types.ModuleType("rosterlens_worker_cache"))
    return holder.__dict__.setdefault(name, {})


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, whose session now hands rows to Python in batches of about 4 MB.

    Spark's own limits let a batch hold all long texts of a partition, several
    times over in a worker's memory. A limit that the session sets itself stays.
    """
    conf = texts.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, "4m")
    return texts


def thrifty(batches: Iterator) -> Iterator:
    """The batches of a task, giving memory that is held unused back: Arrow's after each, the allocator's at the end.

    Python workers outlive their tasks; what they keep would count against the
    executor while it runs other stages.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def key_bitmap(keys: DataFrame, key: str, bits: int = 26) -> DataFrame:
    """A bitmap of the low ``bits`` bits of a 64-bit key: at most 2**bits / 8 bytes in all.

    Its size doesn't depend on the number of keys, so it may be broadcast.
    """
    slot = F.col(key).bitwiseAND(F.lit((1 << bits) - 1))
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("__bits")
    )


def marked_in_bitmap(df: DataFrame, key: str, bitmap: DataFrame, flag: str, bits: int = 26) -> DataFrame:
    """Add ``flag``: false where the key is surely not among the bitmap's keys.

    It spares a following join the shuffle of rows without a partner; a true
    flag may be wrong, so the join still decides.
    """
    slot = F.col(key).bitwiseAND(F.lit((1 << bits) - 1))
    marked = df.withColumn("__bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "__bucket", "left")
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("__bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, (position % 8).cast("int")) == 1
    return marked.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("__bucket", "__bits")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one map)."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    return x ^ (x >> np.uint64(29))


def byte_values(seed: int) -> np.ndarray:
    """A random 64-bit number for each byte value, the same in every task."""
    return np.random.default_rng(seed).integers(0, 2**64, 256, dtype=np.uint64)


def powers(n: int, base: int = _STEP) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    have = worker_cache("powers").get(base)
    if have is None or len(have[0]) < n:
        have = []
        for factor in (base, pow(base, -1, 2**64)):
            out = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
            out[0] = 1
            have.append(np.multiply.accumulate(out))
        if n <= 4 * BLOCK_BYTES:
            worker_cache("powers")[base] = have
    return have[0][:n], have[1][:n]


def text_blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about BLOCK_BYTES together; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > BLOCK_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, one after the other, and each text's word count.

    A word is a run of bytes other than ASCII blanks (0x20, 0x09-0x0D), with
    A-Z lower-cased.
    """
    values = byte_values(5)
    values[65:91] = values[97:123]
    blank = np.zeros(256, bool)
    blank[[32, 9, 10, 11, 12, 13]] = True
    hashes, counts = [], np.zeros(len(texts), np.int64)
    for first, last in text_blocks(texts):
        data = b"\n".join(texts[first:last]) + b"\n"
        ends = np.cumsum([len(t) + 1 for t in texts[first:last]])
        at = 0
        while at < len(data):
            cut = _BLANK.search(data, min(at + 4 * BLOCK_BYTES, len(data) - 1)).end()
            part = np.frombuffer(data, np.uint8, cut - at, at)
            power, inverse = powers(len(part) + 1)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * power[:-1], out=total[1:])
            edge = np.flatnonzero(np.diff(blank[part], prepend=True))
            start, end = edge[::2], edge[1::2]
            hashes.append(mixed((total[end] - total[start]) * inverse[start]))
            counts[first:last] += np.bincount(np.searchsorted(ends, start + at, "right"), minlength=last - first)
            at = cut
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts
