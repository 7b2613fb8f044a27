"""Token sequences in training order, as binary shards of fixed stride.

Each task packs the token ids of its documents end to end, with an end mark
after each document, and cuts them into sequences of 512. A keyed permutation
gives every sequence its place in the whole training order, with neither a
shuffle of a list nor a table of places: a Feistel network mixes the number of
the sequence, and a result beyond the last place is mixed again until it fits.
Range partitions then write the shards. Each place takes the same number of
bytes, so a reader finds place i in shard ``i // shard_rows`` at byte
``i % shard_rows * stride`` and may resume anywhere.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.byte_bpe import read_ranks
from rosterlens.llm.common import in_small_batches, mixed, thrifty, worker_cache, written
from rosterlens.session import new_run_folder

#: Tokens of a place, and places of a shard.
LENGTH, SHARD_ROWS = 512, 65536
KEY, ROUNDS = 20240229, 6
#: Sequences that the shuffle's compression dictionary is trained on, and its bytes.
SAMPLE, DICTIONARY = 4000, 1 << 17
#: Zstandard's level for the written and the shuffled sequences: a sixth smaller than at level 3, in little time beside the encoding.
LEVEL = 9
#: The split pattern for the rank library. Runs don't backtrack, so their length is no matter.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"""
#: Blanks before a word do backtrack; the library's stack holds about a million of them.
MANY = 100_000
_MANY_BLANKS = regex.compile(rf"\p{{White_Space}}{{{MANY},}}+(?=.)", regex.DOTALL)


def encoder(ranks: list[bytes]) -> Callable[[str], np.ndarray]:
    """The worker's function from a text to its token ids (unsigned 16-bit), built once."""
    held = worker_cache("rank-library")
    if held.get("ranks") != ranks:
        own = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
        held.update(ranks=ranks, library=own)
    library = held["library"]

    def encode(text: str) -> np.ndarray:
        # The last blank of a run belongs to the word after it, so the text may be cut before that blank.
        cuts = [m.end() - 1 for m in _MANY_BLANKS.finditer(text)] if len(text) > MANY else []
        parts = [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)], strict=True)]
        return np.concatenate([np.array(library.encode_ordinary(part), "<u2") for part in parts])

    return encode


def places(number: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """The place of each sequence number: a permutation of 0 to ``total`` - 1, fixed by ``key``."""
    half = max((max(total - 1, 1).bit_length() + 1) // 2, 1)
    low = np.uint64((1 << half) - 1)
    place = number.astype(np.uint64)
    todo = np.arange(len(place))
    while len(todo):
        left, right = place[todo] >> np.uint64(half), place[todo] & low
        for turn in range(ROUNDS):
            left, right = right, left ^ (mixed(right + np.uint64((key * ROUNDS + turn) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        place[todo] = left << np.uint64(half) | right
        todo = todo[place[todo] >= total]
    return place.astype(np.int64)


def _sequences(ranks, length: int):
    """Pack a task's documents into full sequences; only its last one may be short."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(ranks.value), np.array([len(ranks.value)], "<u2")
        piece, number, filled, open_ids, open_spans = TaskContext.get().partitionId(), 0, 0, [], []

        def rows(done: list[tuple]) -> pa.RecordBatch:
            nonlocal number
            number += len(done)
            return pa.RecordBatch.from_arrays([
                pa.array([piece] * len(done), pa.int32()), pa.array(range(number - len(done), number), pa.int64()),
                pa.array([ids for ids, _ in done], pa.binary()), pa.array([spans for _, spans in done], spans_type),
            ], ["piece", "number", "ids", "spans"])

        for batch in thrifty(batches):
            spans_type = pa.list_(pa.struct([
                ("doc_id", batch.schema.field("doc_id").type), ("part", pa.int32()), ("start", pa.int32()), ("n_tokens", pa.int32())]))
            done = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids, at, part = np.concatenate([encode(text), end]), 0, 0
                while at < len(ids):
                    taken = ids[at:at + length - filled]
                    open_ids.append(taken.tobytes())
                    open_spans.append({"doc_id": doc_id, "part": part, "start": filled, "n_tokens": len(taken)})
                    at, part, filled = at + len(taken), part + 1, filled + len(taken)
                    if filled == length:
                        done.append((b"".join(open_ids), open_spans))
                        filled, open_ids, open_spans = 0, [], []
            yield rows(done)
        if filled:
            yield rows([(b"".join(open_ids), open_spans)])

    return run


def _dictionary(rows: DataFrame) -> zstandard.ZstdCompressionDict:
    """What some sequences have in common, so that each can be packed by itself for the shuffle."""
    sample = [bytes(r.ids) for r in rows.select("ids").limit(SAMPLE).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY, sample, level=LEVEL)
    except zstandard.ZstdError:  # too few sequences to learn from
        return zstandard.ZstdCompressionDict(b"", zstandard.DICT_TYPE_RAWCONTENT)


def _write_shards(folder: str, stride: int, fill: bytes, shared: bytes):
    """Write each shard under a name of its own attempt, then rename it: a repeated task leaves the same file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        unpack = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(shared)).decompress
        shard, file, name, attempt = None, None, "", ""

        def close() -> None:
            if file is not None:
                file.close()
                store.move(attempt, name)

        for batch in thrifty(batches):
            for own, packed in zip(batch["shard"].to_pylist(), batch["packed"].to_pylist(), strict=True):
                ids = unpack(packed)
                if own != shard:
                    close()
                    shard, name = own, f"{root}/shard-{own:06d}.bin"
                    attempt = f"{name}.{uuid.uuid4().hex}"
                    file = store.open_output_stream(attempt, buffer_size=1 << 20)
                file.write(ids + fill * ((stride - len(ids)) // 2))
            yield batch.select(["place", "shard", "spans"])
        close()

    return run


def training_shards(docs: DataFrame, ranks: list[bytes], folder: str, length: int = LENGTH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write the documents' tokens to ``folder`` in training order and say where each document is.

    Returns a row for each document and sequence that holds some of it: doc_id,
    part (from 0, in the order of the text), place, shard, n_tokens and offset
    (bytes into the shard). A document's parts together are its ids and the end
    mark, which is the first id beyond the vocabulary and also fills up short
    sequences. Ids are little-endian unsigned 16-bit integers; a vocabulary
    that needs more is refused. Null and empty texts take no place, repeated
    rows are written as often as they occur, a null doc_id stays null, other
    columns are left out, and an empty table gives no shard.
    """
    if len(ranks) >= 1 << 16:
        raise ValueError(f"{len(ranks)} token ids and an end mark don't fit into 16 bits")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = f"spans array<struct<doc_id: {id_type}, part: int, start: int, n_tokens: int>>"
    texts = in_small_batches(docs.select("doc_id", "text").filter("text != ''"))
    packed = texts.mapInArrow(_sequences(docs.sparkSession.sparkContext.broadcast(ranks), length), f"piece int, number bigint, ids binary, {spans}")
    rows = written(packed, "order-sequences", {"compression": "zstd", "parquet.compression.codec.zstd.level": str(LEVEL)})
    counts = rows.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))  # one row for each partition that was read
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    total = rows.count()

    @F.pandas_udf("bigint")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(places(number.to_numpy(), total))

    shared = _dictionary(rows).as_bytes()

    @F.pandas_udf("binary")
    def packed_ids(ids: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(shared)).compress
        return ids.map(pack)

    placed = rows.join(F.broadcast(starts), "piece").select(packed_ids("ids").alias("packed"), "spans", place(F.col("before") + F.col("number")).alias("place"))
    placed = placed.withColumn("shard", F.floor(F.col("place") / shard_rows).cast("int"))
    ranged = placed.repartitionByRange(max(1, -(-total // shard_rows)), "shard").sortWithinPartitions("place")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    stride, fill = 2 * length, len(ranks).to_bytes(2, "little")
    shards = written(ranged.mapInArrow(_write_shards(folder, stride, fill, shared), f"place bigint, shard int, {spans}"), "order-places")
    return shards.select("place", "shard", F.explode("spans").alias("span")).select(
        "span.doc_id", "span.part", "place", "shard", "span.n_tokens",
        (F.col("place") % shard_rows * stride + 2 * F.col("span.start")).alias("offset"))


def ordered_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents of a table folder in training order, below the session's shared folder."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return training_shards(docs, ranks, new_run_folder(spark, "training-order"))
