"""Byte-level BPE by a sentencepiece model that is written from the vocabulary itself.

The rank file lists byte strings in the order of their merges. Each becomes a
piece of a sentencepiece BPE model, with every byte as one letter and the
negative rank as its score, so the library merges the pair of lowest rank
first, as the ranks ask for. Normalisation is the identity. Each match of the
split pattern is encoded by itself; ids decode by the inverse mapping.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.common import in_small_batches, thrifty, worker_cache
from rosterlens.llm.pretokens import LONGEST, encoded_chunks, pieces

#: Letters that stand for the 256 bytes; none has a meaning for sentencepiece.
LETTERS = {byte: chr(0x4E00 + byte) for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (base64 and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def model_bytes(ranks: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; one more id stands for unknown."""
    model = b"".join(
        _field(1, _field(1, token.decode("latin-1").translate(LETTERS).encode()) + _field(2, -float(rank)))
        for rank, token in enumerate(ranks)
    )
    model += _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(ranks) + 1) + _field(40, len(ranks)) + b"".join(
        _field(n, 2**64 - 1) for n in (41, 42, 43))  # kind BPE; unknown's id; no begin, end or padding
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no added, removed or escaped blanks
    return model + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder for one rank list."""

    def __init__(self, ranks: list[bytes]):
        self.ranks = ranks
        self.whole = {token: rank for rank, token in enumerate(ranks)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
        self.cache = {}

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk; the cache holds its pieces too, by their bytes."""
        cache, parts = self.cache, [[p.encode("utf-8", "surrogatepass") for p in pieces(c)] for c in chunks]
        own = {p: cache.get(p) for part in parts for p in part}
        own |= {p: struct.pack("<I", self.whole[p]) for p, ids in own.items() if ids is None and p in self.whole}
        new = [p for p, ids in own.items() if ids is None]
        for p, ids in zip(new, self.model.encode([p.decode("latin-1").translate(LETTERS) for p in new], num_threads=1), strict=True):
            own[p] = struct.pack(f"<{len(ids)}I", *ids)
        cache.update((p, own[p]) for p in new if len(p) <= LONGEST)
        return [b"".join([own[p] for p in part]) for part in parts]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(encoded_chunks(text, self.cache, self._chunks))

    def decode(self, ids: bytes) -> bytes:
        return decoded(ids, self.ranks)


def decoded(ids: bytes, ranks: list[bytes]) -> bytes:
    """The bytes that some ids stand for."""
    return b"".join(map(ranks.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encoder(ranks: list[bytes]) -> ByteBpe:
    """The worker's encoder, built once."""
    held = worker_cache("byte-bpe")
    if held.get("ranks") != ranks:
        held.update(ranks=ranks, encoder=ByteBpe(ranks))
    return held["encoder"]


def with_token_ids(docs: DataFrame, ranks: list[bytes]) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit ids of the whole text) to ``docs``.

    A null text counts as empty and gives no ids. Other columns stay; one
    named token_ids is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _encoder(shared.value)
        for texts in thrifty(batches):
            yield pd.Series([own.encode(t or "") for t in texts], dtype=object)

    return in_small_batches(docs).withColumn("token_ids", encode("text"))


def with_checked_token_ids(docs: DataFrame, ranks: list[bytes]) -> DataFrame:
    """Add ``token_ids`` as :func:`with_token_ids` does, and ``intact``: whether they decode to the text's bytes.

    Both come from one pass in Python, so the ids don't travel twice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("token_ids binary, intact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = _encoder(shared.value)
        for texts in thrifty(batches):
            ids = [own.encode(t or "") for t in texts]
            intact = [own.decode(i) == (t or "").encode("utf-8", "surrogatepass") for i, t in zip(ids, texts, strict=True)]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "intact": pd.Series(intact, dtype=bool)})

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("token_ids", "intact")]
    return in_small_batches(docs).select(*rest, encode("text").alias("__ids")).select(*rest, "__ids.*")


def with_decoded(docs: DataFrame, ranks: list[bytes]) -> DataFrame:
    """Add ``decoded`` (binary): the bytes that ``token_ids`` stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in thrifty(batches):
            yield pd.Series([decoded(i or b"", shared.value) for i in ids], dtype=object)

    return in_small_batches(docs).withColumn("decoded", decode("token_ids"))


def token_digests(docs: DataFrame, ranks: list[bytes]) -> DataFrame:
    """Number and checksum of each text's token ids, and the checksum of what they decode to."""
    both = with_decoded(with_token_ids(docs, ranks), ranks)
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Round trip of every document in a table folder; ``tokenizers`` defaults to $TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), ranks)
