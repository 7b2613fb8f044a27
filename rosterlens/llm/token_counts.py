"""Token counts by byte-pair merging with a heap and a linked list; no ids are made.

A piece starts as one symbol for each byte. The adjacent pair of lowest rank is
merged again and again; each merge makes one symbol less, so the count is the
number of bytes less the number of merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.common import in_small_batches, thrifty, worker_cache
from rosterlens.llm.pretokens import encoded_chunks, pieces

#: More tokens than this exceed the context of a document.
TOKEN_LIMIT = 512


def byte_letters() -> list[str]:
    """The letters that stand for bytes in the vocabulary: printable Latin-1 as it is, others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


@dataclass
class Merges:
    """Merge rules of a vocabulary: for a pair of symbol numbers its rank and the merged symbol."""

    first: list[int]
    rules: dict[tuple[int, int], tuple[int, int]]
    special: list[str]
    cache: dict = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Merges:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
        rules = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        return cls([vocabulary[c] for c in byte_letters()], rules, [t["content"] for t in content["added_tokens"]])

    def count_piece(self, piece: bytes) -> int:
        """Symbols left of one piece once no pair can be merged."""
        symbol = [self.first[b] for b in piece]
        n = len(symbol)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rules = self.rules
        heap = [(rule[0], i, *pair, rule[1]) for i, pair in enumerate(pairwise(symbol)) if (rule := rules.get(pair))]
        heapify(heap)
        merges = 0
        while heap:
            _, i, left, right, merged = heappop(heap)
            j = after[i]
            if symbol[i] != left or j >= n or symbol[j] != right:
                continue  # one of the two has been merged since
            merges += 1
            symbol[i], symbol[j] = merged, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if rule := rules.get((merged, symbol[k])):
                    heappush(heap, (rule[0], i, merged, symbol[k], rule[1]))
            if (h := before[i]) >= 0 and (rule := rules.get((symbol[h], merged))):
                heappush(heap, (rule[0], h, symbol[h], merged, rule[1]))
        return n - merges

    def _chunks(self, chunks: list[str]) -> list[int]:
        """Tokens of each chunk; the cache holds its pieces too, by their bytes."""
        cache, out = self.cache, []
        for chunk in chunks:
            n = 0
            for piece in pieces(chunk):
                key = piece.encode("utf-8", "surrogatepass")
                count = cache.get(key)
                if count is None:
                    count = cache[key] = self.count_piece(key)
                n += count
            out.append(n)
        return out

    def count(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token and parts the text."""
        if not any(s in text for s in self.special):
            return sum(encoded_chunks(text, self.cache, self._chunks))
        parts = re.split("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))), text)
        return len(parts) - 1 + sum(sum(encoded_chunks(p, self.cache, self._chunks)) for p in parts)


def with_token_count(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_tokens`` (bigint) for the whole ``text`` by the vocabulary file at ``vocabulary``.

    A null text counts as empty: 0 tokens. Other columns stay; one named
    n_tokens is replaced.
    """
    merges = Merges.read(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((merges.first, merges.rules, merges.special))

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held = worker_cache("token-counts")
        if held.get("vocabulary") != vocabulary:
            held.update(vocabulary=vocabulary, merges=Merges(*shared.value))
        for texts in thrifty(batches):
            yield pd.Series([held["merges"].count(t or "") for t in texts], dtype="int64")

    return in_small_batches(docs).withColumn("n_tokens", count("text"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document in a table folder; ``tokenizers`` defaults to $TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = with_token_count(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
