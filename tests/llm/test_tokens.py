"""Token ids, counts and training order against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rosterlens.llm.byte_bpe import ByteBpe, read_ranks, token_digests, with_decoded, with_token_ids
from rosterlens.llm.pretokens import PATTERN
from rosterlens.llm.token_counts import Merges, with_token_count
from rosterlens.llm.training_order import encoder, places, training_shards
from tests.llm.rows import DOCUMENTS, documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"
VOCABULARY = f"{FOLDER}/byte_bpe_50k.json"


def odd_texts() -> list[str]:
    """Random strings of signs that split patterns treat differently."""
    rng = random.Random(4)
    signs = [*" \n\t  abcé漢'sS1²½_\x1c\x85\xa0 ​🙂\x00.!Ⅷ", "<|endoftext|>", "'ll"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(3000)] + ["a" * 5000, " " * 3000]


def test_ids_are_those_of_the_rank_library():
    ranks = read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    own = ByteBpe(ranks)
    for text in odd_texts():
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_counts_are_those_of_the_vocabulary_library():
    library, own = Tokenizer.from_file(VOCABULARY), Merges.read(VOCABULARY)
    texts = odd_texts()
    assert [own.count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_documents_round_trip(spark):
    ranks, docs = read_ranks(RANKS), documents(spark)
    rows = with_token_count(with_decoded(with_token_ids(docs, ranks), ranks), VOCABULARY).collect()
    assert len(rows) == docs.count()
    assert all(bytes(r.decoded) == (r.text or "").encode() and len(r.token_ids) == 4 * r.n_tokens for r in rows)
    assert token_digests(spark.createDataFrame([], DOCUMENTS), ranks).count() == 0


def test_places_are_a_permutation():
    for total in (1, 2, 3, 100, 4097):
        assert sorted(places(np.arange(total), total).tolist()) == list(range(total))
    assert places(np.arange(100), 100, key=1).tolist() != places(np.arange(100), 100, key=2).tolist()


def test_shards_hold_each_document_at_its_places(spark, scratch):
    ranks = read_ranks(RANKS)
    docs = documents(spark).filter("doc_id is not null").dropDuplicates(["doc_id"])
    found = training_shards(docs, ranks, scratch, length=16, shard_rows=100).collect()
    path = scratch.removeprefix("file://")
    shards = {r.shard: open(f"{path}/shard-{r.shard:06d}.bin", "rb").read() for r in found}
    taken = {(r.shard, r.offset + 2 * i) for r in found for i in range(r.n_tokens)}
    assert len(taken) == sum(r.n_tokens for r in found)
    own, held = ByteBpe(ranks), {}
    for r in sorted(found, key=lambda r: r.part):
        assert r.shard == r.place // 100 and r.offset // 32 == r.place % 100
        held[r.doc_id] = held.get(r.doc_id, b"") + shards[r.shard][r.offset:r.offset + 2 * r.n_tokens]
    end = len(ranks)
    assert {d: np.frombuffer(ids, "<u2").tolist() for d, ids in held.items()} == {
        r.doc_id: [*np.frombuffer(own.encode(r.text), "<u4").tolist(), end] for r in docs.collect() if r.text}
    places_used = {r.place for r in found}
    assert places_used == set(range(len(places_used))) and sum(map(len, shards.values())) == 32 * len(places_used)
    rest = {np.frombuffer(data, "<u2")[i // 2] for s, data in shards.items() for i in range(0, len(data), 2) if (s, i) not in taken}
    assert rest <= {end}


def test_training_order_keeps_large_ids_beside_nulls_and_refuses_wide_vocabularies(spark, scratch):
    ranks = read_ranks(RANKS)
    docs = spark.createDataFrame([(2**60 + 1, "a b"), (None, "c"), (2**60 + 3, "d"), (4, None), (5, "")], "doc_id bigint, text string")
    assert {r.doc_id for r in training_shards(docs, ranks, scratch).collect()} == {2**60 + 1, None, 2**60 + 3}
    assert training_shards(docs.limit(0), ranks, scratch).count() == 0
    with pytest.raises(ValueError, match="16 bits"):
        training_shards(docs, [b""] * 65536, scratch)


def test_training_ids_are_those_of_the_model():
    ranks = read_ranks(RANKS)
    own, encode = ByteBpe(ranks), encoder(ranks)
    long_runs = [" " * 1_500_000 + "x y", "\n" * 120_000 + " z" + " " * 100_000, "^" * 1_200_000]
    assert all(encode(t).tolist() == np.frombuffer(own.encode(t), "<u4").tolist() for t in odd_texts() + long_runs)
