"""Rank documents for short items by their words, straight from the texts.

There is no index of the documents. The terms of all items form one
Aho-Corasick automaton, in which each term stands between two blanks, so that
it matches whole words only. Every task runs it over its documents' texts and
counts how often each term occurs; an output of the automaton leads to the
items that hold the term.

The texts are read twice: first to count the documents that hold each term,
then to score. Items are taken in blocks of a bounded number of terms, and a
task keeps no more than each item's best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.common import in_small_batches, thrifty, worker_cache

TOP = 10
#: Terms of the items that are looked for in one pass over the documents.
PASS_TERMS = 1 << 17
#: Groups in which an item's best documents of all tasks are first compared.
PARTS = 64
#: Bytes as the terms see them: A-Z lower-cased, other ASCII signs blank, all else as it is.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text that the automaton reads at once, and pairs of document and item that are scored at once.
BLOCK_BYTES, BLOCK_PAIRS = 1 << 20, 1 << 21


def folded(text: str | None) -> bytes:
    """A text's terms, between blanks."""
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(FOLD) + b" "


def _automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds whole terms; its output is a term's number. Built once in each worker."""
    cache, key = worker_cache("term-automaton"), hash(tuple(terms))
    if key not in cache:
        cache.clear()
        made = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            made.add_word(f" {term.decode('latin-1')} ", number)
        made.make_automaton()
        cache[key] = made
    return cache[key]


def counted(automaton: ahocorasick.Automaton, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of the automaton's terms: text, term and count; and the number of terms of any kind in each text."""
    found, size, lengths = [], [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        data, at, hits = folded(text), 0, 0
        while at < len(data) - 1:
            end = data.find(b" ", min(at + BLOCK_BYTES, len(data) - 1)) + 1  # blocks share the blank between them
            block = data[at:end]
            blank = np.frombuffer(block, np.uint8) == 32
            lengths[i] += np.count_nonzero(blank[:-1] & ~blank[1:])
            found.append(np.fromiter((number for _, number in automaton.iter(block.decode("latin-1"))), np.int64))
            hits += len(found[-1])
            at = end - 1
        size.append(hits)
    keys = np.repeat(np.arange(len(texts)), size) * len(automaton) + np.concatenate([np.zeros(0, np.int64), *found])
    keys, times = np.unique(keys, return_counts=True)
    return *np.divmod(keys, len(automaton)), times, lengths


def best_of(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each item's ``k`` highest scores, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    return order[np.arange(len(item)) - np.searchsorted(item, item) < k]


def _statistics(docs: DataFrame, terms) -> tuple[int, int, np.ndarray]:
    """Documents with a term of any kind, all their terms, and the documents that hold each of ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, total = _automaton(terms.value), np.zeros(len(terms.value) + 2, np.int64)
        for batch in thrifty(batches):
            _, term, _, lengths = counted(automaton, batch["text"].to_pylist())
            total[:-2] += np.bincount(term, minlength=len(total) - 2)
            total[-2:] += np.count_nonzero(lengths), lengths.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": at, "n": total[at]})

    rows = in_small_batches(docs.select("text")).mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(terms.value) + 2, np.int64)
    for row in rows:  # one row for each term at most
        total[row["term"]] = row["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


def _best_documents(docs: DataFrame, held: dict[int, list[bytes]], k: int) -> DataFrame:
    """Each task's best documents for the items (item id -> terms) of one pass."""
    context, ids = docs.sparkSession.sparkContext, sorted(held)
    terms = context.broadcast(sorted({t for own in held.values() for t in own}))
    n_docs, n_terms, holders = _statistics(docs, terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    number = {t: i for i, t in enumerate(terms.value)}
    pairs = sorted((number[t], i) for i, own in enumerate(ids) for t in held[own])  # the items of each term
    first = np.searchsorted([t for t, _ in pairs], np.arange(len(number) + 1))
    shared = context.broadcast((weight, first, np.array([i for _, i in pairs], np.int64), np.array(ids, np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, first, items, ids = shared.value
        automaton, best = _automaton(terms.value), [np.zeros(0, np.int64)] * 3
        rows = max(1, BLOCK_PAIRS // len(ids))
        for batch in (b.slice(at, rows) for b in thrifty(batches) for at in range(0, len(b), rows)):
            text, term, times, length = counted(automaton, batch["text"].to_pylist())
            norm = np.array([10 + 90 * n * n_docs // n_terms for n in length.tolist()] if n_terms else length, np.int64)
            part = weight[term] * (10**9 * times // (1000 * times + 8 * norm[text]))
            fan = first[term + 1] - first[term]
            at = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan - first[term], fan)
            key, value = np.repeat(text, fan) * len(ids) + items[at], np.repeat(part, fan)
            # sums of doubles are exact here: each half of a value stays far below 2**53
            high, low = (np.bincount(key, v, len(length) * len(ids)).astype(np.int64) for v in (value >> 20, value & 0xFFFFF))
            score = (high << 20) + low
            key = np.flatnonzero(score)
            doc = batch["doc_id"].to_numpy(zero_copy_only=False)
            found = key % len(ids), doc[key // len(ids)], score[key]
            best = [np.concatenate(x) for x in zip(best, found, strict=True)]
            top = best_of(*best, k)
            best = [x[top] for x in best]
        yield pa.RecordBatch.from_pydict({"item_id": ids[best[0]], "doc_id": best[1], "score": best[2]})

    named = docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return in_small_batches(named).mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``items`` (item_id, text).

    Terms are runs of letters, digits and all signs beyond ASCII; only A-Z is
    lower-cased. A document scores for each distinct term that it shares with
    the item: more for a rare term, for a repeated one, and in a short document.
    All arithmetic is on whole numbers. Returns item_id, rank (from 1), doc_id
    and score, equal scores by ascending doc_id; documents without a shared
    term, or whose shared terms weigh nothing, are left out.

    Null texts have no terms. Documents without a doc_id count in the
    statistics but can't be named in a result; repeated documents are ranked
    each. Items without an item_id are left out; the texts of a repeated one
    are taken together. Other columns are ignored, and empty tables give no rows.
    """
    words = F.explode(F.split(F.translate("text", ascii_uppercase, ascii_lowercase), BREAKS))
    known = items.filter("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), words.alias("term")).filter("term != ''").distinct()
    known = known.persist()
    passes = -(-known.count() // PASS_TERMS)
    found = None
    for turn in range(passes):
        held: dict[int, list[bytes]] = {}
        for row in known.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).toLocalIterator():  # about PASS_TERMS rows
            held.setdefault(row["item_id"], []).append(row["term"].encode())
        if held:
            part = _best_documents(docs, held, k)
            found = part if found is None else found.unionByName(part)
    known.unpersist()
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = F.col("score").desc(), F.col("doc_id")
    some = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of a table folder for each benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), items)
