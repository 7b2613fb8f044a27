"""How likely documents are under a model of the corpus's own language.

A hashed maximum-entropy model predicts each word from features of the words
before it: the last one, the last two, and the second and third last alone
(skips). Features are hashed into tables of fixed size. The softmax has two
factors: the word's class (words of like frequency), then the word among its
class. Words beyond the vocabulary form a class of their own, in which their
smoothed counts decide, so every text has a probability.

Word counts and gradients cover all words of the training documents: in each
round, every task takes the model, goes through its part of the documents in
small steps, and returns its weights; they are averaged by how often their features occurred. Counts of all words never leave Spark: only the most frequent ones,
up to a bound, are broadcast, and the rest is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.common import hashed_words, in_small_batches, thrifty, written

#: Classes, and words in each: together the vocabulary, whose first word is the end of a text.
CLASSES, MEMBERS = 64, 64
RARE = CLASSES * MEMBERS
#: Rows (as a power of two) of the weights for classes and for words within a class.
CLASS_BITS, MEMBER_BITS = 14, 15
#: Frequent words whose counts are broadcast.
COMMON = 1 << 17
#: Rounds of training, each on its own share of the documents; words in a step; length of the steps.
ROUNDS, STEP_WORDS, RATE = 4, 2048, 0.3
#: Gradients are taken at one in so many words: at every word.
GAP = 1
#: Words that a task learns from in a round, at least, if there are so many: it returns a whole model, whatever it read.
TASK_WORDS = 1 << 20
#: No weight grows beyond this, so that exponentials stay finite.
MOST = 12
#: Added to every count.
SMOOTHING = 0.1
#: Rows of weights that are averaged together.
BLOCK_ROWS = 1 << 10
END = np.uint64(1)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, an end after each text, and each text's number of tokens."""
    words, counts = hashed_words([(t or "").encode("utf-8", "surrogatepass") for t in texts])
    return np.insert(words, np.cumsum(counts), END), counts + 1


def contexts(words: np.ndarray) -> np.ndarray:
    """Hashes of each word's features; ``words`` are whole texts, each closed by its end (0)."""
    before = np.zeros((3, len(words)), np.uint64)
    for back in (1, 2, 3):
        before[back - 1, back:] = words[:-back]
        if back > 1:  # nothing reaches beyond the beginning of a text
            before[back - 1][before[back - 2] == 0] = 0
    last, second, third = before + np.uint64(1)
    one, two, three, four = _FACTORS
    return np.stack([last * one, second * two + four, third * three + two, last * three + second * one])


def steps(words: np.ndarray, gap: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some words at a time, one in ``gap``, with their features."""
    for at in range(0, len(words), STEP_WORDS * gap):
        start, end = max(at - 3, 0), at + STEP_WORDS * gap
        yield words[at:end:gap], contexts(words[start:end])[:, at - start::gap]


def _rows(features: np.ndarray, bits: int) -> np.ndarray:
    mixed = (features ^ (features >> np.uint64(31))) * _FACTORS[3]
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _raised(bias: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the bias and the features' weights together, and their sums."""
    logits = bias + weights.take(rows[0], 0)
    for r in rows[1:]:
        logits += weights.take(r, 0)
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[1], np.float32)


@dataclass
class LanguageModel:
    """Log-frequencies of classes and of words within them, and what the features add to each."""

    class_bias: np.ndarray
    member_bias: np.ndarray
    class_weights: np.ndarray
    member_weights: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, rare: float) -> LanguageModel:
        """A model without features, from the vocabulary's counts and that of all other words."""
        members = np.zeros(RARE)
        members[:len(counts)] = counts
        members = members.reshape(CLASSES, MEMBERS)
        classes = np.append(members.sum(1), rare)
        low = np.float32(-30)  # places without a word
        with np.errstate(divide="ignore", invalid="ignore"):
            class_bias = np.maximum(np.log(classes / max(classes.sum(), 1)), low)
            member_bias = np.maximum(np.nan_to_num(np.log(members / members.sum(1, keepdims=True)), nan=low, neginf=low), low)
        return cls(class_bias.astype(np.float32), member_bias.astype(np.float32),
                   np.zeros((1 << CLASS_BITS, CLASSES + 1), np.float32), np.zeros((1 << MEMBER_BITS, MEMBERS), np.float32))

    def classes(self, features: np.ndarray) -> tuple:
        """The features' rows of weights, and each class's odds with their sum."""
        rows = _rows(features, CLASS_BITS)
        return rows, *_raised(self.class_bias, self.class_weights, rows)

    def members(self, own: np.ndarray, features: np.ndarray) -> tuple:
        """The same for the words of each word's ``own`` class."""
        rows = _rows(features + (own.astype(np.uint64) + np.uint64(1)) * _FACTORS[1], MEMBER_BITS)
        return rows, *_raised(self.member_bias.take(own, 0), self.member_weights, rows)

    def log10_probability(self, words: np.ndarray) -> np.ndarray:
        """Of each word of some whole texts; for rare words, that of being rare."""
        out = [np.zeros(0)]
        for part, features in steps(words):
            own = part // MEMBERS
            _, odds, total = self.classes(features)
            chance = odds[np.arange(len(part)), own] / total.astype(float)
            known = np.flatnonzero(part < RARE)
            _, odds, total = self.members(own[known], features[:, known])
            chance[known] *= odds[np.arange(len(known)), part[known] % MEMBERS] / total
            out.append(np.log10(np.maximum(chance, 1e-30)))
        return np.concatenate(out)


def _added(slope: np.ndarray, word: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Add up the slopes of each feature's words, which are ``times`` many from place ``first`` on.

    Most features occur once or twice in a step, so all of them take their
    first word together, then the rest their second; the few that are left one by one.
    """
    total, left, at = slope.take(word[first], 0), np.flatnonzero(times > 1), 1
    while len(left) > 32:
        total[left] += slope.take(word[first[left] + at], 0)
        at += 1
        left = left[times[left] > at]
    for i in left:
        total[i] += slope.take(word[first[i] + at:first[i] + times[i]], 0).sum(0)
    return total


class Training:
    """A task's copy of the model, with the sums that set the length of its steps and each feature's occurrences."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.tables = [t.copy() for t in (model.class_weights, model.member_weights)]
        model.class_weights, model.member_weights = self.tables
        self.speed = [np.full(len(t), 1e-4, np.float32) for t in self.tables]
        self.seen = [np.zeros(len(t), np.float32) for t in self.tables]

    def learn(self, words: np.ndarray, gap: int = GAP) -> None:
        for part, features in steps(words, gap):
            own, known = part // MEMBERS, np.flatnonzero(part < RARE)
            self._step(0, own, *self.model.classes(features))
            self._step(1, part[known] % MEMBERS, *self.model.members(own[known], features[:, known]))

    def _step(self, table: int, right: np.ndarray, rows: np.ndarray, odds: np.ndarray, total: np.ndarray) -> None:
        """Follow the gradient towards the ``right`` choices in the rows of weights that the features lead to."""
        if not len(right):
            return
        slope = np.divide(odds, total[:, None], out=odds)
        slope[np.arange(len(right)), right] -= 1
        flat = rows.ravel().astype(np.uint16)
        order = np.argsort(flat, kind="stable")
        flat = flat[order].astype(np.int64)
        first = np.flatnonzero(np.diff(flat, prepend=-1))
        row, times, word = flat[first], np.diff(np.append(first, len(flat))), order % len(slope)
        pull = _added(slope, word, first, times)
        self.speed[table][row] += np.einsum("ij,ij->i", pull, pull)
        self.seen[table][row] += times
        pull *= (RATE / np.sqrt(self.speed[table][row]))[:, None]
        weights = np.subtract(self.tables[table].take(row, 0), pull, out=pull)
        self.tables[table][row] = np.clip(weights, -MOST, MOST, out=weights)

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """The weights that were touched, times their features' occurrences, in blocks of rows."""
        for table, (weights, seen) in enumerate(zip(self.tables, self.seen, strict=True)):
            for at in range(0, len(weights), BLOCK_ROWS):
                n = seen[at:at + BLOCK_ROWS]
                if n.any():
                    total = weights[at:at + BLOCK_ROWS] * n[:, None]
                    yield pa.RecordBatch.from_pydict({"table": [table], "at": [at], "total": [total.tobytes()], "seen": [n.tobytes()]})


BLOCKS = "table bigint, at bigint, total binary, seen binary"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks of all tasks; no more than one of each is held."""
    sums: dict[tuple, list[np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            parts = [np.frombuffer(row[c], np.float32) for c in ("total", "seen")]
            own = sums.setdefault((row["table"], row["at"]), [np.zeros(len(p)) for p in parts])
            for a, b in zip(own, parts, strict=True):
                a += b
    for (table, at), (total, seen) in sums.items():
        yield pa.RecordBatch.from_pydict({"table": [table], "at": [at], "total": [total.tobytes()], "seen": [seen.tobytes()]})


def train(texts: DataFrame, total: int, model: LanguageModel, gap: int = GAP) -> LanguageModel:
    """Train on ``texts`` (turn: the round that a text belongs to; words: its word numbers, two bytes each), ``total`` words in all."""
    tasks = max(total // (ROUNDS * TASK_WORDS), 1)
    for turn in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Training(LanguageModel(**vars(shared.value)))
            for batch in thrifty(batches):
                own.learn(np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint16).astype(np.int64), gap)
            yield from own.blocks()

        parts = in_small_batches(texts.filter(F.col("turn") == turn).select("words").coalesce(tasks)).mapInArrow(learn, BLOCKS)
        tables = [model.class_weights.copy(), model.member_weights.copy()]
        for row in parts.repartition("table", "at").mapInArrow(_summed, BLOCKS).toLocalIterator():  # the model's size in all
            total, seen = np.frombuffer(row["total"]), np.frombuffer(row["seen"])
            at = np.flatnonzero(seen)
            tables[row["table"]][row["at"] + at] = total.reshape(len(seen), -1)[at] / seen[at, None]
        model = LanguageModel(model.class_bias, model.member_bias, *tables)
    return model


def _counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every token of ``texts``: word (its hash), n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thrifty(batches):
            word, n = np.unique(tokens(batch["text"].to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n})

    return in_small_batches(texts.select("text")).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _level() -> Column:
    """Frequency on a scale of a few thousand steps."""
    return F.floor(64 * F.log2("n"))


def _common_level(counts: DataFrame) -> int:
    """The lowest level from which on there are no more than COMMON words."""
    words, lowest = 0, 64 * 64
    for row in sorted(counts.groupBy(_level().alias("level")).count().collect(), reverse=True):
        words += row["count"]
        if words > COMMON:
            break
        lowest = row["level"]
    return lowest


SEEN = "n_tokens bigint, n_known bigint, n_rare bigint, logs double, rare_logs double, words binary, others array<bigint>, times array<bigint>"


def _numbered(texts: DataFrame, common: np.ndarray, n: np.ndarray) -> DataFrame:
    """Replace ``text`` by its word numbers and what the common words' counts say; ``others`` are left to a join."""
    order = np.argsort(common)
    number = np.minimum(np.arange(len(common)), RARE)[order]
    shared = texts.sparkSession.sparkContext.broadcast((common[order], number, np.log10(n + SMOOTHING)[order]))
    kept = [f for f in texts.schema.fields if f.name != "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, number, logs = shared.value
        for batch in thrifty(batches):
            words, size = tokens(batch["text"].to_pylist())
            text, texts = np.repeat(np.arange(len(size)), size), len(size)
            at = np.minimum(np.searchsorted(common, words), len(common) - 1)
            found = common[at] == words
            own, log = np.where(found, number[at], RARE), np.where(found, logs[at], 0)
            rare, edges = own == RARE, np.cumsum(size)[:-1]
            other, where = words[~found], text[~found]
            order = np.lexsort((other, where))
            other, where = other[order], where[order]
            first = np.flatnonzero((np.diff(other, prepend=~other[:1]) != 0) | (np.diff(where, prepend=-1) != 0))
            offsets = pa.array(np.searchsorted(where[first], np.arange(texts + 1)), pa.int32())
            columns = {f.name: batch[f.name] for f in kept} | {
                "n_tokens": size, "n_known": np.bincount(text, found, texts).astype(np.int64), "n_rare": np.bincount(text, rare, texts).astype(np.int64),
                "logs": np.bincount(text, log, texts), "rare_logs": np.bincount(text, log * rare, texts),
                "words": [w.tobytes() for w in np.split(own.astype(np.uint16), edges)],
                "others": pa.ListArray.from_arrays(offsets, pa.array(other[first].view(np.int64))),
                "times": pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.append(first, len(other))))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return in_small_batches(texts).mapInArrow(read, f"{schema}, {SEEN}")


def with_language_scores(docs: DataFrame, learn: Column, gap: int = GAP) -> DataFrame:
    """Score the whole texts of ``docs`` by a model of those rows for which ``learn`` holds.

    Tokens are runs of signs other than ASCII blanks, A-Z lower-cased, and one
    end. ``text`` gives way to n_tokens, n_known (tokens that occur in the
    training texts), train_tokens (all of those), base_score and score: the
    text's log10 probability by smoothed word counts alone, and by the model.

    Null and empty texts consist of their end. Repeated rows count and score
    each; an empty table stays empty, and without training texts every base
    score is 0. Columns named like the new ones are replaced.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    row = F.monotonically_increasing_id()
    kept = F.struct(row.alias("__row"), *[F.col(f"`{c}`") for c in docs.columns if c not in ("text", *new)])
    learnt = F.coalesce(learn, F.lit(False))
    counts = written(_counts(docs.filter(learnt)), "word-counts")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    level = _common_level(counts)
    # the end comes first, then words by frequency
    rows = counts.filter(_level() >= level).filter(F.col("word") != int(END)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    ends = counts.filter(F.col("word") == int(END)).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    common, n = np.append(END, rows["word"].to_numpy(np.int64).view(np.uint64)), np.append(ends, rows["n"].to_numpy(np.int64))

    turn = F.when(learnt, row % ROUNDS)
    texts = written(_numbered(docs.select(kept.alias("kept"), turn.alias("turn"), "text"), common, n), "numbered-texts")
    vocabulary = n[:RARE]
    rare_total, rare_types = total - int(vocabulary.sum()), types - len(vocabulary)
    model = train(texts, total, LanguageModel.untrained(vocabulary, rare_total + SMOOTHING * (max(rare_types, 0) + 1)), gap)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def modelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for words in thrifty(batches):
            size = words.str.len().to_numpy(np.int64) // 2
            log = shared.value.log10_probability(np.frombuffer(b"".join(words), np.uint16).astype(np.int64))
            yield pd.Series(np.add.reduceat(log, np.cumsum(size) - size))

    others = texts.select(F.col("kept.__row").alias("row"), F.explode(F.arrays_zip("others", "times")).alias("o")).select("row", F.col("o.others").alias("word"), "o.times")
    log = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING) * F.col("times")
    others = others.join(counts.filter(_level() < level), "word", "left").groupBy("row").agg(
        F.sum(log).alias("other_logs"), F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("other_known"))
    scored = in_small_batches(texts).select("kept", F.col("kept.__row").alias("row"), "n_tokens", "n_known", "n_rare", "logs", "rare_logs", modelled("words").alias("modelled"))

    more, base = F.coalesce("other_logs", F.lit(0.0)), math.log10(total + SMOOTHING * (types + 1))
    rare = math.log10(rare_total + SMOOTHING * (max(rare_types, 0) + 1))
    return scored.join(others, "row", "left").select(
        "kept.*", "n_tokens", F.when(F.lit(total > 0), F.col("n_known") + F.coalesce("other_known", F.lit(0))).otherwise(0).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * base).alias("base_score"),
        (F.col("modelled") + F.col("rare_logs") + more - F.col("n_rare") * rare).alias("score")).drop("__row")


def held_out(doc_id: str) -> Column:
    """A tenth of the documents, by a checksum of their id, is never learnt from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 10 == 0


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a table folder by a model that leaves out a tenth of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return with_language_scores(docs, ~F.col("held_out"))
