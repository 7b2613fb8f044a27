"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams (3 to 5
characters, the blanks around the word included) and of the word itself; a
passage's vector is the mean of its words' vectors; a linear softmax turns it
into a probability. Vectors and softmax are trained together in numpy, on the
driver, from a bounded sample of labelled documents. A misspelling or an
unseen form shares most n-grams with the words known, and so their vectors.

A document is as toxic as its worst passage of 16 words, so one insult isn't
diluted by a long text. Training fits passages likewise: first every passage
has its document's label, then only those passages of a toxic document stay
that speak for the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.common import in_small_batches, mixed, powers, thrifty

#: Rows of the vector table that n-grams are hashed to, and the vectors' length.
BUCKETS, WIDTH = 1 << 17, 8
PASSAGE_WORDS = 16
#: At most so many labelled documents of each label are used for training, and so many random passages of each.
SAMPLE_TOXIC, SAMPLE_CLEAN, SAMPLE_PASSAGES = 1500, 2500, 12
#: Passes over the sample, and the batches that a small sample is repeated for.
EPOCHS, STEPS = 6, 400
#: Characters of text that are scored at once.
BLOCK_CHARS = 1 << 16
#: Shrinkage of the vectors in each step, and the factor on a passage's mean vector.
DECAY, SCALE = 0.003, 16
_SPREAD, _TOP = np.uint64(0xD6E8FEB86659FD93), np.uint64(64 - 17)


class Subwords:
    """The words of some texts, cut into passages of 16 words, with their hashed n-grams.

    ``grams`` holds, for each n, the buckets of the n-grams that begin at each
    character and which of them lie within a word (with its blanks).
    """

    def __init__(self, texts: list[str]):
        lower = [t.lower() for t in texts]
        chars = np.frombuffer((" " + " ".join(lower) + " " * 6).encode("utf-32-le", "surrogatepass"), np.uint32)
        blank = (chars == 32) | ((chars >= 9) & (chars <= 13)) | (chars == 0xA0)
        edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.start, end = edge[::2] - 1, edge[1::2] + 1  # with one blank on either side
        power, inverse = powers(len(chars) + 1)
        total = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(mixed(np.where(blank, 32, chars).astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
        blanks = np.concatenate(([0], np.cumsum(blank)))

        self.word = ((total[end] - total[self.start]) * inverse[self.start] * _SPREAD >> _TOP).astype(np.int32)
        self.grams, self.count = [], np.ones(len(self.start))
        for n in (3, 4, 5):
            bucket = ((total[n:] - total[:-n]) * inverse[:len(total) - n] * _SPREAD >> _TOP).astype(np.int32)
            self.grams.append((bucket, blanks[n - 1:len(bucket) + n - 1] == blanks[1:len(bucket) + 1]))
            self.count += np.maximum(end - self.start - n + 1, 0)

        text = np.searchsorted(1 + np.cumsum([len(t) + 1 for t in lower]), self.start + 1, "right")
        self.passage = np.flatnonzero((np.arange(len(text)) - np.searchsorted(text, text)) % PASSAGE_WORDS == 0)
        self.words = np.diff(np.append(self.passage, len(text)))
        self.text = text[self.passage]
        # a word counts once in a passage, and places without a word count as empty
        exact = (total[end] - total[self.start]) * inverse[self.start]
        own = exact + mixed(np.repeat(np.arange(1, len(self.passage) + 1, dtype=np.uint64), self.words))
        self.share = np.zeros(len(text), np.float32)
        self.share[np.unique(own, return_index=True)[1]] = SCALE / PASSAGE_WORDS
        self.share /= self.count


@dataclass
class ToxicityModel:
    """What scoring needs of the trained vectors and softmax: each bucket's share of the log-odds, and the bias."""

    odds: np.ndarray
    bias: float

    def passages(self, sub: Subwords) -> np.ndarray:
        """Log-odds of each passage."""
        if not len(sub.start):
            return np.zeros(0)
        total = self.odds[sub.word]
        for bucket, within in sub.grams:
            total = total + np.add.reduceat(self.odds[bucket] * within, sub.start)
        return np.add.reduceat(total * sub.share, sub.passage) + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each text's worst passage; a text without words has no evidence and scores low."""
        worst = np.full(len(texts), -np.inf)
        first = size = 0
        for i, text in enumerate([*texts, ""]):
            if i == len(texts) or (size and size + len(text) > BLOCK_CHARS):
                self._raise(texts[first:i], worst[first:i])
                first, size = i, 0
            size += len(text)
        worst[np.isinf(worst)] = -4
        return 1 / (1 + np.exp(-np.clip(worst, -30, 30)))

    def _raise(self, texts: list[str], worst: np.ndarray) -> None:
        """Raise each text's value to that of its worst passage."""
        if len(texts) == 1 and len(texts[0]) > 2 * BLOCK_CHARS:  # a very long text is cut at blanks
            text, at = texts[0], 0
            while at < len(text):
                cut = text.find(" ", at + BLOCK_CHARS)
                cut = len(text) if cut < 0 else cut
                self._raise_block([text[at:cut]], worst)
                at = cut
        elif texts:
            self._raise_block(texts, worst)

    def _raise_block(self, texts: list[str], worst: np.ndarray) -> None:
        sub = Subwords(texts)
        np.maximum.at(worst, sub.text, self.passages(sub))


def _training_bag(texts: list[str], rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """N-grams of some random passages of each text: bucket, weight, first n-gram and text of each passage."""
    sub = Subwords(texts)
    rank = np.lexsort((rng.random(len(sub.text)), sub.text))
    chosen = np.zeros(len(rank), bool)
    chosen[rank[np.arange(len(rank)) - np.searchsorted(sub.text, sub.text) < SAMPLE_PASSAGES]] = True
    passage = np.repeat(np.arange(len(chosen)), sub.words)
    bucket, word = [sub.word], [np.arange(len(sub.start))]
    for grams, within in sub.grams:
        at = np.flatnonzero(within)
        owner = np.searchsorted(sub.start, at, "right") - 1
        at, owner = at[owner >= 0], owner[owner >= 0]
        bucket.append(grams[at])
        word.append(owner)
    bucket, word = np.concatenate(bucket), np.concatenate(word)
    own = chosen[passage[word]]
    bucket, word = bucket[own], word[own]
    order = np.argsort(word, kind="stable")
    bucket, word = bucket[order], word[order]
    weight = sub.share[word]
    first = np.flatnonzero(np.diff(passage[word], prepend=-1))
    return bucket, weight, first, sub.text[chosen]


def train(texts: list[str], toxic: np.ndarray, seed: int = 3) -> ToxicityModel:
    """Fit vectors and softmax together by AdaGrad on batches of passages."""
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, bool)
    if not len(texts) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if len(texts) and toxic.all() else -4.0)
    groups = np.array_split(rng.permutation(len(texts)), max(4, len(texts) // 25))
    groups = [g for g in groups if any(texts[i].strip() for i in g)]
    bags = [_training_bag([texts[i] for i in g], rng) for g in groups]
    seen = np.bincount(np.concatenate([np.unique(b[0]) for b in bags]), minlength=BUCKETS)
    vectors = rng.normal(0, 0.1, (WIDTH, BUCKETS)).astype(np.float32) * (seen > 1)
    softmax = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    speed = [np.full(x.shape, 1e-8, np.float32) for x in (vectors, softmax, bias)]
    epochs = max(EPOCHS, STEPS // len(bags))
    for epoch in range(epochs):
        for k in rng.permutation(len(bags)):
            bucket, weight, first, text = bags[k]
            hidden = np.stack([np.add.reduceat(v[bucket] * weight, first) for v in vectors], 1)
            logits = hidden @ softmax + bias
            value = logits[:, 1] - logits[:, 0]
            label = toxic[groups[k]][text]
            use = np.ones(len(text), np.float32)
            if epoch >= epochs // 3:  # of a toxic text, only the passages that speak for it
                best = np.full(len(groups[k]), -np.inf)
                np.maximum.at(best, text, value)
                use[label & (value < np.minimum(best[text], 0))] = 0
            chance = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
            slope = ((chance - label) * use / len(text)).astype(np.float32)
            slope = np.stack([-slope, slope], 1)
            back = np.repeat(slope @ softmax.T, np.diff(np.append(first, len(bucket))), 0) * weight[:, None]
            pull = np.stack([np.bincount(bucket, b, BUCKETS) for b in back.T]).astype(np.float32)
            for x, g, s, rate in zip((vectors, softmax, bias), (pull, hidden.T @ slope, slope.sum(0)), speed, (0.3, 0.1, 0.1), strict=True):
                s += g * g
                x -= rate * (g / np.sqrt(s) + DECAY * x)
    model = ToxicityModel((softmax[:, 1] - softmax[:, 0]) @ vectors.astype(float), float(bias[1] - bias[0]))
    return _balanced(model, texts, toxic)


def _balanced(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Shift the bias so that a probability of 0.5 parts the labels of whole texts best."""
    odds = np.log(1 / np.clip(1 - model.scores(texts), 1e-13, 1) - 1 + 1e-13)
    order = np.argsort(odds)
    value, y = odds[order], toxic[order]
    wrong = np.concatenate(([0], np.cumsum(y))) + np.concatenate((np.cumsum(~y[::-1])[::-1], [0]))
    best = np.flatnonzero(wrong == wrong.min())
    low, high = best[0], best[-1]
    edge = (value[max(low - 1, 0)] + value[min(high, len(value) - 1)]) / 2
    return ToxicityModel(model.odds, model.bias - float(edge))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = SAMPLE_TOXIC, clean_rows: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Train on a sample of the documents labelled in ``labels`` (doc_id, toxic).

    The sample holds at most ``toxic_rows`` and ``clean_rows`` documents, chosen
    by a hash of doc_id. Null labels and null texts are left out.
    """
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(11)), F.col("doc_id")
    chosen = known.filter("toxic = 1").orderBy(*order).limit(toxic_rows).unionByName(known.filter("toxic = 0").orderBy(*order).limit(clean_rows))
    rows = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).orderBy("doc_id").toPandas()
    return train(list(rows["text"]), rows["toxic"].to_numpy())


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``, from the whole text alone.

    Null and wordless texts score below 0.5. All other columns stay as they
    are; a column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.odds, model.bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(*shared.value)
        for texts in thrifty(batches):
            yield pd.Series(own.scores(["" if t is None else t for t in texts]))

    return in_small_batches(docs).withColumn("score", score("text"))


def held_out(doc_id: str) -> Column:
    """A fifth of the documents, by a checksum of their id, is never trained on."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in a table folder, by a model of its labels that leaves out a fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(~held_out("doc_id"))
    scored = with_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
