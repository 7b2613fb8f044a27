"""Repeated passages: remove every byte that a long repeated byte string covers.

A sparse suffix array finds them. Text is sorted by its suffixes, and
neighbours in that order show what starts more than once; no pair of documents
is ever formed.

1. Of the suffixes, those at content-chosen positions are sorted first: every
   string of ``length`` bytes holds the position where a fingerprint of the
   bytes that follow is least, so equal strings hold equal such suffixes.
   About one position in fifty is chosen.
2. A suffix is sorted by its leading tokens, which are fingerprints: first of the bytes
   behind the position, then of all strings that hold it. Sampled splitters
   range-partition the suffixes, buckets sort locally, and the rows at bucket
   edges are compared across them. The order ends with the text and the offset,
   so a very frequent passage spreads over many buckets.
3. Where both tokens recur, all strings at that position are repeated. Where only
   the first does (at a passage's ends), each string there is sorted and
   compared by itself in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.common import BLOCK_BYTES, byte_values, in_small_batches, key_bitmap, marked_in_bitmap, mixed, powers, thrifty, written

#: Strings of this many bytes count as passages.
LENGTH = 400
#: Fingerprints span this many bytes less than a passage.
SLACK = 100


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` successive values."""
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    rest = width - step
    return np.minimum(x[:-rest], x[rest:]) if rest else x


class Fingerprints:
    """Fingerprints of any byte range of ``data``, from one running sum."""

    def __init__(self, data: bytes):
        values = byte_values(9)[np.frombuffer(data, np.uint8)]
        power, self.inverse = powers(len(values) + 1)
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:-1], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.inverse[start])


def chosen_suffixes(texts: list[bytes], length: int = LENGTH, slack: int = SLACK) -> pd.DataFrame:
    """The chosen suffixes of some texts.

    ``text`` numbers the text; the strings from ``start`` to ``start + strings - 1``
    hold the suffix; ``lead`` and ``span`` are its tokens.
    """
    slack = min(slack, length - 1)
    short = length - slack
    pieces: list[tuple[int, int, bytes]] = []
    for i, text in enumerate(texts):  # a long text is cut into pieces that share length - 1 bytes
        pieces += [(i, at, text[at:at + BLOCK_BYTES + length - 1]) for at in range(0, len(text) - length + 1, BLOCK_BYTES)]
    found, first = [], 0
    while first < len(pieces):
        last, size = first, 0
        while last < len(pieces) and (last == first or size + len(pieces[last][2]) <= 2 * BLOCK_BYTES):
            size += len(pieces[last][2])
            last += 1
        block = pieces[first:last]
        prints = Fingerprints(b"".join(p[2] for p in block))
        ends = np.cumsum([len(p[2]) for p in block])
        at = np.arange(size - short + 1)
        token = prints.of(at, at + short)
        least = _sliding_least(token, slack + 1)
        inside = np.ones(len(least), bool)
        for end in ends[:-1]:
            inside[max(end - length + 1, 0):end] = False
        new = (least[1:] != least[:-1]) | (token[:len(least) - 1] == least[:-1]) | (inside[1:] != inside[:-1])
        start = np.concatenate(([0], np.flatnonzero(new) + 1))
        stop = np.append(start[1:], len(least))
        start, stop = start[inside[start]], stop[inside[start]]
        piece = np.searchsorted(ends, start, "right")
        offset = np.array([p[1] for p in block]) - np.concatenate(([0], ends[:-1]))
        found.append(pd.DataFrame({
            "text": np.array([p[0] for p in block])[piece], "start": (start + offset[piece]).astype(np.int32),
            "strings": (stop - start).astype(np.int16), "lead": least[start].view(np.int64),
            "span": prints.of(start, stop - 1 + length).view(np.int64),
        }))
        first = last
    return pd.concat(found) if found else pd.DataFrame({"text": [], "start": [], "strings": [], "lead": [], "span": []})


def _suffix_rows(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in thrifty(batches):
            for at in range(0, len(batch), 1000):
                keys = batch["text_key"].to_numpy()[at:at + 1000]
                out = chosen_suffixes(list(batch["bytes"][at:at + 1000]), length)
                out.insert(0, "text_key", keys[out.pop("text").to_numpy(np.int64)])
                yield out

    return run


def _string_rows(length: int):
    """Both halves' fingerprints for each string that holds an open suffix."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in thrifty(batches):
            for key, data, spans in zip(batch["text_key"], batch["bytes"], batch["spans"], strict=True):
                for at in range(0, len(spans), 2000):
                    some = [(s >> 32, s & 0xFFFFFFFF) for s in spans[at:at + 2000].tolist()]
                    cuts = [data[s:s + n + length - 1] for s, n in some]
                    prints = Fingerprints(b"".join(cuts))
                    begin = np.cumsum([0, *map(len, cuts[:-1])])
                    start = np.concatenate([np.arange(b, b + n) for b, (_, n) in zip(begin, some, strict=True)])
                    where = np.concatenate([np.arange(s, s + n) for s, n in some])
                    half = start + length // 2
                    yield pd.DataFrame({"text_key": key, "start": where.astype(np.int32), "strings": np.int16(1),
                                        "lead": prints.of(start, half).view(np.int64),
                                        "span": prints.of(half, start + length).view(np.int64)})

    return run


ORDER = ["lead", "span", "text_key", "start"]
SUFFIXES = "text_key bigint, start int, strings smallint, lead bigint, span bigint"


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the number of leading tokens shared with the rows before and after; -1 across the bucket's edge."""

    def marked(rows: pd.DataFrame, first: bool, last: bool) -> pd.DataFrame:
        lead, span = rows["lead"].to_numpy(), rows["span"].to_numpy()
        same = (lead[1:] == lead[:-1]).astype(np.int8)
        same += same * (span[1:] == span[:-1])
        rows = rows.assign(before=np.concatenate((np.array([-1], np.int8), same)),
                           after=np.concatenate((same, np.array([-1], np.int8))))
        rows = rows.iloc[0 if first else 1:len(rows) if last else -1]
        return rows[(rows["before"] != 0) | (rows["after"] != 0)]

    held = pd.DataFrame()
    first = True
    for batch in batches:
        if len(batch):
            held = pd.concat([held, batch])
            if len(held) > 2:
                yield marked(held, first, False)
                held, first = held.iloc[-2:], False
    if len(held):
        yield marked(held, first, True)


def packed(start: str, other: str) -> Column:
    """Two columns in one number, ``start`` in the upper half: lists of numbers stay compact in Python."""
    return F.shiftleft(F.col(start).cast("bigint"), 32) + F.col(other)


def shared_tokens(suffixes: DataFrame, purpose: str) -> DataFrame:
    """Sort suffixes and keep those that share leading tokens with a neighbour (``before``, ``after``: 0 to 2)."""
    ranged = suffixes.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    rows = written(ranged.mapInPandas(_compare_neighbours, f"{SUFFIXES}, before tinyint, after tinyint"), purpose)
    edge = rows.filter("before < 0 or after < 0")  # two rows a bucket at most
    order = Window.orderBy(*ORDER)

    def shared(neighbour) -> Column:
        lead, span = neighbour("lead").over(order), neighbour("span").over(order)
        return F.when((lead == F.col("lead")) & (span == F.col("span")), 2).when(lead == F.col("lead"), 1).otherwise(0).cast("tinyint")

    edge = edge.withColumns({"lower": shared(F.lag), "upper": shared(F.lead)})
    edge = edge.withColumns({"before": F.greatest("before", "lower"), "after": F.greatest("after", "upper")}).drop("lower", "upper")
    return rows.filter("before >= 0 and after >= 0").unionByName(edge)


def _gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge each text's repeated ranges; return what lies before, between and behind them."""
    for batch in thrifty(batches):
        out = []
        for key, ranges in zip(batch["text_key"], batch["ranges"], strict=True):
            ranges = np.sort(ranges)
            start, end = ranges >> 32, np.maximum.accumulate(ranges & 0xFFFFFFFF)
            before = np.concatenate(([0], end[:-1]))
            new = start > before
            new[0] = True
            size = (start - before)[new]
            gaps = [{"start": a + 1, "size": n} for a, n in zip(before[new].tolist(), size.tolist(), strict=True)]
            last = int(end[-1])
            out.append((key, [*gaps, {"start": last + 1, "size": 2**31 - 1}], last - int(size.sum()), len(gaps)))
        yield pd.DataFrame(out, columns=["text_key", "gaps", "n_removed", "n_spans"])


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where texts hold strings of ``length`` bytes that start anywhere else too.

    ``texts`` has ``text_key`` (bigint, equal for equal texts only) and
    ``bytes``. Returns a row for each distinct text with such strings:
    ``text_key``, ``gaps`` (start from 1 and size of what remains),
    ``n_removed`` and ``n_spans``.
    """
    suffixes = written(in_small_batches(texts).mapInPandas(_suffix_rows(length), SUFFIXES), "passages-suffixes")
    rows = shared_tokens(suffixes, "passages-shared")
    whole = rows.filter("before = 2 or after = 2")

    part = rows.filter("before = 1 or after = 1").select("text_key", "start", "strings").distinct()
    spans = part.groupBy("text_key").agg(F.collect_list(packed("start", "strings")).alias("spans"))
    near = marked_in_bitmap(texts, "text_key", key_bitmap(part, "text_key"), "maybe").filter("maybe").select("text_key", "bytes")
    strings = near.join(spans, "text_key").dropDuplicates(["text_key"]).mapInPandas(_string_rows(length), SUFFIXES)
    single = shared_tokens(strings, "passages-strings").filter("before = 2 or after = 2")

    ranges = whole.unionByName(single).select("text_key", "start", (F.col("start") + F.col("strings") - 1 + length).alias("stop"))
    ranges = ranges.distinct().groupBy("text_key").agg(F.collect_list(packed("start", "stop")).alias("ranges"))
    gaps = "text_key bigint, gaps array<struct<start: int, size: int>>, n_removed bigint, n_spans bigint"
    return written(ranges.mapInPandas(_gaps, gaps), "passages-ranges")


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove repeated passages from the ``text`` of ``docs``, in all their places.

    Every byte covered by a string of ``length`` bytes that also starts
    anywhere else in the table (the same text included) goes; overlaps count.
    Adds ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` and keeps
    all other columns. A null text counts as empty; texts shorter than
    ``length`` stay as they are. Repeated rows repeat each other, so a repeated
    row of at least ``length`` bytes keeps nothing. An empty table gives an empty result.
    """
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    ranges = repeated_ranges(docs.filter(F.octet_length("text") >= length).select(F.xxhash64("text").alias("text_key"), whole.alias("bytes")), length)
    marked = marked_in_bitmap(keyed, "__text_key", key_bitmap(ranges, "text_key"), "__maybe")
    same = marked.filter("not __maybe").withColumns({"kept": whole, "n_removed": F.lit(0).cast("bigint"), "n_spans": F.lit(0).cast("bigint")})
    found = ranges.select(F.col("text_key").alias("__text_key"), F.col("gaps").alias("__gaps"), "n_removed", "n_spans")
    cut = marked.filter("__maybe").drop("n_removed", "n_spans", "kept").join(found, "__text_key", "left")
    remaining = F.aggregate("__gaps", F.lit(b""), lambda out, g: F.concat(out, F.substring(whole, g["start"], g["size"])))
    cut = cut.withColumns({"kept": F.coalesce(remaining, whole), "n_removed": F.coalesce("n_removed", F.lit(0)),
                           "n_spans": F.coalesce("n_spans", F.lit(0))}).drop("__gaps")
    return same.unionByName(cut).drop("__text_key", "__maybe")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document in a table folder without its repeated passages, as a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = without_repeated_passages(docs)
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"), (F.col("n_removed") > 0).alias("has_repeats"))
