"""Delimited feed exports: read with an explicit schema, write without losing text.

The feed sends ``;``-separated UTF-8 CSV with a header.  Empty text arrives
as a quoted empty field and null as an unquoted empty field; both must
survive, as must leading zeros, white space and notes holding separators,
quotes or newlines.  Spark's CSV source reads both empties as null by
default, so the reader names an unused sentinel as the null marker: an
unquoted empty field still becomes null and a quoted one stays ``""``.
Headers are checked against the schema, so files whose columns differ in
order or spelling fail the scan instead of being aligned by position.

As fields may hold line breaks, Spark's CSV source reads a file in one task.
A large file is therefore read as lines, in pieces: a line with an odd number
of quotes opens or closes a field that goes on over a line break, so counting
them tells where each piece's first record begins.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_SENTINEL = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Larger files are read in pieces of this many bytes.
PIECE_BYTES = 64 << 20


def read_feed_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                  sep: str = ";", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per CSV record, typed by ``schema``; no inference, no trimming.

    The rows belong to a session of their own in which names are
    case-sensitive, so a header that differs in case only fails as well.
    Files of more than ``piece_bytes`` are read by several tasks. In them a
    field that holds quotes must be quoted itself.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    paths = list(paths) if not isinstance(paths, str) else paths
    options = {
        "sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "nullValue": NULL_SENTINEL,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT, "mode": "FAILFAST",
    }
    rows = exact.read.schema(schema).options(header=True, encoding="UTF-8", enforceSchema=False, **options).csv(paths)
    records = _large_file_records(spark, paths, schema.names, sep, piece_bytes)
    if records is None:
        return rows
    parsed = records.select(F.from_csv("value", schema.toDDL(), {**options, "lineSep": "\n"}).alias("record")).select("record.*")
    return rows.filter(F.col("_metadata.file_size") <= piece_bytes).unionByName(parsed)


def _large_file_records(spark: SparkSession, paths: str | list[str], names: list[str], sep: str, piece_bytes: int) -> DataFrame | None:
    """The records of files larger than ``piece_bytes`` as text, without headers; None if no file is."""
    pieces = spark.newSession()  # these settings cut a file at the same places in every scan
    pieces.conf.set("spark.sql.files.maxPartitionBytes", str(piece_bytes))
    pieces.conf.set("spark.sql.files.minPartitionNum", "1")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    lines = pieces.read.text(paths, lineSep="\n").filter(F.col("_metadata.file_size") > piece_bytes).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), (quotes % 2 == 1).alias("odd"), "value")

    counts = sorted(lines.groupBy("file", "start").agg(F.count_if("odd")).collect())
    if not counts:
        return None
    inside = {}  # whether a piece begins within a quoted field
    for file, rows in groupby(counts, lambda row: row[0]):
        quoted = False
        for _, start, odd in rows:
            inside[file, start] = quoted
            quoted ^= odd % 2 == 1

    wanted = sorted({start for (_, start), quoted in inside.items() if quoted or start == 0})
    found = {(file, start): (text, closed) for file, start, text, closed in
             lines.filter(F.col("start").isin(wanted)).mapInArrow(_beginnings(inside), "file bigint, start bigint, text string, closed boolean").collect()}
    returns = set()  # files whose lines end with a carriage return too
    for (file, start), (header, _) in found.items():
        if start == 0:
            if next(csv.reader([header.removeprefix("\ufeff").removesuffix("\r")], delimiter=sep), []) != names:
                raise ValueError(f"CSV header {header!r} differs from the columns {names}")
            if header.endswith("\r"):
                returns.add(file)
    rest: dict[tuple[int, int], list[str]] = {}  # what follows a piece up to the end of its last record
    for piece, following in reversed(list(pairwise(inside))):
        if piece[0] == following[0] and inside[following]:
            text, closed = found[following]
            rest[piece] = [text] if closed else [text, *rest.get(following, [])]
    return lines.mapInArrow(_records(inside, rest, returns), "value string").filter("value != ''")


def _by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], Iterator[tuple[np.ndarray, pa.Array]]]]:
    """For each piece of a file: its name, and its lines with their marks for an odd number of quotes."""

    def runs():
        for batch in batches:
            file, start, odd = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("file", "start", "odd"))
            new = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
            for a, b in pairwise([0, *new.tolist(), len(file)]):
                if a < b:
                    yield (int(file[a]), int(start[a])), odd[a:b], batch.column("value").slice(a, b - a)

    for piece, own in groupby(runs(), lambda run: run[0]):
        yield piece, ((odd, values) for _, odd, values in own)


def _beginnings(inside: dict[tuple[int, int], bool]):
    """A file's first line; of a piece that begins within a quoted field, the lines up to that record's end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, runs in _by_piece(batches):
            text, closed = [], False
            if piece[1] == 0:
                text = next(runs)[1].slice(0, 1).to_pylist()
            elif inside[piece]:
                for odd, values in runs:
                    ends = np.flatnonzero(odd)[:1]
                    text += values.slice(0, ends[0] + 1 if len(ends) else len(odd)).to_pylist()
                    if closed := len(ends) > 0:
                        break
            else:
                continue
            yield pa.RecordBatch.from_pydict({"file": [piece[0]], "start": [piece[1]], "text": ["\n".join(text)], "closed": [closed]})

    return run


def _records(inside: dict[tuple[int, int], bool], rest: dict[tuple[int, int], list[str]], returns: set[int]):
    """The records that begin in each piece, whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, runs in _by_piece(batches):

            def ended(texts: pa.Array, strip: bool = piece[0] in returns) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pc.replace_substring_regex(texts, r"\r\z", "") if strip else texts], ["value"])

            quoted = inside[piece]
            held = None if quoted else []  # None: in the last record of an earlier piece
            header = piece[1] == 0
            for odd, values in runs:
                after = (np.cumsum(odd) + quoted) % 2 == 1
                broken = after | (after ^ odd)  # the line begins or ends within a quoted field
                quoted = bool(after[-1])
                single = ~broken
                if header:
                    single[0] = header = False
                yield ended(values.filter(pa.array(single)))
                joined = []
                for line, goes_on in zip(values.filter(pa.array(broken)).to_pylist(), after[broken].tolist(), strict=True):
                    if held is not None:
                        held.append(line)
                    if not goes_on:
                        joined += ["\n".join(held)] if held else []
                        held = []
                yield ended(pa.array(joined, pa.string()))
            if held:
                yield ended(pa.array(["\n".join([*held, *rest.get(piece, [])])], pa.string()))

    return run


def write_feed_csv(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists") -> None:
    """Write rows as feed-style CSV: header, empty text quoted, null left unquoted, text untrimmed."""
    (df.write.mode(mode)
     .option("header", True)
     .option("sep", sep)
     .option("quote", '"')
     .option("escape", '"')
     .option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def land(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a landed table as Parquet and return it read back from storage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


CODEBOOK_CSV_SCHEMA = T.StructType([
    T.StructField("teacher_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("home_department", T.StringType()),
    T.StructField("employed", T.StringType()),
])


def teacher_labels(codebook: DataFrame) -> DataFrame:
    """Codebook id, name as stored, and ``name (id)`` label (null name, null label)."""
    return codebook.select(
        "teacher_id", "name",
        F.concat(F.col("name"), F.lit(" ("), F.col("teacher_id").cast("string"), F.lit(")")).alias("label"),
    )
