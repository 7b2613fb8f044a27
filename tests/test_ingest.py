"""Feed CSV round trips keep text exactly; header mismatches fail."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.sources.csvfeeds import land, read_feed_csv, write_feed_csv

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("note", T.StringType()),
])


def test_round_trip_keeps_empty_null_zeros_and_separators(spark, scratch):
    # Made-up feed rows with separators, quotes and a line break inside fields.
    rows = [(1, "007", ""), (2, " x ", None), (3, "A;B", 'say "hi"\nnext line'), (None, "", "ř")]
    df = spark.createDataFrame(rows, SCHEMA)
    write_feed_csv(df.repartition(2), f"{scratch}/feed")
    back = read_feed_csv(spark, f"{scratch}/feed", SCHEMA)
    assert sorted(back.collect(), key=lambda r: r["code"]) == sorted(df.collect(), key=lambda r: r["code"])


def test_header_mismatch_between_files_fails(spark, scratch):
    folder = scratch.replace("file:", "", 1)
    os.makedirs(folder)
    # Two made-up exports whose headers disagree in column order.
    open(f"{folder}/a.csv", "w").write('id;code;note\n1;"a";"b"\n')
    open(f"{folder}/b.csv", "w").write('code;id;note\n"a";1;"b"\n')
    with pytest.raises(Exception):
        read_feed_csv(spark, scratch, SCHEMA).collect()


def test_header_that_differs_in_case_only_fails(spark, scratch):
    folder = scratch.replace("file:", "", 1)
    os.makedirs(folder)
    open(f"{folder}/a.csv", "w").write('id;Code;note\n1;"a";"b"\n')  # a made-up export
    with pytest.raises(Exception, match="header"):
        land(spark, read_feed_csv(spark, scratch, SCHEMA), f"{scratch}-landed")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_file_is_read_in_pieces_and_keeps_every_record(spark, scratch, line_end):
    folder = scratch.replace("file:", "", 1)
    os.makedirs(folder)
    # Made-up feed rows; every third note holds line breaks, quotes and separators, and one is longer than several pieces.
    notes = ["", None, 'say "hi";\n\n"next"; line\n'] * 1000
    notes[1500] = "long\n" * 2000
    rows = [(i, f"0{i}", note) for i, note in enumerate(notes)]
    text = ["" if note is None else '"' + note.replace('"', '""') + '"' for note in notes]
    lines = ["id;code;note", *(f"{i};{code};{t}" for (i, code, _), t in zip(rows, text, strict=True))]
    with open(f"{folder}/large.csv", "w", newline="") as file:
        file.write("".join(line + line_end for line in lines))
    with open(f"{folder}/small.csv", "w", newline="") as file:
        file.write(f'id;code;note{line_end}-1;"x";"a\nb"{line_end}')
    back = read_feed_csv(spark, scratch, SCHEMA, piece_bytes=4000)
    per_task = back.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 10 and max(n for _, n in per_task) < 400
    assert sorted(map(tuple, back.collect())) == [(-1, "x", "a\nb"), *rows]


def test_large_file_with_another_header_fails(spark, scratch):
    folder = scratch.replace("file:", "", 1)
    os.makedirs(folder)
    open(f"{folder}/a.csv", "w").write("id;Code;note\n" + '1;"a";"b"\n' * 100)  # a made-up export
    with pytest.raises(ValueError, match="header"):
        read_feed_csv(spark, scratch, SCHEMA, piece_bytes=100)
