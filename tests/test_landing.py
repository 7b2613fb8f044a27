"""Merges, partitioned landing and quarantine keep their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterlens import jobs
from rosterlens.plans import audit as A
from rosterlens.plans import landing as G
from rosterlens.plans.inputs import AuditInputs
from rosterlens.schemas import CATALOGUE
from rosterlens.sources.tables import Tables
from tests.rows import catalogue, subject


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_timetable_merge_is_idempotent_and_order_free(spark, data_dir):
    tt = Tables(spark, f"{data_dir}/odd").timetable
    whole = G.merge_timetable(None, tt)
    first, second = tt.filter(F.col("event_id") % 2 == 0), tt.filter(F.col("event_id") % 2 == 1)
    late_first = tt.orderBy(F.col("fetched_at").desc())
    _same(G.merge_timetable(whole, tt), whole)
    _same(G.merge_timetable(G.merge_timetable(None, second), first), whole)
    _same(G.merge_timetable(None, late_first.repartition(7)), whole)
    assert whole.count() == tt.select("event_id").distinct().count()


def test_catalogue_merge_sets_aside_null_keys(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = catalogue(spark, subject(exercise_load="1", fetched_at=old), subject(exercise_load="2", fetched_at=new),
                     subject(exercise_load="2", fetched_at=new), subject(semester=None))
    merged = G.merge_catalogue(None, rows).collect()
    assert [(r["semester"], r["exercise_load"]) for r in merged] == [("ZS", "2")]
    assert G.rejected_catalogue_rows(rows).count() == 1


def test_landing_overwrites_only_partitions_present(spark, data_dir, scratch):
    cat = Tables(spark, f"{data_dir}/sf0.001").catalogue
    path = f"{scratch}/landed"
    G.land_partitioned(cat, path)
    row = cat.filter(F.col("department") == "KVP").limit(1).collect()[0]
    same_partition = (F.col("department") == row["department"]) & (F.col("year") == row["year"])
    G.land_partitioned(spark.createDataFrame([row], cat.schema), path)
    back = spark.read.schema(CATALOGUE).parquet(path)
    assert back.filter(same_partition).count() == 1
    _same(back.filter(~same_partition).select(*cat.columns), cat.filter(~same_partition))


def test_landing_keeps_empty_and_null_departments_apart(spark, scratch):
    rows = catalogue(spark, subject(department=""), subject(department=None), subject(department="KVP"))
    G.land_partitioned(rows, f"{scratch}/landed")
    _same(spark.read.parquet(f"{scratch}/landed").select(*rows.columns), rows)


def test_quarantine_holds_rows_with_bad_tokens_unchanged(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    counts = {(r[0], r[1]): r[2] for r in jobs.feed_quality_report(spark, folder, quarantine=scratch).collect()}
    side = spark.read.parquet(f"{scratch}/timetable")
    assert side.count() == counts[("timetable", "bad_id_token")]
    assert side.exceptAll(Tables(spark, folder).timetable).count() == 0
    assert spark.read.parquet(f"{scratch}/catalogue").count() == counts[("catalogue", "bad_id_token")]


def test_reports_do_not_depend_on_row_order_or_partitioning(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    plain = AuditInputs(t.catalogue, t.timetable, t.teacher_codebook)
    shuffled = AuditInputs(t.catalogue.orderBy(F.rand(1)).repartition(5), t.timetable.orderBy(F.rand(2))
                           .repartition(3), t.teacher_codebook.repartition(2))
    _same(A.findings_table(plain), A.findings_table(shuffled))
    _same(plain.syllabus, shuffled.syllabus)


def test_partition_counts_sum_to_the_input(spark, data_dir, scratch):
    counts = jobs.land_snapshot_tables(spark, f"{data_dir}/odd", output=scratch)
    t = Tables(spark, f"{data_dir}/odd")
    sums = {r[0]: r[1] for r in counts.groupBy("table_name").agg(F.sum("rows")).collect()}
    assert sums == {"catalogue": t.catalogue.count(), "timetable": t.timetable.count()}
    for name in sums:
        assert spark.read.parquet(f"{scratch}/{name}").count() == sums[name]


def test_batches_conform_to_the_base_types(spark):
    from pyspark.sql import types as T

    base = spark.createDataFrame([(1, "a", 2.5)], "id bigint, name string, share double")
    # A made-up text batch as a delimited feed delivers it: empty numbers, a junk number, a missing column.
    batch = spark.createDataFrame([("2", "b"), ("", ""), ("x", None)], "id string, name string")
    with pytest.raises(Exception, match="column id can't take the value x"):
        G.conform_append(base, batch).collect()
    with pytest.raises(ValueError, match="no column room"):
        G.conform_append(base, batch.withColumnRenamed("name", "room"))
    assert [r["id"] for r in batch.filter(G.unreadable(base.schema, batch)).collect()] == ["x"]
    batch = spark.createDataFrame([("2", "b"), ("", ""), (None, None)], "id string, name string")
    assert G.mismatched_columns(base.schema, batch.schema) == {"bigint": ["id"]}
    out = G.conform_append(base, batch).collect()
    assert [tuple(r) for r in out] == [(1, "a", 2.5), (2, "b", None), (None, "", None), (None, None, None)]
    assert isinstance(G.conform_append(base, batch).schema["id"].dataType, T.LongType)
    assert [r["name"] for r in G.null_out(batch, ["name"]).collect()] == ["b", None, None]


def test_scalar_to_list_and_dated_events(spark):
    from rosterlens.functions import dated, scalar_to_list

    df = spark.createDataFrame([(7, "2.10.2024"), (None, ""), (8, None)], "v bigint, d string")
    got = df.select(scalar_to_list("v").alias("l"), dated("d").alias("x")).collect()
    assert [(r["l"], r["x"]) for r in got] == [([7], True), (None, False), ([8], False)]
