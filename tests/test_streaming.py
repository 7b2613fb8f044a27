"""Streaming jobs: stop part way, restart on the same checkpoint, equal the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rosterlens import jobs
from rosterlens.plans import landing as G
from rosterlens.plans.inputs import syllabus
from rosterlens.plans.rules import unlisted_teachers
from rosterlens.schemas import ROLES
from rosterlens.sources.tables import Tables
from rosterlens.streaming import timetable as S
from tests.rows import T0, event, timetable

CHUNKS = 4


def _write_chunks(spark, timetable, folder, chunks):
    os.makedirs(folder, exist_ok=True)
    tagged = timetable.withColumn("__c", F.abs(F.hash("event_id", "fetched_at", "source_feed", "room")) % CHUNKS)
    for c in chunks:
        table = tagged.filter(F.col("__c") == c).drop("__c").toArrow()
        pq.write_table(table, os.path.join(folder, f"fetch-{c:03d}.parquet"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_survives_restart(spark, data_dir, scratch):
    tt = Tables(spark, f"{data_dir}/sf0.01").timetable
    src, out = scratch.replace("file:", "", 1) + "/src", scratch + "/out"
    _write_chunks(spark, tt, src, [0, 1])
    S.start_upsert(S.read_timetable_stream(spark, src, max_files_per_trigger=1), f"{out}/t", f"{out}/c") \
        .awaitTermination()
    _write_chunks(spark, tt, src, [2, 3])
    S.start_upsert(S.read_timetable_stream(spark, src, max_files_per_trigger=1), f"{out}/t", f"{out}/c") \
        .awaitTermination()
    S.start_upsert(S.read_timetable_stream(spark, src), f"{out}/t", f"{out}/c").awaitTermination()
    current = S.current_timetable(spark, f"{out}/t").select(*tt.columns)
    _same(current, G.latest_timetable(tt))


def test_alerts_and_counts_survive_restart(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/odd")
    tt = t.timetable
    src, out = scratch.replace("file:", "", 1) + "/src", scratch + "/out"
    syl = syllabus(t.catalogue)
    for chunks in ([0], [1, 2, 3]):
        _write_chunks(spark, tt, src, chunks)
        stream = S.read_timetable_stream(spark, src, max_files_per_trigger=1)
        S.start_unlisted_alerts(S.unlisted_alerts(stream, syl, t.teacher_codebook), f"{out}/a", f"{out}/ac") \
            .awaitTermination()
        stream = S.read_timetable_stream(spark, src, max_files_per_trigger=1)
        S.start_department_counts(S.department_count_changes(stream), f"{out}/n", f"{out}/nc").awaitTermination()
    alerts = spark.read.parquet(f"{out}/a").select(*S.ALERT_COLUMNS)
    names = t.teacher_codebook.select("teacher_id", F.col("name").alias("teacher_name"))
    expected = None
    for r in ROLES:
        part = unlisted_teachers(tt, syl, names, r).select(F.lit(r.unlisted_report).alias("report"), *S.ALERT_COLUMNS[1:])
        expected = part if expected is None else expected.unionByName(part)
    _same(alerts, expected)
    current = G.latest_timetable(tt)
    counts = current.filter(F.coalesce(F.col("cancelled") != "A", F.lit(True))).groupBy(*S.COUNT_GROUP).agg(
        F.count(F.lit(1)).alias("events"))
    _same(S.department_event_counts(spark, f"{out}/n"), counts)


def test_streams_read_tables_of_part_files(spark, data_dir, scratch):
    rows = Tables(spark, f"{data_dir}/sf0.001").timetable
    rows.repartition(3).write.parquet(f"{scratch}/in/timetable.parquet")
    current = jobs.streaming_timetable_upsert(spark, f"{scratch}/in", output=f"{scratch}/out")
    assert current.count() == rows.select("event_id").distinct().count()


def test_counts_follow_each_version_without_python_tasks(spark, scratch):
    later = T0 + dt.timedelta(days=1)
    fetches = [
        [event(event_id=1, department="KA"), event(event_id=2, department="KA"), event(event_id=3, department="KA", fetched_at=later)],
        [event(event_id=1, department="KB", fetched_at=later), event(event_id=2, department="KA", fetched_at=later, cancelled="A"), event(event_id=3, department="KB")],
        [event(event_id=2, department="KB", fetched_at=later + dt.timedelta(days=1))],
    ]
    for i, rows in enumerate(fetches):
        timetable(spark, *rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        changes = S.department_count_changes(S.read_timetable_stream(spark, f"{scratch}/in"))
        assert "Python" not in changes._jdf.queryExecution().toString() and "Pandas" not in changes._jdf.queryExecution().toString()
        S.start_department_counts(changes, f"{scratch}/n", f"{scratch}/c").awaitTermination()
        got = {r["department"]: r["events"] for r in S.department_event_counts(spark, f"{scratch}/n").collect()}
        assert got == [{"KA": 3}, {"KA": 1, "KB": 1}, {"KA": 1, "KB": 2}][i]
