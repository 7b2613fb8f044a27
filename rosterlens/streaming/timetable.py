"""Structured Streaming jobs over the timetable feed as it is fetched.

Each job reads fetched timetable files as a stream, keeps its progress in a
checkpoint folder, and writes results so that a replayed micro-
batch overwrites exactly what it wrote before.  Stopping and restarting at
any point therefore neither loses nor repeats rows.

* :func:`start_upsert` keeps the current version of every event (latest
  ``fetched_at``, ties to the department feed) in the state store and
  writes the versions each micro-batch changes.
* :func:`start_unlisted_alerts` raises an alert, once, for each off-syllabus
  assignment as rows arrive (stream-static joins with the syllabus).
* :func:`start_department_counts` maintains counts of current, non-cancelled
  events per department, year and type from the changes of each event; the
  changes written so far tell which version of an event is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rosterlens.functions import contains, with_parsed_ids
from rosterlens.plans.inputs import ASSIGNMENT_COLUMNS, teacher_names
from rosterlens.plans.landing import latest_timetable
from rosterlens.plans.rules import UNLISTED_KEY
from rosterlens.schemas import ROLES, TIMETABLE


def read_timetable_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetched timetable files at ``path`` (a folder of part files or one file) as a stream, in file order."""
    reader = spark.readStream.schema(TIMETABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # as a pattern, since a stream takes a single file by a pattern only
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _batch_writer(path: str):
    """foreachBatch sink writing each micro-batch to its own folder, replay-safe."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


# --------------------------------------------------------------------- upsert

def start_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest version of each event; write the versions each micro-batch changes.

    The per-event maximum lives in the checkpointed state store, so a late
    older row never replaces a newer one however late it arrives.
    """
    ordered = F.struct(
        F.col("fetched_at").alias("__at"),
        (F.col("source_feed") == "department").alias("__dept"),
        *[F.col(c).alias(c) for c in stream.columns],
    )
    latest = stream.groupBy("event_id").agg(F.max(ordered).alias("__best")).select(
        *[F.col("__best")[c].alias(c) for c in stream.columns]
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(_batch_writer(table)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_timetable(spark: SparkSession, table: str) -> DataFrame:
    """The current timetable: for each event, the newest version written by the upsert stream."""
    versions = spark.read.schema(TIMETABLE).parquet(f"{table}/batch=*")
    return latest_timetable(versions)


def snapshot_current(spark: SparkSession, table: str, snapshot: str) -> DataFrame:
    """Write the current timetable (one row per event) as a table of its own and return it.

    ``snapshot`` must be a new folder; the versions the stream wrote stay
    as they are, so a later run can snapshot again after more batches.
    """
    current_timetable(spark, table).write.mode("errorifexists").parquet(snapshot)
    return spark.read.schema(TIMETABLE).parquet(snapshot)


# --------------------------------------------------------------------- alerts

ALERT_COLUMNS = ["report", *UNLISTED_KEY, "syllabus_department", "teacher_name"]


def unlisted_alerts(stream: DataFrame, syllabus: DataFrame, codebook: DataFrame) -> DataFrame:
    """Off-syllabus alerts from arriving timetable rows (the three report rules, default options)."""
    types = [r.event_type for r in ROLES]
    parsed = with_parsed_ids(
        stream.filter(F.col("event_type").isin(types)).select(*ASSIGNMENT_COLUMNS, "teacher_ids"), ["teacher_ids"]
    )
    asg = parsed.select(*ASSIGNMENT_COLUMNS, F.explode_outer("teacher_ids").alias("teacher_id"))
    syl = syllabus.select(
        F.col("department").alias("syllabus_department"), F.col("code").alias("__s_code"),
        F.col("year").alias("__s_year"), *[r.ids for r in ROLES],
    )
    known = syllabus.select(F.col("code").alias("__k_code"), F.col("year").alias("__k_year")).distinct() \
        .withColumn("__known", F.lit(True))
    matched = asg.join(
        syl,
        (F.col("department") == F.col("syllabus_department")) & (F.col("code") == F.col("__s_code"))
        & (F.col("year") == F.col("__s_year")),
        "left",
    ).join(known, (F.col("code") == F.col("__k_code")) & (F.col("year") == F.col("__k_year")), "left")
    roster = F.coalesce(*[F.when(F.col("event_type") == r.event_type, F.col(r.ids)) for r in ROLES])
    report = F.coalesce(*[F.when(F.col("event_type") == r.event_type, F.lit(r.unlisted_report)) for r in ROLES])
    keep = F.col("syllabus_department").isNotNull() | F.col("__known").isNull()
    offending = F.col("teacher_id").isNull() | ~contains(roster, "teacher_id")
    alerts = matched.filter(keep & offending).select(report.alias("report"), *UNLISTED_KEY, "syllabus_department")
    once = alerts.dropDuplicates(["report", *UNLISTED_KEY])
    return once.join(teacher_names(codebook), "teacher_id", "left").select(*ALERT_COLUMNS)


def start_unlisted_alerts(alerts: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append alerts to a Parquet alert table through the exactly-once file sink."""
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", table) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -------------------------------------------------------------- live counts

COUNT_GROUP = ["department", "year", "event_type"]
_VERSION = ["event_id", "fetched_at", "source_feed", *COUNT_GROUP, "cancelled"]
#: A version that became an event's current one, and the version whose place it took.
CHANGE_SCHEMA = T.StructType([TIMETABLE[c] for c in _VERSION] + [T.StructField("before", T.StructType([TIMETABLE[c] for c in _VERSION]))])


def department_count_changes(stream: DataFrame) -> DataFrame:
    """What the counts need to know of each arriving version."""
    return stream.select(*_VERSION)


def _newer(versions: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The versions that become current with a micro-batch, by comparison with those that earlier ones wrote."""
    newest = latest_timetable(versions)
    if batch_id == 0:
        return newest.withColumn("before", F.lit(None).cast(CHANGE_SCHEMA["before"].dataType))
    written = versions.sparkSession.read.schema(T.StructType([*CHANGE_SCHEMA, T.StructField("batch", T.LongType())])).parquet(table)
    touched = versions.select(F.col("event_id").alias("__touched"))
    known = written.filter(F.col("batch") < batch_id).select(*_VERSION).join(touched, F.col("event_id").eqNullSafe(F.col("__touched")), "left_semi")
    before = latest_timetable(known).select(F.struct(*_VERSION).alias("before"))

    def rank(version: str) -> F.Column:
        own = [F.col(f"{version}{c}") for c in _VERSION]
        return F.struct(own[1], own[2] == "department", *own)

    return newest.join(before, F.col("event_id").eqNullSafe(F.col("before.event_id")), "left").filter(
        F.col("before").isNull() | (rank("") > rank("before.")))


def start_department_counts(changes: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Write, for each micro-batch, the events whose current version changed, with the version before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _newer(batch, table, batch_id).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = changes.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def department_event_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts: each change adds its version and takes the one before away; groups at zero are omitted."""
    def counted(version: str, n: int) -> F.Column:
        live = F.when(F.col(f"{version}cancelled").eqNullSafe("A"), 0).otherwise(n)
        return F.struct(*[F.col(f"{version}{c}").alias(c) for c in COUNT_GROUP], live.alias("change"))

    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{table}/batch=*")
    both = F.array_compact(F.array(counted("", 1), F.when(F.col("before").isNotNull(), counted("before.", -1))))
    return changes.select(F.inline(both)).groupBy(*COUNT_GROUP).agg(F.sum("change").cast("bigint").alias("events")).filter(
        F.col("events") > 0
    )
