"""Reports in reading order: sorted across their files, with a line number for each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions import subject_key
from rosterlens.reports.writers import ReportWriter
from rosterlens.schemas import UNLISTED_REPORTS


def reading_order(report: str) -> list[Column]:
    """By code and department in the off-syllabus reports, by subject key in the others."""
    if report in UNLISTED_REPORTS:
        return [F.col("code"), F.col("department")]
    return [subject_key(), F.col("department")]


def write_in_order(writer: ReportWriter, report: str, rows: DataFrame, separator: str, index: str) -> DataFrame:
    """Write a report whose files, taken by name, hold its lines in order; returns (report, line, department, code).

    Spark sorts ranges of the order in parallel and writes one file for each,
    so no task sees the whole report. Line numbers follow from the sizes of the
    ranges and are kept in the folder ``index``.
    """
    place = F.monotonically_increasing_id()
    ordered = rows.orderBy(*reading_order(report)).withColumn("__place", place).persist()
    try:
        writer.write(report, ordered.drop("__place"), separator)
        ordered.select("department", "code", "__place").write.mode("errorifexists").parquet(index)
    finally:
        ordered.unpersist()
    lines = rows.sparkSession.read.schema("department string, code string, __place bigint").parquet(index)
    lines = lines.withColumn("__range", F.shiftright("__place", 33))
    sizes = lines.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows"), F.min("__place").alias("__first"))
    earlier = F.sum("__rows").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(earlier, F.lit(0)) - F.col("__first") + 1
    starts = sizes.select("__range", shift.alias("__shift"))  # one row for each file of the report
    return lines.join(F.broadcast(starts), "__range").select(
        F.lit(report).alias("report"), (F.col("__place") + F.col("__shift")).alias("line"), "department", "code")
