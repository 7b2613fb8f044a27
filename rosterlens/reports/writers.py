"""Report sinks: CSV in a chosen encoding, and spreadsheet workbooks.

Every report is written exactly once per call, into a hidden staging folder
that is renamed into place when complete.  Row counts of Unicode reports are
collected with an ``Observation`` during the write itself.  Reports in a
narrower encoding are kept for a check of their characters, then written from
what was kept.  So no report is computed twice.
"""

from __future__ import annotations

import json
import re
import threading
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions import join_list
from rosterlens.reports.files import ROWS_MARKER, STAGING, Files
from rosterlens.reports.xlsx import SHEET_DATA_ROWS, WorkbookWriter

FORMATS = ("csv", "xlsx")
REPORT_ENCODING = "windows-1250"


def normalise_format(file_format: str) -> str:
    """'CSV', '.csv' and 'csv' all mean csv; anything but csv or xlsx is an error."""
    fmt = str(file_format).strip().lower()
    if fmt.startswith("."):
        fmt = fmt[1:]
    if fmt not in FORMATS:
        raise ValueError(f"unsupported report format {file_format!r}; use csv or xlsx")
    return fmt


def flatten_lists(df: DataFrame, separator: str = ",", drop: tuple[str, ...] = ("subject_key",)) -> DataFrame:
    """Turn every array column into text (list order, null elements as empty text).

    A null list stays null, so a CSV sink writes it as an empty field,
    distinct from a quoted empty text.  Internal key columns are dropped.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        if isinstance(f.dataType, T.ArrayType):
            cols.append(join_list(F.col(f"`{f.name}`"), separator).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def unencodable_pattern(encoding: str) -> str:
    """A regex matching any character the single-byte ``encoding`` cannot represent.

    The repertoire is taken from Python's codec for the encoding, so it is a
    rule, not a hand-copied table.
    """
    chars = sorted(set(bytes(range(256)).decode(encoding, errors="ignore")))
    ranges = []
    start = prev = None
    for ch in chars:
        cp = ord(ch)
        if start is None:
            start = prev = cp
        elif cp == prev + 1:
            prev = cp
        else:
            ranges.append((start, prev))
            start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    body = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges
    )
    return f"[^{body}]"


def _text_of_row(df: DataFrame) -> F.Column:
    texts = [F.col(f"`{f.name}`").cast("string") for f in df.schema.fields]
    return F.concat_ws("", *texts) if texts else F.lit("")


_CHARSET_LOCK = threading.Lock()
_CHARSET_USERS = {"count": 0, "previous": "false"}
_BUILT_IN_CHARSETS = {"utf8", "utf16", "utf16be", "utf16le", "utf32", "usascii", "iso88591"}


@contextmanager
def _java_charsets(spark: SparkSession, encoding: str):
    """Allow any Java charset in the CSV writer while at least one writer needs it.

    Reference-counted, so concurrent report writes neither race on the
    setting nor restore it while another write still plans with it.
    """
    if re.sub(r"[^a-z0-9]", "", encoding.lower()) in _BUILT_IN_CHARSETS:
        yield
        return
    with _CHARSET_LOCK:
        if _CHARSET_USERS["count"] == 0:
            _CHARSET_USERS["previous"] = spark.conf.get("spark.sql.legacy.javaCharsets", "false")
            spark.conf.set("spark.sql.legacy.javaCharsets", "true")
        _CHARSET_USERS["count"] += 1
    try:
        yield
    finally:
        with _CHARSET_LOCK:
            _CHARSET_USERS["count"] -= 1
            if _CHARSET_USERS["count"] == 0:
                spark.conf.set("spark.sql.legacy.javaCharsets", _CHARSET_USERS["previous"])


@dataclass
class Written:
    report: str
    path: str
    rows: int
    written: bool
    error: str | None = None


class ReportWriter:
    """Writes named reports below one output folder.

    ``suffix`` names the files ``<report>_<suffix>.<format>``; without it a
    report's folder is named after the report alone.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "csv",
                 suffix: str | None = None, encoding: str = REPORT_ENCODING):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.format = normalise_format(file_format)
        self.suffix = suffix
        self.encoding = encoding
        self.files = Files(spark)

    def relative_name(self, report: str) -> str:
        if self.suffix is None:
            return report
        return f"{report}_{self.suffix}.{self.format}"

    def path_of(self, report: str) -> str:
        return f"{self.folder}/{self.relative_name(report)}"

    # ----------------------------------------------------------- completeness
    def _kind(self) -> dict[str, str]:
        """How this writer's files are encoded; a report of another kind doesn't stand in for its own."""
        return {"format": self.format} | ({"encoding": self.encoding.lower()} if self.format == "csv" else {})

    def complete_rows(self, report: str) -> int | None:
        """Row count of a complete report of the same format and encoding in the folder, else None."""
        marker = json.loads(self.files.read_text(f"{self.path_of(report)}/{ROWS_MARKER}") or "{}")
        rows = marker.pop("rows", None)
        return rows if marker == self._kind() else None

    # ------------------------------------------------------------------ write
    def write(self, report: str, df: DataFrame, separator: str = ",") -> Written:
        flat = flatten_lists(df, separator)
        staging = self.files.staging_folder(self.folder, report)
        target = self.path_of(report)
        if self.format == "csv":
            rows, bad = self._write_csv(flat, staging)
            if bad:
                return Written(report, self.relative_name(report), rows, False,
                               f"report {report} holds characters {self.encoding} cannot encode")
        else:
            rows = self._write_xlsx(report, flat, staging)
        self.files.write_text(f"{staging}/{ROWS_MARKER}", json.dumps({"rows": rows} | self._kind()))
        if self.files.exists(target):
            self.files.quarantine(target, self.folder)
        self.files.mkdirs(self.folder)
        if not self.files.rename(staging, target):
            raise RuntimeError(f"could not move report {report} into {target}")
        return Written(report, self.relative_name(report), rows, True)

    def _write_csv(self, flat: DataFrame, staging: str) -> tuple[int, int]:
        """Write the rows unless some hold characters that the encoding lacks; returns the counts of all and of those."""
        if self.encoding.replace("-", "").lower() in ("utf8", "utf16", "utf32"):
            counted = Observation()
            self._save_csv(flat.observe(counted, F.count(F.lit(1)).alias("rows")), staging)
            return int(counted.get.get("rows", 0)), 0
        kept = flat.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            unencodable = _text_of_row(kept).rlike(unencodable_pattern(self.encoding))
            rows, bad = kept.agg(F.count(F.lit(1)), F.count_if(unencodable)).first()
            if not bad:
                self._save_csv(kept, staging)
            return rows, bad
        finally:
            kept.unpersist()

    def _save_csv(self, flat: DataFrame, staging: str) -> None:
        with _java_charsets(self.spark, self.encoding):
            (flat.write.mode("errorifexists")
             .option("header", True).option("sep", ";").option("quote", '"').option("escape", '"')
             .option("encoding", self.encoding)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .csv(staging))

    def _write_xlsx(self, report: str, flat: DataFrame, staging: str) -> int:
        manifest = materialise_workbooks(flat, staging, report, group="department")
        rows = manifest.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first()["rows"]
        if rows == 0:
            stream = _open_output(f"{staging}/{report}.xlsx")
            WorkbookWriter(stream, [f.name for f in flat.schema.fields]).close()
            stream.close()
        return int(rows)


# ------------------------------------------------------------------ workbooks

def _safe_name(value) -> str:
    if value is None:
        return "null-department"
    return re.sub(r"[^A-Za-z0-9_.-]", lambda m: f"%{ord(m.group(0)):04X}", str(value))


def _open_output(path: str):
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        path = re.sub(r"^file:/*", "/", path)
    if path.startswith("/"):
        return pafs.LocalFileSystem().open_output_stream(path)
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_output_stream(inner)


def _replace(src: str, dst: str) -> None:
    """Move a finished task-attempt file onto its final name (atomic on one file system)."""
    from pyarrow import fs as pafs

    src, dst = (re.sub(r"^file:/*", "/", p) if p.startswith("file:") else p for p in (src, dst))
    if src.startswith("/"):
        pafs.LocalFileSystem().move(src, dst)
    else:
        filesystem, inner_src = pafs.FileSystem.from_uri(src)
        filesystem.move(inner_src, pafs.FileSystem.from_uri(dst)[1])


def _make_dirs(path: str) -> None:
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        path = re.sub(r"^file:/*", "/", path)
    if path.startswith("/"):
        pafs.LocalFileSystem().create_dir(path, recursive=True)
    else:
        filesystem, inner = pafs.FileSystem.from_uri(path)
        filesystem.create_dir(inner, recursive=True)


def write_workbooks(df: DataFrame, folder: str, prefix: str, group: str = "department",
                    sheet_rows: int = SHEET_DATA_ROWS) -> DataFrame:
    """Write one workbook per value of ``group`` and return (group, rows, sheets, file).

    Rows are hash-partitioned by the group and sorted within partitions, so
    each workbook is produced by exactly one task, streaming its rows batch
    by batch.  A group above ``sheet_rows`` continues on further sheets.  A
    retried task rewrites the same file.
    """
    header = [f.name for f in df.schema.fields]
    # Whole numbers travel as text: beside a null, pandas would turn them into floats and lose digits.
    whole = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.IntegralType) and f.name != group}
    text = df.withColumns({header[i]: F.col(f"`{header[i]}`").cast("string") for i in whole}) if whole else df
    ordered = text.repartition(group).sortWithinPartitions(group)
    out_schema = T.StructType([
        T.StructField(group, T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("sheets", T.LongType()),
        T.StructField("file", T.StringType()),
    ])
    folder = folder.rstrip("/")

    def cell(number: str | None) -> int | str | None:
        """A number, or its text beyond the 2**53 that spreadsheets hold exactly."""
        return number if number is None or abs(int(number)) > 2**53 else int(number)

    def write_partition(batches):
        import pandas as pd
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = str(ctx.taskAttemptId()) if ctx else "0"

        current = None
        writer = None
        stream = None
        results = []

        def finish():
            if writer is not None:
                writer.close()
                stream.close()
                _replace(f"{folder}/.{file_name}.{attempt}", f"{folder}/{file_name}")
                results.append((current, writer.rows, writer.sheets, file_name))

        made = False
        for pdf in batches:
            if pdf.empty:
                continue
            if not made:
                _make_dirs(folder)
                made = True
            keys = pdf[group].tolist()
            start = 0
            for i in range(1, len(keys) + 1):
                if i == len(keys) or keys[i] != keys[start]:
                    key = keys[start]
                    if writer is None or key != current:
                        finish()
                        current = key
                        file_name = f"{prefix}_{_safe_name(key)}.xlsx"
                        stream = _open_output(f"{folder}/.{file_name}.{attempt}")
                        writer = WorkbookWriter(stream, header, sheet_rows)
                    chunk = pdf.iloc[start:i].astype(object).where(pdf.iloc[start:i].notna(), None)
                    writer.write_rows(
                        [cell(v) if i in whole else v for i, v in enumerate(row)] for row in chunk.itertuples(index=False, name=None)
                    )
                    start = i
        finish()
        yield pd.DataFrame(results, columns=[group, "rows", "sheets", "file"])

    return ordered.mapInPandas(write_partition, out_schema)


def materialise_workbooks(df: DataFrame, folder: str, prefix: str, group: str = "department",
                          sheet_rows: int = SHEET_DATA_ROWS) -> DataFrame:
    """Run :func:`write_workbooks` once and return its manifest, read back from the folder.

    The manifest is a hidden Parquet table beside the workbooks, so asking
    for the written counts again never rewrites a workbook.
    """
    manifest = f"{folder.rstrip('/')}/_manifest"
    write_workbooks(df, folder, prefix, group, sheet_rows).write.mode("errorifexists").parquet(manifest)
    return df.sparkSession.read.parquet(manifest)


__all__ = [
    "FORMATS", "REPORT_ENCODING", "ReportWriter", "Written", "flatten_lists",
    "materialise_workbooks", "normalise_format", "unencodable_pattern", "write_workbooks", "STAGING",
]
