"""Read a folder of spreadsheet workbook exports (first sheet of each) as text rows.

Files are listed and split by Spark's ``binaryFile`` source, so each task
parses only the workbooks of its own file split; cells are matched to the
wanted columns by the header's names, not by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterlens.reports.xlsx import first_sheet_rows

#: Rows that a task holds at once, whatever the number and size of its workbooks.
ROWS_AT_ONCE = 10_000


def read_workbooks(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """One text row per data row of every workbook's first sheet; empty cells are null."""
    columns, rows_at_once = list(columns), ROWS_AT_ONCE
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )

    def parse(batches):
        import pandas as pd

        for pdf in batches:
            for content in pdf["content"]:
                rows = first_sheet_rows(bytes(content))
                index = {name: i for i, name in enumerate(next(rows, ())) if name is not None}
                picks = [index.get(c) for c in columns]
                for some in batched(rows, rows_at_once):
                    out = [[row[i] if i is not None and i < len(row) else None for i in picks] for row in some]
                    yield pd.DataFrame(out, columns=columns, dtype=object)

    return files.mapInPandas(parse, schema)
