"""The explicit table schemas agree with the landed Parquet files, name by name and type by type."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from rosterlens.schemas import TABLES

ARROW_TO_SPARK = {"string": "string", "large_string": "string", "int64": "bigint"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("table", sorted(TABLES))
def test_schema_matches_the_files(data_dir, folder, table):
    path = os.path.join(data_dir, folder, f"{table}.parquet")
    if not os.path.exists(path):
        pytest.skip(f"{table} absent in {folder}")
    arrow = pq.read_schema(path)
    expected = [(f.name, f.dataType.simpleString()) for f in TABLES[table].fields]
    found = []
    for field in arrow:
        kind = str(field.type)
        found.append((field.name, "timestamp" if kind.startswith("timestamp") else ARROW_TO_SPARK.get(kind, kind)))
    assert found == expected
