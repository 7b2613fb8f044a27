"""Build small typed frames for tests: unspecified columns are null.

All departments, codes, teachers and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from rosterlens.schemas import CATALOGUE, TEACHER_CODEBOOK, TIMETABLE

T0 = dt.datetime(2024, 9, 1, 8, 0, 0)


def frame(spark, schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def subject(**kw) -> dict:
    row = {"department": "KX", "code": "ALG", "year": "2024", "semester": "ZS", "title": "Algebra",
           "fetched_at": T0}
    row.update(kw)
    return row


def event(**kw) -> dict:
    row = {"event_id": 1, "department": "KX", "code": "ALG", "year": "2024", "event_type": "Př",
           "date_from": "2.10.2024", "date_to": "2.10.2024", "time_from": "08:00", "time_to": "09:40",
           "source_feed": "department", "fetched_at": T0}
    row.update(kw)
    return row


def catalogue(spark, *rows):
    return frame(spark, CATALOGUE, list(rows))


def timetable(spark, *rows):
    return frame(spark, TIMETABLE, list(rows))


def codebook(spark, *pairs):
    return frame(spark, TEACHER_CODEBOOK, [{"teacher_id": i, "name": n, "employed": "A"} for i, n in pairs])
