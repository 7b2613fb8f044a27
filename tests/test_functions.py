"""Column functions: id-list parsing, rendering, names, academic year."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlens.functions import academic_year, join_list, parse_id_text, quoted_names


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_id_text("t")).collect()]


def test_id_text_parsing_edge_cases(spark):
    # Made-up id texts with junk tokens, tabs, trailing commas and overflows.
    texts = ["11, 12", "11,x", "x", "", None, "\t11, 12 ", "11,", "1.5", "99999999999999999999", "+7, -3"]
    assert _parse(spark, texts) == [
        [11, 12], [11, None], None, None, None, [11, 12], [11, None], None, None, [7, -3],
    ]


def test_control_characters_and_misplaced_signs_are_not_integers(spark):
    # Made-up tokens: a start-of-heading control, an escape, a sign in the middle, a lone sign.
    assert _parse(spark, ["\x017", "7\x1b, 8", "1-2", "+", "\u00a0-5\u2003"]) == [
        None, [None, 8], None, None, [-5],
    ]


def test_ids_differing_only_in_spacing_parse_equal(spark):
    assert len({tuple(x) for x in _parse(spark, ["11,12", " 11 ,\t12", "11, 12"])}) == 1


def test_join_list_renders_null_elements_as_empty_text(spark):
    df = spark.createDataFrame([([11, None, 12],), (None,)], "a array<bigint>")
    assert [r[0] for r in df.select(join_list("a")).collect()] == ["11,,12", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=6),
                min_size=1, max_size=5))
def test_parsing_inverts_rendering(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "a array<bigint>")
    back = df.select(parse_id_text(join_list("a")).alias("b"), "a").collect()
    assert all(r["a"] == r["b"] for r in back)


def test_quoted_names_drop_the_first_comma(spark):
    df = spark.createDataFrame([("'A B, Ph.D.', 'C D'",), ("",)], "n string")
    assert [r[0] for r in df.select(quoted_names("n")).collect()] == [["A B Ph.D.", "C D"], []]


def test_academic_year_turns_on_first_of_august(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [(dt.datetime(2024, 7, 31, 23, 59, 59),), (dt.datetime(2024, 8, 1, 0, 0, 0),)]
    df = spark.createDataFrame(rows, "t timestamp")
    assert [r[0] for r in df.select(academic_year(F.col("t"))).collect()] == [2023, 2024]
