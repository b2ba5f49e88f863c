"""Number parsing, half-up rounding, tempo classes and list splitting."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from songlens.functions import (
    parse_float,
    parse_int,
    round_half_up,
    split_floats,
    split_ints,
    split_strings,
    tempo_class,
)


def _column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_round_half_up_goes_toward_positive_infinity(spark):
    values = [-7.5, -0.5, 2.5, -7.25, -7.75, 107.499999, 0.0, float("nan"), 3e9, -3e9, None]
    rows = _column(spark, values, "float").select(round_half_up(F.col("x")).alias("r")).collect()
    assert [r.r for r in rows] == [-7, 0, 3, -7, -8, 108, 0, 0, 2147483647, -2147483648, None]


def test_tempo_class_boundaries(spark):
    cases = {
        -3: 20, 0: 20, float("nan"): 20, 19.49: 20, 19.5: 40, 39.5: 60, 59.5: 66, 65.5: 76,
        75.5: 80, 79.5: 108, 107.49: 108, 107.5: 110, 109.5: 124, 111: 124, 112: 124,
        123.5: 139, 138.5: 168, 167.5: 200, 199.49: 200, 199.5: 270, 300: 270,
    }
    df = _column(spark, [float(v) for v in cases], "float").select(tempo_class(round_half_up(F.col("x"))).alias("c"))
    assert [r.c for r in df.collect()] == list(cases.values())


def test_tempo_class_of_null_is_null(spark):
    assert _column(spark, [None], "int").select(tempo_class(F.col("x")).alias("c")).first().c is None


def test_parse_int_accepts_only_sign_and_digits_in_32_bits(spark):
    texts = ["5", "+5", "-17", "007", " 5", "5 ", "1.5", "", "abc", "2147483647", "2147483648", None]
    rows = _column(spark, texts, "string").select(parse_int(F.col("x")).alias("v")).collect()
    assert [r.v for r in rows] == [5, 5, -17, 7, None, None, None, None, None, 2147483647, None, None]


def test_parse_float_grammar(spark):
    texts = ["-7.5", "1e2", ".5", "5.", "+2E-1", "NaN", "Infinity", "-Infinity", "nan", "inf", "--", "-7,5", "12O.5", "", " 1"]
    rows = [r.v for r in _column(spark, texts, "string").select(parse_float(F.col("x")).alias("v")).collect()]
    assert rows[:5] == [-7.5, 100.0, 0.5, 5.0, pytest.approx(0.2)]
    assert math.isnan(rows[5]) and rows[6] == math.inf and rows[7] == -math.inf
    assert rows[8:] == [None] * 7


def test_parse_float_any_case_accepts_lower_case_nan(spark):
    row = _column(spark, ["nan", "INFINITY"], "string").select(parse_float(F.col("x"), any_case=True).alias("v")).collect()
    assert math.isnan(row[0].v) and row[1].v == math.inf


def test_split_strings_drops_empty_tokens_and_keeps_spaces(spark):
    rows = _column(spark, [",a,, b,", "", "x", None], "string").select(split_strings(F.col("x")).alias("v")).collect()
    assert [r.v for r in rows] == [["a", " b"], [], ["x"], None]


def test_split_ints(spark):
    rows = _column(spark, ["1,,-2", "", "1.5", "3,x", "99999999999"], "string").select(split_ints(F.col("x")).alias("v")).collect()
    assert [r.v for r in rows] == [[1, -2], [], None, None, None]


def test_split_floats(spark):
    rows = _column(spark, ["0.5,1e2", "", "0.5,x", ",NaN,"], "string").select(split_floats(F.col("x")).alias("v")).collect()
    assert rows[0].v == [0.5, 100.0] and rows[1].v == [] and rows[2].v is None
    assert len(rows[3].v) == 1 and math.isnan(rows[3].v[0])


def test_split_floats_strict_fails_on_a_bad_token(spark):
    df = _column(spark, ["0.5,x"], "string").select(split_floats(F.col("x"), strict=True).alias("v"))
    with pytest.raises(Exception, match="not a list of floats"):
        df.collect()


def test_float_list_check_handles_very_long_lists(spark):
    long_list = ",".join(["-12.5", "0.25", "1e-3"] * 70000)
    rows = _column(spark, [long_list, long_list + ",x"], "string").select(split_floats(F.col("x")).alias("v")).collect()
    assert len(rows[0].v) == 210000 and rows[1].v is None


def test_float_list_with_empty_tokens_and_bad_tokens(spark):
    texts = ["", ",", "1,,2", ",1", "1,", "1,,x", "x", "1.2.3", "nan"]
    rows = _column(spark, texts, "string").select(split_floats(F.col("x")).alias("v")).collect()
    assert [r.v for r in rows] == [[], [], [1.0, 2.0], [1.0], [1.0], None, None, None, None]


def test_numbers_may_not_end_in_a_line_break(spark):
    from pyspark.sql import functions as F

    from songlens.functions import lists, numbers

    row = spark.createDataFrame([("2001\r", "-7.5\n", "1,2\r", "0.5\r,1")], "i string, f string, li string, lf string").select(
        numbers.parse_int(F.col("i")), numbers.parse_float(F.col("f")), numbers.parse_float(F.col("f"), any_case=True),
        lists.split_ints(F.col("li")), lists.split_floats(F.col("lf")), lists.split_floats(F.col("li"), any_case=True),
    ).first()
    assert tuple(row) == (None,) * 6
