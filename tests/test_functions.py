"""Scalar expressions: number parsing, rounding, route keys, request parsing."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare.functions import (
    money_round_half_even,
    money_round_half_up,
    normalize_request,
    route_key,
    to_count,
    to_double,
)


def test_passenger_text_truncates_toward_zero(spark):
    df = spark.createDataFrame([("1.00",), ("1.90",), ("x",), (" 1",), ("",), (None,), ("2.9",), ("-1.5",)], "p string")
    got = [r[0] for r in df.select(to_count(F.col("p"), T.StringType())).collect()]
    assert got == [1, 1, None, 1, None, None, 2, -1]


def test_distance_text_reads_as_double(spark):
    df = spark.createDataFrame([("2475.00",), ("2475",), ("abc",), (None,), (" 12.5 ",)], "d string")
    got = [r[0] for r in df.select(to_double(F.col("d"), T.StringType())).collect()]
    assert got == [2475.0, 2475.0, None, None, 12.5]


def test_money_rounding_modes(spark):
    df = spark.createDataFrame([(0.125,), (343.785,), (0.135,), (None,)], "x double")
    up = [r[0] for r in df.select(money_round_half_up(F.col("x"))).collect()]
    even = [r[0] for r in df.select(money_round_half_even(F.col("x"))).collect()]
    assert up == [0.13, 343.79, 0.14, None]
    assert even == [0.12, 343.78, 0.14, None]


def test_half_cent_of_a_product_rounds_up(spark):
    # 0.215 * 1599 is stored as 343.78499999999997 but stands for 343.785.
    df = spark.createDataFrame([(0.215, 1599.0)], "a double, b double")
    assert df.select(money_round_half_up(F.col("a") * F.col("b"))).first()[0] == 343.79


def test_route_key_is_directed_and_null_safe(spark):
    df = spark.createDataFrame([("A", "B"), ("B", "A"), ("A", None)], "o string, d string")
    assert [r[0] for r in df.select(route_key("o", "d")).collect()] == ["A_B", "B_A", None]


def test_request_normalization_uses_unicode_space_and_case(spark):
    rows = [("jfk lax",), ("  JFK\tlax ",), ("jfk lax",), ("jfk　lax",), ("jfk",),
            ("a b c",), ("",), (None,), ("ｊｆｋ lax",), ("straße lax",)]
    df = spark.createDataFrame(rows, "r string")
    got = [r[0] for r in df.select(normalize_request("r")).collect()]
    assert got == ["JFK_LAX", "JFK_LAX", "JFK_LAX", "JFK_LAX", None, None, None, None, "ＪＦＫ_LAX", "STRASSE_LAX"]
