"""Scalar turns, scaling and first-row selection on small frames."""

import math

from pyspark.sql import functions as F

from pennant.functions import columns as C
from pennant.operators.scaling import first_match, metrics_long, minmax_scale


def test_reciprocal_and_negate_edges(spark):
    df = spark.createDataFrame([(0.0,), (float("nan"),), (None,), (4.0,)], "x double")
    rows = df.select(C.reciprocal("x").alias("r"), C.negate("x").alias("n")).collect()
    assert [r.r for r in rows] == [None, None, None, 0.25]
    zero = rows[0].n
    assert zero == 0.0 and math.copysign(1.0, zero) == 1.0  # never -0.0
    assert rows[1].n is None and rows[3].n == -4.0


def test_expand_season_is_idempotent(spark):
    df = spark.createDataFrame([(19,), (2019,), (None,), (99,)], "s int")
    once = df.select(C.expand_season("s").alias("s"))
    twice = once.select(C.expand_season("s").alias("s"))
    assert [r.s for r in once.collect()] == [2019, 2019, None, 2099]
    assert once.collect() == twice.collect()


def test_strip_unicode_white_space(spark):
    df = spark.createDataFrame([("  Kim  Lee　\t",), ("ㅤ",)], "t string")
    assert [r.t for r in df.select(C.strip_ws("t").alias("t")).collect()] == ["Kim  Lee", "ㅤ"]


def test_minmax_constant_gives_zero_and_nan_stays_out(spark):
    df = spark.createDataFrame(
        [("L", 1, 5.0, 1.0), ("L", 2, 5.0, float("nan")), ("L", 3, 5.0, 3.0), ("M", 4, None, 7.0)],
        "league string, id int, a double, b double",
    )
    got = {r.id: (r.a, r.b) for r in minmax_scale(df, ["a", "b"]).collect()}
    assert got == {1: (0.0, 0.0), 2: (0.0, None), 3: (0.0, 1.0), 4: (None, 0.0)}


def test_minmax_fitted_bounds_apply_unclipped(spark):
    fit = spark.createDataFrame([("L", 0.0), ("L", 10.0)], "league string, a double")
    rows = spark.createDataFrame([("L", 15.0)], "league string, a double")
    assert minmax_scale(rows, ["a"], fit_on=fit).collect()[0].a == 1.5


def test_first_match_takes_lowest_row_id(spark):
    df = spark.createDataFrame(
        [(3, "k", "late"), (1, "k", "first"), (2, "j", "only")], "row_id long, key string, v string"
    )
    got = {r.key: (r.row_id, r.v) for r in first_match(df, ["key"]).collect()}
    assert got == {"k": (1, "first"), "j": (2, "only")}


def test_metrics_long_keeps_missing_values(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "id int, a double, b double")
    rows = metrics_long(df, ["id"], ["a", "b"]).orderBy("axis").collect()
    assert [(r.axis, r.metric, r.value) for r in rows] == [(1, "a", None), (2, "b", 2.0)]


def test_local_date_is_session_independent(spark):
    df = spark.createDataFrame([(1,)], "x int").select(
        F.to_timestamp(F.lit("2026-05-01 14:59:59")).alias("t")
    )
    assert df.select(C.local_game_date("t").alias("d")).collect()[0].d.isoformat() == "2026-05-01"
