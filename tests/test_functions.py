"""Strict parsing, cleaning rules and deterministic dedup on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.ordering import latest_per_key
from ledgerline.functions.parsing import parse_decimal, parse_integer, parse_timestamp
from ledgerline.operators.rules import apply_rules
from ledgerline.spec import Rule


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_decimal_text(spark):
    assert _one(spark, parse_decimal, " 12.5 ") == 12.5
    assert _one(spark, parse_decimal, "1e3") == 1000.0
    assert _one(spark, parse_decimal, "114") == 114.0
    for bad in ("12,5", "n/a", "1.5d", "0x10", ""):
        assert _one(spark, parse_decimal, bad) is None, bad
    assert _one(spark, parse_decimal, None) is None


def test_integer_text(spark):
    assert _one(spark, parse_integer, " 4 ") == 4
    for bad in ("3.0", "3.7", "99999999999", "n/a"):
        assert _one(spark, parse_integer, bad) is None, bad


def test_timestamp_text(spark):
    assert _one(spark, parse_timestamp, "2018-01-05") == dt.datetime(2018, 1, 5)
    assert _one(spark, parse_timestamp, "2018-01-05T10:00:00-03:00") == dt.datetime(2018, 1, 5, 13)
    assert _one(spark, parse_timestamp, "2018-01-05 10:00:00") == dt.datetime(2018, 1, 5, 10)
    for bad in ("05/01/2018 10:00", "2018-02-30 10:00:00", "n/a", "2018"):
        assert _one(spark, parse_timestamp, bad) is None, bad


def test_rules_in_order(spark):
    df = spark.createDataFrame(
        [("  sÃO  PAULO ", " sp", None, "not_defined", "1"),
         ("mogi-guacu", "\tmg ", "x", "credit_card", None)],
        "city string, state string, cat string, ptype string, n_lenght string")
    rules = [Rule("city", "initcap_trim"), Rule("state", "upper_trim"),
             Rule("cat", "fill_null", default="unknown"),
             Rule("ptype", "replace_value", old="not_defined", new="unknown"),
             Rule("n_lenght", "rename", new_name="n_length"), Rule("n_length", "cast_int"),
             Rule("missing", "rename", new_name="ignored")]
    out = apply_rules(df, rules)
    assert out.columns == ["city", "state", "cat", "ptype", "n_length"]
    rows = out.collect()
    assert rows[0]["city"] == "São  Paulo" and rows[1]["city"] == "Mogi-guacu"
    assert rows[0]["state"] == "SP" and rows[1]["state"] == "\tMG"
    assert [r["cat"] for r in rows] == ["unknown", "x"]
    assert [r["ptype"] for r in rows] == ["unknown", "credit_card"]
    assert [r["n_length"] for r in rows] == [1, None]


def test_dedup_is_deterministic_under_any_partitioning(spark):
    rows = [("k1", 2, "b"), ("k1", 2, "a"), ("k1", 1, "z"), (None, 1, "n2"), (None, 1, "n1"),
            ("k2", None, "x"), ("k2", 0, "y")]
    df = spark.createDataFrame(rows, "k string, landed_at int, v string")
    expected = sorted(latest_per_key(df, ["k"]).collect(), key=str)
    for n in (1, 3, 7):
        again = latest_per_key(df.repartition(n), ["k"]).collect()
        assert sorted(again, key=str) == expected
    got = {r["k"]: (r["landed_at"], r["v"]) for r in expected}
    assert got == {"k1": (2, "a"), None: (1, "n1"), "k2": (0, "y")}


def test_distance_is_null_without_coordinates(spark):
    from ledgerline.functions.geo import haversine_km

    df = spark.createDataFrame([(-23.5, -46.6, -22.9, -43.2), (None, -46.6, -22.9, -43.2)],
                               "a double, b double, c double, d double")
    km = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")))
          .collect()]
    assert 350 < km[0] < 360 and km[1] is None


def test_means_are_rounded_once_and_large_amounts_count(spark):
    from ledgerline.functions.exact import exact_mean, exact_mean_score, exact_total

    # 2,000,001 lines whose mean is just below 0.005: one line more than a tie has.
    lines = spark.range(2_000_001).select(F.when(F.col("id") < 10_000, 1.0).otherwise(0.0).alias("x"))
    assert lines.agg(exact_mean("x", 2)).first()[0] == 0.0
    assert lines.limit(2_000_000).where("x is not null").agg(exact_mean("x", 2)).first()[0] == 0.01
    large = spark.createDataFrame([(1e18,), (5.0,), (None,)], "x double")
    assert large.agg(exact_total("x")).first()[0] == 1e18 + 5
    assert large.agg(exact_mean("x", 2)).first()[0] == (1e18 + 5) / 2
    thirds = spark.createDataFrame([(10 / 3,)] * 3 + [(3.0,)], "x double")  # 13 / 4 = 3.25, a tie
    assert thirds.agg(exact_mean_score("x", 1)).first()[0] == 3.3
    assert spark.createDataFrame([(None,)], "x double").agg(exact_mean("x", 2)).first()[0] is None
