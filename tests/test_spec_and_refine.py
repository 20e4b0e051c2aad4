"""Spec validation, lookup joins and group collapse on small made-up tables."""

from __future__ import annotations

import pytest

from ledgerline.operators.refine import collapse, lookup_join, refine
from ledgerline.plans import commerce
from ledgerline.spec import Collapse, Lookup, Rule, spec_from_dict


def test_unknown_action_is_rejected_unless_lenient():
    cfg = {"source_file": "x.csv", "cleaning_rules": [{"column": "a", "action": "shout"}]}
    with pytest.raises(ValueError):
        spec_from_dict("x", cfg)
    with pytest.warns(UserWarning):
        spec = spec_from_dict("x", cfg, lenient=True)
    assert spec.rules == ()
    with pytest.raises(ValueError):
        Collapse(group_by=("k",), aggs=(("v", "median"),))


def test_lookup_keeps_left_columns_and_fills_after(spark):
    products = spark.createDataFrame(
        [("p1", "cat_a", "batch_1"), ("p2", "cat_b", "batch_1"), ("p3", "unknown", "batch_1")],
        "product_id string, product_category_name string, batch_id string")
    translation = spark.createDataFrame(
        [("cat_a", "Category A", "batch_9"), ("cat_b", None, "batch_9")],
        "product_category_name string, product_category_name_english string, batch_id string")
    spec = Lookup("category_translation", ("product_category_name",), "left",
                  (("product_category_name_english", "unknown"),))
    out = lookup_join(products, translation, spec)
    assert out.columns == ["product_id", "product_category_name", "batch_id",
                           "product_category_name_english"]
    got = {r.product_id: (r.batch_id, r.product_category_name_english) for r in out.collect()}
    assert got == {"p1": ("batch_1", "Category A"), "p2": ("batch_1", "unknown"),
                   "p3": ("batch_1", "unknown")}


def test_geolocation_collapse(spark):
    raw = spark.createDataFrame(
        [("01037", -10.0, -40.0, None, "SP"), ("01037", -20.0, -50.0, "a", "sp"),
         ("1037", -1.0, -1.0, "b", "x")],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string")
    out = refine(raw, commerce.spec("geolocation"))
    assert out.columns == ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                           "geolocation_city", "geolocation_state"]
    got = {r[0]: tuple(r[1:]) for r in out.collect()}
    assert got["01037"] == (-15.0, -45.0, "a", "sp")
    assert got["1037"] == (-1.0, -1.0, "b", "x")
    assert collapse(raw, Collapse(("geolocation_zip_code_prefix",),
                                  (("geolocation_lat", "avg"),))).count() == 2


def test_rule_on_missing_column_is_a_no_op(spark):
    df = spark.createDataFrame([("a",)], "x string")
    from ledgerline.operators.rules import apply_rules

    out = apply_rules(df, [Rule("missing", "cast_int"), Rule("missing", "rename", new_name="y")])
    assert out.columns == ["x"]
