"""The rule-driven mapper on small rows built here, rule by rule."""

from __future__ import annotations

import pytest

from kenshin.functions import convert
from kenshin.operators import rules as R
from kenshin.plans import conversions as cv

SCHEMA = "id string, a string, b string, n string, d string, code string, flag string"
# Invented rows covering blanks, padding, full-width digits, junk and nulls.
ROWS = [
    ("1", "x", "y", " 12 ", "2024/1/5", "M", "2"),
    ("2", "", None, "1_000", "2024111", "F", " 2"),
    ("3", "　", "z", "1.5", "R06.01.05", "9", None),
    ("4", "p-q-r", "w", "abc", "", "??", "1"),
]
LOOKUPS = {"g": {"M": {"value": "1", "label": "男"}, "F": {"value": "2", "label": "女"},
                 "9": {"value": None, "label": "不明"}},
           "$oid_catalog$": {"root": "1.2.3"}}


def _map(spark, rules):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = R.apply_rules(df, rules, LOOKUPS, keep=["id"])
    return {r["id"]: (r["record"].asDict(recursive=True), [tuple(e) for e in r["errors"]]) for r in out.collect()}


def test_direct_default_and_missing(spark):
    got = _map(spark, [
        {"rule_type": "direct_mapping", "input_field": "a", "output_field": "a2"},
        {"rule_type": "direct_mapping", "input_field": "absent", "output_field": "a2"},
        {"rule_type": "default_value", "output_field": "k", "value": "const"},
        {"rule_type": "default_value", "output_field": "a2", "value": "blank!", "input_field": "a"},
        {"rule_type": "map_missing_values", "input_field": "b", "output_field": "b2", "missing_values": ["z"],
         "mapped_value": "MISSING"},
    ])
    assert got["1"][0] == {"a2": "x", "k": "const", "b2": "y"}
    assert got["2"][0]["a2"] == "blank!" and got["2"][0]["b2"] == "MISSING"
    assert got["3"][0]["a2"] == "blank!" and got["3"][0]["b2"] == "MISSING"


def test_conversions_record_errors_and_keep_target(spark):
    got = _map(spark, [
        {"rule_type": "default_value", "output_field": "n2", "value": None},
        {"rule_type": "data_type_conversion", "input_field": "n", "output_field": "n2", "conversion_type": "to_integer"},
        {"rule_type": "data_type_conversion", "input_field": "d", "output_field": "d2",
         "conversion_type": "to_date_yyyymmdd"},
        {"rule_type": "direct_mapping", "input_field": "id", "output_field": "after"},
    ])
    assert got["1"][0]["n2"] == 12 and got["1"][0]["d2"] == "20240105" and got["1"][1] == []
    assert got["2"][0]["n2"] == 1000 and got["2"][0]["d2"] == "20241101"
    assert got["3"][0]["n2"] is None and [e[0] for e in got["3"][1]] == [2, 3]
    assert got["4"][0]["d2"] is None and got["4"][0]["after"] == "4"


def test_lookups_single_multi_and_catalog(spark):
    got = _map(spark, [
        {"rule_type": "lookup_value", "input_field": "code", "lookup_table_name": "g", "output_field": "gv",
         "default_on_miss": "?"},
        {"rule_type": "lookup_value", "input_field": "code", "lookup_table_name": "g", "output_field": "rec",
         "output_mappings": [{"source_key_from_lookup": "value", "target_property": "gc"},
                             {"source_key_from_lookup": "label", "target_property": "gl"}]},
        {"rule_type": "default_value", "output_field": "root", "value": "root"},
        {"rule_type": "lookup_value", "lookup_table_name": "$oid_catalog$", "output_field": "root"},
        {"rule_type": "lookup_value", "input_field": "code", "lookup_table_name": "nope", "output_field": "u",
         "default_on_miss": "D"},
    ])
    assert got["1"][0]["gv"] == "1" and got["1"][0]["gc"] == "1" and got["1"][0]["gl"] == "男"
    assert got["3"][0]["gv"] is None and got["3"][0]["gl"] == "不明"
    assert got["4"][0]["gv"] == "?" and got["4"][0]["gc"] is None
    assert all(v[0]["root"] == "1.2.3" and v[0]["u"] == "D" for v in got.values())


def test_lookup_key_comes_from_an_earlier_rule(spark):
    got = _map(spark, [
        {"rule_type": "default_value", "output_field": "key", "value": "F"},
        {"rule_type": "default_value", "output_field": "sex", "value": "M"},
        {"rule_type": "lookup_value", "input_field": "key", "lookup_table_name": "g", "output_field": "sex"},
    ])
    assert all(v[0]["sex"] == "2" for v in got.values())


def test_concat_split_nested_and_panel(spark):
    got = _map(spark, [
        {"rule_type": "concat", "input_fields": ["a", "absent", "b"], "delimiter": "|", "output_field": "c"},
        {"rule_type": "split", "input_field": "a", "delimiter": "-", "output_fields": ["s1", "s2"]},
        {"rule_type": "create_nested_object", "output_field": "obs", "class_name": "Observation"},
        {"rule_type": "direct_mapping", "input_field": "n", "output_field": "obs.value"},
        {"rule_type": "direct_mapping", "input_field": "n", "output_field": "missing_parent.value"},
        {"rule_type": "create_nested_object", "output_field": "bad", "class_name": "NoSuchShape"},
        {"rule_type": "entry_relationship_group", "output_field_anchor": "panels",
         "components": [{"rules": [{"rule_type": "direct_mapping", "input_field": "a", "output_field": "v"}]},
                        {"rules": []}]},
    ])
    r1, r2, r4 = got["1"][0], got["2"][0], got["4"][0]
    assert r1["c"] == "x||y" and r2["c"] == "||"
    assert r4["s1"] == "p" and r4["s2"] == "q" and r1["s2"] is None
    assert r1["obs"] == {"item_code": None, "value": " 12 ", "value_type": "PQ", "unit": None}
    assert "missing_parent" not in r1 and "bad" not in r1
    assert r1["panels"] == [{"type_code": "COMP", "components": [{"v": "x"}]}]


def test_conditional_branches(spark):
    got = _map(spark, [
        {"rule_type": "conditional_mapping", "condition": {"input_field": "flag", "operator": "equals", "value": "2"},
         "then_rules": [{"rule_type": "default_value", "output_field": "route", "value": "then"},
                        {"rule_type": "data_type_conversion", "input_field": "n", "output_field": "v",
                         "conversion_type": "to_integer"},
                        {"rule_type": "default_value", "output_field": "after", "value": "yes"}],
         "else_rules": [{"rule_type": "default_value", "output_field": "route", "value": "else"}]},
        {"rule_type": "conditional_mapping", "condition": {"input_field": "flag", "operator": "exists"},
         "then_rules": [{"rule_type": "default_value", "output_field": "has_flag", "value": "y"}]},
    ])
    assert got["1"][0]["route"] == "then" and got["1"][0]["v"] == 12 and got["1"][0]["after"] == "yes"
    assert got["2"][0]["route"] == "else"
    assert got["3"][0]["route"] == "else" and got["3"][0].get("has_flag") is None
    assert got["4"][0]["has_flag"] == "y"


def test_calculation_from_outputs(spark):
    got = _map(spark, [
        {"rule_type": "default_value", "output_field": "w", "value": "60"},
        {"rule_type": "default_value", "output_field": "h", "value": "1.7"},
        {"rule_type": "calculate", "calculation_name": "bmi", "output_field": "bmi",
         "input_mapping": [{"source_field": "w", "param_name": "weight_kg", "source_type": "output",
                            "data_type": "float"},
                           {"source_field": "h", "param_name": "height_m", "source_type": "output",
                            "data_type": "float"}]},
        {"rule_type": "calculate", "calculation_name": "unknown", "output_field": "z"},
    ])
    assert got["1"][0]["bmi"] == 20.76 and "z" not in got["1"][0]


def test_body_mass_index_is_rounded_on_its_decimal_value(spark):
    from decimal import ROUND_HALF_EVEN, Decimal

    cases = [("56.0", "160"), ("56.7", "180.0"), ("64.98", "190"), ("60", "170.5"), ("0.000001", "0.01")]
    df = spark.createDataFrame(cases, "w string, h string")
    for kind in ("decimal(38,12)", "double"):
        got = [r[0] for r in df.select(convert.bmi(df.w.cast(kind), df.h.cast(kind))).collect()]
        want = [float((Decimal(w) * 10000 / Decimal(h) ** 2).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
                for w, h in cases]
        assert got == want and got[0] == 21.88


def test_failed_component_discards_its_panel(spark):
    def panel(source):
        return {"rule_type": "entry_relationship_group", "output_field_anchor": "panels", "components": [
            {"rules": [{"rule_type": "data_type_conversion", "input_field": source, "output_field": "v",
                        "conversion_type": "to_integer"}]}]}

    got = _map(spark, [panel("id"), panel("n")])
    assert [len(got[k][0]["panels"]) for k in "1234"] == [2, 2, 1, 1]
    assert got["1"][1] == [] and got["4"][1] == [(2, "data_type_conversion", "v", "to_integer failed")]


def test_many_nested_writes_plan_quickly(spark):
    import time

    start = time.monotonic()
    rules = [{"rule_type": "create_nested_object", "output_field": "obs", "class_name": "Observation"}]
    for i in range(100):
        rules.append({"rule_type": "direct_mapping", "input_field": "n", "output_field": "obs.value"})
        rules.append({"rule_type": "conditional_mapping",
                      "condition": {"input_field": "flag", "operator": "equals", "value": str(i % 3)},
                      "then_rules": [{"rule_type": "default_value", "output_field": f"f{i}", "value": "x"}]})
    rules += [{"rule_type": "conditional_mapping", "condition": {"input_field": "id", "operator": "equals", "value": "1"},
               "then_rules": [{"rule_type": "default_value", "output_field": "obs.unit", "value": str(i)}]}
              for i in range(20)]
    got = _map(spark, rules)
    assert got["1"][0]["obs"]["unit"] == "19" and got["2"][0]["obs"]["unit"] is None
    assert time.monotonic() - start < 30


def test_object_made_in_some_rows_only(spark):
    got = _map(spark, [
        {"rule_type": "conditional_mapping", "condition": {"input_field": "flag", "operator": "equals", "value": "2"},
         "then_rules": [{"rule_type": "create_nested_object", "output_field": "code", "class_name": "CD"}]},
        {"rule_type": "direct_mapping", "input_field": "code", "output_field": "code.code"},
    ])
    assert got["1"][0]["code"]["code"] == "M" and got["2"][0]["code"] is None


def test_flatten_omits_nulls_and_empty_codes(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = R.apply_rules(df, [
        {"rule_type": "create_nested_object", "output_field": "gender", "class_name": "CD"},
        {"rule_type": "direct_mapping", "input_field": "code", "output_field": "gender.code"},
        {"rule_type": "create_nested_object", "output_field": "empty_code", "class_name": "CD"},
        {"rule_type": "direct_mapping", "input_field": "a", "output_field": "patient_name"},
    ], keep=["id"])
    flat = {r["id"]: r["f"] for r in out.select("id", R.flatten_column(out).alias("f")).collect()}
    assert flat["1"] == {"genderCode": "M", "patientName": "x"}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_panel_grouping_and_rule_errors_match_sql(spark, request, which):
    from conftest import assert_matches_sql

    d = request.getfixturevalue(which)
    assert_matches_sql(cv.panel_grouping(spark, d), d, cv.PANEL_GROUPING_SQL)
    assert_matches_sql(cv.rule_error_capture(spark, d), d, cv.RULE_ERROR_CAPTURE_SQL)


def test_panel_records_every_error_and_keeps_what_a_calculation_leaves(spark):
    convert = lambda c: {"rule_type": "data_type_conversion", "conversion_type": "to_float", "input_field": c, "output_field": c}
    bmi = {"rule_type": "calculate", "calculation_name": "bmi_cm", "output_field": "bmi", "input_mapping": [
        {"source_field": "w", "param_name": "weight_kg", "data_type": "float"}, {"source_field": "h", "param_name": "height_cm", "data_type": "float"}]}
    panel = {"rule_type": "entry_relationship_group", "output_field_anchor": "panel", "components": [{"rules": [convert("a")]}, {"rules": [bmi]}, {"rules": [convert("b")]}]}
    rows = [("1", "60", "170", "2"), ("1", "x", "170", "2"), ("x", "x", "170", "x"), ("1", "x", "170", "x")]
    df = spark.createDataFrame(rows, "a string, w string, h string, b string")
    got = R.apply_rules(df, [panel]).collect()
    assert [[e.field for e in r.errors] for r in got] == [[], ["bmi"], ["a"], ["bmi", "b"]]
    assert [bool(r.record.panel) for r in got] == [True, True, False, False]
