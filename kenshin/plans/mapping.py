"""Rule-driven mapping jobs over checkup results and claims.

The checkup rule set below is the team's mapping of a checkup result row
into a nested record: identifiers through the OID catalog, the patient name,
gender through its lookup, converted dates and measurements, BMI, the
insurance number split into symbol and number, a smoking flag, a height
observation and the blood panel.  It runs as one projection over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kenshin.operators import rules as R
from kenshin.operators import xml as X
from kenshin.operators.lookups import oid_catalog
from kenshin.plans.common import nz
from kenshin.functions.convert import parse_integer
from kenshin.sources.tables import read_table

# Largest lookup table turned into literal maps.
MAX_LOOKUP_ROWS = 10_000

CHECKUP_RULES: list[dict] = [
    {"rule_type": "comment", "text": "identifiers"},
    {"rule_type": "default_value", "output_field": "document_root", "value": "documentIdRootOid"},
    {"rule_type": "lookup_value", "lookup_table_name": "$oid_catalog$", "output_field": "document_root"},
    {"rule_type": "direct_mapping", "input_field": "doc_id", "output_field": "document_id"},
    {"rule_type": "create_nested_object", "output_field": "patient_id", "class_name": "II"},
    {"rule_type": "direct_mapping", "input_field": "patient_mrn", "output_field": "patient_id.extension"},
    {"rule_type": "comment", "text": "patient"},
    {"rule_type": "concat", "input_fields": ["patient_family_name", "patient_given_name"], "delimiter": " ",
     "output_field": "patient_name"},
    {"rule_type": "lookup_value", "input_field": "patient_gender_csv", "lookup_table_name": "gender_map",
     "output_field": "gender",
     "output_mappings": [{"source_key_from_lookup": "value", "target_property": "gender_code"},
                         {"source_key_from_lookup": "label", "target_property": "gender_label"}]},
    {"rule_type": "data_type_conversion", "input_field": "patient_birth_date", "output_field": "birth_date",
     "conversion_type": "to_date_yyyymmdd"},
    {"rule_type": "split", "input_field": "patient_insurance_no", "delimiter": "-",
     "output_fields": ["insurance_symbol", "insurance_number"]},
    {"rule_type": "comment", "text": "checkup"},
    {"rule_type": "data_type_conversion", "input_field": "checkup_start_date", "output_field": "checkup_date",
     "conversion_type": "to_date_yyyymmdd"},
    {"rule_type": "map_missing_values", "input_field": "height_cm", "output_field": "height_text",
     "missing_values": ["999", "9H"]},
    {"rule_type": "data_type_conversion", "input_field": "height_cm", "output_field": "height_cm",
     "conversion_type": "to_float"},
    {"rule_type": "data_type_conversion", "input_field": "weight_kg", "output_field": "weight_kg",
     "conversion_type": "to_float"},
    {"rule_type": "round_number", "input_field": "hba1c", "output_field": "hba1c", "digits": 1},
    {"rule_type": "calculate", "calculation_name": "bmi_cm", "output_field": "bmi",
     "input_mapping": [{"source_field": "weight_kg", "param_name": "weight_kg", "source_type": "output"},
                       {"source_field": "height_cm", "param_name": "height_cm", "source_type": "output"}]},
    {"rule_type": "lookup_value", "input_field": "smoking_status_code", "lookup_table_name": "smoking_status_map",
     "output_field": "smoking_status", "default_on_miss": "9"},
    {"rule_type": "conditional_mapping",
     "condition": {"input_field": "smoking_status", "operator": "equals", "value": "1", "source": "output"},
     "then_rules": [{"rule_type": "default_value", "output_field": "current_smoker", "value": "yes"}],
     "else_rules": [{"rule_type": "default_value", "output_field": "current_smoker", "value": "no"}]},
    {"rule_type": "create_nested_object", "output_field": "height_obs", "class_name": "Observation"},
    {"rule_type": "default_value", "output_field": "height_obs.item_code", "value": "9N001000000000001"},
    {"rule_type": "direct_mapping", "input_field": "height_cm", "output_field": "height_obs.value"},
    {"rule_type": "default_value", "output_field": "height_obs.unit", "value": "cm"},
    {"rule_type": "entry_relationship_group", "output_field_anchor": "panels", "entry_relationship_typeCode": "COMP",
     "components": [
         {"rules": [{"rule_type": "default_value", "output_field": "code", "value": "HGB"},
                    {"rule_type": "direct_mapping", "input_field": "hgb_val", "output_field": "value"},
                    {"rule_type": "default_value", "output_field": "unit", "value": "g/dL"}]},
         {"rules": [{"rule_type": "default_value", "output_field": "code", "value": "RBC"},
                    {"rule_type": "direct_mapping", "input_field": "rbc_val", "output_field": "value"},
                    {"rule_type": "default_value", "output_field": "unit", "value": "10^4/uL"}]},
     ]},
]


def lookup_tables(spark: SparkSession, data_dir: str) -> dict[str, dict]:
    """Every code lookup as ``{name: {code: {"value", "label"}}}``; the catalog maps to values."""
    rows = read_table(spark, data_dir, "code_lookups").limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError("code lookups are larger than literal maps should hold")
    out: dict[str, dict] = {}
    for r in rows:
        rec = {"value": r["value"], "label": r["label"]}
        out.setdefault(r["lookup_name"], {})[r["code"]] = r["value"] if r["lookup_name"] == "$oid_catalog$" else rec
    return out


def apply_rules(spark: SparkSession, data_dir: str, rules: list[dict] | None = None) -> DataFrame:
    """Checkup results mapped through an ordered rule list into nested records with errors."""
    df = read_table(spark, data_dir, "checkup_results")
    return R.apply_rules(df, rules or CHECKUP_RULES, lookup_tables(spark, data_dir),
                         keep=["source_file", "line_no"])


def create_nested_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """A height observation record per row, created with its shape's defaults and then filled."""
    nested = [
        {"rule_type": "create_nested_object", "output_field": "height_obs", "class_name": "Observation"},
        {"rule_type": "default_value", "output_field": "height_obs.item_code", "value": "9N001000000000001"},
        {"rule_type": "direct_mapping", "input_field": "height_cm", "output_field": "height_obs.value"},
        {"rule_type": "default_value", "output_field": "height_obs.unit", "value": "cm"},
    ]
    df = read_table(spark, data_dir, "checkup_results")
    out = R.apply_rules(df, nested, keep=["source_file", "line_no"])
    return out.select("source_file", "line_no", "record.height_obs")


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped checkup records flattened to prefixed keys, nulls omitted, as renderers read them."""
    mapped = apply_rules(spark, data_dir)
    return mapped.select("source_file", "line_no", R.flatten_column(mapped).alias("fields"))


def typed_value_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier, coded, count and money elements of each checkup claim, with their omission rules.

    An identifier with neither part is omitted; a coded value is always
    written; a count or amount with no value is omitted; money carries JPY.
    """
    cat = oid_catalog(spark, data_dir)
    df = read_table(spark, data_dir, "checkup_claims")
    points, _ = parse_integer("total_points")
    amount, _ = parse_integer("claim_amount")
    return df.select(
        "source_file", "line_no",
        X.ii("patientId", cat.get("patientIdMrnRootOid"), nz("patient_mrn")).column().alias("patient_id"),
        X.ii("insurerId", None, nz("insurer_no")).column().alias("insurer_id"),
        X.cd("claimType", nz("claim_type_code"), cat.get("claimTypeCodeSystem")).column().alias("claim_type"),
        X.int_value("totalPoints", points).column().alias("total_points"),
        X.money("claimAmount", amount).column().alias("claim_amount"),
    )
