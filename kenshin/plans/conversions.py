"""Row-level mapping jobs over the feed tables.

Each job reads one feed table and returns one row per input row (repeated
deliveries included), keyed by ``source_file`` and ``line_no``.  They are the
building blocks of the document mappers, exposed as jobs so a data team can
audit one rule over a whole feed: every expression is a built-in Spark
function, so the plan is a single scan-project stage with no shuffle (the
small lookup tables join by broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.functions.convert import (
    bmi,
    concat_fields as concat_cols,
    map_missing,
    parse_boolean,
    parse_date,
    parse_era_date,
    parse_integer,
    parse_number,
    round_number as round_col,
    split_field as split_col,
)
from kenshin.functions.text import blank, strip_ws
from kenshin.operators.lookups import join_lookup, oid, oid_catalog
from kenshin.plans import sql_text as q
from kenshin.sources.tables import lookup_table, read_table

KEY = ["source_file", "line_no"]

# Values a height cell uses for "not measured".
HEIGHT_SENTINELS = ["999", "9H"]
# Default item codes and units of the blood panel components.
PANEL_COMPONENTS = [("hgb_val", "HGB", "g/dL"), ("rbc_val", "RBC", "10^4/uL")]
PANEL_TYPE_CODE = "COMP"
PANEL_PARENT_CODE = "CLUSTER"
# Label given when a smoking status code is blank or not in the table.
LOOKUP_MISS_LABEL = "UNKNOWN"


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkup_results")


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkup_claims")


def convert_integer(spark: SparkSession, data_dir: str, column: str = "claim_amount") -> DataFrame:
    """Claim amount text read by the feed integer syntax, with an error flag."""
    value, err = parse_integer(column)
    return _claims(spark, data_dir).select(*KEY, value.alias("value"), err.alias("error"))


CONVERT_INTEGER_SQL = f"""
SELECT source_file, line_no, {q.int_value('claim_amount')} AS value, {q.int_error('claim_amount')} AS error
FROM checkup_claims
"""


def convert_date(spark: SparkSession, data_dir: str, column: str = "checkup_start_date") -> DataFrame:
    """Checkup start date text normalised to ``YYYYMMDD`` text, with an error flag."""
    value, err = parse_date(column)
    return _results(spark, data_dir).select(*KEY, value.alias("value"), err.alias("error"))


CONVERT_DATE_SQL = f"""
SELECT source_file, line_no, {q.date_value('checkup_start_date')} AS value,
       {q.date_error('checkup_start_date')} AS error
FROM checkup_results
"""


def era_date_conversion(spark: SparkSession, data_dir: str, column: str = "checkup_start_date") -> DataFrame:
    """Japanese era dates (``R06.05.12``) to Gregorian ``YYYYMMDD``; other cells by the plain date rule."""
    value, err = parse_era_date(column)
    return _results(spark, data_dir).select(*KEY, value.alias("value"), err.alias("error"))


_ERA_RE = r"^([RrHh])([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{1,2})$"
_ERA_T = q.trim("checkup_start_date")
_ERA_VALUE = (
    f"lpad(CAST((CASE upper(regexp_extract({_ERA_T}, '{_ERA_RE}', 1)) WHEN 'R' THEN 2019 ELSE 1989 END)"
    f" + CAST(regexp_extract({_ERA_T}, '{_ERA_RE}', 2) AS INT) - 1 AS VARCHAR), 4, '0')"
    f" || lpad(regexp_extract({_ERA_T}, '{_ERA_RE}', 3), 2, '0')"
    f" || lpad(regexp_extract({_ERA_T}, '{_ERA_RE}', 4), 2, '0')"
)
ERA_DATE_CONVERSION_SQL = f"""
SELECT source_file, line_no, value, (NOT {q.blank('checkup_start_date')} AND value IS NULL) AS error
FROM (SELECT *, CASE WHEN regexp_matches({_ERA_T}, '{_ERA_RE}') THEN {_ERA_VALUE}
                     ELSE {q.date_value('checkup_start_date')} END AS value
      FROM checkup_results)
"""


def round_number(spark: SparkSession, data_dir: str, digits: int = 1, column: str = "hba1c") -> DataFrame:
    """HbA1c text rounded on its decimal value to ``digits`` places, ties to even."""
    value, err = round_col(column, digits)
    return _results(spark, data_dir).select(*KEY, value.alias("value"), err.alias("error"))


ROUND_NUMBER_SQL = f"""
SELECT source_file, line_no, CAST(round_even({q.num_value('hba1c')}, 1) AS DOUBLE) AS value,
       {q.num_error('hba1c')} AS error
FROM checkup_results
"""


def concat_fields(spark: SparkSession, data_dir: str, delimiter: str = " ") -> DataFrame:
    """Family and given name joined by ``delimiter``; a null keeps an empty slot."""
    full = concat_cols([F.col("patient_family_name"), F.col("patient_given_name")], delimiter)
    return _results(spark, data_dir).select(*KEY, full.alias("full_name"))


CONCAT_FIELDS_SQL = """
SELECT source_file, line_no, coalesce(patient_family_name, '') || ' ' || coalesce(patient_given_name, '') AS full_name
FROM checkup_results
"""


def split_field(spark: SparkSession, data_dir: str, delimiter: str = "-") -> DataFrame:
    """Insurance number split on ``delimiter`` into symbol and number; missing pieces are null."""
    symbol, number = split_col("patient_insurance_no", delimiter, 2)
    return _results(spark, data_dir).select(*KEY, symbol.alias("symbol"), number.alias("number"))


SPLIT_FIELD_SQL = """
SELECT source_file, line_no, string_split(patient_insurance_no, '-')[1] AS symbol,
       string_split(patient_insurance_no, '-')[2] AS number
FROM checkup_results
"""


def calculate_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body mass index from height (cm) and weight (kg) text, with an error flag."""
    h, h_err = parse_number("height_cm")
    w, w_err = parse_number("weight_kg")
    err = h_err | w_err
    value = F.when(~err, bmi(w, h))
    return _results(spark, data_dir).select(*KEY, value.alias("bmi"), err.alias("error"))


_H = q.num_value("height_cm")
_W = q.num_value("weight_kg")
CALCULATE_BMI_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN NOT error AND h IS NOT NULL AND w IS NOT NULL AND h <> 0
            THEN {q.bmi('w', 'h')} END AS bmi,
       error
FROM (SELECT *, {_H} AS h, {_W} AS w, ({q.num_error('height_cm')} OR {q.num_error('weight_kg')}) AS error
      FROM checkup_results)
"""


def map_missing_values(spark: SparkSession, data_dir: str, sentinels: list[str] | None = None) -> DataFrame:
    """Height cells that are blank or a "not measured" sentinel become null; others pass unchanged."""
    sentinels = HEIGHT_SENTINELS if sentinels is None else sentinels
    value = map_missing("height_cm", sentinels)
    return _results(spark, data_dir).select(*KEY, value.alias("value"))


MAP_MISSING_VALUES_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN {q.blank('height_cm')} OR {q.trim('height_cm')} IN ('999', '9H') THEN NULL ELSE height_cm END AS value
FROM checkup_results
"""


def condition_predicates(spark: SparkSession, data_dir: str, field: str = "smoking_status_code",
                         value: str = "2") -> DataFrame:
    """The six field tests of conditional rules, evaluated on one feed column."""
    c = F.col(field)
    equals = F.coalesce(c, F.lit("None")) == F.lit(value)
    exists = c.isNotNull()
    empty = blank(c)
    return _results(spark, data_dir).select(
        *KEY,
        equals.alias("equals"), (~equals).alias("not_equals"),
        exists.alias("exists"), (~exists).alias("not_exists"),
        empty.alias("is_empty"), (~empty).alias("is_not_empty"),
    )


CONDITION_PREDICATES_SQL = f"""
SELECT source_file, line_no,
       coalesce(smoking_status_code, 'None') = '2' AS equals,
       NOT (coalesce(smoking_status_code, 'None') = '2') AS not_equals,
       smoking_status_code IS NOT NULL AS exists, smoking_status_code IS NULL AS not_exists,
       {q.blank('smoking_status_code')} AS is_empty, NOT {q.blank('smoking_status_code')} AS is_not_empty
FROM checkup_results
"""


def lookup_value(spark: SparkSession, data_dir: str, table: str = "smoking_status_map",
                 default_on_miss: str = LOOKUP_MISS_LABEL) -> DataFrame:
    """Smoking status code translated to its label; misses give ``default_on_miss``."""
    df = _results(spark, data_dir)
    out = join_lookup(df, strip_ws("smoking_status_code"), lookup_table(spark, data_dir, table), "smk",
                      default_on_miss=default_on_miss)
    return out.select(*KEY, F.col("smk_label").alias("label"))


LOOKUP_VALUE_SQL = f"""
SELECT r.source_file, r.line_no, CASE WHEN l.code IS NULL THEN 'UNKNOWN' ELSE l.label END AS label
FROM checkup_results r
LEFT JOIN (SELECT code, label FROM code_lookups WHERE lookup_name = 'smoking_status_map') l
  ON l.code = {q.trim('r.smoking_status_code')}
"""


def lookup_multi_output(spark: SparkSession, data_dir: str, table: str = "gender_map") -> DataFrame:
    """Gender code and label filled together from one matched lookup record; null on a miss."""
    df = _results(spark, data_dir)
    out = join_lookup(df, strip_ws("patient_gender_csv"), lookup_table(spark, data_dir, table), "gdr")
    return out.select(*KEY, F.col("gdr_value").alias("gender_code"), F.col("gdr_label").alias("gender_label"))


LOOKUP_MULTI_OUTPUT_SQL = f"""
SELECT r.source_file, r.line_no, l.value AS gender_code, l.label AS gender_label
FROM checkup_results r
LEFT JOIN (SELECT code, value, label FROM code_lookups WHERE lookup_name = 'gender_map') l
  ON l.code = {q.trim('r.patient_gender_csv')}
"""


def oid_catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient, author and document id roots resolved through the OID catalog.

    The names are constants, so the catalog (a small fixed table, size
    checked) is resolved once on the driver and the values are literals in
    the projection.
    """
    cat = oid_catalog(spark, data_dir)
    return _results(spark, data_dir).select(
        *KEY,
        oid(cat, "patientIdMrnRootOid").alias("patient_root"),
        oid(cat, "authorIdRootOid").alias("author_root"),
        oid(cat, "documentIdRootOid").alias("document_root"),
    )


OID_CATALOG_LOOKUP_SQL = """
SELECT source_file, line_no,
  (SELECT max(value) FROM code_lookups WHERE lookup_name = '$oid_catalog$' AND code = 'patientIdMrnRootOid') AS patient_root,
  (SELECT max(value) FROM code_lookups WHERE lookup_name = '$oid_catalog$' AND code = 'authorIdRootOid') AS author_root,
  (SELECT max(value) FROM code_lookups WHERE lookup_name = '$oid_catalog$' AND code = 'documentIdRootOid') AS document_root
FROM checkup_results
"""


def panel_values(components: list[tuple[str, str, str]] | None = None) -> list[tuple[str, Column, str]]:
    """``(code, value, unit)`` of each panel component; the value is null when its cell is blank."""
    components = PANEL_COMPONENTS if components is None else components
    return [(code, F.when(~blank(col), strip_ws(col)), unit) for col, code, unit in components]


def panel_column(components: list[tuple[str, str, str]] | None = None) -> tuple[Column, Column]:
    """``(panel_type, components)`` of the blood panel of one row.

    A component is kept when its cell is non-blank; both columns are null
    when no component is kept.
    """
    parts = F.array(*[
        F.struct(F.lit(code).alias("code"), value.alias("value"), F.lit(unit).alias("unit"))
        for code, value, unit in panel_values(components)
    ])
    kept = F.filter(parts, lambda c: c["value"].isNotNull())
    has = F.size(kept) > 0
    return F.when(has, F.lit(PANEL_TYPE_CODE)), F.when(has, kept)


def panel_grouping(spark: SparkSession, data_dir: str,
                   components: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """The blood panel (hgb, rbc) of each row gathered into one panel of components."""
    ptype, comps = panel_column(components)
    return _results(spark, data_dir).select(*KEY, ptype.alias("panel_type"), comps.alias("components"))


def _numeric_rule(kind: str):
    return {"number": parse_number, "integer": parse_integer, "date": parse_date}[kind]


# Conversion rules checked on every checkup row, in order: (input field, kind).
CHECKUP_CONVERSION_RULES = [
    ("height_cm", "number"),
    ("weight_kg", "number"),
    ("systolic_bp", "integer"),
    ("diastolic_bp", "integer"),
    ("checkup_start_date", "date"),
]


def rule_errors(rules: list[tuple[str, str]]) -> Column:
    """Array of ``(rule_index, field)`` for every rule whose conversion fails, in rule order."""
    entries = []
    for i, (field, kind) in enumerate(rules, start=1):
        _, err = _numeric_rule(kind)(field)
        entries.append(F.when(err, F.struct(F.lit(i).alias("rule_index"), F.lit(field).alias("field"))))
    return F.array_compact(F.array(*entries))


def rule_error_capture(spark: SparkSession, data_dir: str,
                       rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every failing conversion rule of a row recorded as an error; the row is still rendered."""
    rules = CHECKUP_CONVERSION_RULES if rules is None else rules
    return _results(spark, data_dir).select(*KEY, rule_errors(rules).alias("errors"), F.lit(True).alias("rendered"))


def conditional_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commissioned claims take the claim amount as fee, direct ones the total cost.

    The test is evaluated once per row; each branch writes route and fee, and
    a failed integer conversion leaves fee null with ``failed`` set.
    """
    commissioned = strip_ws("commission_type_code") == "2"
    then_fee, then_err = parse_integer("claim_amount")
    else_fee, else_err = parse_integer("total_cost")
    return _claims(spark, data_dir).select(
        *KEY,
        F.when(commissioned, F.lit("commissioned")).otherwise(F.lit("direct")).alias("route"),
        F.when(commissioned, then_fee).otherwise(else_fee).alias("fee"),
        F.when(commissioned, then_err).otherwise(else_err).alias("failed"),
    )


CONDITIONAL_MAPPING_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN c THEN 'commissioned' ELSE 'direct' END AS route,
       CASE WHEN c THEN {q.int_value('claim_amount')} ELSE {q.int_value('total_cost')} END AS fee,
       CASE WHEN c THEN {q.int_error('claim_amount')} ELSE {q.int_error('total_cost')} END AS failed
FROM (SELECT *, {q.trim('commission_type_code')} = '2' AS c FROM checkup_claims)
"""


def convert_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes/no tokens read as booleans: the quality and toxicity flags of labelled documents.

    Tokens are ``true/1/yes/y`` and ``false/0/no/n`` in any case; blank is
    null; any other token sets the error flag.
    """
    df = read_table(spark, data_dir, "labels")
    qv, qe = parse_boolean(F.col("quality").cast("string"))
    tv, te = parse_boolean(F.col("toxic").cast("string"))
    return df.select("doc_id", qv.alias("quality"), tv.alias("toxic"), (qe | te).alias("error"))


_ERR_KIND = {"number": q.num_error, "integer": q.int_error, "date": q.date_error}
RULE_ERROR_CAPTURE_SQL = f"""
SELECT source_file, line_no,
       list_filter([{", ".join(
           f"CASE WHEN {_ERR_KIND[k](f)} THEN {{'rule_index': {i}, 'field': '{f}'}} END"
           for i, (f, k) in enumerate(CHECKUP_CONVERSION_RULES, start=1))}], lambda x: x IS NOT NULL) AS errors,
       true AS rendered
FROM checkup_results
"""

PANEL_GROUPING_SQL = f"""
SELECT source_file, line_no, CASE WHEN len(c) > 0 THEN 'COMP' END AS panel_type,
       CASE WHEN len(c) > 0 THEN c END AS components
FROM (SELECT source_file, line_no,
             list_filter([{", ".join(
                 f"{{'code': '{code}', 'value': CASE WHEN NOT {q.blank(col)} THEN {q.trim(col)} END, 'unit': '{unit}'}}"
                 for col, code, unit in PANEL_COMPONENTS)}], lambda x: x.value IS NOT NULL) AS c
      FROM checkup_results)
"""
