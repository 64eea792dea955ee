"""Checkup and guidance settlement (claim) jobs.

Validity of a claim is decided by ``operators.validity``; invalid claims are
kept in document outputs with their reason and left out of every total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.functions.convert import parse_integer
from kenshin.functions.text import blank, fold_digits, folder_of, strip_ws
from kenshin.operators import render
from kenshin.operators.lookups import oid_catalog
from kenshin.operators.validity import checkup_claim_status, guidance_claim_status
from kenshin.operators.quarantine import stored, write_documents
from kenshin.plans import sql_text as q
from kenshin.plans.common import nz
from kenshin.session import run_folder
from kenshin.sources.tables import feed_keys, read_feed, read_table

# Root given to a guidance claim id that has an extension but no root.
GUIDANCE_DEFAULT_ROOT = "1.2.392.200119.6.1.GC.DEFAULT"
# Creation time written into every guidance claim of one batch.
DEFAULT_CREATION_TIME = "20250401000000+0000"
# Sketch size (log2 of buckets) for distinct-patient estimates.
PATIENT_SKETCH_LG_K = 14


# Columns that decide whether a claim is valid.
CHECKUP_STATUS_COLUMNS = ["checkup_org_code", "insurer_no", "copayment_type_code", "claim_type_code", "commission_type_code",
                          "total_points", "total_cost", "copayment_amount", "claim_amount"]
GUIDANCE_STATUS_COLUMNS = ["guidance_org_code", "insurer_no", "guidance_level_code", "timing_code", "points_completed",
                           "points_intended", "total_cost", "copayment_amount", "claim_amount"]


def checked_checkup_claims(spark: SparkSession, data_dir: str, feed: DataFrame | None = None,
                           columns: list[str] | None = None, with_cells: bool = False) -> DataFrame:
    """Distinct checkup claim rows with parsed amounts, reason and status.

    ``columns`` as in ``read_feed``, ``with_cells`` as in ``operators.validity``.
    """
    return checkup_claim_status(read_feed(spark, data_dir, "checkup_claims", feed, columns),
                                feed_keys(spark, data_dir, "checkup_claims", feed), with_cells)


def checked_guidance_claims(spark: SparkSession, data_dir: str, feed: DataFrame | None = None,
                            columns: list[str] | None = None, with_cells: bool = False) -> DataFrame:
    """Distinct guidance claim rows with parsed values and status; arguments as for checkup claims."""
    return guidance_claim_status(read_feed(spark, data_dir, "guidance_claims", feed, columns),
                                 feed_keys(spark, data_dir, "guidance_claims", feed), with_cells)


def insurer_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insurer: number of valid checkup claims, claim and cost totals."""
    valid = checked_checkup_claims(spark, data_dir, columns=CHECKUP_STATUS_COLUMNS).filter(F.col("status") == "valid")
    return (
        valid.groupBy(strip_ws("insurer_no").alias("insurer_no"))
        .agg(
            F.count(F.lit(1)).alias("valid_claims"),
            F.sum("claim_amount_value").alias("claim_total"),
            F.sum("total_cost_value").alias("cost_total"),
        )
    )


def provider_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checkup provider and month of receipt: valid claims and totals."""
    valid = checked_checkup_claims(spark, data_dir, columns=[*CHECKUP_STATUS_COLUMNS, "received_at"]).filter(F.col("status") == "valid")
    return (
        valid.groupBy(
            strip_ws("checkup_org_code").alias("checkup_org_code"),
            F.date_format("received_at", "yyyy-MM").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("claim_amount_value").alias("claim_total"),
            F.sum("total_cost_value").alias("cost_total"),
        )
    )


def claim_amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose claim amount is not total cost minus copayment."""
    amounts = ["total_cost", "copayment_amount", "claim_amount"]
    df = read_feed(spark, data_dir, "checkup_claims", columns=amounts).select(
        "source_file", "line_no", "doc_id", *[parse_integer(c)[0].alias(f"{c}_value") for c in amounts])
    diff = F.col("claim_amount_value") - (F.col("total_cost_value") - F.col("copayment_amount_value"))
    return (
        df.filter(
            F.col("claim_amount_value").isNotNull()
            & F.col("total_cost_value").isNotNull()
            & F.col("copayment_amount_value").isNotNull()
            & (diff != 0)
        )
        .select("source_file", "line_no", "doc_id", diff.alias("difference"))
    )


def render_checkup_claims(df: DataFrame, catalog: dict | None) -> DataFrame:
    """Add ``submission_id``, ``file_name`` and the cc08 ``xml`` to checked claims.

    Without a catalog the ``xml`` column is null (jobs that only count).
    """
    xml = F.lit(None).cast("string") if catalog is None else render.checkup_claim(catalog, {
        "doc_id": F.col("doc_key"),
        "mrn": nz("patient_mrn"),
        "org": nz("checkup_org_code"),
        "insurer": nz("insurer_no"),
        "copayment_type": nz("copayment_type_code"),
        "claim_type": strip_ws("claim_type_code"),
        "commission_type": nz("commission_type_code"),
        "total_points": F.coalesce(F.col("total_points_value").cast("string"), nz("total_points")),
        "total_cost": F.coalesce(F.col("total_cost_value").cast("string"), nz("total_cost")),
        "copayment_amount": F.coalesce(F.col("copayment_amount_value").cast("string"), nz("copayment_amount")),
        "claim_amount": F.coalesce(F.col("claim_amount_value").cast("string"), nz("claim_amount")),
    })
    return df.select(
        "*",
        folder_of("source_file").alias("submission_id"),
        F.concat(F.lit("cs_"), F.col("doc_key"), F.lit(".xml")).alias("file_name"),
        xml.alias("xml"),
    )


def checkup_claim_frame(spark: SparkSession, data_dir: str, feed: DataFrame | None = None,
                        with_xml: bool = True) -> DataFrame:
    """One cc08 document per distinct checkup claim row, with status and reason."""
    cat = oid_catalog(spark, data_dir) if with_xml else None
    df = render_checkup_claims(checked_checkup_claims(spark, data_dir, feed, with_cells=with_xml), cat)
    return df.select(
        "doc_id", "source_file", "line_no", "submission_id", "file_name", "status", "reason",
        F.col("claim_amount_value").alias("claim_amount"), "xml",
    )


def checkup_claim_documents(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Render, check and write cc08 documents under ``CLAIMS/``; one row per distinct feed row."""
    table = stored(spark, checkup_claim_frame(spark, data_dir), "checkup_claim_documents")
    write_documents(spark, table, out_root or run_folder(spark, "checkup_claim_documents-files"), "CLAIMS")
    return table


def document_xml_sink(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write one UTF-8 file per checkup claim document; returns the paths of the valid ones.

    Invalid documents are written as ``.invalid.xml`` beside them and not
    returned.  Rewriting gives the same files.
    """
    root = out_root or run_folder(spark, "document_xml_sink")
    table = stored(spark, checkup_claim_frame(spark, data_dir), "document_xml_sink-docs")
    write_documents(spark, table, root, "CLAIMS")
    return table.filter(F.col("status") == "valid").select(
        F.concat_ws("/", "submission_id", F.lit("CLAIMS"), "file_name").alias("path"), "doc_id")


def render_guidance_claims(df: DataFrame, catalog: dict | None, creation_time: str = DEFAULT_CREATION_TIME,
                           default_root: str = GUIDANCE_DEFAULT_ROOT) -> DataFrame:
    """Add ``submission_id``, ``file_name``, ``document_root`` and the gc08 ``xml``.

    Without a catalog the ``xml`` column is null (jobs that only count).
    """
    root = F.when(blank("doc_id_root"), F.lit(default_root)).otherwise(strip_ws("doc_id_root"))
    df = df.withColumn("document_root", root)
    xml = F.lit(None).cast("string") if catalog is None else render.guidance_claim(catalog, {
        "document_root": F.col("document_root"),
        "doc_id": F.col("doc_key"),
        "org": nz("guidance_org_code"),
        "mrn": nz("patient_mrn"),
        "insurer": nz("insurer_no"),
        "level": strip_ws("guidance_level_code"),
        "timing": strip_ws("timing_code"),
        "copayment_type": strip_ws("copayment_type_code"),
        "points_completed": F.col("points_completed_value"),
        "points_intended": F.col("points_intended_value"),
        "total_cost": F.col("total_cost_value"),
        "copayment_amount": F.col("copayment_amount_value"),
        "claim_amount": F.col("claim_amount_value"),
    }, creation_time)
    return df.select(
        "*",
        folder_of("source_file").alias("submission_id"),
        F.concat(F.lit("gs_"), F.col("doc_key"), F.lit(".xml")).alias("file_name"),
        xml.alias("xml"),
    )


def guidance_claim_frame(spark: SparkSession, data_dir: str,
                         creation_time: str = DEFAULT_CREATION_TIME, feed: DataFrame | None = None,
                         with_xml: bool = True) -> DataFrame:
    """One gc08 document per distinct guidance claim row, with status."""
    cat = oid_catalog(spark, data_dir) if with_xml else None
    df = render_guidance_claims(checked_guidance_claims(spark, data_dir, feed, with_cells=with_xml), cat, creation_time)
    return df.select(
        "doc_id", "source_file", "line_no", "submission_id", "file_name", "document_root", "status",
        F.col("points_completed_value").try_cast("int").alias("points_completed"),
        F.col("claim_amount_value").alias("claim_amount"), "xml",
    )


def guidance_claim_documents(spark: SparkSession, data_dir: str, out_root: str | None = None,
                             creation_time: str = DEFAULT_CREATION_TIME) -> DataFrame:
    """Render, check and write gc08 documents under ``CLAIMS/``; one row per distinct feed row."""
    table = stored(spark, guidance_claim_frame(spark, data_dir, creation_time), "guidance_claim_documents")
    write_documents(spark, table, out_root or run_folder(spark, "guidance_claim_documents-files"), "CLAIMS")
    return table


def guidance_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guidance provider and level: programmes and point totals."""
    points = ["points_completed", "points_intended"]
    df = read_feed(spark, data_dir, "guidance_claims", columns=["guidance_org_code", "guidance_level_code", *points])
    for c in points:
        value, error = parse_integer(c)
        df = df.withColumn(f"{c}_value", value).withColumn(f"{c}_error", error)
    unparsed = F.col("points_completed_error") | F.col("points_intended_error")
    return (
        df.groupBy(
            strip_ws("guidance_org_code").alias("guidance_org_code"),
            strip_ws("guidance_level_code").alias("guidance_level_code"),
        )
        .agg(
            F.count(F.lit(1)).alias("programmes"),
            F.coalesce(F.sum("points_completed_value"), F.lit(0)).cast("bigint").alias("points_completed"),
            F.coalesce(F.sum("points_intended_value"), F.lit(0)).cast("bigint").alias("points_intended"),
            F.count_if(unparsed).alias("unparsed"),
        )
    )


def patient_key(col: str = "patient_mrn"):
    return fold_digits(strip_ws(col))


def approx_distinct_patients_per_insurer(spark: SparkSession, data_dir: str,
                                         lg_k: int = PATIENT_SKETCH_LG_K) -> DataFrame:
    """Per insurer, an estimate of distinct patients with checkup claims.

    Uses a mergeable HLL sketch: each task keeps one small sketch per insurer,
    so a hot insurer never gathers its patients in one place.  Small counts are
    exact because the sketch keeps its hash list until it fills.
    """
    df = read_table(spark, data_dir, "checkup_claims")  # copies of a row do not change a distinct count
    key = patient_key()
    return (
        df.select(strip_ws("insurer_no").alias("insurer_no"), F.when(key != "", key).alias("k"))
        .groupBy("insurer_no")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("k", lg_k)).alias("patients"))
    )


def results_claims_id_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: patients with claims but no result, and results but no claim."""
    key = patient_key()
    results = (
        read_table(spark, data_dir, "checkup_results")
        .select(strip_ws("author_institution_id").alias("provider"), key.alias("patient"))
        .filter(F.col("patient") != "").distinct()
    )
    claims = (
        read_table(spark, data_dir, "checkup_claims")
        .select(strip_ws("checkup_org_code").alias("provider"), key.alias("patient"))
        .filter(F.col("patient") != "").distinct()
    )
    claim_only = claims.join(results, ["provider", "patient"], "left_anti").withColumn("side", F.lit("claim_only"))
    result_only = results.join(claims, ["provider", "patient"], "left_anti").withColumn("side", F.lit("result_only"))
    return (
        claim_only.unionByName(result_only)
        .groupBy("provider", "side").agg(F.count(F.lit(1)).alias("patients"))
    )


def _t(c: str) -> str:
    return q.trim(c)


# Checkup claims with parsed amounts, reason and status, in DuckDB SQL.
CHECKED_CHECKUP_CLAIMS_SQL = f"""
(SELECT *, CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS status FROM (
  SELECT *,
    CASE WHEN doc_rows >= 2 THEN 'duplicate'
         WHEN doc_key = '' OR {q.unsafe('doc_key')} THEN 'bad_id'
         WHEN NOT (regexp_matches({_t('insurer_no')}, '^[0-9]{{1,8}}$')
                   AND regexp_matches({_t('checkup_org_code')}, '^[0-9]{{10}}$')
                   AND regexp_matches({_t('claim_type_code')}, '^[1-5]$')
                   AND ({_t('commission_type_code')} = '' OR regexp_matches({_t('commission_type_code')}, '^[1-2]$'))
                   AND {_t('copayment_type_code')} <> '') THEN 'bad_code'
         WHEN NOT (coalesce(cost BETWEEN 0 AND 999999999, false)
                   AND coalesce(copay BETWEEN 0 AND 999999999, false)
                   AND coalesce(claim BETWEEN 0 AND 999999999, false)
                   AND ({_t('total_points')} = '' OR coalesce(points BETWEEN 0 AND 9999, false))) THEN 'bad_amount'
    END AS reason
  FROM (SELECT *, count(*) OVER (PARTITION BY doc_key) AS doc_rows,
               {q.int_value('total_cost')} AS cost, {q.int_value('copayment_amount')} AS copay,
               {q.int_value('claim_amount')} AS claim, {q.int_value('total_points')} AS points
        FROM (SELECT *, {_t('doc_id')} AS doc_key FROM {q.distinct_rows('checkup_claims')}))))
"""

INSURER_CLAIM_TOTALS_SQL = f"""
SELECT {_t('insurer_no')} AS insurer_no, count(*) AS valid_claims, sum(claim) AS claim_total,
       sum(cost) AS cost_total
FROM {CHECKED_CHECKUP_CLAIMS_SQL} WHERE status = 'valid' GROUP BY 1
"""

PROVIDER_CLAIM_TOTALS_SQL = f"""
SELECT {_t('checkup_org_code')} AS checkup_org_code, strftime(received_at, '%Y-%m') AS month,
       count(*) AS claims, sum(claim) AS claim_total, sum(cost) AS cost_total
FROM {CHECKED_CHECKUP_CLAIMS_SQL} WHERE status = 'valid' GROUP BY 1, 2
"""

CHECKUP_CLAIM_STATUS_SQL = f"""
SELECT doc_id, source_file, line_no, {q.folder('source_file')} AS submission_id,
       'cs_' || doc_key || '.xml' AS file_name, status, reason, claim AS claim_amount
FROM {CHECKED_CHECKUP_CLAIMS_SQL}
"""

CLAIM_AMOUNT_CONSISTENCY_SQL = f"""
SELECT source_file, line_no, doc_id, claim - (cost - copay) AS difference
FROM (SELECT *, {q.int_value('total_cost')} AS cost, {q.int_value('copayment_amount')} AS copay,
             {q.int_value('claim_amount')} AS claim FROM {q.distinct_rows('checkup_claims')})
WHERE cost IS NOT NULL AND copay IS NOT NULL AND claim IS NOT NULL AND claim <> cost - copay
"""

_PATIENT = q.fold(q.trim("patient_mrn"))
RESULTS_CLAIMS_ID_AGREEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT {_t('author_institution_id')} AS provider, {_PATIENT} AS patient
           FROM checkup_results WHERE {_PATIENT} <> ''),
     c AS (SELECT DISTINCT {_t('checkup_org_code')} AS provider, {_PATIENT} AS patient
           FROM checkup_claims WHERE {_PATIENT} <> '')
SELECT provider, side, count(*) AS patients FROM (
  SELECT provider, 'claim_only' AS side FROM (SELECT * FROM c EXCEPT SELECT * FROM r)
  UNION ALL
  SELECT provider, 'result_only' AS side FROM (SELECT * FROM r EXCEPT SELECT * FROM c))
GROUP BY 1, 2
"""

GUIDANCE_SESSION_TOTALS_SQL = f"""
SELECT {_t('guidance_org_code')} AS guidance_org_code, {_t('guidance_level_code')} AS guidance_level_code,
       count(*) AS programmes,
       coalesce(sum(CASE WHEN {q.blank('points_completed')} THEN 0 ELSE {q.int_value('points_completed')} END), 0)
         AS points_completed,
       coalesce(sum({q.int_value('points_intended')}), 0) AS points_intended,
       count(*) FILTER (WHERE {q.int_error('points_completed')} OR {q.int_error('points_intended')}) AS unparsed
FROM {q.distinct_rows('guidance_claims')} GROUP BY 1, 2
"""


GUIDANCE_CLAIM_FIELDS_SQL = f"""
SELECT doc_id, source_file, line_no, {q.folder('source_file')} AS submission_id, 'gs_' || doc_key || '.xml' AS file_name,
       CASE WHEN {q.blank('doc_id_root')} THEN 'GUIDANCE_DEFAULT' ELSE {_t('doc_id_root')} END AS document_root,
       CASE WHEN doc_key <> '' AND NOT {q.unsafe('doc_key')} AND doc_rows = 1
                 AND regexp_matches({_t('insurer_no')}, '^[0-9]{{1,8}}$')
                 AND regexp_matches({_t('guidance_org_code')}, '^[0-9]{{10}}$')
                 AND regexp_matches({_t('guidance_level_code')}, '^[1-4]$')
                 AND regexp_matches({_t('timing_code')}, '^[1-5]$')
                 AND coalesce(done BETWEEN 0 AND 9999, false) AND coalesce(planned BETWEEN 0 AND 9999, false)
                 AND coalesce(cost BETWEEN 0 AND 999999999, false) AND coalesce(copay BETWEEN 0 AND 999999999, false)
                 AND coalesce(claim BETWEEN 0 AND 999999999, false)
            THEN 'valid' ELSE 'invalid' END AS status,
       CAST(done AS INT) AS points_completed, claim AS claim_amount
FROM (SELECT *, count(*) OVER (PARTITION BY doc_key) AS doc_rows,
             CASE WHEN {q.blank('points_completed')} THEN 0 ELSE {q.int_value('points_completed')} END AS done,
             {q.int_value('points_intended')} AS planned, {q.int_value('total_cost')} AS cost,
             {q.int_value('copayment_amount')} AS copay, {q.int_value('claim_amount')} AS claim
      FROM (SELECT *, {_t('doc_id')} AS doc_key FROM {q.distinct_rows('guidance_claims')}))
""".replace("'GUIDANCE_DEFAULT'", f"'{GUIDANCE_DEFAULT_ROOT}'")
