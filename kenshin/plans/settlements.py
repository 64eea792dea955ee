"""Settlement totals of submissions, with a summary document for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.functions.text import folder_of
from kenshin.operators import render
from kenshin.operators.quarantine import stored
from kenshin.plans import claims, results
from kenshin.plans import sql_text as q
from kenshin.plans.common import materialize
from kenshin.session import run_folder
from kenshin.sinks.files import write_named_files

CHECKUP, GUIDANCE = "1", "2"
# Largest values that the summary document's fields hold.
MAX_SUBJECTS, MAX_TOTAL = 999_999, 999_999_999
_AMOUNTS = {"cost_total": "total_cost_value", "payment_total": "copayment_amount_value", "claim_total": "claim_amount_value"}


def settlement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects, costs, patients' payments and claims of each submission and service with a valid claim.

    Documents and claims are added up in one aggregate, partly before the
    shuffle, so a submission that holds a large share of all rows costs no more
    than others.
    """
    def subjects(documents: DataFrame, service: str) -> DataFrame:
        return documents.filter("status = 'valid'").select(folder_of("source_file").alias("submission_id"), F.lit(service).alias("service"), F.lit(1).alias("subject"))

    def amounts(rows: DataFrame, service: str) -> DataFrame:
        return rows.filter("status = 'valid'").select(folder_of("source_file").alias("submission_id"), F.lit(service).alias("service"),
                                                      F.lit(1).alias("claim"), *[F.col(c).alias(name) for name, c in _AMOUNTS.items()])

    parts = [amounts(claims.checked_checkup_claims(spark, data_dir, columns=claims.CHECKUP_STATUS_COLUMNS), CHECKUP),
             amounts(claims.checked_guidance_claims(spark, data_dir, columns=claims.GUIDANCE_STATUS_COLUMNS), GUIDANCE),
             subjects(results.checkup_result_frame(spark, data_dir, with_xml=False), CHECKUP),
             subjects(results.guidance_record_frame(spark, data_dir, with_xml=False), GUIDANCE)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    totals = rows.groupBy("submission_id", "service").agg(
        F.count("claim").alias("claims"), F.count("subject").alias("subject_count"), *[F.sum(c).alias(c) for c in _AMOUNTS])
    fits = F.col("subject_count") <= MAX_SUBJECTS
    for c in _AMOUNTS:
        fits = fits & (F.col(c) <= MAX_TOTAL)
    return totals.filter("claims > 0").drop("claims").withColumn("fits", fits)


def settlement_summary_totals(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Settlement totals of each submission and service.

    Each row that fits into a summary document is also written as one, in yen,
    at ``<submission>/summary-<service>.xml`` under ``out_root``.
    """
    totals = stored(spark, settlement_totals(spark, data_dir), "settlement_summary_totals")
    documents = totals.filter("fits").select(
        F.concat("submission_id", F.lit("/summary-"), "service", F.lit(".xml")).alias("rel_path"),
        render.summary_doc(F.col("subject_count"), F.col("cost_total"), F.col("payment_total"), F.col("claim_total"), service=F.col("service")).alias("xml"))
    manifest = write_named_files(documents, out_root or run_folder(spark, "settlement_summaries"))
    materialize(spark, manifest, run_folder(spark, "settlement_summary_manifest"))
    return totals


SETTLEMENT_SUMMARY_TOTALS_SQL = f"""
WITH claims AS (
  SELECT {q.folder('source_file')} AS submission_id, '1' AS service, cost, copay, claim
  FROM {claims.CHECKED_CHECKUP_CLAIMS_SQL} WHERE status = 'valid'
  UNION ALL
  SELECT d.submission_id, '2', {q.int_value('r.total_cost')}, {q.int_value('r.copayment_amount')}, {q.int_value('r.claim_amount')}
  FROM ({claims.GUIDANCE_CLAIM_FIELDS_SQL}) d JOIN {q.distinct_rows('guidance_claims')} r USING (source_file, line_no)
  WHERE d.status = 'valid'),
subjects AS (
  SELECT {q.folder('source_file')} AS submission_id, '1' AS service FROM ({results.CHECKUP_RESULT_FIELDS_SQL}) WHERE status = 'valid'
  UNION ALL
  SELECT {q.folder('source_file')}, '2' FROM ({results.GUIDANCE_RECORD_FIELDS_SQL}) WHERE status = 'valid')
SELECT *, subject_count <= 999999 AND greatest(cost_total, payment_total, claim_total) <= 999999999 AS fits
FROM (SELECT submission_id, service,
             (SELECT count(*) FROM subjects s WHERE s.submission_id = c.submission_id AND s.service = c.service) AS subject_count,
             sum(cost)::BIGINT AS cost_total, sum(copay)::BIGINT AS payment_total, sum(claim)::BIGINT AS claim_total
      FROM claims c GROUP BY submission_id, service)
"""
