"""Exchange CSV files that mix record types.

The first cell of a line is its record type.  Line 1 names the file, line 2 the
items; each line 5 holds a person's line number, patient number and values in
the order of line 2; line 9 says how many persons there are.  A person's line
means nothing without line 2, so Spark splits the files into lines, reads each
line by itself and then joins the item names back by file and position.  One
large file is so read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.functions.text import strip_ws
from kenshin.operators.quarantine import stored
from kenshin.session import run_folder
from kenshin.sources.tables import ensure_conf

FILE_NAME, ITEM_NAMES, PERSON, PERSON_COUNT = "1", "2", "5", "9"
# A comma or the line's start, then a quoted cell, in which quotes are doubled, or a plain one.
_CELL = r'(?:^|,)("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_TO_END = 1 << 30


def csv_cells(line: Column) -> Column:
    """Cells of one CSV line, without their quotes."""
    quoted = F.transform(F.regexp_extract_all(line, F.lit(_CELL), F.lit(1)), lambda c: F.when(
        c.startswith('"'), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def read_exchange_lines(spark: SparkSession, root: str, line_end: str = "\r\n") -> DataFrame:
    """``path``, record ``type``, further ``cells`` and ``whole`` of every line of the files below ``root``.

    ``whole`` is false for a line with an open quote: part of a record whose
    cell holds a line end.
    """
    ensure_conf(spark)
    lines = spark.read.option("lineSep", line_end).option("recursiveFileLookup", True).text(root)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.select(F.col("_metadata.file_path").alias("path"), csv_cells(F.col("value")).alias("cells"), (quotes % 2 == 0).alias("whole")).select(
        "path", F.get("cells", F.lit(0)).alias("type"), F.slice("cells", 2, _TO_END).alias("cells"), "whole")


def file_report(lines: DataFrame) -> DataFrame:
    """One row per file: its name, items, declared and counted persons, and ``status``.

    ``status`` is the first that applies of ``broken_line``, ``no_name``,
    ``no_items``, ``no_count``, ``wrong_count`` and ``ok``.  A line that must be
    there once counts as missing if several differ.  Equal lines about a file and
    all its persons' lines are counted first, by hash, so that no lines are sorted.
    """
    def only(kind: str, value: Column) -> Column:
        found = F.when(F.col("type") == kind, value)
        return F.when(F.min(found) == F.max(found), F.min(found))
    status = (F.when(F.col("broken") > 0, "broken_line").when(F.col("name").isNull(), "no_name").when(F.col("items").isNull(), "no_items")
              .when(F.col("declared").isNull(), "no_count").when(F.col("declared") != F.col("persons"), "wrong_count").otherwise("ok"))
    first = F.get("cells", F.lit(0))
    about = F.when(F.col("type").isin(FILE_NAME, ITEM_NAMES, PERSON_COUNT), F.col("cells"))
    counted = lines.groupBy("path", "type", "whole", about.alias("cells")).agg(F.count(F.lit(1)).alias("n"))
    def total(of: Column) -> Column:
        return F.sum(F.when(of, F.col("n")).otherwise(0))
    return counted.groupBy("path").agg(
        only(FILE_NAME, first).alias("name"), only(ITEM_NAMES, F.col("cells")).alias("items"),
        only(PERSON_COUNT, strip_ws(first).try_cast("bigint")).alias("declared"),
        total(F.col("type") == PERSON).alias("persons"), total(~F.col("whole")).alias("broken"),
    ).withColumn("status", status)


def person_items(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per person and item whose cell isn't blank, of the files whose status is ``ok``."""
    named = files.filter("status = 'ok'").select("path", "name", F.transform("items", strip_ws).alias("items"))
    return lines.filter(F.col("type") == PERSON).join(named, "path").select(
        "name", "cells", "items", F.slice("cells", 3, _TO_END).alias("values")).select(
        F.col("name").alias("source_file"), F.get("cells", F.lit(0)).try_cast("bigint").alias("line_no"),
        strip_ws(F.get("cells", F.lit(1))).alias("patient_mrn"), F.inline(F.arrays_zip("items", "values")).alias("item", "value")
    ).withColumn("value", strip_ws("value")).filter("item <> '' AND value <> ''")


def import_exchange_files(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Persons' values of all exchange files below ``root``: one row per person and item.

    Every file's status is stored as a table at ``report``; those that are not
    ``ok`` give no rows.
    """
    lines = read_exchange_lines(spark, root)
    if report is None:
        files = stored(spark, file_report(lines), "exchange_file_report")
    else:
        file_report(lines).write.parquet(report)
        files = spark.read.parquet(report)
    return person_items(lines, files)
