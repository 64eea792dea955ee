"""Jobs over delivered CSV files: load report, header checks, ingest, snapshots.

Files are parsed once per job by the executor holding them
(``sources.feed_files``); the per-file reports and per-line records are then
ordinary DataFrames.  Ingest turns records into the shape of the feed tables
(``source_file``, ``line_no``, ``received_at`` and the feed's columns), so
the same mappers run on tables and on delivered files.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.operators.quarantine import stored
from kenshin.session import local_path, run_folder
from kenshin.sinks.files import write_bytes_atomically
from kenshin.sources.feed_files import FILE_COLUMNS, decode, file_record_maps, file_records, file_report, parse
from kenshin.sources.tables import read_table

# Feed table of each delivery profile, and of each path folder for files
# whose profile is unknown.
PROFILE_FEEDS = {
    "health_checkup_full": "checkup_results",
    "health_guidance_full": "guidance_records",
    "checkup_settlement": "checkup_claims",
    "guidance_settlement": "guidance_claims",
}
FOLDER_FEEDS = {"hc": "checkup_results", "hg": "guidance_records", "cs": "checkup_claims", "gs": "guidance_claims"}
# Columns every delivered file must have, by profile; others use the default.
REQUIRED_COLUMNS = {"guidance_settlement": ["doc_id"]}
DEFAULT_REQUIRED = ["doc_id", "patient_mrn"]
# Column whose absence makes a file unloadable.
KEY_COLUMN = "doc_id"
# Columns every feed table starts with; the rest come from the file.
FEED_KEYS = ["source_file", "line_no", "received_at"]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def lower_names(header: Column) -> Column:
    return F.transform(F.coalesce(header, F.array().cast("array<string>")), lambda h: F.lower(h))


def load_status(decoded: Column, header: Column) -> Column:
    return (F.when(~decoded, F.lit("bad_bytes"))
            .when(~F.array_contains(lower_names(header), KEY_COLUMN), F.lit("missing_required"))
            .otherwise(F.lit("ok")))


def feed_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: whether it loads and how many data, comment and ragged lines it has."""
    rep = file_report(_files(spark, data_dir))
    status = load_status(F.col("decoded"), F.col("header"))
    ok = status == "ok"
    return rep.select(
        "file_id", status.alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in ["rows", "comment_lines", "ragged_lines"]],
    )


def header_normalization(spark: SparkSession, data_dir: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Header names of each decodable file with a header, trimmed and renamed.

    ``rename`` maps a trimmed name to a new one; names it lacks stay as
    trimmed.  By default every name becomes its lower-case form.
    """
    files = _files(spark, data_dir).filter(F.col("has_header"))
    rep = file_report(files).filter(F.col("decoded"))
    if rename is None:
        cols = lower_names(F.col("header"))
    else:
        m = F.create_map(*[F.lit(x) for kv in rename.items() for x in kv]) if rename else None
        cols = F.transform(F.col("header"), lambda h: F.coalesce(m[h], h) if m is not None else h)
    return rep.select("file_id", cols.alias("columns"))


def required_for_profile(profile: Column, required: dict[str, list[str]] | None = None,
                         default: list[str] | None = None) -> Column:
    required = REQUIRED_COLUMNS if required is None else required
    default = DEFAULT_REQUIRED if default is None else default
    out = F.array(*[F.lit(c) for c in default])
    for name, cols in required.items():
        out = F.when(profile == name, F.array(*[F.lit(c) for c in cols])).otherwise(out)
    return out


def required_columns_check(spark: SparkSession, data_dir: str, required: dict[str, list[str]] | None = None,
                           default: list[str] | None = None) -> DataFrame:
    """Per decodable file: required columns its header lacks (compared trimmed and lower-cased)."""
    files = _files(spark, data_dir)
    rep = file_report(files).filter(F.col("decoded"))
    df = rep.join(files.select("file_id", "profile"), "file_id")
    names = lower_names(F.col("header"))
    missing = F.filter(required_for_profile(F.col("profile"), required, default),
                       lambda c: ~F.array_contains(names, c))
    return df.select("file_id", missing.alias("missing"), (F.size(missing) > 0).alias("rejected"))


def feed_of(profile: Column, file_path: Column) -> Column:
    """Feed table a file belongs to: by its profile, else by its path folder."""
    by_profile = F.lit(None).cast("string")
    for p, t in PROFILE_FEEDS.items():
        by_profile = F.when(profile == p, F.lit(t)).otherwise(by_profile)
    kind_folder = F.regexp_extract(file_path, r"/([^/]+)/[^/]*$", 1)
    by_folder = F.lit(None).cast("string")
    for f, t in FOLDER_FEEDS.items():
        by_folder = F.when(kind_folder == f, F.lit(t)).otherwise(by_folder)
    return F.coalesce(by_profile, by_folder)


def ingested_records(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Kept data lines of loadable files: file metadata, feed and a ``record`` map.

    The map goes from lower-cased header name to trimmed cell; for a name
    that repeats in a header the last cell wins.  Each file is parsed once.
    """
    df = file_record_maps(files, KEY_COLUMN)
    return df.select("file_id", F.col("file_path").alias("source_file"), "line_no", "received_at",
                     feed_of(F.col("profile"), F.col("file_path")).alias("feed"), "record")


def feed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files read into rows of their feed: one row per kept data line.

    The result is stored once, so the Python parse runs a single time.
    """
    return stored(spark, ingested_records(spark, _files(spark, data_dir)), "feed_file_ingest")


def as_feed_table(records: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """Records of one feed in that feed table's shape: keys, then the named columns as text.

    A column the file lacks is the empty string, as an empty cell would be.
    """
    cells = [F.coalesce(F.element_at(F.col("record"), F.lit(c)), F.lit("")).alias(c)
             for c in columns if c not in FEED_KEYS]
    return records.filter(F.col("feed") == feed).select(*FEED_KEYS, *cells)


def csv_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV text of each delivered file parsed into string rows (byte-order mark dropped).

    One row per kept data line: the file, its kept-line number, the trimmed
    header names and the trimmed cells.
    """
    files = _files(spark, data_dir)
    return file_records(files, with_header=True).select("file_id", "line_no", "header", "cells")


def json_record_snapshot(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Save each loadable file's parsed rows as one JSON array, ``<folder>/<stem>.json``.

    Objects map trimmed header names to trimmed cells in file order, with
    non-ASCII text unescaped.  Returns one row per written file.
    """
    root = local_path(out_root or run_folder(spark, "json_record_snapshot")).rstrip("/")

    def run(batches):
        for batch in batches:
            ids, names, counts = [], [], []
            cols = {n: batch.column(n).to_pylist() for n in batch.schema.names}
            for i in range(batch.num_rows):
                _, text = decode(cols["content"][i], cols["declared_encoding"][i])
                if text is None:
                    continue
                header, records, _, _ = parse(text, cols["delimiter"][i], bool(cols["has_header"][i]),
                                              cols["column_names"][i])
                if header is None or KEY_COLUMN not in [h.lower() for h in header]:
                    continue
                path = cols["file_path"][i]
                folder, _, name = path.rpartition("/")
                stem = name.rsplit(".", 1)[0] if "." in name else name
                body = json.dumps([dict(zip(header, r)) for r in records], ensure_ascii=False, indent=2)
                write_bytes_atomically(os.path.join(root, folder, f"{stem}.json"), body.encode("utf-8"))
                ids.append(cols["file_id"][i]), names.append(f"{stem}.json"), counts.append(len(records))
            yield pa.RecordBatch.from_pydict({"file_id": ids, "json_name": names, "records": counts},
                                             schema=pa.schema([("file_id", pa.int64()), ("json_name", pa.string()),
                                                               ("records", pa.int64())]))

    files = _files(spark, data_dir).select(*FILE_COLUMNS, "file_path")
    return stored(spark, files.mapInArrow(run, "file_id bigint, json_name string, records bigint"),
                  "json_record_snapshot")
