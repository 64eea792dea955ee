"""Plain XML exports of tables and trial conversions of delivered files.

The export format is ``<records><record><column>text</column>...</record>``
with column names made safe as tags.  Table exports are built in the JVM:
each row renders its record, and each source file's records are gathered in
line order into one document (a document is one file, bounded by that file's
size).  Trial conversions pick the first files of every folder with a
ranking window that Spark limits per partition before it shuffles.
"""

from __future__ import annotations

import os
import re
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kenshin.functions.text import xml_text
from kenshin.operators.quarantine import stored
from kenshin.session import local_path, run_folder
from kenshin.sinks.files import write_bytes_atomically
from kenshin.sources.feed_files import FILE_COLUMNS, decode, parse
from kenshin.sources.tables import read_table

# Encoding trial conversions read files with.
TRIAL_ENCODING = "shift_jis"


def safe_tag(name: str) -> str:
    """Column name as an XML tag: characters outside ``[a-zA-Z0-9_.-]`` become '_',
    and '_' leads unless the name starts with a letter or '_'."""
    tag = re.sub(r"[^a-zA-Z0-9_.\-]", "_", name)
    if not re.match(r"^[a-zA-Z_]", tag):
        tag = "_" + tag
    return tag


def safe_tags(names: list[str]) -> list[str]:
    """Safe tags for a header, with a numeric suffix where two names collide."""
    out, seen = [], {}
    for n in names:
        t = safe_tag(n)
        if t in seen:
            seen[t] += 1
            t = f"{t}_{seen[t]}"
        else:
            seen[t] = 0
        out.append(t)
    return out


def records_document(header: list[str], rows: list[list[str]]) -> str:
    """A records XML document of the given rows."""
    tags = safe_tags(header)
    parts = ['<?xml version="1.0" encoding="UTF-8"?>\n<records>']
    for r in rows:
        parts.append("<record>" + "".join(f"<{t}>{escape(v or '')}</{t}>" for t, v in zip(tags, r)) + "</record>")
    parts.append("</records>")
    return "\n".join(parts)


def generic_xml_export(spark: SparkSession, data_dir: str, table: str = "guidance_records",
                       group: str = "source_file", order: str = "line_no") -> DataFrame:
    """Export a table as one records document per ``group`` value, rows in ``order``."""
    df = read_table(spark, data_dir, table)
    tags = safe_tags(df.columns)
    record = F.concat(F.lit("<record>"), *[
        F.concat(F.lit(f"<{t}>"), F.coalesce(xml_text(F.col(c).cast("string")), F.lit("")), F.lit(f"</{t}>"))
        for c, t in zip(df.columns, tags)
    ], F.lit("</record>"))
    rows = df.select(F.col(group).alias("group"), F.col(order).alias("ord"), record.alias("rec"))
    docs = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("ord", "rec"))), lambda x: x["rec"]), "")
        .alias("body"),
    )
    return docs.select(
        F.col("group").alias(group), "records",
        F.array(*[F.lit(t) for t in tags]).alias("tags"),
        F.concat(F.lit('<?xml version="1.0" encoding="UTF-8"?><records>'), F.col("body"), F.lit("</records>"))
        .alias("xml"),
    )


def sample_first_files(spark: SparkSession, data_dir: str, n: int = 1, out_root: str | None = None) -> DataFrame:
    """Convert the first ``n`` ``.csv`` files by name of every folder to records XML, as a trial.

    Files are read as Shift_JIS; one that does not decode is reported with
    ``exported`` false and no rows.
    """
    files = read_table(spark, data_dir, "feed_files")
    folder = F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    ranked = (
        files.select("file_id", folder.alias("folder"), name.alias("name"))
        .filter(F.col("name").endswith(".csv"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("folder").orderBy("name", "file_id")))
        .filter(F.col("rank") <= n)
        .select("file_id", "folder")
    )
    chosen = files.join(ranked, "file_id", "left_semi").select(*FILE_COLUMNS, "file_path")
    root = local_path(out_root or run_folder(spark, "sample_first_files")).rstrip("/")

    def run(batches):
        for batch in batches:
            ids, folders, ok, counts = [], [], [], []
            cols = {c: batch.column(c).to_pylist() for c in batch.schema.names}
            for i in range(batch.num_rows):
                path = cols["file_path"][i]
                fold, _, fname = path.rpartition("/")
                _, text = decode(cols["content"][i], cols["declared_encoding"][i], force=TRIAL_ENCODING)
                rows, header = [], None
                if text is not None:
                    try:
                        header, rows, _, _ = parse(text, cols["delimiter"][i], bool(cols["has_header"][i]),
                                                   cols["column_names"][i])
                    except Exception:
                        text = None
                exported = text is not None
                doc = records_document(header or [], rows if exported else [])
                stem = fname.rsplit(".", 1)[0]
                write_bytes_atomically(os.path.join(root, fold, f"{stem}.xml"), doc.encode("utf-8"))
                ids.append(cols["file_id"][i]), folders.append(fold)
                ok.append(exported), counts.append(len(rows) if exported else 0)
            yield pa.RecordBatch.from_pydict(
                {"file_id": ids, "folder": folders, "exported": ok, "records": counts},
                schema=pa.schema([("file_id", pa.int64()), ("folder", pa.string()), ("exported", pa.bool_()),
                                  ("records", pa.int64())]))

    return stored(spark, chosen.mapInArrow(run, "file_id bigint, folder string, exported boolean, records bigint"),
                  "sample_first_files")
