"""Delivered CSV files (one row per file, bytes in a binary column) parsed on executors.

Each file is decoded and split into records by the task holding it, with
Python's ``csv`` module in memory: the files mix encodings (a UTF-8
byte-order mark overrides the declared encoding), delimiters, header and
headerless layouts, quoted cells with delimiters and line breaks, comment
lines and ragged rows, which Spark's CSV reader cannot tell apart per file
inside one read.  Two views come out:

* a report, one row per file: status, header, counts of kept, comment and
  ragged lines;
* records, one row per kept data line: ``file_id``, ``line_no`` (kept-line
  ordinal from 1) and trimmed cells;
* record maps, one row per kept data line of every loadable file, header
  name to cell, with the file's metadata -- parsed once, for ingest.

A file that does not decode (bad bytes), or whose delimiter is no single
character, stops nothing; it is reported.  Records are handed on in pieces, so
a task holds the bytes of one file and few of its records.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

UTF8_BOM = b"\xef\xbb\xbf"
# Python codec used for each declared encoding name.
ENCODINGS = {"utf-8": "utf-8", "utf8": "utf-8", "shift_jis": "shift_jis", "sjis": "shift_jis",
             "shift-jis": "shift_jis", "cp932": "cp932"}
REPORT_SCHEMA = ("file_id bigint, encoding string, decoded boolean, header array<string>, "
                 "rows bigint, comment_lines bigint, ragged_lines bigint")
RECORD_SCHEMA = "file_id bigint, line_no bigint, cells array<string>"

# Bytes decoded, and records handed on, at a time.
PIECE_BYTES, PIECE_ROWS = 1 << 20, 5_000

csv.field_size_limit(1 << 30)


def encoding_of(content: bytes, declared: str | None, force: str | None = None) -> tuple[str, int]:
    """Codec of a file and where its text starts: a UTF-8 byte-order mark wins over the declared encoding."""
    if force is None and content.startswith(UTF8_BOM):
        return "utf-8", len(UTF8_BOM)
    return force or ENCODINGS.get((declared or "utf-8").strip().lower(), (declared or "utf-8")), 0


def decode(content: bytes | None, declared: str | None, force: str | None = None) -> tuple[str, str | None]:
    """``(encoding, text)``; text is None on bad bytes."""
    if content is None:
        return (force or declared or "utf-8"), None
    enc, start = encoding_of(content, declared, force)
    try:
        return enc, content[start:].decode(enc)
    except (UnicodeDecodeError, LookupError):
        return enc, None


class Records:
    """Records of one CSV text, read one by one; the header and the counts are complete once all are read.

    Empty records and records whose first (untrimmed) cell starts with '#'
    are comment lines, wherever they are.  The first other record is the
    header when the file has one.  Records whose cell count differs from the
    header's are ragged.  Cells of kept records and header names are trimmed.
    Text with a delimiter that is no single character has no header and no records.
    """

    def __init__(self, lines: Iterable[str], delimiter: str | None, has_header: bool, column_names: list[str] | None):
        self.header = [c.strip() for c in column_names] if (not has_header and column_names) else None
        self.rows = self.comment_lines = self.ragged_lines = 0
        try:
            self._reader = csv.reader(lines, delimiter=delimiter or ",", quotechar='"', doublequote=True)
        except (TypeError, ValueError):
            self.header, self._reader = None, iter(())

    def __iter__(self) -> Iterator[list[str]]:
        for row in self._reader:
            if not row or row[0].startswith("#"):
                self.comment_lines += 1
            elif self.header is None:
                self.header = [c.strip() for c in row]
            elif len(row) != len(self.header):
                self.ragged_lines += 1
            else:
                self.rows += 1
                yield [c.strip() for c in row]


def parse(text: str, delimiter: str, has_header: bool, column_names: list[str] | None):
    """Split decoded text into ``(header, records, comment_lines, ragged_lines)``; see :class:`Records`."""
    found = Records(io.StringIO(text, newline=""), delimiter, has_header, column_names)
    records = list(found)
    return found.header, records, found.comment_lines, found.ragged_lines


def decodes(content: bytes, encoding: str, start: int) -> bool:
    """Whether all bytes from ``start`` on are text, tried piece by piece."""
    try:
        decoder = codecs.getincrementaldecoder(encoding)()
        for at in range(start, len(content), PIECE_BYTES):
            decoder.decode(content[at : at + PIECE_BYTES])
        decoder.decode(b"", final=True)
    except (UnicodeDecodeError, LookupError):
        return False
    return True


def open_records(file: dict, force_encoding: str | None = None) -> tuple[str, Records | None]:
    """Encoding and records of a delivered file; no records if its bytes are no text.

    The text is decoded as it is read, so a file takes little more memory than its bytes.
    """
    content = file["content"]
    if content is None:
        return (force_encoding or file["declared_encoding"] or "utf-8"), None
    encoding, start = encoding_of(content, file["declared_encoding"], force_encoding)
    if not decodes(content, encoding, start):
        return encoding, None
    raw = io.BytesIO(content)
    raw.seek(start)
    return encoding, Records(io.TextIOWrapper(raw, encoding, newline=""), file["delimiter"], bool(file["has_header"]), file["column_names"])


def in_pieces(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a bounded number of rows, at least one batch."""
    rows = iter(rows)
    piece = list(itertools.islice(rows, PIECE_ROWS))
    while True:
        columns = list(zip(*piece)) or [()] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        piece = list(itertools.islice(rows, PIECE_ROWS))
        if not piece:
            return


def _files(batch: pa.RecordBatch) -> Iterator[dict]:
    """Files of a batch, one in memory at a time."""
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


FILE_COLUMNS = ["file_id", "content", "declared_encoding", "delimiter", "has_header", "column_names"]


def file_report(files: DataFrame, force_encoding: str | None = None) -> DataFrame:
    """One row per file: encoding used, whether it decoded, header and line counts."""
    def report(file: dict) -> tuple:
        encoding, records = open_records(file, force_encoding)
        if records is None:
            return file["file_id"], encoding, False, None, None, None, None
        for _ in records:
            pass
        return file["file_id"], encoding, True, records.header, records.rows, records.comment_lines, records.ragged_lines

    def run(batches):
        for batch in batches:
            yield from in_pieces(map(report, _files(batch)), _REPORT_ARROW)

    return files.select(*FILE_COLUMNS).mapInArrow(run, REPORT_SCHEMA)


def file_records(files: DataFrame, force_encoding: str | None = None, with_header: bool = False) -> DataFrame:
    """One row per kept data line of every file that decodes; with its ``header`` if asked."""
    schema = _RECORD_ARROW.append(pa.field("header", pa.list_(pa.string()))) if with_header else _RECORD_ARROW

    def run(batches):
        for batch in batches:
            yield from in_pieces(lines(batch), schema)

    def lines(batch):
        for file in _files(batch):
            _, records = open_records(file, force_encoding)
            for n, cells in enumerate(records or (), start=1):
                row = file["file_id"], n, cells
                yield (*row, records.header) if with_header else row

    return files.select(*FILE_COLUMNS).mapInArrow(run, RECORD_SCHEMA + (", header array<string>" if with_header else ""))


_REPORT_ARROW = pa.schema([("file_id", pa.int64()), ("encoding", pa.string()), ("decoded", pa.bool_()),
                           ("header", pa.list_(pa.string())), ("rows", pa.int64()),
                           ("comment_lines", pa.int64()), ("ragged_lines", pa.int64())])
_RECORD_ARROW = pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()), ("cells", pa.list_(pa.string()))])


RECORD_MAP_SCHEMA = ("file_id bigint, file_path string, profile string, received_at timestamp_ntz, "
                     "line_no bigint, record map<string,string>")
_RECORD_MAP_ARROW = pa.schema([("file_id", pa.int64()), ("file_path", pa.string()), ("profile", pa.string()),
                               ("received_at", pa.timestamp("us")), ("line_no", pa.int64()),
                               ("record", pa.map_(pa.string(), pa.string()))])


def file_record_maps(files: DataFrame, key_column: str = "doc_id") -> DataFrame:
    """One row per kept data line of every loadable file, parsed once.

    A file loads when it decodes and its lower-cased header names hold
    ``key_column``.  ``record`` maps lower-cased header names to trimmed
    cells; for a name repeated in a header the last cell wins.  The file's
    path, profile and arrival time ride along, so no join back is needed.
    """
    def lines(batch):
        for file in _files(batch):
            _, records = open_records(file)
            names = None
            for n, cells in enumerate(records or (), start=1):
                names = names or [h.lower() for h in records.header]
                if key_column not in names:
                    break
                yield (file["file_id"], file["file_path"], file["profile"], file["received_at"], n, list(dict(zip(names, cells)).items()))

    def run(batches):
        for batch in batches:
            yield from in_pieces(lines(batch), _RECORD_MAP_ARROW)

    cols = FILE_COLUMNS + ["file_path", "profile", "received_at"]
    return files.select(*cols).mapInArrow(run, RECORD_MAP_SCHEMA)
