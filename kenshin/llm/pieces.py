"""SentencePiece encoding through a table of distinct marked words.

The vocabulary has no piece in which a white-space marker follows another
character, so a text can be cut before every run of markers and each part
segmented on its own.  A worker keeps a table of the parts it has met, segments
each new part once, and joins the pieces back by position.  The table holds at
most ``TABLE_SIZE`` parts and starts anew when full, so memory is bounded and a
text's ids never depend on what the table holds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLE_SIZE = 150_000
MARKER = "▁"
_PART = re.compile(" +[^ ]*")
_tables: dict[str, PieceTable] = {}


class PieceTable(dict):
    """Marked word -> (number of ids, ids as comma-ended text, decoded text)."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("the vocabulary has pieces that cross a white-space marker")

    def __missing__(self, part: str) -> tuple[int, str, str]:
        if len(self) >= TABLE_SIZE:
            self.clear()
        # The model puts the first marker back, except before an empty text.
        ids = self.model.encode(part[1:]) if part[1:] else [self.model.piece_to_id(MARKER)]
        found = self[part] = (len(ids), "".join([f"{i}," for i in ids]), " " + self.model.decode(ids))
        return found

    def segment(self, text: str) -> tuple[int, str, str]:
        """Number of ids, ids joined by commas, and the text they decode to."""
        if not text:
            return 0, "", ""
        counts, ids, decoded = zip(*map(self.__getitem__, _PART.findall(" " + text.replace(MARKER, " "))))
        return sum(counts), "".join(ids)[:-1], "".join(decoded)[1:]


def piece_table(model: bytes) -> PieceTable:
    key = hashlib.sha256(model).hexdigest()
    if key not in _tables:
        _tables[key] = PieceTable(model)
    return _tables[key]


def _with_columns(batch: pa.RecordBatch, text: str, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    keep = [c for c in batch.schema.names if c != text and c not in columns]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *columns.values()], [*keep, *columns])


def _schema(df: DataFrame, text: str, columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name != text and f.name not in columns]
                        + [T.StructField(c, t) for c, t in columns.items()])


def encode(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids`` and ``decoded``.

    A null or empty text has no ids and decodes to an empty text.  Other columns
    pass through; one named ``ids`` or ``decoded`` is replaced.
    """
    model = open(model_path, "rb").read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in batches:
            rows = [table.segment(t or "") for t in batch.column(text).to_pylist()]
            yield _with_columns(batch, text, {
                "ids": pa.array([[int(i) for i in r[1].split(",")] if r[0] else [] for r in rows], pa.list_(pa.int32())),
                "decoded": pa.array([r[2] for r in rows], pa.string()),
            })

    return df.mapInArrow(run, _schema(df, text, {"ids": T.ArrayType(T.IntegerType()), "decoded": T.StringType()}))


def encode_digests(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and SHA-256 digests of the ids and of the decoded text.

    Same segmentation as ``encode``; digests are taken in the task, so ids of
    large corpora need not leave it.
    """
    model = open(model_path, "rb").read()
    digest = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for t in batch.column(text):
                n, joined, back = table.segment(t.as_py() or "")
                counts.append(n)
                ids.append(digest(joined))
                decoded.append(digest(back))
            yield _with_columns(batch, text, {
                "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids, pa.string()),
                "decoded_sha256": pa.array(decoded, pa.string()),
            })

    return df.mapInArrow(run, _schema(df, text, {
        "n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}))
