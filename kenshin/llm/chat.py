"""Chat turns as training text, with typed content, a loss mask and reversible escapes.

Every turn becomes one piece of text; a conversation is its pieces in order::

    [INST]what the user says[/INST]what the assistant answers</s>
    [ROLE]name of any other role[/ROLE]what it says</s>

The content of a turn is a list of typed parts.  A visitor flattens them into
text with one placeholder for each image, sound or document, and notes what the
placeholder stands for and how many tokens it expands to.  Control strings
inside texts and roles get a backslash after their first character, one more
than they had, so no text can end a turn or pose as a placeholder, and every
text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kenshin.llm.staging import in_small_batches

#: A part is a text or names a file; the numbers say how large that is.
PARTS = "array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>"

#: What follows the first character of a control string.
_NAMES = r"/?(?:INST\]|ROLE\]|IMAGE\]|AUDIO\]|DOCUMENT\]|s>)"
_CONTROL = rf"([\[<])(\\*)({_NAMES})"
_ESCAPED = re.compile(rf"([\[<])\\(\\*{_NAMES})")


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless; null is an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1$2\\$3")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass
class PartVisitor:
    """Flattens one content part by its type: its text, and the tokens that a placeholder expands to.

    Images take a token per square patch, sounds per stretch of time, documents
    per page; a size that is null or below one unit counts as one.
    """

    patch: int = 28  # pixels
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def text(self, part: Column) -> tuple[Column, Column]:
        return F.coalesce(part["text"], F.lit("")), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit("[IMAGE]"), self._units(part["width"] / self.patch) * self._units(part["height"] / self.patch)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("[AUDIO]"), self._units(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("[DOCUMENT]"), self._units(part["pages"]) * self.tokens_per_page

    @staticmethod
    def _units(size: Column) -> Column:
        return F.greatest(F.ceil(F.coalesce(size, F.lit(1))), F.lit(1))

    def visit(self, part: Column) -> Column:
        """``content``, ``tokens``, ``type`` and ``uri`` of a part; a part of any other type counts as text."""
        def result(visited: tuple[Column, Column], kind: str | None) -> Column:
            return F.struct(visited[0].alias("content"), visited[1].cast("long").alias("tokens"),
                            F.lit(kind).cast("string").alias("type"), part["uri"].alias("uri"))

        return (F.when(part["type"] == "image", result(self.image(part), "image"))
                .when(part["type"] == "audio", result(self.audio(part), "audio"))
                .when(part["type"] == "document", result(self.document(part), "document"))
                .otherwise(result(self.text(part), None)))


def _content(seen: Column) -> Column:
    """Texts and placeholders of a turn in order.

    Texts that follow one another are joined before they are escaped, since a
    control string may begin in one and end in the next.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(seen, start, lambda so_far, s: F.when(
        s["type"].isNull(), F.struct(so_far["done"].alias("done"), F.concat(so_far["open"], s["content"]).alias("open")),
    ).otherwise(F.struct(F.concat(so_far["done"], escaped(so_far["open"]), s["content"]).alias("done"), F.lit("").alias("open"))),
        lambda end: F.concat(end["done"], escaped(end["open"])))


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a turn's content."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in
               [("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")]]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *nothing))


def format_turns(turns: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """One piece of training text for each turn.

    Reads ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``); extra
    columns are dropped.  Returns the first two and

    * ``formatted``: the piece; ``loss_start`` and ``loss_length``: the characters
      that are learnt, which are the content of the assistant's turns;
    * ``attachments``: type, file and tokens of each placeholder, in order;
      ``attachment_tokens``: their sum.

    A null role is an empty one; null parts, texts and lists are empty texts.
    Repeated rows each give a piece.  No row depends on another, so a
    conversation may have any number of turns.
    """
    visited = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.transform(F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS)), visitor.visit).alias("seen"))
    flat = visited.select("conv_id", "turn", "role", _content(F.col("seen")).alias("content"),
                          F.filter("seen", lambda s: s["type"].isNotNull()).alias("files"))
    user, assistant = F.col("role") == "user", F.col("role") == "assistant"
    head = F.when(user, "[INST]").when(assistant, "").otherwise(F.concat(F.lit("[ROLE]"), escaped(F.col("role")), F.lit("[/ROLE]")))
    return flat.select(
        "conv_id", "turn", F.concat(head, "content", F.when(user, "[/INST]").otherwise("</s>")).alias("formatted"),
        F.lit(0).alias("loss_start"), F.when(assistant, F.length("content")).otherwise(0).alias("loss_length"),
        F.transform("files", lambda f: F.struct(f["type"].alias("type"), f["uri"].alias("uri"), f["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate("files", F.lit(0).cast("long"), lambda total, f: total + f["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in formatted text, in order."""
    at = 0
    while at < len(formatted):
        role, end = "assistant", "</s>"
        if formatted.startswith("[INST]", at):
            role, end, at = "user", "[/INST]", at + 6
        elif formatted.startswith("[ROLE]", at):
            name = formatted.index("[/ROLE]", at)
            role, at = unescaped(formatted[at + 6 : name]), name + 7
        stop = formatted.index(end, at)
        yield role, unescaped(formatted[at:stop])
        at = stop + len(end)


def read_back(pieces: DataFrame) -> DataFrame:
    """What the formatted text of each conversation says, as counts and digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` the learnt text.  Pieces are read in the order of ``turn``,
    those without one first and equal ones by their text.  They stream through
    the task that holds their conversation, however many there are.
    """
    ordered = in_small_batches(pieces).select("conv_id", "turn", "formatted", "loss_start", "loss_length").repartition("conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, turns, learnt, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def close() -> None:
            if counts[0]:
                done.append((current, counts[0], turns.hexdigest(), counts[1], learnt.hexdigest(), counts[2]))

        for b in batches:
            columns = [b.column(name).to_pylist() for name in ["conv_id", "formatted", "loss_start", "loss_length"]]
            for conv, text, start, length in zip(*columns):
                if conv != current:
                    close()
                    current, turns, learnt, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                loss = unescaped(text[start : start + length])
                learnt.update(loss.encode())
                counts[1] += len(loss)
                counts[2] += len(text)
            if len(done) > 10_000:
                yield _digests(done)
                done.clear()
        close()
        yield _digests(done)

    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digest, _DIGESTS)


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _DIGESTS.split(", ")])
