"""Text cleaning and XML escaping as JVM-side column expressions.

Feed cells arrive untrimmed: leading and trailing white space includes the
ideographic space U+3000, and digits may be full width.  Java's ``trim``
keeps U+3000, so trimming uses a Unicode-aware regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width digits U+FF10..U+FF19 and their ASCII forms.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# White space stripped from cell edges: the Unicode White_Space characters
# (U+3000 included) plus the separators U+001C..U+001F, the same set that
# Python's str.strip() removes.
WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
_EDGE_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"
# The same characters as a plain set, for Spark's trim(str, chars), which
# strips them from both ends without a regular expression.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Characters XML 1.0 does not allow in a document.
_XML_ILLEGAL = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]"
# Those, and every character that is escaped in element text or attribute values.
_XML_SPECIAL = "[\\x00-\\x1F\\uFFFE\\uFFFF&<>\"]"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (U+3000 included).

    Most cells begin and end with a visible ASCII character. Two comparisons
    tell that, at a fraction of the cost of trimming by a set of characters.
    """
    c = _c(c).cast("string")
    clean = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(clean, c).otherwise(F.trim(c, F.lit(WS_CHARS)))


def fold_digits(c: Column | str) -> Column:
    """Replace full-width digits by ASCII digits."""
    return F.translate(_c(c), FULL_WIDTH_DIGITS, ASCII_DIGITS)


def blank(c: Column | str) -> Column:
    """True when the cell is null, empty or only white space; never null."""
    c = _c(c)
    return c.isNull() | (strip_ws(c) == "")


def unsafe_id(c: Column | str) -> Column:
    """True when a trimmed document id cannot be used as a file name."""
    c = _c(c)
    return c.contains("/") | c.contains("\\") | c.contains("..")


def folder_of(c: Column | str) -> Column:
    """Text before the last '/', or '' when there is none."""
    c = _c(c)
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def name_of(c: Column | str) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_c(c), r"([^/]*)$", 1)


def _escape_text(c: Column) -> Column:
    c = F.regexp_replace(c, _XML_ILLEGAL, "")
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    return F.replace(c, F.lit(">"), F.lit("&gt;"))


def _escape_attr(c: Column) -> Column:
    c = _escape_text(c)
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    c = F.replace(c, F.lit("\t"), F.lit("&#9;"))
    c = F.replace(c, F.lit("\n"), F.lit("&#10;"))
    return F.replace(c, F.lit("\r"), F.lit("&#13;"))


def xml_text(c: Column | str) -> Column:
    """Escape text for an XML element body; drops characters XML forbids."""
    c = _c(c)
    return F.when(c.rlike(_XML_SPECIAL), _escape_text(c)).otherwise(c)


def xml_attr(c: Column | str) -> Column:
    """Escape text for a double-quoted XML attribute value."""
    c = _c(c)
    return F.when(c.rlike(_XML_SPECIAL), _escape_attr(c)).otherwise(c)
