"""Typed conversions of feed text, each returning ``(value, error)`` columns.

A blank cell gives a null value and no error.  Any other cell that does not
fit the syntax gives a null value and ``error = True``; the row is kept, so a
mapping job can record the failure and still render the document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kenshin.functions.text import _c, blank, fold_digits, strip_ws

# Integer syntax of the feeds: optional sign, digits, single underscores
# between digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+(_[0-9]+)*$"
_DIGITS = r"[0-9]+(_[0-9]+)*"
# Measurements: as integers, with an optional decimal part.
DECIMAL_PATTERN = rf"^[+-]?{_DIGITS}(\.{_DIGITS})?$"
# Decimal number syntax: as integers, with an optional fraction and exponent.
NUMBER_PATTERN = rf"^[+-]?(({_DIGITS})(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?$"
# Plain date: four digits, then two groups of one or two digits, each
# optionally after '/' or '-'.  Greedy, no calendar check.  Digits are any
# Unicode decimal digits and pass through unchanged, as the feeds' date rule
# has always read them.
DATE_PATTERN = r"(?U)^(\d{4})[/-]?(\d{1,2})[/-]?(\d{1,2})$"
# Japanese era date such as R06.05.12; era letter, year of era, month, day.
ERA_PATTERN = r"^([RrHh])([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{1,2})$"
# First Gregorian year of each era letter: Reiwa 2019, Heisei 1989.
ERA_BASE_YEARS = {"R": 2019, "H": 1989}
# Tokens read as booleans, compared lower case.
TRUE_TOKENS = ["true", "1", "yes", "y"]
FALSE_TOKENS = ["false", "0", "no", "n"]

NUMBER_TYPE = "decimal(38,12)"


def _clean_numeric(c: Column | str) -> Column:
    return fold_digits(strip_ws(_c(c)))


def parse_integer(c: Column | str) -> tuple[Column, Column]:
    """Integer by the feed syntax; ``' +7 '`` is 7, ``'１２'`` 12, ``'1_000'`` 1000."""
    t = _clean_numeric(c)
    value = F.when(t.rlike(INTEGER_PATTERN), F.regexp_replace(t, "_", "").try_cast("bigint"))
    return value, (~blank(c)) & value.isNull()


def parse_number(c: Column | str) -> tuple[Column, Column]:
    """Decimal number (exact decimal value) by the feed syntax."""
    t = _clean_numeric(c)
    value = F.when(t.rlike(NUMBER_PATTERN), F.regexp_replace(t, "_", "").try_cast(NUMBER_TYPE))
    return value, (~blank(c)) & value.isNull()


def parse_date(c: Column | str) -> tuple[Column, Column]:
    """Date text to ``YYYYMMDD`` text; ``2024/1/5`` gives ``20240105``."""
    t = strip_ws(_c(c))
    value = F.when(t.rlike("^[0-9]{8}$"), t).when(
        t.rlike(DATE_PATTERN),
        F.concat(
            F.regexp_extract(t, DATE_PATTERN, 1),
            F.lpad(F.regexp_extract(t, DATE_PATTERN, 2), 2, "0"),
            F.lpad(F.regexp_extract(t, DATE_PATTERN, 3), 2, "0"),
        ),
    )
    return value, (~blank(c)) & value.isNull()


def parse_era_date(c: Column | str) -> tuple[Column, Column]:
    """Era date text (``R06.05.12``) to Gregorian ``YYYYMMDD``; else a plain date."""
    t = strip_ws(_c(c))
    era = F.upper(F.regexp_extract(t, ERA_PATTERN, 1))
    base = F.lit(None).cast("int")
    for letter, year in ERA_BASE_YEARS.items():
        base = F.when(era == letter, F.lit(year)).otherwise(base)
    year = base + F.regexp_extract(t, ERA_PATTERN, 2).cast("int") - 1
    era_value = F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(F.regexp_extract(t, ERA_PATTERN, 3), 2, "0"),
        F.lpad(F.regexp_extract(t, ERA_PATTERN, 4), 2, "0"),
    )
    plain, _ = parse_date(c)
    value = F.when(t.rlike(ERA_PATTERN), era_value).otherwise(plain)
    return value, (~blank(c)) & value.isNull()


def parse_boolean(c: Column | str) -> tuple[Column, Column]:
    """``true/1/yes/y`` and ``false/0/no/n`` in any case."""
    t = F.lower(strip_ws(_c(c)))
    value = F.when(t.isin(TRUE_TOKENS), F.lit(True)).when(t.isin(FALSE_TOKENS), F.lit(False))
    return value, (~blank(c)) & value.isNull()


def round_number(c: Column | str, digits: int = 0, half_up: bool = False) -> tuple[Column, Column]:
    """Round the decimal value to ``digits`` places (ties to even), as double."""
    num, err = parse_number(c)
    rounded = F.round(num, digits) if half_up else F.bround(num, digits)
    return rounded.cast("double"), err


def bmi(weight_kg: Column, height_cm: Column) -> Column:
    """Body mass index to two places; null if an input is null or height is 0.

    Inputs are numeric columns (kg, cm).  The quotient is rounded half to even
    on its decimal value: 56 kg at 160 cm is 21.875, so 21.88.  Values with
    more decimal places or digits than any scale shows are divided as doubles.
    """
    w, h = weight_kg.try_cast("decimal(14,6)"), height_cm.try_cast("decimal(9,4)")
    wd, hd = weight_kg.cast("double"), height_cm.cast("double") / 100.0
    fits = (w.cast("double") == wd) & (h.cast("double") == height_cm.cast("double"))
    exact = F.try_divide(w * F.lit(10_000), h * h)
    rough = F.when(hd != 0, F.try_divide(wd, hd * hd)).try_cast("decimal(38,18)")
    return F.when(fits, F.bround(exact, 2).cast("double")).otherwise(F.bround(rough, 2).cast("double"))


def map_missing(c: Column | str, sentinels: list[str], mapped: Column | None = None) -> Column:
    """Blank cells and listed sentinels (compared after trim) become ``mapped``."""
    c = _c(c)
    mapped = F.lit(None).cast("string") if mapped is None else mapped
    return F.when(blank(c), mapped).when(strip_ws(c).isin(sentinels), mapped).otherwise(c)


def concat_fields(cols: list[Column | None], delimiter: str = "") -> Column:
    """Join columns with ``delimiter``; a null or absent column keeps an empty slot."""
    parts = [F.coalesce(_c(c), F.lit("")) if c is not None else F.lit("") for c in cols]
    return F.concat_ws(delimiter, *parts)


def split_field(c: Column | str, delimiter: str, n: int) -> list[Column]:
    """Split on a literal delimiter into ``n`` positional parts; missing parts are null."""
    if delimiter == "":
        raise ValueError("split_field needs a non-empty delimiter")
    pieces = F.split(_c(c), _quote_regex(delimiter), -1)
    return [F.get(pieces, i) for i in range(n)]


def _quote_regex(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
