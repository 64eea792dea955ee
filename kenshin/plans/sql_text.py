"""DuckDB SQL fragments used to state, independently of Spark, what a job
returns.  Jobs keep their reference SQL as module constants built from these
fragments; the test suite runs that SQL in DuckDB over the same Parquet tables
and compares results.

The fragments mirror the cell rules of the feeds: edge white space is the
Unicode White_Space set plus U+001C..U+001F, full-width digits fold to ASCII
before integers are read, and dates take any Unicode decimal digit.
"""

from __future__ import annotations

# RE2 form of the edge white space class (see functions.text.WS_CLASS).
WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

FULL_WIDTH = "０１２３４５６７８９"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {trim(x)} = '')"


def fold(x: str) -> str:
    return f"translate({x}, '{FULL_WIDTH}', '0123456789')"


def int_value(x: str) -> str:
    t = fold(trim(x))
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(_[0-9]+)*$') "
            f"THEN TRY_CAST(replace({t}, '_', '') AS BIGINT) END)")


def int_error(x: str) -> str:
    return f"(NOT {blank(x)} AND {int_value(x)} IS NULL)"


_DIG = "[0-9]+(_[0-9]+)*"
NUMBER_RE = rf"^[+-]?(({_DIG})(\.({_DIG})?)?|\.{_DIG})([eE][+-]?{_DIG})?$"


def num_value(x: str) -> str:
    t = fold(trim(x))
    return (f"(CASE WHEN regexp_matches({t}, '{NUMBER_RE}') "
            f"THEN TRY_CAST(replace({t}, '_', '') AS DECIMAL(38,12)) END)")


def num_error(x: str) -> str:
    return f"(NOT {blank(x)} AND {num_value(x)} IS NULL)"


def bmi(kg: str, cm: str) -> str:
    """Body mass index to two places, half to even, in whole-number arithmetic (up to 6 and 4 decimal places)."""
    w = f"CAST(CAST({kg} AS DECIMAL(20,6)) * 1000000 AS HUGEINT) * 100000000"
    h = f"CAST(CAST({cm} AS DECIMAL(20,4)) * 10000 AS HUGEINT)"
    quotient, rest = f"(({w}) // ({h} * {h}))", f"(2 * (({w}) % ({h} * {h})))"
    up = f"CAST({rest} > {h} * {h} OR ({rest} = {h} * {h} AND {quotient} % 2 = 1) AS INT)"
    return f"(CAST({quotient} + {up} AS DOUBLE) / 100)"


DATE_RE = r"^(\p{Nd}{4})[/-]?(\p{Nd}{1,2})[/-]?(\p{Nd}{1,2})$"


def date_value(x: str) -> str:
    t = trim(x)
    return (f"(CASE WHEN regexp_matches({t}, '{DATE_RE}') THEN "
            f"regexp_extract({t}, '{DATE_RE}', 1) || lpad(regexp_extract({t}, '{DATE_RE}', 2), 2, '0') "
            f"|| lpad(regexp_extract({t}, '{DATE_RE}', 3), 2, '0') END)")


def date_error(x: str) -> str:
    return f"(NOT {blank(x)} AND {date_value(x)} IS NULL)"


def unsafe(x: str) -> str:
    return f"(strpos({x}, '/') > 0 OR strpos({x}, '\\') > 0 OR strpos({x}, '..') > 0)"


def folder(x: str) -> str:
    return f"regexp_extract({x}, '^(.*)/[^/]*$', 1)"


def distinct_rows(table: str) -> str:
    """One row per (source_file, line_no) of a feed table."""
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY source_file, line_no ORDER BY received_at) = 1)")
