"""Column expressions shared by every job."""

from kenshin.functions.convert import (
    bmi,
    concat_fields,
    map_missing,
    parse_boolean,
    parse_date,
    parse_era_date,
    parse_integer,
    parse_number,
    round_number,
    split_field,
)
from kenshin.functions.text import (
    blank,
    fold_digits,
    folder_of,
    name_of,
    strip_ws,
    unsafe_id,
    xml_attr,
    xml_text,
)

__all__ = [
    "blank", "bmi", "concat_fields", "fold_digits", "folder_of", "map_missing", "name_of",
    "parse_boolean", "parse_date", "parse_era_date", "parse_integer", "parse_number",
    "round_number", "split_field", "strip_ws", "unsafe_id", "xml_attr", "xml_text",
]
