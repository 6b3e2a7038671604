"""Column-level functions: text cleaning, parsing and label mapping."""

from reeltally.functions.certificate import CERTIFICATE_CLASSES, map_certificate
from reeltally.functions.parse import (
    month_key,
    month_start,
    parse_date,
    parse_double,
    parse_runtime,
    parse_whole,
    year_key,
)
from reeltally.functions.text import (
    MISSING_TOKENS,
    blank_to_null,
    clean_columns,
    clean_name,
    clean_text,
    keep_name_chars,
    lower_key,
    null_tokens,
    repair_encoding,
    repair_encoding_columns,
    split_items,
    strip_list_syntax,
    strip_quotes,
    trim_white_space,
    trimmed_items,
)

__all__ = [
    "CERTIFICATE_CLASSES",
    "MISSING_TOKENS",
    "blank_to_null",
    "clean_columns",
    "clean_name",
    "clean_text",
    "keep_name_chars",
    "lower_key",
    "map_certificate",
    "month_key",
    "month_start",
    "null_tokens",
    "parse_date",
    "parse_double",
    "parse_runtime",
    "parse_whole",
    "repair_encoding",
    "repair_encoding_columns",
    "split_items",
    "strip_list_syntax",
    "strip_quotes",
    "trim_white_space",
    "trimmed_items",
    "year_key",
]
