"""Strict parsers for the fields of a text line. A field that does not match its pattern becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    regexp_extract,
    replace,
    substring,
    when,
)

# Padding is any character up to U+0020; no-break spaces and byte order marks are not trimmed.
PADDING_PATTERN = r"[\x00-\x20]*+"
ID_PATTERN = r"[+-]?[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"


def _extract_and_cast(field: Column, pattern: str, data_type: str) -> Column:
    return regexp_extract(
        field, rf"\A{PADDING_PATTERN}({pattern}){PADDING_PATTERN}\z", 1
    ).try_cast(data_type)


def parse_id(field: Column) -> Column:
    return _extract_and_cast(field, ID_PATTERN, "bigint")


def parse_number(field: Column) -> Column:
    """Parse a plain decimal number. Adding 0 normalizes ``-0`` to 0."""
    return _extract_and_cast(field, NUMBER_PATTERN, "double") + 0.0


def trim_padding(field: Column) -> Column:
    return btrim(field, lit("".join(map(chr, range(0x21)))))


def parse_title(field: Column) -> Column:
    """Parse an already trimmed title. Commas are only allowed in a quoted title, where ``""`` escapes a quote."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    return when(is_quoted, unquoted).when(~field.contains(","), field)
