"""Strict string parsers. Invalid values become null instead of raising an error.

Spark's built-in casts are too lenient for a warehouse: '2024' passes as a date, '1e3' as a decimal.
"""

import re

from starloom.functions.sql import literal

ISO_DATE = "yyyy-MM-dd"
INTEGER_DIGITS = {"int": 9, "bigint": 18}
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def parse_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse an optionally signed integer, limiting its digit count so that it cannot overflow."""
    return _cast_if_matches(
        text, f"[+-]?[0-9]{{1,{INTEGER_DIGITS[sql_type]}}}", sql_type
    )


def parse_decimal(text: str, precision: int = 18, scale: int = 2) -> str:
    """Parse a decimal without an exponent, rounding to `scale` with ties away from zero."""
    pattern = rf"[+-]?[0-9]{{1,{precision - scale}}}(?:\.[0-9]+)?"
    return _cast_if_matches(text, pattern, f"decimal({precision},{scale})")


def parse_date(text: str, date_format: str = ISO_DATE) -> str:
    """Parse a valid Gregorian date that exactly matches a format of yyyy, MM, dd and separators."""
    fields = ISO_DATE.split("-")
    if sorted(re.findall("yyyy|MM|dd|[A-Za-z]", date_format)) != sorted(fields):
        raise ValueError(
            f"date format {date_format!r} must hold yyyy, MM and dd once each"
        )
    pattern = re.sub(
        "[yMd]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
    )
    parts = [
        f"substr({text}, {date_format.index(field) + 1}, {len(field)})"
        for field in fields
    ]
    iso_text = text if date_format == ISO_DATE else " || '-' || ".join(parts)
    return f"IF({matches(text, pattern)}, try_cast({iso_text} AS date), NULL)"


def parse_as(text: str, sql_type: str) -> str:
    """Parse text as int, bigint, double, decimal(p,s) or date. The string type is a no-op."""
    if sql_type == "string":
        return text
    if sql_type == "date":
        return parse_date(text)
    if sql_type == "double":
        return _cast_if_matches(text, NUMBER_PATTERN, sql_type)
    if sql_type in INTEGER_DIGITS:
        return parse_integer(text, sql_type)
    if decimal_match := re.fullmatch(r"decimal\((\d+), ?(\d+)\)", sql_type):
        return parse_decimal(text, int(decimal_match[1]), int(decimal_match[2]))
    raise ValueError(f"text cannot be converted to {sql_type}")


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"IF({matches(text, pattern)}, try_cast({text} AS {sql_type}), NULL)"
