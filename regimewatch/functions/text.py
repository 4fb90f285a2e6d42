"""Column expressions for parsing headers, dates, numbers and CSV fields from manually edited text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_extract,
    replace,
    trim,
    try_to_date,
    when,
)

DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
TIME_OF_DAY_PATTERN = r"[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?\z"
NUMBER_PATTERN = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
SURROUNDING_WHITESPACE_PATTERN = r"(?U)^\s+|\s+\z"
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_date(text: str) -> Column:
    """Parse a ``yyyy-m-d`` date. Return null for other formats and for invalid calendar dates."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
    )


def parse_date_with_fallback(text: str, date_format: str | None = None) -> Column:
    """Parse a date with the Spark ``date_format`` if given, otherwise as ``yyyy-m-d`` with an optional time suffix."""
    if date_format:
        return try_to_date(trim(expr(text)), date_format)
    return parse_date(f"regexp_replace(trim({text}), r'{TIME_OF_DAY_PATTERN}', '')")


def parse_number(text: str) -> Column:
    """Parse a finite decimal number. Return null for anything else, such as ``NaN``, ``1,25`` or ``4%``."""
    number = f"try_cast({text} AS DOUBLE)"
    return expr(
        f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' AND abs({number}) < double('inf') THEN {number} END"
    )


def is_blank(text: str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return expr(f"coalesce(trim({text}), '') = ''")


def normalize_headers(headers: str) -> Column:
    """Trim whitespace, including tabs and non-breaking spaces, from an array of headers and lowercase ASCII letters.

    All expected header names are ASCII, and ``lower`` would cost each executor seconds to load Unicode tables.
    """
    trimmed = f"regexp_replace(header, r'{SURROUNDING_WHITESPACE_PATTERN}', '')"
    return expr(
        f"transform({headers}, header -> translate({trimmed}, '{ascii_uppercase}', '{ascii_lowercase}'))"
    )


def split_csv_line(line: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Unlike ``from_csv``, this needs no field count in advance."""
    return expr(f"regexp_extract_all(concat({line}, ','), r'{CSV_FIELD_PATTERN}', 1)")


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    unescaped = replace(regexp_extract(field, '(?s)^"(.*)"$', 1), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
