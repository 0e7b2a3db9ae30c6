"""Lenient parsers for manually entered values. Malformed input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_csv,
    lit,
    regexp_count,
    regexp_replace,
    try_to_date,
    try_to_timestamp,
    when,
)

_DECIMAL_NUMBER = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
_QUOTED_CELL = r'(?<![^,])"(?:[^"]++|"")*+"?'

# Timestamp formats used in spreadsheet exports, each mapped to the regex that detects it.
_SHEET_TIMESTAMP_FORMATS = {
    "M/d/yyyy H:m": r"\d\d?/\d\d?/\d{4} \d\d?:\d\d?",
    "yyyy-M-d H:m:s": r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
}


def _null_unless_matches(text: Column, pattern: str) -> Column:
    """Return `text` if it fully matches the regex, otherwise null.

    Spark's built-in parsers are too permissive here (they accept 'NaN' and '1d'), and incur the
    cost of an exception for every value they reject.
    """
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def decimal_number(text: Column) -> Column:
    """Parse a plain decimal number with an optional sign and exponent. '$48.00' yields null."""
    return _null_unless_matches(text, _DECIMAL_NUMBER).try_cast("double")


def whole_number(text: Column) -> Column:
    """Parse a number as an integer, truncating any fractional part."""
    return coalesce(text.try_cast("bigint"), decimal_number(text).try_cast("bigint"))


def parse_sheet_count(cell: Column) -> Column:
    """Parse a cell's digits as an integer (' 1,603 ' is 1603). Drops signs and decimal points."""
    return regexp_replace(cell, "[^0-9]", "").try_cast("bigint")


def parse_sheet_amount(cell: Column) -> Column:
    """Parse a cell like ' $70,389.67 ' or '21%' from its digits and decimal point. Drops signs."""
    return decimal_number(regexp_replace(cell, "[^0-9.]", ""))


def parse_compact_date(text: Column) -> Column:
    """Parse a date in YYYYMMDD format."""
    return try_to_date(_null_unless_matches(text, r"\d{8}"), "yyyyMMdd")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in YYYY-MM-DD format."""
    return _null_unless_matches(text, r"\d{4}-\d\d-\d\d").try_cast("date")


def parse_month_day(text: Column, year: int) -> Column:
    """Parse a date in M/D format, using the given year."""
    return try_to_date(
        concat(_null_unless_matches(text, r"\d\d?/\d\d?"), lit(f"/{year}")), "M/d/yyyy"
    )


def parse_sheet_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in one of the spreadsheet export formats; zero padding is optional."""
    return coalesce(
        *(
            try_to_timestamp(
                concat(_null_unless_matches(text, pattern), lit("Z")), lit(f"{fmt}X")
            )
            for fmt, pattern in _SHEET_TIMESTAMP_FORMATS.items()
        )
    )


def parse_csv_cells(line: Column | str, num_cells: int) -> Column:
    """Parse a CSV line's first cells into a struct of `cell1`, `cell2`, ...; null where missing."""
    schema = ", ".join(f"cell{i} string" for i in range(1, num_cells + 1))
    return from_csv(line, schema, {"escape": '"'})


def count_csv_cells(line: Column | str) -> Column:
    """Count the cells in a CSV line, including empty ones."""
    return regexp_count(regexp_replace(line, _QUOTED_CELL, ""), lit(",")) + 1
