"""Column expressions for text processing. All use built-in functions and avoid quadratic cost."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF_32_BOM = b"\x00\x00\xfe\xff"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return extract_matches(empty_if_null(text), WORD_PATTERN)


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def window_starts(items: Column, length: int) -> Column:
    """Return the first element of each sliding window of size `length`."""
    return F.slice(items, 1, greatest(size(items) - (length - 1), lit(0)))


def shingles(tokens: Column, length: int) -> Column:
    """Return space-joined n-grams of `length` words. Bind `tokens` with `let` first."""
    starts = window_starts(tokens, length)
    return transform(
        starts, lambda _, i: concat_ws(" ", F.slice(tokens, i + 1, length))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Otherwise, an expression referenced inside a `transform` or `filter` lambda is re-evaluated for
    every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the running total of an array, or its running maximum with `F.greatest`.

    Uses a prefix scan in which each pass doubles the range an element covers. Appending one element
    at a time would copy the array on every append.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")

        def combine_at(value: Column, i: Column) -> Column:
            return when(i >= offset, combine(get(acc, i - offset), value)).otherwise(
                value
            )

        return transform(acc, combine_at)

    def step_exponents(items: Column) -> Column:
        return sequence(lit(0), log2(size(items) + 1).cast("int"))

    return let(values, lambda items: aggregate(step_exponents(items), items, scan_step))


def span(start: Column, end: Column) -> Column:
    """Build a half-open span [`start`, `end`) of zero-based code point offsets."""
    return struct(start.alias("start"), end.alias("end"))


def extract_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `match`, `start` and `end`.

    The pattern must not match the empty string.
    """

    def to_span(match: Column, end: Column) -> Column:
        return span(end - F.length(match), end).withField("match", match)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        return when(size(matches) > 0, zip_with(matches, ends, to_span)).otherwise(
            array()
        )

    return let(extract_matches(text, pattern), locate_matches)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span.

    Slices a fixed-width encoding because `substring` would rescan the text for every span.
    """

    def slice_span(encoded: Column, bounds: Column) -> Column:
        span_bytes = substr(
            encoded, bounds["start"] * 4 + 1, (bounds["end"] - bounds["start"]) * 4
        )
        return decode(concat(lit(_UTF_32_BOM), span_bytes), "UTF-32")

    utf32 = encode(text, "UTF-32")
    return let(
        utf32,
        lambda encoded: transform(spans, lambda bounds: slice_span(encoded, bounds)),
    )


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a `row` struct to avoid name collisions with intermediate columns."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in extra_cols.items())
    )


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
