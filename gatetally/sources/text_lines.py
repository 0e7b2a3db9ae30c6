"""Parsing for small CSV, JSON Lines and JSON array files stored as numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    collect_list,
    inline,
    posexplode,
    struct,
)

from gatetally.functions.parsing import count_csv_cells, parse_csv_cells
from gatetally.functions.text import clean_cell
from gatetally.operators.decoding import with_parsed_json


def parse_csv_rows(
    file_lines: DataFrame, file_name: str, header_lines: int, width: int
) -> DataFrame:
    """Parse the lines after the header into `cell_count` and trimmed `cell1`, `cell2`, etc."""
    lines = _filter_by_file(file_lines, file_name).filter(col("line_no") > header_lines)
    parsed = lines.select(
        "line_no",
        count_csv_cells("line").alias("cell_count"),
        inline(array(parse_csv_cells("line", width))),
    )
    return parsed.withColumns({name: clean_cell(name) for name in parsed.columns[2:]})


def parse_json_lines(file_lines: DataFrame, file_name: str, fields: str) -> DataFrame:
    """Return `line_no` and the given fields for each line that is a well-formed JSON object."""
    parsed = with_parsed_json(
        _filter_by_file(file_lines, file_name), "object", "line", f"struct<{fields}>"
    )
    return parsed.filter("object IS NOT NULL").select("line_no", "object.*")


def parse_json_array(file_lines: DataFrame, file_name: str, fields: str) -> DataFrame:
    """Return `position` and the given fields for each object in a JSON array file.

    The whole file must be parsed as one value, so use this only for small, manually edited lists.
    """
    elements = _parse_file_as_array(file_lines, file_name).select(
        posexplode("list").alias("position", "text")
    )
    parsed = with_parsed_json(elements, "object", "text", f"struct<{fields}>")
    return parsed.filter("object IS NOT NULL").select("position", "object.*")


def is_json_array(file_lines: DataFrame, file_name: str) -> bool:
    return (
        not _parse_file_as_array(file_lines, file_name)
        .filter("list IS NOT NULL")
        .isEmpty()
    )


def _parse_file_as_array(file_lines: DataFrame, file_name: str) -> DataFrame:
    sorted_lines = array_sort(collect_list(struct("line_no", "line")))
    grouped_lines = _filter_by_file(file_lines, file_name).groupBy("file_name")
    file_text = grouped_lines.agg(array_join(sorted_lines["line"], "\n").alias("text"))
    return with_parsed_json(file_text, "list", "text", "array<string>")


def _filter_by_file(file_lines: DataFrame, file_name: str) -> DataFrame:
    return file_lines.filter(col("file_name") == file_name)
