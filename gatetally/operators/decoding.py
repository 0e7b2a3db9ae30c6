"""Add columns that are expensive to decode, evaluating each only once per row."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"end_{uuid.uuid4().hex}"


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `expr` in a generator to block predicate pushdown.

    Pushing a filter through a projection duplicates each expression it references. A generator
    prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(col_name, explode_outer(array(expr)))


def with_parsed_json(
    df: DataFrame, col_name: str, json_col: Column | str, schema: str
) -> DataFrame:
    """Parse `json_col` with `schema` into column `col_name`, which is null for malformed JSON.

    A field with a type mismatch becomes null without affecting other fields. Spark reports that the
    same way as truncated input, and ignores anything after the closing bracket. The input is
    therefore wrapped in an array, followed by a random sentinel. The sentinel is the second element
    only if the input is exactly one JSON value.
    """
    sentinel_schema, sentinel_json, is_sentinel = _build_sentinel(
        schema, get(col_name, 1)
    )
    wrapped = concat(lit("["), json_col, lit(f",{sentinel_json}]"))
    parsed = from_json(wrapped, f"array<{sentinel_schema}>", _STRICT_JSON_OPTIONS)
    value = (
        get(col_name, 0).dropFields(_SENTINEL)
        if schema.startswith("struct")
        else get(col_name, 0)
    )
    return with_pushdown_barrier(df, col_name, parsed).withColumn(
        col_name, when(is_sentinel, value)
    )


def _build_sentinel(schema: str, value: Column) -> tuple[str, str, Column]:
    """Return a schema that fits the sentinel, its JSON, and a predicate testing `value` for it."""
    type_name, _, inner_schema = schema.removesuffix(">").partition("<")
    if type_name == "array":
        inner_schema, sentinel_json, is_sentinel = _build_sentinel(
            inner_schema, get(value, 0)
        )
        return f"array<{inner_schema}>", f"[{sentinel_json}]", is_sentinel
    if type_name == "string":
        return schema, f'"{_SENTINEL}"', value == _SENTINEL
    sentinel_schema = (
        f"struct<{inner_schema}, {_SENTINEL}: string>"
        if type_name == "struct"
        else schema
    )
    return sentinel_schema, f'{{"{_SENTINEL}":""}}', value[_SENTINEL].isNotNull()
