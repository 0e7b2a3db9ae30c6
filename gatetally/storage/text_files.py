"""CSV and newline-delimited JSON readers and writers that round-trip data losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A multiline CSV file is not splittable and is read by a single task, so cap its size.
_CSV_ROWS_PER_FILE = 1_000_000

# Null is written as an empty field and '' as a quoted one. The reader only distinguishes them if
# `nullValue` is something else, so use Unicode noncharacters as a sentinel.
_UNUSED_NULL_MARKER = chr(0xFFFF) * 2


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as CSV with a header, escaping quotes by doubling them."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, failing on any header or value that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=_UNUSED_NULL_MARKER
    )
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_ndjson(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` to a new directory as one JSON object per line, including null fields."""
    df.write.options(**_TIMESTAMP_OPTIONS).partitionBy(*partition_by).json(
        path, ignoreNullFields=False
    )


def read_ndjson(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_ndjson` output, failing on any record that does not match the schema."""
    df = spark.read.schema(schema).json(path, mode="FAILFAST")
    return df.select(schema.names)
