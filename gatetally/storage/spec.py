"""Table specifications: column types and descriptions, keys, partitioning and clustering."""

import json
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gatetally.functions.dates import month_start, utc_date


def field(
    data_type: DataType,
    name: str,
    description: str | None = None,
    *,
    required: bool = False,
    default: str | None = None,
) -> StructField:
    """Define a column. `default` is the SQL expression used when a writer omits the column."""
    metadata = {"comment": description, "fill": default}
    return StructField(
        name, data_type, not required, {k: v for k, v in metadata.items() if v}
    )


text = partial(field, StringType())
number = partial(field, DoubleType())
count = partial(field, LongType())
integer = partial(field, IntegerType())
boolean = partial(field, BooleanType())
timestamp = partial(field, TimestampType())
day = partial(field, DateType())


@dataclass(frozen=True)
class Partitioning:
    """Daily or monthly partitioning on a date column or on the UTC date of a timestamp column."""

    source: str
    monthly: bool = False

    def start_of(self, value: date) -> date:
        """Return the partition value for a date."""
        return value.replace(day=1) if self.monthly else value


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A warehouse table definition. `bookkeeping` columns are stored but hidden from readers."""

    layer: str
    name: str
    description: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()
    bookkeeping: tuple[StructField, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        """The read schema for this table's files, excluding bookkeeping columns."""
        return _to_nullable_schema(self.fields)

    @property
    def stored_schema(self) -> StructType:
        return _to_nullable_schema(self.fields + self.bookkeeping)

    @property
    def partition_column(self) -> str | None:
        if self.partitioning is None:
            return None
        if self.partitioning.monthly:
            return "partition_month"
        return (
            "partition_date"
            if self._partitioned_by_instant
            else self.partitioning.source
        )

    def partition_value(self) -> Column:
        source_col = col(self.partitioning.source)
        date_col = utc_date(source_col) if self._partitioned_by_instant else source_col
        return month_start(date_col) if self.partitioning.monthly else date_col

    def as_json(self) -> str:
        definition = {
            "description": self.description,
            "key": self.key,
            "partitioned_by": self.partition_column,
            "clustered_by": self.cluster_by,
            "schema": StructType(list(self.fields + self.bookkeeping)).jsonValue(),
        }
        return json.dumps(definition, indent=2)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the stored schema by column name, filling missing columns with defaults.

        Extra columns are dropped. A null in a required column fails the job that writes it.
        """
        input_columns = set(df.columns)
        exprs = []
        for column in self.fields + self.bookkeeping:
            default = column.metadata.get("fill", "NULL")
            expr = f"`{column.name}`" if column.name in input_columns else default
            expr = f"CAST({expr} AS {column.dataType.simpleString()})"
            if not column.nullable:
                expr = f"coalesce({expr}, raise_error('{self.name}.{column.name} is required'))"
            exprs.append(f"{expr} AS `{column.name}`")
        return df.selectExpr(*exprs).to(self.stored_schema)

    @property
    def _partitioned_by_instant(self) -> bool:
        return self.stored_schema[self.partitioning.source].dataType == TimestampType()


def _to_nullable_schema(fields: tuple[StructField, ...]) -> StructType:
    return StructType(
        [StructField(f.name, f.dataType, True, f.metadata) for f in fields]
    )
