"""Builders for small test tables. Columns omitted from a row default to null."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gatetally.storage.files import Folder
from gatetally.storage.spec import TableSpec
from gatetally.tables import landed, raw, reference

INPUT_TABLES = (
    *raw.FEED_TABLES,
    reference.PARTNERS,
    reference.TICKET_TYPES,
    reference.SHOWS,
    reference.EVENT_DATES,
    landed.MESSAGES,
    landed.PAGES,
    landed.REPORT_ROWS,
    landed.FILE_LINES,
    landed.LEGACY_AUDIT,
)


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    assert all(set(row) <= set(spec.columns) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(spec.schema))


def table(spark: SparkSession, spec: TableSpec, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable
) -> dict:
    """Evaluate an expression over column `x` and return a mapping of each input to its result."""
    inputs = list(inputs)
    results = (
        make_df(spark, x=inputs).select(expression).toArrow().column(0).to_pylist()
    )
    return dict(zip(inputs, results, strict=True))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted((tuple(row.values()) for row in rows), key=repr)


def append_input_file(
    data_dir: Path, spec: TableSpec, rows: Iterable[dict] | pa.Table
) -> None:
    """Append a Parquet file to an input table, keeping it hidden until it is fully written."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(spec, rows)
    file_name = f"{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_input_tables(
    data_dir: Path, tables: Mapping[TableSpec, Iterable[dict]]
) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for spec in INPUT_TABLES:
        append_input_file(data_dir, spec, tables.get(spec, []))
    return str(data_dir)


def make_ticket(ticket_id: str, **overrides) -> dict:
    defaults = {
        "created_at": utc_timestamp("2026-08-01 15:00"),
        "ingested_at": utc_timestamp("2026-08-02 10:00"),
    }
    return {"ticket_id": ticket_id, **defaults, **overrides}


def make_order(transaction_id: str, **overrides) -> dict:
    defaults = {
        "created_at": utc_timestamp("2026-08-01 15:00"),
        "ingested_at": utc_timestamp("2026-08-02 10:00"),
    }
    return {"transaction_id": transaction_id, **defaults, **overrides}


def make_scan(
    scan_id: str, ticket_id: str | None, scanned_at: str | None, **overrides
) -> dict:
    defaults = {
        "scan_type": "checkin",
        "scan_result": "approved",
        "ingested_at": utc_timestamp("2026-09-01"),
    }
    base_row = {
        "scan_id": scan_id,
        "ticket_id": ticket_id,
        "scan_time": scanned_at and utc_timestamp(scanned_at),
    }
    return {**base_row, "device_id": "gate", **defaults, **overrides}


def page(
    page_id: int,
    feed: str,
    body: list | str | None,
    fetched_at: str,
    date_range: tuple = (),
) -> dict:
    start_date, end_date = date_range or (fetched_at[:10], fetched_at[:10])
    return {
        "page_id": page_id,
        "feed": feed,
        "batch_id": f"run-{fetched_at}",
        "fetched_at": utc_timestamp(fetched_at),
        "range_start": parse_date(start_date),
        "range_end": parse_date(end_date),
        "body": json.dumps({"rows": body}) if isinstance(body, list) else body,
    }


def make_delivery(
    delivery_id: int, body: str | None, received_at: str = "2026-09-02 12:00"
) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": utc_timestamp(received_at),
        "body": body,
    }


def make_message(
    delivery_id: int,
    message_type: str,
    data: object,
    received_at: str = "2026-09-02 12:00",
) -> dict:
    return make_delivery(
        delivery_id, json.dumps({"type": message_type, "data": data}), received_at
    )


def make_report_row(
    row_id: int,
    report: str,
    dimensions: list,
    metrics: list | None,
    pulled_at: str,
    date_range: tuple,
) -> dict:
    return {
        "row_id": row_id,
        "report": report,
        "property_id": 1,
        "batch_id": f"pull-{pulled_at}",
        "pulled_at": utc_timestamp(pulled_at),
        "range_start": parse_date(date_range[0]),
        "range_end": parse_date(date_range[1]),
        "dimension_values": [{"value": value} for value in dimensions],
        "metric_values": metrics and [{"value": value} for value in metrics],
    }


def make_line_rows(file_name: str, *lines: str | dict) -> list[dict]:
    serialized = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return [
        {"file_name": file_name, "line_no": n, "line": line}
        for n, line in enumerate(serialized, 1)
    ]


class Stopped(Exception):
    """Raised to simulate a killed job."""


def crash_before_commit(monkeypatch, spec: TableSpec) -> None:
    """Make writes to a table fail after writing the data but before writing the version pointer."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, content: str) -> str:
        if folder.path.endswith(f"/{spec.name}") and name.startswith("versions/"):
            raise Stopped(spec.name)
        return original_create_text(folder, name, content)

    monkeypatch.setattr(Folder, "create_text", failing_create_text)
