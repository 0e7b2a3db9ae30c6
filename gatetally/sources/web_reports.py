"""Parsing for web analytics reports, whose dimensions and metrics are identified by position."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when
from pyspark.sql.types import DoubleType

from gatetally.functions.parsing import parse_compact_date, decimal_number, whole_number
from gatetally.operators.days import drop_superseded
from gatetally.operators.decoding import with_pushdown_barrier
from gatetally.operators.dedup import latest_by
from gatetally.operators.joins import join_many_to_one
from gatetally.tables import web

NOT_SET = "(not set)"


def with_report_date(report_rows: DataFrame) -> DataFrame:
    """Add `report_date`, parsed from the first dimension; null if that is not a valid date."""
    return with_pushdown_barrier(
        report_rows, "report_date", parse_compact_date(_value_at("dimension_values", 0))
    )


def filter_dated_rows(report_rows: DataFrame) -> DataFrame:
    """Return the rows that have a valid date."""
    return with_report_date(report_rows).filter("report_date IS NOT NULL")


def live_rows(report_rows: DataFrame) -> DataFrame:
    """Return rows with a valid date that no later pull has superseded.

    Each pull overwrites its date range across all reports.
    """
    return drop_superseded(filter_dated_rows(report_rows), report_rows, "pulled_at")


def get_rejected_rows(report_rows: DataFrame) -> DataFrame:
    """Return the rows without a valid date, formatted for quarantine."""
    return (
        with_report_date(report_rows)
        .filter("report_date IS NULL")
        .selectExpr(
            "row_id",
            "pulled_at AS landed_at",
            "'no valid date' AS reason",
            "to_json(struct(report, dimension_values, metric_values)) AS content",
        )
    )


def build_report_table(report_rows: DataFrame, report: web.Report) -> DataFrame:
    """Build one report's typed table from the dated rows of all reports."""
    decoded = decode(report_rows, report)
    if report is web.OVERVIEW:
        decoded = _with_extra_metrics(decoded, decode(report_rows, web.OVERVIEW_EXTRA))
    return decoded.select(web.REPORT_TABLES[report].columns)


def decode(report_rows: DataFrame, *reports: web.Report) -> DataFrame:
    """Parse reports into typed rows in one pass. Columns not in a row's `report` are null."""
    exprs_by_column = defaultdict(list)
    for report in reports:
        matches_report = col("report") == report.name if len(reports) > 1 else lit(True)
        for name, value in _typed_values(report).items():
            exprs_by_column[name].append(when(matches_report, value))
    decoded = report_rows.filter(
        col("report").isin([report.name for report in reports])
    ).select(
        "report",
        "row_id",
        "property_id",
        "report_date",
        "pulled_at",
        "batch_id",
        *(coalesce(*exprs).alias(name) for name, exprs in exprs_by_column.items()),
    )
    if web.PURCHASES not in reports:
        return decoded
    is_transaction_id_missing = col("transaction_id").isin("", NOT_SET)
    return decoded.filter(
        (col("report") != web.PURCHASES.name) | ~is_transaction_id_missing
    )


def _value_at(array_col: str, index: int) -> Column:
    return expr(f"get({array_col}, {index}).value")


def _typed_values(report: web.Report) -> dict[str, Column]:
    values = {
        name: coalesce(_value_at("dimension_values", index), lit(NOT_SET))
        for index, name in enumerate(report.dimensions, start=1)
    }
    for index, column in enumerate(report.metric_fields):
        parse_metric = (
            decimal_number if isinstance(column.dataType, DoubleType) else whole_number
        )
        values[column.name] = coalesce(
            parse_metric(_value_at("metric_values", index)), lit(0)
        )
    return values


def _with_extra_metrics(overview: DataFrame, extra_metrics: DataFrame) -> DataFrame:
    """Join overview rows to the extra metrics from the same pull, filling missing ones with 0."""
    join_keys = ["pulled_at", "property_id", "report_date"]
    metric_cols = [
        "engagement_rate",
        "conversions",
        "user_engagement_duration",
        "event_count",
    ]
    returning_users = greatest(col("total_users") - col("new_users"), lit(0))
    latest_metrics = latest_by(extra_metrics, join_keys, "row_id").select(
        *join_keys, *metric_cols, returning_users.alias("returning_users")
    )
    return (
        join_many_to_one(overview, latest_metrics, join_keys)
        .withColumn("returning_users", coalesce("returning_users", returning_users))
        .fillna(0, metric_cols)
    )
