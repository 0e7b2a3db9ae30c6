"""Load web analytics and search metrics. Both get revised, so a pull overwrites its date range.

The warehouse logs the date range each pull requested. Loads are therefore idempotent, pulls can be
loaded in any order and in any number of batches, and a daily load only needs the new files.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, least, lit

from gatetally.functions.dates import month_start
from gatetally.operators.days import (
    ALL_DAYS,
    Days,
    collect_distinct_dates,
    is_superseded,
    latest_pull_per_day,
)
from gatetally.operators.joins import broadcast_if_small, anti_join, union_by_name
from gatetally.session import cached, run_concurrently, staged
from gatetally.sources import pages, search, web_reports
from gatetally.sources.landing import LandingReader
from gatetally.storage.spec import TableSpec
from gatetally.storage.table import Table
from gatetally.storage.warehouse import Warehouse
from gatetally.streaming.runner import process_new_data
from gatetally.tables import landed, raw, web

# Search metrics are final only after this many days.
SEARCH_LAG = timedelta(days=3)


def web_days(
    today: date,
    start: date | None = None,
    end: date | None = None,
    days: int | None = None,
) -> Days:
    """Return the web load's date range: `start` to `end`, the last `days` days, or yesterday."""
    return _optional_date_range(start, end) or Days.before(today, days or 1)


def search_days(
    today: date,
    start: date | None = None,
    end: date | None = None,
    days: int | None = None,
) -> Days:
    """Return `start` to `end`, a `days` lookback from the search lag cutoff, or the day before."""
    cutoff = today - SEARCH_LAG
    default_range = (
        Days(cutoff - timedelta(days), cutoff) if days else Days.before(cutoff, 1)
    )
    return _optional_date_range(start, end) or default_range


def load_new_web_reports(landing: LandingReader, warehouse: Warehouse) -> None:
    """Incrementally load report rows landed since the last run, regardless of report date."""
    stream_df = landing.stream(landed.REPORT_ROWS)
    process_new_data(
        stream_df, warehouse, "web_reports", partial(load_web_reports, warehouse)
    )


def load_new_search(landing: LandingReader, warehouse: Warehouse) -> None:
    """Incrementally load search pages landed since the last run, regardless of report date."""
    stream_df = search.filter_search_pages(landing.stream(landed.PAGES))
    process_new_data(stream_df, warehouse, "search", partial(load_search, warehouse))


def load_web_reports(
    warehouse: Warehouse,
    report_rows: DataFrame,
    days: Days = ALL_DAYS,
    clear: bool = True,
) -> None:
    """Load a date range into the six report tables. If `clear` is false, append all pulls."""
    # Partition the landed rows by report in one pass so that each table scans only its own rows.
    is_known = col("report").isin([report.name for report in web.REPORTS])
    valid_df = web_reports.filter_dated_rows(report_rows).filter(
        is_known & days.hold("report_date")
    )
    pull_log, rejected_table = map(
        warehouse.table, (web.REPORT_PULLS, raw.REJECTED_REPORT_ROWS)
    )
    df, latest_pulls_df, _ = run_concurrently(
        warehouse.spark,
        partial(staged, valid_df, "report"),
        lambda: (
            _record_and_get_latest_pulls(pull_log, report_rows, days) if clear else None
        ),
        partial(rejected_table.append_new, web_reports.get_rejected_rows(report_rows)),
    )
    tables = {
        spec: web_reports.build_report_table(df, r)
        for r, spec in web.REPORT_TABLES.items()
    }
    _load(
        warehouse,
        tables,
        _get_affected_partitions(df, report_rows, days),
        days,
        latest_pulls_df,
    )


def summarize_stored_days(warehouse: Warehouse) -> DataFrame:
    """Summarize each report table by day, using the sum of its first metric as a checksum."""

    def daily_stats(report: web.Report) -> DataFrame:
        df = warehouse.read(web.REPORT_TABLES[report])
        return df.groupBy(lit(report.name).alias("report"), "report_date").agg(
            count("*").alias("stored_rows"),
            F.sum(report.metrics[0]).alias("first_metric_total"),
            F.max("pulled_at").alias("last_pulled_at"),
        )

    return union_by_name(*map(daily_stats, web.REPORT_TABLES))


def load_search(
    warehouse: Warehouse,
    landed_pages: DataFrame,
    days: Days = ALL_DAYS,
    clear: bool = True,
) -> None:
    """Load a date range into the search table. If `clear` is false, append all pulls."""
    pulls_df = search.filter_search_pages(landed_pages).withColumnRenamed(
        "fetched_at", "pulled_at"
    )
    latest_pulls_df = (
        _record_and_get_latest_pulls(warehouse.table(web.SEARCH_PULLS), pulls_df, days)
        if clear
        else None
    )
    with cached(search.parse_search_items(landed_pages)) as items_df:
        rejected_df = pages.rejected(items_df, isnull("report_date"), "no valid date")
        warehouse.table(raw.REJECTED_PAGES).append_new(rejected_df)
        df = items_df.filter(days.hold("report_date")).withColumnRenamed(
            "fetched_at", "pulled_at"
        )
        _load(
            warehouse,
            {web.SEARCH: df},
            _get_affected_partitions(df, pulls_df, days),
            days,
            latest_pulls_df,
        )


def _record_and_get_latest_pulls(
    pull_log: Table, pulls_df: DataFrame, days: Days
) -> DataFrame:
    """Log each pull's date range, clipped to `days`, and return the latest pull per day."""
    lower_bound, upper_bound = days.bounds()
    ranges_df = pulls_df.select(
        "pulled_at",
        greatest("range_start", lower_bound).alias("range_start"),
        least("range_end", upper_bound).alias("range_end"),
    )
    pull_log.append_new(ranges_df.filter("range_start <= range_end").distinct())
    return broadcast_if_small(latest_pull_per_day(pull_log.read(), "pulled_at"))


def _get_affected_partitions(
    df: DataFrame, pulls_df: DataFrame, days: Days
) -> set[date]:
    """Return the monthly partitions a load can change: those that were pulled or have rows."""
    affected_df = union_by_name(latest_pull_per_day(pulls_df, "pulled_at"), df).filter(
        days.hold("report_date")
    )
    return collect_distinct_dates(affected_df, month_start("report_date"))


def _load(
    warehouse: Warehouse,
    tables: Mapping[TableSpec, DataFrame],
    months: set[date],
    days: Days,
    latest_pulls_df: DataFrame | None,
) -> None:
    """Delete and insert in one atomic write per table, so a failure cannot leave a day empty."""

    def load_table(table: Table, df: DataFrame) -> None:
        if latest_pulls_df is not None:
            df = df.join(latest_pulls_df, "report_date", "left").filter(
                ~is_superseded("pulled_at")
            )
        if latest_pulls_df is None or not table.has_files:
            table.append_new(df, days=months)
            return
        existing_df = table.read_with_bookkeeping(months)
        key = table.spec.key
        stale_df = existing_df.join(latest_pulls_df, "report_date").filter(
            is_superseded("pulled_at")
        )
        delete_keys_df = stale_df.filter(days.hold("report_date")).select(*key)
        table.swap(delete_keys_df, anti_join(df, existing_df.select(*key)), months)

    tasks = (
        partial(load_table, warehouse.table(spec), df) for spec, df in tables.items()
    )
    run_concurrently(warehouse.spark, *tasks)


def _optional_date_range(start: date | None, end: date | None) -> Days | None:
    if (start is None) != (end is None) or (start and start > end):
        raise ValueError("give both start and end, in this order, or neither")
    return Days(start, end) if start else None
