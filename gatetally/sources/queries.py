"""Read-only queries that return landing data as typed rows."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.sources import sheets, web_reports
from gatetally.sources.landing import LandingReader
from gatetally.tables import landed, web


def partner_rate_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission rates and net multipliers derived from the reseller price sheet."""
    return sheets.partner_rates(LandingReader(spark, data_dir).read(landed.FILE_LINES))


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest site traffic data by source, device, location and landing page."""
    return _read_current_report(spark, data_dir, web.SESSIONS)


def web_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest purchase report, excluding rows without a transaction ID."""
    return _read_current_report(spark, data_dir, web.PURCHASES)


def web_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily site overview, joined with its extra metrics report."""
    return _read_current_report(spark, data_dir, web.OVERVIEW)


def web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest view and engagement metrics by site page."""
    return _read_current_report(spark, data_dir, web.PAGES)


def web_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest session metrics by device, OS, browser and screen."""
    return _read_current_report(spark, data_dir, web.TECHNOLOGY)


def web_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest user metrics by first-visit traffic source."""
    return _read_current_report(spark, data_dir, web.ACQUISITION)


def _read_current_report(
    spark: SparkSession, data_dir: str, report: web.Report
) -> DataFrame:
    current_rows = web_reports.live_rows(
        LandingReader(spark, data_dir).read(landed.REPORT_ROWS)
    )
    return web_reports.build_report_table(current_rows, report).drop(
        "pulled_at", "batch_id"
    )
