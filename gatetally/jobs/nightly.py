"""The nightly pipeline as a single job. Stages run in dependency order, not at fixed times."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gatetally.functions.numbers import total
from gatetally.jobs import catchup, digests, transforms, web
from gatetally.jobs.fact_basis import FACT_SOURCES
from gatetally.jobs.run_log import RunLog
from gatetally.jobs.workspace import open_workspace
from gatetally.operators.joins import union_by_name
from gatetally.plans.model import StoredModel
from gatetally.session import run_concurrently
from gatetally.sources.landing import LandingReader
from gatetally.sources.records import FEEDS
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import WAREHOUSE_TABLES, analytics, landed
from gatetally.tables.web import REPORT_TABLES, SEARCH
from gatetally.venue import DEFAULT_VENUE, Venue


def run_nightly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: date,
    venue: Venue = DEFAULT_VENUE,
) -> Warehouse:
    """Ingest new data, refresh the fact table and the marts, and prepare the morning e-mail.

    Every table write is atomic, so an interrupted job can simply be rerun.
    """
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    model = StoredModel(warehouse, venue)
    # Stages within a phase depend only on earlier phases and run concurrently.
    phases = [
        {
            "catchup": lambda: catchup.catch_up(
                warehouse,
                landing.stream(landed.PAGES),
                landing.read(landed.FILE_LINES),
                datetime.now(UTC),
            ),
            "web_ingest": lambda: web.load_new_web_reports(landing, warehouse),
        },
        {"fact": lambda: _refresh_fact(warehouse, venue)},
        {
            "revenue": lambda: transforms.rebuild_revenue(warehouse, model),
            "capacity": lambda: transforms.rebuild_capacity(warehouse, model),
            "campaign": lambda: transforms.rebuild_campaigns(warehouse, model, as_of),
        },
        {
            "digest": lambda: digests.write_email_payload(warehouse, model, as_of).path,
            "upkeep": lambda: _run_table_maintenance(warehouse),
        },
    ]
    run_log = RunLog(warehouse, as_of)
    for phase in phases:
        run_concurrently(
            spark, *(partial(run_log.run, *stage) for stage in phase.items())
        )
    run_log.finish()
    return warehouse


def load_new_input(landing: LandingReader, warehouse: Warehouse) -> None:
    """Load the pages and report rows that have landed since the last load, however old they are."""
    run_concurrently(
        warehouse.spark,
        partial(catchup.merge_new_pages, warehouse, landing.stream(landed.PAGES)),
        partial(web.load_new_search, landing, warehouse),
        partial(web.load_new_web_reports, landing, warehouse),
    )


def summarize_loads(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows of each feed and report by fetch time, which is null for seed rows."""
    feeds = {feed.name: (feed.table, "arrival.at") for feed in FEEDS}
    reports = {
        report.name: (spec, "pulled_at") for report, spec in REPORT_TABLES.items()
    }
    dfs = (
        warehouse.table(spec)
        .read_with_bookkeeping()
        .select(lit(name).alias("dataset"), col(time_col).alias("fetched_at"))
        for name, (spec, time_col) in (
            feeds | {"search": (SEARCH, "pulled_at")} | reports
        ).items()
    )
    return (
        union_by_name(*dfs)
        .groupBy("dataset", "fetched_at")
        .agg(count("*").alias("stored_rows"))
    )


def mart_totals(warehouse: Warehouse) -> DataFrame:
    """Sum sales and attendance per day from the stored marts, with 0 where a mart has no data."""
    metrics = union_by_name(
        warehouse.read(analytics.REVENUE).select(
            "report_date", "tickets_sold", "orders", "gross_revenue", "net_revenue"
        ),
        warehouse.read(analytics.CAPACITY).select(
            col("checkin_date").alias("report_date"),
            "total_checkins",
            "net_revenue_redeemed",
        ),
    )
    by_date = metrics.filter("report_date IS NOT NULL").groupBy("report_date")
    return by_date.agg(*(total(name).alias(name) for name in metrics.columns[1:]))


def _refresh_fact(warehouse: Warehouse, venue: Venue) -> None:
    """Create the sources, then refresh the fact. Only stored tables have versions to detect changes."""
    run_concurrently(
        warehouse.spark, *(warehouse.table(spec).create for spec in FACT_SOURCES)
    )
    transforms.refresh_fact(warehouse, venue)


def _run_table_maintenance(warehouse: Warehouse) -> None:
    """Create the tables that no stage has written yet, and compact fragmented partitions."""
    for spec in WAREHOUSE_TABLES:
        warehouse.table(spec).create()
    warehouse.compact()
