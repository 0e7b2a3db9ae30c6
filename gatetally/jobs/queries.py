"""End-to-end batch job entry points. Each runs on an input directory and returns what it wrote.

With `output_dir`, the job uses the warehouse at that path. Otherwise it creates a new one in the
shared folder. Either way, a table that has not been written yet is seeded from the input data.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from gatetally.defaults import AS_OF, BUDGET_YEAR, CUTOVER, LOAD_AT
from gatetally.jobs import (
    backfill,
    digests,
    erasure,
    exports,
    legacy,
    nightly,
    reference,
    resolution,
    rollout,
    setup,
    transforms,
    web,
)
from gatetally.jobs.workspace import open_workspace
from gatetally.operators.days import ALL_DAYS, Days
from gatetally.operators.merge import with_merge_actions
from gatetally.plans.model import Model, WorkingModel
from gatetally.quality.channels import unresolved_channels
from gatetally.session import run_concurrently
from gatetally.sources import pages, records
from gatetally.sources.legacy import legacy_actions
from gatetally.tables import analytics, landed, raw
from gatetally.tables.reference import BUDGETS, EVENT_DATES, PARTNERS, UNKNOWN_CHANNELS
from gatetally.tables.web import SEARCH


def warehouse_setup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Create all tables and register the views. Returns an inventory of both."""
    _, warehouse = open_workspace(spark, data_dir, output_dir)
    setup.create_tables(warehouse)
    return setup.build_inventory(warehouse, setup.register_views(warehouse, as_of))


def warehouse_rollout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Roll out a warehouse in four stages. Returns each view's totals after every stage."""
    return rollout.roll_out(*open_workspace(spark, data_dir, output_dir), as_of)


def raw_layer_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three raw feeds partitioned by day. Returns each partition's size and last load."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    setup.publish_raw_layer(warehouse, landing)
    return setup.raw_partitions(warehouse)


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = LOAD_AT.date(),
) -> DataFrame:
    """Run the full nightly pipeline. Returns the daily totals of the rebuilt marts."""
    return nightly.mart_totals(nightly.run_nightly(spark, data_dir, output_dir, as_of))


def daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new pages and report rows. Returns the stored row counts per dataset and fetch time."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    nightly.load_new_input(landing, warehouse)
    return nightly.summarize_loads(warehouse)


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime = LOAD_AT,
    months: int = 11,
    dry_run: bool = False,
) -> DataFrame:
    """Bulk-load the fetched history. Returns the origin and the main values of each row."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    backfill.backfill_history(
        warehouse, landing.read(landed.PAGES), until, months, dry_run
    )
    return backfill.read_backfilled_rows(warehouse)


def scan_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the fetched scans that are not stored yet, and return them."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    return backfill.backfill_scans(warehouse, landing.read(landed.PAGES))


def web_analytics_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Days = ALL_DAYS,
    clear: bool = True,
) -> DataFrame:
    """Load new report rows, or reload the given days. Returns a daily summary of each web table."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    if days == ALL_DAYS and clear:
        web.load_new_web_reports(landing, warehouse)
    else:
        web.load_web_reports(warehouse, landing.read(landed.REPORT_ROWS), days, clear)
    return web.summarize_stored_days(warehouse)


def search_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Days = ALL_DAYS,
    clear: bool = True,
) -> DataFrame:
    """Load new search pages, or reload the given days. Returns the search performance table."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    if days == ALL_DAYS and clear:
        web.load_new_search(landing, warehouse)
    else:
        web.load_search(warehouse, landing.read(landed.PAGES), days, clear)
    return warehouse.read(SEARCH)


def legacy_audit_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Stage the legacy system's audit trail, typed and anonymised, and return it."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    legacy.load_audit(warehouse, landing.read(landed.LEGACY_AUDIT), cutover)
    return warehouse.read(raw.LEGACY_ACTIONS)


def legacy_ticket_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Migrate the legacy system's tickets into the ticket fact table, and return them."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    actions = legacy_actions(landing.read(landed.LEGACY_AUDIT), cutover)
    return legacy.migrate_tickets(warehouse, actions).drop("event_name", "event_date")


def budget_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = BUDGET_YEAR,
) -> DataFrame:
    """Load the two budget sheets into the daily budget table, and return it."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    reference.load_budgets(warehouse, landing.read(landed.FILE_LINES), year)
    return warehouse.read(BUDGETS)


def partner_list_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the partner and show tables from their lists. Returns the loaded partners."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    file_lines = landing.read(landed.FILE_LINES)
    partners_reloaded, _ = run_concurrently(
        spark,
        lambda: reference.reload_partners(warehouse, file_lines),
        lambda: reference.reload_shows(warehouse, file_lines),
    )
    return warehouse.read(PARTNERS).filter(lit(partners_reloaded))


def unknown_channel_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = LOAD_AT,
) -> DataFrame:
    """Record the channels that have sales but no partner terms. Returns all unresolved channels."""
    _, warehouse = open_workspace(spark, data_dir, output_dir)
    reference.record_unknown_channels(warehouse, warehouse.read(raw.TICKETS), at)
    return unresolved_channels(warehouse.read(UNKNOWN_CHANNELS))


def unknown_channel_resolution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime = LOAD_AT,
) -> DataFrame:
    """Reprice unknown channels using their listed partner terms. Returns the impact per channel."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    return resolution.resolve_channels(warehouse, landing.read(landed.FILE_LINES), at)


def ticket_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_full: bool = False,
) -> DataFrame:
    """Merge one anonymised, priced row per ticket into the fact table, and return that table."""
    _, warehouse = open_workspace(spark, data_dir, output_dir)
    transforms.refresh_fact(warehouse, in_full=in_full)
    return warehouse.read(analytics.FACT)


def daily_revenue_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the revenue mart: sales per purchase day and channel."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    transforms.rebuild_revenue(warehouse, WorkingModel(landing, warehouse))
    return warehouse.read(analytics.REVENUE).drop("updated_at")


def daily_capacity_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the attendance mart: admissions per day."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    transforms.rebuild_capacity(warehouse, WorkingModel(landing, warehouse))
    return warehouse.read(analytics.CAPACITY).drop("updated_at")


def campaign_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild and return the marketing mart: performance per day and campaign."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    transforms.rebuild_campaigns(warehouse, WorkingModel(landing, warehouse), as_of)
    return warehouse.read(analytics.CAMPAIGNS).drop("updated_at")


def email_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the payload of the morning e-mail. Returns its metrics, without the breakdowns."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    payload = digests.write_email_payload(
        warehouse, WorkingModel(landing, warehouse), as_of
    )
    return payload.content.drop("events", "channels")


def chat_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the payload of the daily chat post. Returns its four headline metrics."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    payload = digests.write_chat_payload(
        warehouse, WorkingModel(landing, warehouse), as_of
    )
    return payload.content.select(inline("metrics"))


def analytics_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ticket fact as CSV. Returns control totals computed from the exported files."""
    landing, warehouse = open_workspace(spark, data_dir, output_dir)
    folder = warehouse.export_folder("ticket_fact")
    fact = WorkingModel(landing, warehouse).fact
    return exports.control_totals(exports.export_fact(fact, folder))
