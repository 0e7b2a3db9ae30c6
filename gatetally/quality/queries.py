"""Audit entry points over an input directory. Audits of stored tables also accept a warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from gatetally.defaults import FRESHNESS_CHECK_AT
from gatetally.plans.model import Model, open_model
from gatetally.quality import channels, feeds, monitor, prices, reconciliation
from gatetally.sources import pages, sheets
from gatetally.sources.records import FEEDS, Feed
from gatetally.sources.landing import LandingReader
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import landed, web


def pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check private shop price overrides to see if the charged price can be used as gross price."""
    model = open_model(spark, data_dir)
    return prices.classify_price_overrides(
        model.tickets, prices.line_items(model.orders)
    )


def order_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order line items, comparing each price with its net price."""
    return prices.line_items(open_model(spark, data_dir).orders)


def price_variance_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-shop prices for ticket types sold at multiple prices and in multiple shops."""
    return prices.price_variance(open_model(spark, data_dir).tickets)


def shop_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's average discount from list price at ticket and order level."""
    model = open_model(spark, data_dir)
    return prices.shop_discounts(model.tickets, model.orders)


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and approximate percentiles of paid order values per sales channel."""
    return prices.order_value_distribution(open_model(spark, data_dir).orders)


def channel_shop_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by channel and shop, including tickets that have neither."""
    return channels.shop_matrix(open_model(spark, data_dir).tickets)


def hidden_reseller_shops(
    spark: SparkSession, data_dir: str, threshold: float = channels.LOW_PRICE_THRESHOLD
) -> DataFrame:
    """List shops on the venue's own web and booking channels, flagging suspiciously low prices."""
    model = open_model(spark, data_dir)
    venue_channels = (model.venue.web_channel, model.venue.booking_channel)
    return channels.low_price_shops(model.tickets, venue_channels, threshold)


def channel_and_shop_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channel IDs and shop IDs in use, each sorted by descending ticket count."""
    usage = channels.id_usage(open_model(spark, data_dir).tickets)
    return usage.orderBy("used_as", desc("tickets"), "id")


def channel_id_crosscheck(
    spark: SparkSession, data_dir: str, input_dir: str | None = None
) -> DataFrame:
    """Count tickets per price sheet ID. For a warehouse, pass the sheet's folder as `input_dir`."""
    rates = sheets.partner_rates(
        LandingReader(spark, input_dir or data_dir).read(landed.FILE_LINES)
    )
    return channels.sheet_id_usage(rates, open_model(spark, data_dir).tickets)


def sample_ticket_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample ticket per channel to show how the channel labels its sales."""
    return channels.example_tickets(open_model(spark, data_dir).tickets)


def feed_health(
    spark: SparkSession, data_dir: str, at: datetime = FRESHNESS_CHECK_AT
) -> DataFrame:
    """Report freshness, duplicates and orphan records for each raw feed."""
    return feeds.summarise_feed_health(
        _read_raw_tables(open_model(spark, data_dir)), at
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw table ingestion lag in days, to help size the catch-up lookback window."""
    return feeds.load_lag_histogram(_read_raw_tables(open_model(spark, data_dir)))


def web_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily web purchases that match an order. Campaign results exclude unmatched ones."""
    model = open_model(spark, data_dir)
    return reconciliation.web_order_coverage(model.web(web.PURCHASES), model.orders)


def fee_allocation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's order fees with the fees allocated to tickets in the fact table."""
    model = open_model(spark, data_dir)
    return reconciliation.reconcile_fee_allocation(model.orders, model.tickets)


def document_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit fetched documents for unexpected fields and possible distributor identifiers."""
    return feeds.field_usage(_read_documents(open_model(spark, data_dir)))


def job_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job statuses for every daily health check and log the latest result."""
    source = open_model(spark, data_dir).source
    if isinstance(source, Warehouse):
        entries = monitor.read_warehouse_logs(source)
    else:
        entries = monitor.parse_log_entries(source.read(landed.FILE_LINES))
    statuses = monitor.job_statuses(entries)
    monitor.report_latest_check(statuses)
    return statuses


def _read_raw_tables(model: Model) -> dict[Feed, DataFrame]:
    return {feed: model.read(feed.table) for feed in FEEDS}


def _read_documents(model: Model) -> DataFrame:
    return pages.documents(pages.page_items(model.read(landed.PAGES)))
