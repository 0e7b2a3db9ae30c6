"""Queries for the ticket fact stages and reporting views, over an input directory or warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatetally.defaults import AS_OF
from gatetally.functions.rules import channel_bucket
from gatetally.plans import campaigns, legacy, marts, views, web
from gatetally.plans.model import open_model
from gatetally.tables.web import ACQUISITION, PAGES, PURCHASES


def current_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested version of each ticket."""
    return open_model(spark, data_dir).tickets


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated version of each order."""
    return open_model(spark, data_dir).orders


def first_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's first check-in time, check-in device and scan count."""
    return open_model(spark, data_dir).checkins


def ticket_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's retail price, sales partner and net price."""
    return open_model(spark, data_dir).enriched.select(
        "ticket_id",
        "ticket_name",
        "ticket_category",
        "gross_price",
        "is_complimentary",
        "is_repriced",
        "partner_name",
        "partner_type",
        "commission_rate",
        "net_price",
    )


def ticket_channel_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's channel group and the coarser bucket used in the daily digests."""
    bucket = channel_bucket(col("channel_group")).alias("channel_bucket")
    return open_model(spark, data_dir).fact.select("ticket_id", "channel_group", bucket)


def ticket_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's order-derived email hash, fees, cash flow status and refund details."""
    return open_model(spark, data_dir).fact.select(
        "ticket_id",
        "customer_email_hash",
        "payment_method",
        "payment_status",
        "tax_rate",
        "inner_charge_per_ticket",
        "outer_charge_per_ticket",
        "cashflow_status",
        "refunded_at",
        "refund_date",
    )


def legacy_ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy purchase with its redemption, refund and pricing details."""
    return open_model(spark, data_dir).legacy_history.select(*legacy.HISTORY_COLUMNS)


def event_date_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket and redemption counts by event date, including future dates."""
    return marts.event_date_cohorts(open_model(spark, data_dir).fact)


def daily_combined_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, attendance and budget, and register the `daily_combined_summary` view."""
    model = open_model(spark, data_dir)
    model.view("daily_combined_summary", lambda current_model: current_model.combined)
    return model.for_several_rollups().combined


def yoy_weekly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined daily metrics by ISO week and weekday for year-over-year comparison."""
    return views.by_iso_week(open_model(spark, data_dir).for_several_rollups().combined)


def last_click_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported source and campaign for each web purchase."""
    return campaigns.attribute_last_click(open_model(spark, data_dir).web(PURCHASES))


def campaign_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return lifetime metrics for each campaign."""
    model = open_model(spark, data_dir)
    return campaigns.aggregate_campaign_metrics(
        model.web(PURCHASES), model.orders, model.fact, as_of, campaigns.BY_CAMPAIGN
    )


def web_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sessions by traffic channel and by device."""
    return open_model(spark, data_dir).traffic


def daily_web_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily user-to-revenue funnel and register the `daily_web_summary` view."""
    return open_model(spark, data_dir).view(
        "daily_web_summary", lambda model: model.daily_web
    )


def page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views, engagement and conversion by date and page."""
    return web.page_performance(open_model(spark, data_dir).web(PAGES))


def user_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user acquisition and activity metrics by first-touch source and campaign."""
    return web.user_acquisition(open_model(spark, data_dir).web(ACQUISITION))


def search_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search visibility and on-site metrics by date and page."""
    model = open_model(spark, data_dir)
    return web.search_funnel(model.search, model.web(PAGES))
