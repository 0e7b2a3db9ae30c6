"""Attendance reports: redemptions versus sales and capacity, no-shows and scanner issues."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    try_divide,
    when,
)

from gatetally.functions.dates import local_time
from gatetally.functions.numbers import total
from gatetally.operators.days import Days, sum_by_day, explode_report_dates
from gatetally.operators.dedup import deduplicate_lookup
from gatetally.plans.campaigns import is_mature
from gatetally.plans.marts import is_paid
from gatetally.venue import DEFAULT_VENUE, Venue

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def redemption_vs_sales(
    sales_and_redemptions: DataFrame, date_range: Days
) -> DataFrame:
    """Compare tickets sold with redemptions for every day in `date_range`."""
    metrics = sales_and_redemptions.selectExpr(
        "report_date AS calendar_date",
        "tickets_sold",
        "gross_revenue AS gross_sold",
        "net_revenue AS net_sold",
        "redemptions AS people_showed_up",
        "gross_revenue_redeemed AS gross_redeemed",
        "net_revenue_redeemed AS net_redeemed",
    )
    return (
        sum_by_day(metrics, "calendar_date", date_range)
        .withColumn("checkin_surplus", col("people_showed_up") - col("tickets_sold"))
        .orderBy("calendar_date")
    )


def redemption_by_channel(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute paid ticket redemption and no-show rates per channel. No-shows must be mature."""
    redeemed_count = count_if("was_redeemed")
    mature_count = count_if(is_mature(as_of))
    no_show_count = count_if(is_mature(as_of) & ~col("was_redeemed"))
    return (
        fact.filter(is_paid())
        .groupBy("sales_channel_id", "partner_name", "partner_type")
        .agg(
            count("*").alias("tickets_sold"),
            redeemed_count.alias("tickets_redeemed"),
            try_divide(redeemed_count, count("*")).alias("redemption_rate"),
            mature_count.alias("mature_tickets"),
            no_show_count.alias("no_shows"),
            try_divide(no_show_count, mature_count).alias("no_show_rate"),
        )
    )


def redemption_lag(fact: DataFrame) -> DataFrame:
    """Build a histogram of days from purchase to check-in.

    The unpartitioned windows only process one row per distinct lag.
    """
    histogram = (
        fact.select(datediff("checkin_date", "purchase_date").alias("lag_days"))
        .filter("lag_days IS NOT NULL")
        .groupBy("lag_days")
        .agg(count("*").alias("tickets"))
    )
    total_tickets = F.sum("tickets").over(Window.partitionBy())
    return histogram.withColumns(
        {
            "share": col("tickets") / total_tickets,
            "cumulative_share": F.sum("tickets").over(Window.orderBy("lag_days"))
            / total_tickets,
        }
    )


def capacity_utilisation(fact: DataFrame, shows: DataFrame) -> DataFrame:
    """Compute daily utilisation per show. The percentage is null if no capacity is configured."""
    checkins = (
        fact.filter("checkin_date IS NOT NULL")
        .groupBy("checkin_date", "root_event_id")
        .agg(count("*").alias("checkins"))
    )
    capacities = shows.selectExpr(
        "event_id AS root_event_id", "event_name", "daily_capacity"
    )
    return checkins.join(
        deduplicate_lookup(capacities, "root_event_id"), "root_event_id", "left"
    ).select(
        "checkin_date",
        "root_event_id",
        "event_name",
        "checkins",
        "daily_capacity",
        try_divide(100 * col("checkins"), "daily_capacity").alias("utilisation_pct"),
    )


def scanner_issues(
    fact: DataFrame, as_of: date, max_scans: int = 5, lookback_days: int = 7
) -> DataFrame:
    """Return tickets first checked in within `lookback_days` with more than `max_scans` scans."""
    is_recent = col("checkin_date") >= as_of - timedelta(lookback_days)
    return (
        fact.filter(is_recent & (col("total_scan_count") > max_scans))
        .select(
            "ticket_id",
            "barcode",
            "partner_name",
            "total_scan_count",
            "first_checkin_at",
            "checkin_date",
            "checkin_device",
            "status",
        )
        .orderBy(desc("total_scan_count"))
    )


def venue_daily_totals(tickets: DataFrame) -> DataFrame:
    """Aggregate sales and attendance by venue and day from the wide fact table."""
    is_purchase = col("dated_by") == "purchase_date"
    return (
        explode_report_dates(tickets, "purchase_date", "checkin_date")
        .groupBy(col("seller_id").alias("venue_id"), "report_date")
        .agg(
            count_if(is_purchase).alias("tickets_sold"),
            count_distinct(when(is_purchase, col("transaction_id"))).alias("orders"),
            count_if(is_purchase & col("is_complimentary")).alias("comp_tickets"),
            total("gross_price", is_purchase & is_paid()).alias("gross_revenue"),
            total("net_price", is_purchase & is_paid()).alias("net_revenue"),
            count_if(~is_purchase).alias("total_checkins"),
        )
    )


def slot_attendance(fact: DataFrame, venue: Venue = DEFAULT_VENUE) -> DataFrame:
    """Aggregate bookings, check-ins and average arrival delay by day, show and time slot."""

    def to_minute_of_day(time_of_day: Column) -> Column:
        hour, minute = (time_of_day.substr(start, 2).cast("int") for start in (1, 4))
        return when(time_of_day.rlike(_TIME_OF_DAY_PATTERN), hour * 60 + minute)

    is_booking, is_checkin = (
        col("dated_by") == name for name in ("event_date", "checkin_date")
    )
    arrival_minute = to_minute_of_day(local_time("first_checkin_at", venue.time_zone))
    delay_minutes = when(
        is_checkin, arrival_minute - to_minute_of_day(col("slot_start_time"))
    )
    return (
        explode_report_dates(fact, "event_date", "checkin_date")
        .groupBy(
            col("report_date").alias("visit_date"), "root_event_id", "slot_start_time"
        )
        .agg(
            count_if(is_booking).alias("tickets_booked"),
            count_if(is_booking & ~col("was_redeemed")).alias("tickets_unused"),
            count_if(is_checkin).alias("total_checkins"),
            count_if(is_checkin & is_paid()).alias("paid_checkins"),
            count_if(is_checkin & col("is_complimentary")).alias("comp_checkins"),
            avg(delay_minutes).alias("avg_delay_minutes"),
        )
    )
