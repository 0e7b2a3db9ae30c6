"""Transformations that build the ticket fact table from raw data.

The core business rule is that face value is not revenue. A private shop may charge its own net
price, so gross comes from the retail price list and net from the partner's terms.

No join uses a broadcast hint. Spark auto-broadcasts the reference tables because their files are
small, and would otherwise fall back to shuffle joins with skew handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from gatetally.functions.dates import local_date
from gatetally.functions.rules import (
    UNATTRIBUTED,
    cashflow_status,
    channel_group,
    first_match,
)
from gatetally.functions.text import email_hash
from gatetally.operators.days import Days, in_date_ranges
from gatetally.operators.dedup import mark_unique, latest_by, deduplicate_lookup
from gatetally.operators.joins import join_many_to_one
from gatetally.operators.merge import ARRIVAL
from gatetally.venue import DEFAULT_VENUE, Venue


def current_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each ticket."""
    return _current(raw_tickets, "ticket_id", "ingested_at")


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """Return each order's most recently updated version, even if an older one arrived later."""
    return _current(raw_orders, "transaction_id", "updated_at", "ingested_at")


def current_scans(raw_scans: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each scan."""
    return _current(raw_scans, "scan_id", "ingested_at")


def _current(versions: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the latest version per key, breaking ties by latest arrival.

    Ties occur because a backfill can store several versions with the same ingestion time.
    """
    tiebreakers = [ARRIVAL] if ARRIVAL in versions.columns else []
    return latest_by(versions, [key], *order_by, *tiebreakers).drop(ARRIVAL)


def find_affected_ticket_ids(
    raw_tickets: DataFrame,
    purchase_ranges: Sequence[Days],
    raw_scans: DataFrame,
    scan_ranges: Sequence[Days],
    venue: Venue = DEFAULT_VENUE,
) -> DataFrame:
    """Return the IDs of tickets with a purchase (in any version) or scan in the date ranges."""
    versions = raw_tickets.filter(
        in_date_ranges("created_at", purchase_ranges, venue.time_zone)
    )
    scans = raw_scans.filter(in_date_ranges("scan_time", scan_ranges, venue.time_zone))
    return versions.select("ticket_id").union(scans.select("ticket_id")).distinct()


def aggregate_checkins(raw_scans: DataFrame) -> DataFrame:
    """Aggregate approved scans into each ticket's first check-in, first device and check-in count.

    Each aggregate is a minimum or a sum, so results from separate batches of scans can be merged.
    """
    is_checkin = col("scan_type") == "checkin"
    device_scan = struct("scan_time", "scan_id", "device_id")
    approved = raw_scans.filter("scan_result = 'approved' AND ticket_id IS NOT NULL")
    return approved.groupBy("ticket_id").agg(
        F.min(when(is_checkin, col("scan_time"))).alias("first_checkin_at"),
        F.min(when(is_checkin & isnotnull("device_id"), device_scan)).alias(
            "device_scan"
        ),
        count_if(is_checkin).alias("total_scan_count"),
    )


def with_checkin_details(
    checkin_stats: DataFrame, venue: Venue = DEFAULT_VENUE
) -> DataFrame:
    """Add the date and device of the first check-in to aggregated check-ins."""
    return checkin_stats.withColumns(
        {
            "checkin_date": local_date("first_checkin_at", venue.time_zone),
            "checkin_device": col("device_scan.device_id"),
        }
    )


def first_checkins(raw_scans: DataFrame, venue: Venue = DEFAULT_VENUE) -> DataFrame:
    """Deduplicate gate scans to the first approved check-in for each ticket."""
    return with_checkin_details(aggregate_checkins(raw_scans), venue).select(
        "ticket_id",
        "first_checkin_at",
        "checkin_date",
        "checkin_device",
        "total_scan_count",
    )


def with_first_checkin(tickets: DataFrame, checkins: DataFrame) -> DataFrame:
    """Add each ticket's first check-in. Both sides are already partitioned by `ticket_id`."""
    return tickets.join(checkins, "ticket_id", "left").withColumns(
        {
            "was_redeemed": isnotnull("first_checkin_at"),
            "total_scan_count": zeroifnull("total_scan_count"),
        }
    )


def _with_lookup(tickets: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    return join_many_to_one(tickets, deduplicate_lookup(lookup, key), [key])


def with_pricing(
    tickets: DataFrame,
    ticket_types: DataFrame,
    partners: DataFrame,
    venue: Venue = DEFAULT_VENUE,
) -> DataFrame:
    """Add the retail price, sales partner, net price and channel group."""
    active_types = ticket_types.filter("is_active").selectExpr(
        "ticket_type_id", "ticket_name AS listed_name", "ticket_category", "base_price"
    )
    partner_terms = partners.filter("is_active").select(
        "sales_channel_id",
        "partner_name",
        "partner_type",
        "commission_rate",
        "net_multiplier_adult",
        "net_multiplier_other",
    )
    joined = _with_lookup(tickets, active_types, "ticket_type_id")
    joined = _with_lookup(joined, partner_terms, "sales_channel_id")

    charged = col("real_price")
    retail = col("base_price")
    gross = coalesce(retail, charged)
    differs_from_retail = (charged > 0) & (
        F.abs(charged - retail) > venue.price_tolerance
    )
    is_repriced = isnotnull("undershop_id") & coalesce(differs_from_retail, lit(False))
    # A shop with custom prices on one of the venue's own channels is an unconfigured reseller.
    is_unconfigured_reseller = is_repriced & col("sales_channel_id").isin(
        *venue.house_channels
    )
    multiplier = expr(
        "if(ticket_category = 'adult', net_multiplier_adult, net_multiplier_other)"
    )
    net_rules = [
        (gross == 0, 0.0),
        (isnotnull("partner_name"), gross * coalesce(multiplier, lit(1.0))),
        (is_unconfigured_reseller, charged),
    ]
    priced_tickets = joined.withColumns(
        {
            "ticket_name": coalesce("listed_name", "ticket_name"),
            "ticket_category": coalesce("ticket_category", lit("other")),
            "gross_price": gross,
            "is_complimentary": gross == 0,
            "is_repriced": is_repriced,
            "partner_name": coalesce(
                "partner_name", when(is_unconfigured_reseller, UNATTRIBUTED)
            ),
            "partner_type": coalesce(
                "partner_type",
                when(is_unconfigured_reseller, "unattributed").otherwise("unknown"),
            ),
            "commission_rate": zeroifnull("commission_rate"),
            "net_price": first_match(net_rules, gross),
        }
    )
    return priced_tickets.withColumn("channel_group", channel_group(venue)).drop(
        "listed_name", "base_price", "net_multiplier_adult", "net_multiplier_other"
    )


def with_order(
    tickets: DataFrame, orders: DataFrame, venue: Venue = DEFAULT_VENUE
) -> DataFrame:
    """Join each ticket to its current order. This shuffles the tickets, so apply it early."""
    if venue.blank_is_missing:
        orders = orders.replace("", None, ["customer_email", "payment_status"])
    payments = orders.selectExpr(
        "transaction_id",
        "updated_at AS order_updated_at",
        "customer_email AS order_email",
        "payment_method",
        "payment_status",
        "tax_rate",
        "try_divide(inner_charge, ticket_count) AS inner_charge_per_ticket",
        "try_divide(outer_charge, ticket_count) AS outer_charge_per_ticket",
    )
    return join_many_to_one(
        tickets, mark_unique(payments, "transaction_id"), ["transaction_id"]
    )


def with_payment(priced_tickets: DataFrame, venue: Venue = DEFAULT_VENUE) -> DataFrame:
    """Add the email hash, cash flow status and refund time to priced tickets joined to orders."""
    status = cashflow_status(col("payment_status"), col("gross_price"))
    return (
        priced_tickets.withColumns(
            {
                "customer_email_hash": email_hash(
                    coalesce("order_email", "customer_email")
                ),
                "cashflow_status": status,
                "refunded_at": when(status == "refund", col("order_updated_at")),
            }
        )
        .withColumn("refund_date", local_date("refunded_at", venue.time_zone))
        .drop("order_email", "order_updated_at")
    )


def with_dates(
    tickets: DataFrame,
    shows: DataFrame,
    event_dates: DataFrame,
    venue: Venue = DEFAULT_VENUE,
) -> DataFrame:
    """Add the purchase date, event name and event date.

    The event date is `performance_date`, falling back to `checkin_date` for undated tickets.
    """
    names = shows.selectExpr("event_id AS root_event_id", "event_name")
    dates = event_dates.selectExpr("event_id", "event_date AS performance_date")
    joined = _with_lookup(tickets, names, "root_event_id")
    return _with_lookup(joined, dates, "event_id").withColumns(
        {
            "purchased_at": col("created_at"),
            "purchase_date": local_date("created_at", venue.time_zone),
            "event_date": coalesce("performance_date", "checkin_date"),
        }
    )
