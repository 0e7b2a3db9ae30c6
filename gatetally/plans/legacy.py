"""Rebuild legacy tickets from the audit log and map them to the ticket fact schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    try_divide,
    when,
    zeroifnull,
)

from gatetally.functions.dates import local_time, local_date
from gatetally.functions.rules import RETAIL, first_match, translate
from gatetally.operators.joins import join_many_to_one
from gatetally.tables.analytics import FACT
from gatetally.venue import DEFAULT_VENUE, Venue

LEGACY_ORIGIN = "legacy"

# Prevents collisions between legacy and current IDs.
ID_PREFIX = "TKT-"

# Map legacy sellers to current partner names, partner types and channel groups.
PARTNER_NAMES = {"Kiosk User": "Box Office (Kiosk)"}
PARTNER_TYPES = {"Partner Sales": "ota"}
CHANNEL_GROUPS = {
    "Kiosk User": RETAIL,
    "Box Office": RETAIL,
    "Legacy Web": "Web Sales",
    "Partner Sales": "OTA",
}

HISTORY_COLUMNS = (
    "row_id",
    "barcode",
    "purchased_at",
    "purchase_date",
    "total_scan_count",
    "first_checkin_at",
    "checkin_date",
    "was_redeemed",
    "refunded_at",
    "refund_date",
    "gross_price",
    "real_price",
    "net_price",
    "commission_rate",
    "inner_charge_per_ticket",
    "outer_charge_per_ticket",
    "is_complimentary",
    "status",
    "payment_status",
    "cashflow_status",
)


def build_ticket_history(actions: DataFrame, venue: Venue = DEFAULT_VENUE) -> DataFrame:
    """Join each purchase to its redemptions and refunds, and add the `HISTORY_COLUMNS`."""
    redemption, refund = (
        col("audit_action") == action for action in ("redeemed", "refunded")
    )
    ticket_activity = (
        actions.filter(redemption | refund)
        .groupBy("scan_code")
        .agg(
            count_if(redemption).alias("total_scan_count"),
            F.min(when(redemption, col("occurred_on"))).alias("first_checkin_at"),
            F.min(when(refund, col("occurred_on"))).alias("refunded_at"),
        )
    )
    purchases = actions.filter("audit_action = 'purchased'")
    price = col("before_discounts_price")
    is_refunded = isnotnull("refunded_at")
    is_complimentary = (price == 0) | col("ticket_type").contains("Comp")
    return join_many_to_one(purchases, ticket_activity, ["scan_code"]).withColumns(
        {
            "barcode": col("scan_code"),
            "purchased_at": col("occurred_on"),
            "purchase_date": local_date("occurred_on", venue.time_zone),
            "total_scan_count": zeroifnull("total_scan_count"),
            "checkin_date": local_date("first_checkin_at", venue.time_zone),
            "was_redeemed": isnotnull("first_checkin_at"),
            "refund_date": local_date("refunded_at", venue.time_zone),
            "gross_price": price,
            "real_price": price,
            "net_price": col("revenue"),
            "commission_rate": try_divide("discount_amount", price),
            "inner_charge_per_ticket": expr("fee_fixed_inside + fee_percent_inside"),
            "outer_charge_per_ticket": expr("fee_fixed_outside + fee_percent_outside"),
            "is_complimentary": is_complimentary,
            "status": when(is_refunded, "refunded").otherwise("valid"),
            "payment_status": when(is_refunded, "refunded").otherwise("paid"),
            "cashflow_status": first_match(
                [(is_refunded, "refunded"), (is_complimentary, "complimentary")], "paid"
            ),
        }
    )


def to_fact_rows(history: DataFrame, venue: Venue = DEFAULT_VENUE) -> DataFrame:
    """Map ticket history to the fact schema plus `row_id`, filling missing columns with null."""
    seller = col("by_identity")
    fallback_name = coalesce(seller, lit("Unknown"))
    renamed = history.select(
        *HISTORY_COLUMNS,
        _build_prefixed_id(col("scan_code")).alias("ticket_id"),
        _build_prefixed_id(col("order_number")).alias("transaction_id"),
        _build_prefixed_id(lit("EVENT-"), _strip_non_alphanumeric("event_name")).alias(
            "event_id"
        ),
        _build_prefixed_id(_strip_non_alphanumeric("by_identity")).alias(
            "sales_channel_id"
        ),
        col("identity_email_hash").alias("customer_email_hash"),
        col("ticket_group").alias("ticket_name"),
        col("ticket_type").alias("ticket_category"),
        col("ticket_type").alias("category_name"),
        col("payment_gateway").alias("payment_method"),
        local_time("session_time", venue.time_zone).alias("slot_start_time"),
        lit(LEGACY_ORIGIN).alias("origin"),
        translate(seller, PARTNER_NAMES, fallback_name).alias("partner_name"),
        translate(seller, PARTNER_TYPES, "direct").alias("partner_type"),
        translate(seller, CHANNEL_GROUPS, "Other").alias("channel_group"),
    )
    return renamed.to(FACT.schema.add("row_id", "long")).select("row_id", *FACT.columns)


def _build_prefixed_id(*parts: Column) -> Column:
    return concat(lit(ID_PREFIX), *parts)


def _strip_non_alphanumeric(column: str) -> Column:
    return regexp_replace(column, "[^A-Za-z0-9]", "")
