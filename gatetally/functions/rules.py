"""Business classification rules for reporting. The first matching rule takes precedence."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from gatetally.functions.numbers import RATIO_DECIMALS
from gatetally.functions.text import contains_any
from gatetally.venue import Venue

RETAIL = "Retail / Box Office"
GROUPS = "Groups"
UNATTRIBUTED = "Unattributed Partner"

# Maps channel group to digest bucket. Unlisted groups fall back to 'Other'.
CHANNEL_BUCKETS = {
    RETAIL: "Walk-in",
    "Web Sales": "Online",
    "OTA": "Online",
    UNATTRIBUTED: "Online",
    GROUPS: "Groups",
}

# Maps an order's payment status to its cash flow status.
CASHFLOW_STATUSES = {
    "REFUND": "refund",
    "POS-CANCELED": "refund",
    "DISPUTE": "dispute",
    "AWAITING": "pending",
    "EXTERNAL": "partner_settlement",
}

# Keywords per category, matched against the names of ticket types from the change feed.
LIVE_CATEGORY_KEYWORDS = {
    "child": ("child",),
    "youth": ("youth",),
    "senior": ("senior",),
    "student": ("student",),
    "ada": ("ada",),
    "vip": ("vip",),
    "package": ("package", "date night", "family"),
    "adult": ("adult",),
}

# The initial load of ticket types uses its own set of category keywords.
SEED_CATEGORY_KEYWORDS = {
    "adult": ("adult",),
    "youth": ("youth", "child", "kid"),
    "senior": ("senior",),
    "student": ("student",),
    "infant": ("infant", "baby", "toddler"),
}


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from ordered `(condition, value)` rules. Null conditions do not match."""
    (condition, value), *remaining_rules = rules
    result = when(condition, value)
    for condition, value in remaining_rules:
        result = result.when(condition, value)
    return result.otherwise(default)


def translate(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up a value in a small static mapping."""
    return first_match(
        ((value == key, result) for key, result in mapping.items()), default
    )


def channel_group(venue: Venue) -> Column:
    """Classify a priced ticket into its reporting channel group."""
    channel = col("sales_channel_id")
    name = lower("ticket_name")
    is_web = channel == venue.web_channel
    rules = [
        (col("is_complimentary"), "Comp"),
        (channel.isin(*venue.retail_channels), RETAIL),
        (col("partner_type") == "ota", "OTA"),
        (name.contains("pass"), "Passes"),
        (contains_any(name, ("voucher", "gift")), "Vouchers"),
        (channel == venue.booking_channel, GROUPS),
        (is_web & col("is_repriced"), UNATTRIBUTED),
        (is_web, "Web Sales"),
    ]
    return first_match(rules, "Other")


def channel_bucket(group: Column) -> Column:
    """Map a channel group to the coarser bucket used in the daily digests."""
    return translate(group, CHANNEL_BUCKETS, "Other")


def cashflow_status(payment_status: Column, gross_price: Column) -> Column:
    """Derive a ticket's cash flow status. A free ticket with no payment status is 'comp'."""
    is_comp = payment_status.isNull() & (gross_price == 0)
    default_status = when(is_comp, "comp").otherwise("collected")
    return translate(payment_status, CASHFLOW_STATUSES, default_status)


def _build_keyword_rules(name: Column, keywords: Mapping) -> list[tuple[Column, str]]:
    return [
        (contains_any(lower(name), words), label) for label, words in keywords.items()
    ]


def live_ticket_category(name: Column, price: Column) -> Column:
    """Categorize a ticket type received from the change feed."""
    rules = [
        (price == 0, "comp"),
        *_build_keyword_rules(name, LIVE_CATEGORY_KEYWORDS),
        (lower(name) == "general admission", "adult"),
    ]
    return first_match(rules, "other")


def seed_ticket_category(name: Column) -> Column:
    """Categorize a ticket type during the initial load from the event listing."""
    return first_match(_build_keyword_rules(name, SEED_CATEGORY_KEYWORDS), "other")


def trend_colour(change_pct: Column, threshold: float = 5.0) -> Column:
    """Return green above `threshold`, red below `-threshold`, else yellow. Null stays null."""
    change = F.round(change_pct, RATIO_DECIMALS)
    return first_match(
        [
            (change > threshold, "green"),
            (change < -threshold, "red"),
            (change.isNotNull(), "yellow"),
        ]
    )


def change_colour(change_pct: Column) -> Column:
    """Return green for a non-negative change, red for a negative one, and grey for null."""
    change = F.round(change_pct, RATIO_DECIMALS)
    return first_match([(change >= 0, "green"), (change < 0, "red")], "grey")
