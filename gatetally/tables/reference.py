"""Reference layer: small lookup tables that enrich raw records with business attributes."""

from gatetally.storage.spec import (
    TableSpec,
    count,
    day,
    boolean,
    timestamp,
    number,
    text,
)
from gatetally.tables.raw import ARRIVAL_METADATA_FIELD

_NOW = "current_timestamp()"

PARTNERS = TableSpec(
    "reference",
    "partners",
    "Who sells on each sales channel, and on what terms.",
    (
        text("sales_channel_id", "The channel as tickets name it.", required=True),
        text(
            "partner_name", "The name shown in reports. Several channels may share one."
        ),
        text(
            "partner_type",
            "direct, internal, ota (online reseller), hotel, group or comp.",
        ),
        text("connection_type", "How the partner's system is connected."),
        number(
            "commission_rate",
            "The agreed rate. It is shown, but never used to compute.",
        ),
        number(
            "net_multiplier_adult",
            "The share of the retail price kept on adult tickets.",
        ),
        number(
            "net_multiplier_other", "The share of the retail price kept on all others."
        ),
        boolean(
            "is_active", "Only active terms are applied to tickets.", default="true"
        ),
        text("notes", "Free text."),
        timestamp("created_at", "When the row was loaded.", default=_NOW),
        timestamp("updated_at", "When the row last changed.", default=_NOW),
    ),
    key=("sales_channel_id",),
)

TICKET_TYPES = TableSpec(
    "reference",
    "ticket_types",
    "The retail price and category of each ticket type.",
    (
        text("ticket_type_id", "The type as tickets name it.", required=True),
        text("ticket_name", "The name shown in reports."),
        number("base_price", "The retail price, which no private shop can override."),
        text(
            "ticket_category", "adult, youth, senior, student, package, comp and so on."
        ),
        number("tax_rate", "The tax rate as a fraction."),
        boolean(
            "is_active", "Only active types are applied to tickets.", default="true"
        ),
        timestamp("updated_at", "When the row last changed.", default=_NOW),
    ),
    key=("ticket_type_id",),
    bookkeeping=(ARRIVAL_METADATA_FIELD,),
)

SHOWS = TableSpec(
    "reference",
    "root_events",
    "The registered shows. Each has any number of dated performances.",
    (
        text(
            "event_id", "The show, which tickets name as root_event_id.", required=True
        ),
        text("event_name", "The name shown in reports."),
        timestamp("event_start", "The start of the show's run."),
        timestamp("event_end", "The end of the show's run."),
        count("daily_capacity", "How many visitors a day can take. It is set by hand."),
        boolean("is_active", "Whether the show is on sale.", default="true"),
        text("notes", "Free text."),
        timestamp("created_at", "When the show was registered.", default=_NOW),
    ),
    key=("event_id",),
)

EVENT_DATES = TableSpec(
    "reference",
    "event_dates",
    "The date of each show and performance.",
    (
        text("event_id", "The show or performance.", required=True),
        text("event_name", "The name in the service's listing."),
        day("event_date", "The UTC date of the start."),
        text("event_start", "The start as the service writes it."),
        text("event_end", "The end as the service writes it."),
        text("parent_id", "The show that a performance belongs to."),
    ),
    key=("event_id",),
)

UNKNOWN_CHANNELS = TableSpec(
    "reference",
    "unknown_channels",
    "Channels that sell tickets but have no partner terms, so their revenue counts as all net.",
    (
        text("sales_channel_id", "The channel as tickets name it.", required=True),
        timestamp(
            "first_seen_at",
            "The time of the check that found the channel.",
            default=_NOW,
        ),
        text(
            "sample_ticket_id",
            "A ticket to look at when working out whose channel it is.",
        ),
        number("sample_price", "The price charged for that ticket."),
        count(
            "ticket_count", "Raw rows of the channel when it was found.", default="1"
        ),
        boolean(
            "resolved",
            "Whether the channel has been given terms since.",
            default="false",
        ),
        timestamp("resolved_at", "When that was noticed."),
    ),
    key=("sales_channel_id",),
)

BUDGETS = TableSpec(
    "reference",
    "daily_budgets",
    "The plan for each day.",
    (
        day("budget_date", "The day.", required=True),
        count("budgeted_tickets_sold", "Planned ticket sales."),
        count("budgeted_redemptions", "Planned attendance."),
        number("budgeted_net_revenue", "Planned revenue after commission."),
    ),
    key=("budget_date",),
)

TABLES = (PARTNERS, TICKET_TYPES, SHOWS, EVENT_DATES, UNKNOWN_CHANNELS, BUDGETS)
