"""Analytics layer: the ticket fact table and marts. Contains no customer names or plaintext emails.

Dates are in the venue's time zone unless a description says otherwise. A ticket is "paid" if
`is_complimentary` is false; a ticket with no price is neither paid nor complimentary.
"""

from gatetally.storage.spec import (
    Partitioning,
    TableSpec,
    count,
    day,
    boolean,
    timestamp,
    number,
    integer,
    text,
)

_BUILD_TIME = timestamp(
    "updated_at", "When the table was built.", default="current_timestamp()"
)
_CHANNEL = text("sales_channel_id", "The channel that made the sale.")
_PARTNER_NAME = text(
    "partner_name", "Who sells on the channel; null if nobody is configured."
)
_PARTNER_TYPE = text(
    "partner_type", "The kind of seller, or 'unattributed' or 'unknown'."
)
_CHANNEL_GROUP = text(
    "channel_group", "The reporting group, from channel, price and ticket name."
)

FACT = TableSpec(
    "analytics",
    "ticket_fact",
    "One anonymised row per ticket, whatever its status.",
    (
        text("ticket_id", "The ticket. Ids from the former system start with 'TKT-'."),
        text("transaction_id", "The order, which may have many tickets."),
        text("barcode", "The code that the gate reads."),
        text("customer_id", "The buyer's account."),
        text(
            "customer_email_hash", "SHA-256 of the buyer's trimmed, lower-cased e-mail."
        ),
        text("event_id", "The performance."),
        text("root_event_id", "The show."),
        text("ticket_type_id", "The ticket type."),
        text(
            "ticket_name",
            "The name of the active ticket type, else that on the ticket.",
        ),
        text(
            "ticket_category", "The category of the active ticket type, else 'other'."
        ),
        text("category_name", "The category label on the ticket."),
        text("slot_start_time", "The booked entry time as HH:MM."),
        _CHANNEL,
        _PARTNER_NAME,
        _PARTNER_TYPE,
        number(
            "gross_price",
            "The retail price of the ticket type, else the price charged.",
        ),
        number(
            "real_price",
            "The price charged. A private shop may set it to its net price.",
        ),
        number(
            "commission_rate",
            "The partner's agreed rate; it plays no part in net_price.",
        ),
        number("net_price", "What the venue keeps after commission."),
        boolean(
            "is_complimentary", "Whether gross_price is 0; null if there is no price."
        ),
        text("status", "The ticket's status in the ticketing system."),
        text("origin", "Where the ticket was made; 'legacy' for the former system."),
        timestamp("purchased_at", "When the ticket was bought."),
        day("purchase_date", "The day on which the ticket was bought."),
        text("payment_method", "How the order was paid."),
        text("payment_status", "The payment status of the order."),
        number(
            "inner_charge_per_ticket",
            "The order's platform fee divided by its line items.",
        ),
        number(
            "outer_charge_per_ticket",
            "The order's payment fee divided by its line items.",
        ),
        number("tax_rate", "The order's tax rate."),
        boolean(
            "was_redeemed", "Whether the ticket has an approved check-in with a time."
        ),
        timestamp("first_checkin_at", "The time of the first approved check-in."),
        day("checkin_date", "The day of the visit."),
        text("checkin_device", "The scanner of the first check-in that names one."),
        count(
            "total_scan_count",
            "Approved check-in scans. Many of them point to a bad scanner.",
        ),
        timestamp("ingested_at", "When this version of the ticket was loaded."),
        _CHANNEL_GROUP,
        text(
            "cashflow_status",
            "collected, partner_settlement, pending, dispute, refund or comp."
            " Tickets of the former system have paid, refunded or complimentary.",
        ),
        timestamp("refunded_at", "When the order was refunded."),
        day("refund_date", "The day of the refund."),
        text("event_name", "The name of the show."),
        day(
            "event_date",
            "The UTC date of the performance; for undated tickets, the visit.",
        ),
    ),
    bookkeeping=(text("seller_id"), text("undershop_id"), day("performance_date")),
    key=("ticket_id",),
    partitioning=Partitioning("purchase_date"),
    cluster_by=("sales_channel_id", "was_redeemed"),
)

REVENUE = TableSpec(
    "analytics",
    "daily_revenue_summary",
    "Sales per purchase day and channel. Its redemptions follow the sale; they are not attendance.",
    (
        day("report_date", "The day of purchase."),
        _CHANNEL,
        _PARTNER_NAME,
        _PARTNER_TYPE,
        _CHANNEL_GROUP,
        count("tickets_sold", "All tickets, paid or not."),
        count("orders", "Distinct orders. One that spans several rows counts in each."),
        number("gross_revenue", "Retail value of the paid tickets."),
        number("net_revenue", "What the venue keeps of gross_revenue."),
        number("commission_amount", "What partners keep of gross_revenue."),
        number("avg_ticket_price", "gross_revenue per paid ticket."),
        number("total_inner_charges", "Platform fees of all tickets."),
        number("total_outer_charges", "Payment fees of all tickets."),
        count(
            "tickets_redeemed", "Paid tickets that have been used, on whichever day."
        ),
        count("unique_transactions_redeemed", "Distinct orders of those tickets."),
        count("comp_tickets_sold", "Complimentary tickets."),
        count("comp_tickets_redeemed", "Complimentary tickets that have been used."),
        number("redemption_rate", "The share of the paid tickets that has been used."),
        _BUILD_TIME,
    ),
    partitioning=Partitioning("report_date"),
    cluster_by=("partner_type",),
)

CAPACITY = TableSpec(
    "analytics",
    "daily_capacity_summary",
    "Attendance per day. A ticket counts once, on the day of its first check-in.",
    (
        day("checkin_date", "The day of the visit."),
        count("total_checkins", "People admitted."),
        count("paid_checkins", "People admitted on a paid ticket."),
        count("comp_checkins", "People admitted on a complimentary ticket."),
        count("checkins_direct", "People whose ticket the venue sold itself."),
        count("checkins_hotel", "People whose ticket a hotel sold."),
        count("checkins_ota", "People whose ticket an online reseller sold."),
        count("checkins_group", "People whose ticket a group organiser sold."),
        count(
            "checkins_complimentary",
            "The same as comp_checkins, for charts by kind of seller.",
        ),
        number("gross_revenue_redeemed", "Retail value of the tickets used that day."),
        number("net_revenue_redeemed", "What the venue keeps of that value."),
        _BUILD_TIME,
    ),
    partitioning=Partitioning("checkin_date"),
)

CAMPAIGNS = TableSpec(
    "analytics",
    "campaign_attribution",
    "Tickets and visits, credited to the last campaign reported for each web order.",
    (
        day("purchase_date", "The day under which web analytics reports the purchase."),
        text("source", "The site or service that sent the buyer."),
        text("medium", "The kind of link that the buyer followed."),
        text("campaign", "The campaign of that link."),
        text(
            "default_channel_group", "The traffic channel according to web analytics."
        ),
        count("orders", "Web purchases that match an order."),
        count("tickets_sold", "Tickets of those orders."),
        count("tickets_redeemed", "Tickets that have been used."),
        number("redemption_rate", "tickets_redeemed per ticket sold."),
        number("gross_revenue", "Retail value of the tickets."),
        number("net_revenue", "What the venue keeps of gross_revenue."),
        number("gross_revenue_redeemed", "Retail value of the used tickets."),
        number("net_revenue_redeemed", "What the venue keeps of that value."),
        number("avg_ticket_price", "gross_revenue per ticket sold."),
        count("comp_tickets", "Complimentary tickets."),
        number("avg_days_to_visit", "Mean days from purchase to visit."),
        number(
            "no_show_rate", "The unused share of the tickets bought over a week ago."
        ),
        _BUILD_TIME,
    ),
    cluster_by=("purchase_date",),
)

COMBINED_VIEW = TableSpec(
    "analytics",
    "daily_combined_summary",
    "Sales, attendance and budget on one date axis. Null means that a source lacks the day.",
    (
        day("report_date", "The day."),
        count("tickets_sold", "Tickets bought that day, for whichever day."),
        count(
            "orders",
            "Orders placed that day, once for each channel group that they span.",
        ),
        number("gross_revenue", "Retail value of the paid tickets bought that day."),
        number("net_revenue", "What the venue keeps of gross_revenue."),
        count("comp_tickets", "Complimentary tickets issued that day."),
        count("redemptions", "People admitted that day, whenever they bought."),
        count("paid_checkins", "People admitted on a paid ticket."),
        count("comp_checkins", "People admitted on a complimentary ticket."),
        count("budgeted_tickets_sold", "The plan for tickets_sold."),
        count("budgeted_redemptions", "The plan for redemptions."),
        number("budgeted_net_revenue", "The plan for net_revenue."),
        count(
            "tickets_for_event_date", "Tickets that are for that day, whenever bought."
        ),
        count("paid_tickets_for_event_date", "The paid ones among them."),
        count("redeemed_for_event_date", "The paid ones that have been used."),
        number(
            "redemption_rate",
            "The used share of the paid tickets that are for that day.",
        ),
    ),
)

ISO_WEEK_VIEW = TableSpec(
    "analytics",
    "yoy_weekly_comparison",
    "The combined daily figures, keyed so that the same day of different years lines up.",
    (
        COMBINED_VIEW.fields[0],
        integer("iso_year", "The year that the ISO week belongs to."),
        integer("iso_week", "The ISO week, which runs from Monday to Sunday."),
        integer("day_of_week", "1 for Sunday to 7 for Saturday."),
        text("day_name", "The English name of the weekday."),
        integer(
            "sort_key", "iso_week and day_of_week as one number; Sunday sorts first."
        ),
        *(
            column
            for column in COMBINED_VIEW.fields[1:]
            if not column.name.endswith("_checkins")
        ),
    ),
)

TABLES = (FACT, REVENUE, CAPACITY, CAMPAIGNS)
