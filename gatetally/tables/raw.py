"""Raw layer: ticketing records as sent by the source service. Contains PII."""

from pyspark.sql.types import StructField, StructType

from gatetally.operators.merge import ARRIVAL
from gatetally.storage.spec import (
    Partitioning,
    TableSpec,
    count,
    field,
    boolean,
    timestamp,
    number,
    integer,
    text,
)
from gatetally.tables.landed import LEGACY_MONEY_CELLS

ARRIVAL_METADATA_FIELD = field(
    StructType(
        [timestamp("at"), boolean("fetched"), count("sequence"), integer("item")]
    ),
    ARRIVAL,
    "When the row reached us, on which page or delivery, and at which place in it.",
)

_AUDIT_FIELDS = (
    timestamp("created_at", "When the service made the record."),
    timestamp("updated_at", "When the service last changed the record."),
    timestamp(
        "ingested_at", "When this version was fetched or delivered.", required=True
    ),
    text("ingestion_batch_id", "The fetch run, 'webhook', or a backfill batch."),
)

TICKETS = TableSpec(
    "raw",
    "raw_tickets",
    "One row per load of an admission. A ticket can be here in several versions.",
    (
        text("ticket_id", required=True),
        text("transaction_id", "The ticket's order."),
        *map(text, ("barcode", "secret", "customer_id", "customer_name")),
        *map(text, ("customer_firstname", "customer_lastname", "customer_email")),
        text("event_id", "The dated performance."),
        text("root_event_id", "The show."),
        *map(text, ("ticket_type_id", "ticket_name", "category_name", "category_ref")),
        number(
            "real_price", "The price charged, which a private shop may have overridden."
        ),
        number("regular_price", "The list price."),
        *map(text, ("currency", "status", "ticket_type", "delivery_type")),
        *map(text, ("cart_item_id", "checkout_id", "origin", "sales_channel_id")),
        text("undershop_id", "The private shop that sold the ticket, if any."),
        text("seller_id", "The venue."),
        text("slot_id"),
        text("slot_start_time", "The entry time as HH:MM."),
        *map(boolean, ("personalized", "claimed", "expired")),
        *_AUDIT_FIELDS,
    ),
    key=("ticket_id",),
    partitioning=Partitioning("created_at"),
    cluster_by=("sales_channel_id", "status"),
    bookkeeping=(ARRIVAL_METADATA_FIELD,),
)

ORDERS = TableSpec(
    "raw",
    "raw_transactions",
    "One row per load of an order. An order can be here in several versions.",
    (
        text("transaction_id", required=True),
        *map(text, ("seller_id", "customer_id", "event_id", "customer_name")),
        *map(text, ("customer_firstname", "customer_lastname", "customer_email")),
        *map(text, ("customer_phone", "customer_street", "customer_city")),
        *map(text, ("customer_state", "customer_country", "customer_postal")),
        count("ticket_count", "The number of line items, not of admissions."),
        text("currency"),
        *map(number, ("regular_price", "real_price", "payment_charge")),
        number("inner_charge", "The platform's fee."),
        number("outer_charge", "The payment fee."),
        *map(text, ("payment_method", "payment_status", "status", "origin")),
        *map(text, ("sales_channel_id", "undershop_id")),
        text("checkout_id", "The id under which web analytics reports the purchase."),
        number("tax_rate"),
        text("tickets_json", "The line items as a JSON array."),
        *_AUDIT_FIELDS,
    ),
    key=("transaction_id",),
    partitioning=Partitioning("created_at"),
    cluster_by=("sales_channel_id", "status"),
    bookkeeping=(ARRIVAL_METADATA_FIELD,),
)

SCANS = TableSpec(
    "raw",
    "raw_scans",
    "One row per load of a gate scan. A ticket can have any number of scans.",
    (
        text("scan_id", required=True),
        text("ticket_id"),
        timestamp("scan_time"),
        *map(
            text,
            ("event_id", "barcode", "customer_name", "ticket_type_id", "ticket_name"),
        ),
        text("device_id"),
        text("scan_type", "checkin or checkout."),
        text("scan_result", "approved or declined."),
        text("seller_id"),
        *_AUDIT_FIELDS,
    ),
    key=("scan_id",),
    partitioning=Partitioning("scan_time"),
    cluster_by=("ticket_id", "scan_type"),
    bookkeeping=(ARRIVAL_METADATA_FIELD,),
)

LEGACY_ACTIONS = TableSpec(
    "raw",
    "legacy_actions",
    "The former system's audit trail up to the cutover, typed and without personal data.",
    (
        count("row_id", required=True),
        *map(
            text,
            ("source_sheet", "seller", "event_name", "ticket_group", "ticket_type"),
        ),
        text("gl_code"),
        timestamp("session_time", "The start of the booked visit."),
        text("identity_email_hash"),
        *map(text, ("cart_number", "order_number")),
        text("scan_code", "Identifies the ticket."),
        timestamp("occurred_on"),
        text("audit_action", "purchased, redeemed, refunded or another action."),
        text("by_identity", "Who sold or scanned the ticket."),
        text("payment_gateway"),
        *map(number, LEGACY_MONEY_CELLS),
        *map(text, ("checkout_rules", "code_groups", "codes")),
    ),
    key=("row_id",),
    cluster_by=("audit_action",),
)

LEGACY_SHEETS = TableSpec(
    "raw",
    "legacy_sheets",
    "What became of the rows of each sheet of the audit trail.",
    (
        text("source_sheet"),
        count("loaded"),
        count("skipped", "Rows from after the cutover."),
    ),
)

FETCHED_IDS = TableSpec(
    "raw",
    "fetched_ids",
    "The ids on each applied page, from which a run is counted again when a page of it lands late.",
    (
        timestamp("fetched_at", required=True),
        text("feed", required=True),
        count("page_id", required=True),
        text("record_id"),
        count("copies", "How many documents on the page have this id."),
        boolean(
            "was_stored", "Whether the raw table had the id when the page was applied."
        ),
    ),
    partitioning=Partitioning("fetched_at", monthly=True),
    cluster_by=("record_id",),
)

CATCHUP_RUNS = TableSpec(
    "raw",
    "catchup_runs",
    "What each fetch run did to each raw table, with the runs taken oldest first.",
    (
        timestamp("fetched_at", "Identifies the run.", required=True),
        text("feed", "tickets, transactions or scans.", required=True),
        count("fetched", "Documents in the run, repeats included."),
        count("rejected", "Documents without an id."),
        count("inserted", "Ids seen for the first time."),
        count("updated", "Ids that were known already, changed or not."),
    ),
    key=("fetched_at", "feed"),
)

ERASED_CUSTOMERS = TableSpec(
    "raw",
    "erased_customers",
    "The customers who asked to be deleted. Every load refuses their records.",
    (
        text("customer_id", required=True),
        timestamp("listed_at", default="current_timestamp()"),
    ),
    key=("customer_id",),
)

UNPURGED_FILES = TableSpec(
    "raw",
    "unpurged_files",
    "The files of earlier runs in which the last purge found erased records, for retention.",
    (text("path", required=True),),
)

ERASED_RECORDS = TableSpec(
    "raw",
    "erased_records",
    "The ids of the records that were erased on request. No load brings them back.",
    (
        text("table_name", "The raw table that had the record.", required=True),
        text("record_id", required=True),
        count("rows_removed", "How many versions and copies there were."),
        timestamp("erased_at", default="current_timestamp()"),
    ),
    key=("table_name", "record_id"),
)


def _rejected_table_spec(
    name: str, record_label: str, *key_fields: StructField
) -> TableSpec:
    return TableSpec(
        "raw",
        name,
        f"{record_label} that could not be used, kept for inspection.",
        (
            *key_fields,
            timestamp("landed_at"),
            text("reason", "Why it could not be used."),
            text(
                "content",
                "The text as it landed; null if it named somebody who was erased.",
            ),
        ),
        key=tuple(column.name for column in key_fields),
        partitioning=Partitioning("landed_at", monthly=True),
    )


REJECTED_PAGES = _rejected_table_spec(
    "rejected_pages",
    "Pages and documents",
    count("page_id", required=True),
    count(
        "item_no",
        "The document's place on the page; 0 for a whole page.",
        required=True,
    ),
)
REJECTED_MESSAGES = _rejected_table_spec(
    "rejected_messages", "Messages", count("delivery_id", required=True)
)
REJECTED_REPORT_ROWS = _rejected_table_spec(
    "rejected_report_rows", "Web report rows", count("row_id", required=True)
)

FEED_TABLES = (TICKETS, ORDERS, SCANS)
REJECTED_PAYLOAD_TABLES = (REJECTED_PAGES, REJECTED_MESSAGES)
TABLES = (
    *FEED_TABLES,
    LEGACY_ACTIONS,
    LEGACY_SHEETS,
    CATCHUP_RUNS,
    ERASED_CUSTOMERS,
    ERASED_RECORDS,
    *REJECTED_PAYLOAD_TABLES,
    REJECTED_REPORT_ROWS,
)
