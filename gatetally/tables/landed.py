"""Landing layer: source data as received, before parsing."""

from pyspark.sql.types import ArrayType, StructType

from gatetally.storage.spec import TableSpec, count, day, field, timestamp, text

_VALUES_TYPE = ArrayType(StructType([text("value")]))

MESSAGES = TableSpec(
    "landed",
    "webhook_messages",
    "One row per delivery of a change message.",
    (count("delivery_id"), timestamp("received_at"), text("body")),
)

PAGES = TableSpec(
    "landed",
    "api_pages",
    "One row per page that a fetch run got from the ticketing or the search service.",
    (
        count("page_id"),
        text("feed"),
        text("batch_id"),
        timestamp("fetched_at"),
        day("range_start"),
        day("range_end"),
        text("body"),
    ),
)

REPORT_ROWS = TableSpec(
    "landed",
    "web_report_rows",
    "One row per row of a web analytics report, with its values by position.",
    (
        count("row_id"),
        text("report"),
        count("property_id"),
        text("batch_id"),
        timestamp("pulled_at"),
        day("range_start"),
        day("range_end"),
        field(_VALUES_TYPE, "dimension_values"),
        field(_VALUES_TYPE, "metric_values"),
    ),
)

FILE_LINES = TableSpec(
    "landed",
    "file_lines",
    "One row per line of the small text files: budgets, price sheet, lists and logs.",
    (text("file_name"), count("line_no"), text("line")),
)

LEGACY_MONEY_CELLS = (
    "before_discounts_price",
    "discount_amount",
    "fee_fixed_inside",
    "fee_percent_inside",
    "fee_fixed_outside",
    "fee_percent_outside",
    "before_fees_price",
    "after_fees_price",
    "revenue",
    "fee_refund_fixed",
    "fee_refund_percent",
)

LEGACY_AUDIT = TableSpec(
    "landed",
    "legacy_audit",
    "One spreadsheet row per action on a ticket of the former system, all cells as text.",
    (
        count("row_id"),
        *map(
            text,
            ("source_sheet", "seller", "event_name", "ticket_group", "ticket_type"),
        ),
        *map(text, ("gl_code", "session_time", "identity_name", "identity_email")),
        *map(text, ("cart_number", "order_number", "scan_code", "occurred_on")),
        *map(text, ("audit_action", "by_identity", "payment_gateway")),
        *map(text, LEGACY_MONEY_CELLS),
        *map(text, ("checkout_rules", "code_groups", "codes")),
    ),
)
