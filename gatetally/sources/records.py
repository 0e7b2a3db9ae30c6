"""Parsing of ticket, order and scan documents into raw table rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    get_json_object,
    isnotnull,
    json_array_length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, TimestampType

from gatetally.functions.text import null_if_empty
from gatetally.operators.decoding import with_parsed_json
from gatetally.operators.joins import union_by_name
from gatetally.operators.merge import ARRIVAL
from gatetally.storage.spec import TableSpec
from gatetally.tables import raw

DEFAULT_CURRENCY = "USD"

# The `ingestion_batch_id` value for change feed rows, and its prefix for backfilled rows.
CHANGE_FEED_BATCH = "webhook"
BACKFILL_PREFIX = "backfill-"

# Columns that are not mapped directly from a document field.
_DERIVED_COLUMNS = ("ticket_count", "ingested_at", "ingestion_batch_id")


class MissingFieldPolicy(Enum):
    """How to handle fields that are missing from a document."""

    KEEP = "It stays null."
    FILL = "It gets a blank of its type. Times, links to other records and optional text stay null."
    COERCE = "It gets a blank, or the arrival time. Optional text stays null, even if it is ''."


@dataclass(frozen=True, eq=False)
class Feed:
    """A document type. Field names are the table's columns in camelCase, unless in `renamed`."""

    name: str
    table: TableSpec
    renamed: Mapping[str, str]
    optional: tuple[str, ...]
    links: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.table.key[0]

    @property
    def fields(self) -> dict[str, StructField]:
        """Mapping from document field name to target column."""
        columns = (
            column
            for column in self.table.fields
            if column.name not in _DERIVED_COLUMNS
        )
        return {self._field_name(column.name): column for column in columns}

    def _field_name(self, column: str) -> str:
        overrides = {self.id_column: "_id", "customer_id": "customerId", **self.renamed}
        first, *rest = column.removeprefix("customer_").split("_")
        return overrides.get(column, first + "".join(word.title() for word in rest))


TICKETS = Feed(
    "tickets",
    raw.TICKETS,
    renamed={"ticket_type": "type", "undershop_id": "underShopId"},
    optional=(
        "customer_id",
        "customer_firstname",
        "customer_lastname",
        "customer_email",
        "root_event_id",
        "category_ref",
        "cart_item_id",
        "checkout_id",
        "sales_channel_id",
        "undershop_id",
        "slot_id",
        "slot_start_time",
    ),
    links=("transaction_id", "barcode", "secret", "event_id", "ticket_type_id"),
)
ORDERS = Feed(
    "transactions",
    raw.ORDERS,
    renamed={
        "customer_firstname": "prename",
        "undershop_id": "underShop",
        "tickets_json": "tickets",
    },
    optional=(
        "customer_phone",
        "customer_street",
        "customer_city",
        "customer_state",
        "customer_country",
        "customer_postal",
        "sales_channel_id",
        "undershop_id",
        "checkout_id",
    ),
)
SCANS = Feed(
    "scans",
    raw.SCANS,
    renamed={"scan_time": "time", "scan_type": "type"},
    optional=("device_id",),
    links=("ticket_id", "event_id"),
)
FEEDS = (TICKETS, ORDERS, SCANS)


def filter_by_feeds(df: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter pages or documents to the given feeds, defaulting to all of `FEEDS`."""
    return df.filter(F.col("feed").isin([feed.name for feed in feeds or FEEDS]))


def record_ids(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the `feed` and `record_id` of every row in the given raw tables."""
    id_dfs = (
        df.select(lit(feed.name), feed.id_column) for feed, df in raw_tables.items()
    )
    return union_by_name(*(df.toDF("feed", "record_id") for df in id_dfs))


def arrival_order(
    timestamp_col: str, sequence_col: str, item_no: Column, fetched: bool = False
) -> Column:
    """Build the arrival-order sort key. Fetched rows sort last when timestamps tie."""
    key_fields = {
        "at": F.col(timestamp_col),
        "fetched": lit(fetched),
        "sequence": F.col(sequence_col),
        "item": item_no,
    }
    return struct(*(value.alias(name) for name, value in key_fields.items())).alias(
        ARRIVAL
    )


def was_delivered() -> Column:
    """Return whether a stored raw row was written by the change feed."""
    is_fetched = F.col(f"{ARRIVAL}.fetched").eqNullSafe(True)
    return (
        isnotnull(ARRIVAL)
        & ~is_fetched
        & (F.col("ingestion_batch_id") == CHANGE_FEED_BATCH)
    )


def was_backfilled() -> Column:
    """Return whether a stored raw row was inserted by a backfill, which never overwrites rows."""
    return isnotnull(ARRIVAL) & F.col("ingestion_batch_id").startswith(BACKFILL_PREFIX)


def fetched_records(
    documents: DataFrame,
    feed: Feed,
    policy: MissingFieldPolicy = MissingFieldPolicy.KEEP,
) -> DataFrame:
    """Parse a feed's fetched documents into raw rows with batch metadata, dropping null IDs."""
    docs_with_metadata = filter_by_feeds(documents, feed).select(
        "document",
        F.col("fetched_at").alias("ingested_at"),
        F.col("batch_id").alias("ingestion_batch_id"),
        arrival_order("fetched_at", "page_id", F.col("item_no"), fetched=True),
    )
    return _to_raw_rows(docs_with_metadata, feed, policy).filter(
        F.col(feed.id_column).isNotNull()
    )


def delivered_records(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Parse the payloads of processed change messages routed to a feed into raw rows."""
    docs_with_metadata = deliveries.filter(
        f"outcome = 'processed' AND target = '{feed.name}'"
    ).select(
        F.col("payload").alias("document"),
        F.col("received_at").alias("ingested_at"),
        lit(CHANGE_FEED_BATCH).alias("ingestion_batch_id"),
        arrival_order("received_at", "delivery_id", lit(1)),
    )
    return _to_raw_rows(docs_with_metadata, feed, MissingFieldPolicy.COERCE)


def _to_raw_rows(
    docs_with_metadata: DataFrame, feed: Feed, policy: MissingFieldPolicy
) -> DataFrame:
    fields = feed.fields
    schema = ", ".join(
        f"{name}: {col.dataType.simpleString()}" for name, col in fields.items()
    )
    df = with_parsed_json(
        docs_with_metadata, "doc", "document", f"struct<{schema}>"
    ).withColumns(
        {
            col.name: _fill_missing(F.col(f"doc.{name}"), col, feed, policy)
            for name, col in fields.items()
        }
    )
    if "tickets" in fields:
        # Keep line items as JSON text to preserve fields not yet in any schema. A string that
        # contains a serialised array parses to the same text, but has no first element.
        is_array = get_json_object("document", "$.tickets[0]").isNotNull()
        ticket_count = when(is_array, json_array_length("tickets_json"))
        df = df.withColumn(
            "ticket_count", coalesce(ticket_count, lit(0)).cast("bigint")
        )
        df = df.withColumn(
            "tickets_json", expr("if(ticket_count > 0, tickets_json, '[]')")
        )
    return df.select(*feed.table.columns, ARRIVAL)


def _fill_missing(
    value: Column, column: StructField, feed: Feed, policy: MissingFieldPolicy
) -> Column:
    if policy is MissingFieldPolicy.KEEP or (
        policy is MissingFieldPolicy.FILL
        and column.name in (feed.id_column, *feed.links)
    ):
        return value
    if column.name in feed.optional:
        return null_if_empty(value) if policy is MissingFieldPolicy.COERCE else value
    match column.dataType:
        case TimestampType():
            return (
                coalesce(value, "ingested_at")
                if policy is MissingFieldPolicy.COERCE
                else value
            )
        case BooleanType():
            default = False
        case StringType():
            default = DEFAULT_CURRENCY if column.name == "currency" else ""
        case _:
            default = 0
    return coalesce(value, lit(default))
