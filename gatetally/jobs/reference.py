"""Jobs that maintain the reference layer: partners, ticket types, events, channels and budgets."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from gatetally.jobs.reporting import log_merge_counts, warn_with_ids
from gatetally.operators.merge import changed_rows, classify_merge_actions
from gatetally.quality.channels import unconfigured_channels
from gatetally.session import cached, staged
from gatetally.sources import listing, sheets
from gatetally.sources.text_lines import is_json_array
from gatetally.storage.table import Table
from gatetally.storage.text_files import read_csv, read_ndjson, write_csv, write_ndjson
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import reference

log = logging.getLogger(__name__)


def load_budgets(warehouse: Warehouse, file_lines: DataFrame, year: int) -> None:
    """Export the budget sheets as one cleaned CSV, and overwrite the budget table from it."""
    folder = warehouse.export_folder("daily_budgets")
    write_csv(sheets.daily_budgets(file_lines, year).hint("rebalance"), folder)
    budgets = read_csv(warehouse.spark, folder, reference.BUDGETS.schema)
    warehouse.table(reference.BUDGETS).replace(budgets)


def reload_partners(warehouse: Warehouse, file_lines: DataFrame) -> bool:
    """Overwrite the partners from the configured list, and mark the channels it covers as resolved.

    Returns whether the list could be read. If not, nothing is changed.
    """
    if not _is_readable(file_lines, sheets.PARTNER_LIST):
        return False
    _overwrite_and_log_count(
        warehouse.table(reference.PARTNERS), sheets.partner_list(file_lines)
    )
    mark_channels_resolved(warehouse)
    return True


def reload_shows(warehouse: Warehouse, file_lines: DataFrame) -> None:
    """Overwrite the shows from the configured list, if it is readable."""
    if _is_readable(file_lines, sheets.SHOW_LIST):
        _overwrite_and_log_count(
            warehouse.table(reference.SHOWS), sheets.show_list(file_lines)
        )


def mark_channels_resolved(warehouse: Warehouse) -> None:
    """Mark unknown channels as resolved if they now have partner terms."""
    table = warehouse.table(reference.UNKNOWN_CHANNELS)
    if table.version:
        unresolved = table.read().filter("NOT resolved")
        matched = unresolved.join(
            warehouse.read(reference.PARTNERS), "sales_channel_id", "semi"
        )
        updates = {"resolved": lit(True), "resolved_at": lit(datetime.now(UTC))}
        table.merge(matched.withColumns(updates))


def _is_readable(file_lines: DataFrame, file_name: str) -> bool:
    if not (readable := is_json_array(file_lines, file_name)):
        log.error(
            "The reload failed: %s is missing or is not one JSON array", file_name
        )
    return readable


def _overwrite_and_log_count(table: Table, df: DataFrame) -> None:
    with cached(df):
        source_count = df.count()
        table.replace(df)
    stored_count = table.read().count()
    if stored_count != source_count:
        raise RuntimeError(
            f"{table.spec.name}: {source_count} rows listed, but {stored_count} stored"
        )
    log.log(
        logging.INFO if stored_count else logging.WARNING,
        "%s: %d rows",
        table.spec.name,
        stored_count,
    )


def seed_ticket_types(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Export the listed ticket types as NDJSON and append the new ones. Returns the full export."""
    folder = warehouse.export_folder("ticket_types")
    ticket_types = listing.first_ticket_types(events).withColumn(
        "updated_at", current_timestamp()
    )
    write_ndjson(ticket_types, folder)
    exported = read_ndjson(warehouse.spark, folder, ticket_types.schema)
    warehouse.table(reference.TICKET_TYPES).append_new(exported)
    return exported


def sync_event_dates(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert listed names and dates, leaving `parent_id` as is. Returns the merge action per event."""
    table = warehouse.table(reference.EVENT_DATES)
    stored = table.read()
    incoming = staged(listing.current_events(events).drop("parent_id", "tickets"))
    updates = incoming.join(stored.select("event_id", "parent_id"), "event_id", "left")
    table.merge(changed_rows(stored, updates.select(stored.columns), table.spec.key))
    actions = classify_merge_actions(stored, incoming, table.spec.key)
    log_merge_counts(table.spec.name, actions)
    return actions


def register_shows(
    warehouse: Warehouse, raw_tickets: DataFrame, events: DataFrame
) -> DataFrame:
    """Insert shows that have tickets but are missing from the table, if they are in the listing.

    Returns all the shows that were missing, with a `found` flag for those in the listing.
    """
    table = warehouse.table(reference.SHOWS)
    sold_show_ids = (
        raw_tickets.select(col("root_event_id").alias("event_id")).dropna().distinct()
    )
    missing = staged(
        sold_show_ids.join(table.read(), "event_id", "left_anti")
        .join(listing.current_events(events), "event_id", "left")
        .selectExpr(
            "event_id",
            "line_no IS NOT NULL AS found",
            "event_name",
            "try_cast(event_start AS timestamp) AS event_start",
            "try_cast(event_end AS timestamp) AS event_end",
            "CAST(NULL AS bigint) AS daily_capacity",
            "true AS is_active",
        )
    )
    table.merge(missing.filter("found"))
    unlisted = missing.filter("NOT found")
    warn_with_ids(
        warehouse, unlisted, "event_id", "shows sell tickets but are not listed"
    )
    return missing


def record_unknown_channels(
    warehouse: Warehouse, raw_tickets: DataFrame, seen_at: datetime
) -> str | None:
    """Record channels without partner terms as unknown. Returns a warning if any are new."""
    table = warehouse.table(reference.UNKNOWN_CHANNELS)
    unknown = unconfigured_channels(raw_tickets, warehouse.read(reference.PARTNERS))
    with cached(
        unknown.join(table.read(), "sales_channel_id", "left_anti")
    ) as new_channels:
        table.merge(new_channels.withColumn("first_seen_at", lit(seen_at)))
        return warn_with_ids(
            warehouse,
            new_channels,
            "sales_channel_id",
            "new channels have no partner terms",
        )
