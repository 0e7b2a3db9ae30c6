"""One-off migration of the legacy ticketing system's history into the warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, current_timestamp, lit

from gatetally.functions.numbers import total
from gatetally.plans.legacy import LEGACY_ORIGIN, to_fact_rows, build_ticket_history
from gatetally.session import cached, staged
from gatetally.sources.legacy import is_before_cutover, parse_actions
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import analytics, raw
from gatetally.venue import DEFAULT_VENUE, Venue

log = logging.getLogger(__name__)


def load_audit(warehouse: Warehouse, audit: DataFrame, cutover: datetime) -> DataFrame:
    """Overwrite the staged audit trail. Returns the loaded and skipped row counts per sheet."""
    before_cutover = is_before_cutover(cutover)
    report_table = warehouse.table(raw.LEGACY_SHEETS)
    with cached(parse_actions(audit)) as actions:
        warehouse.table(raw.LEGACY_ACTIONS).replace(actions.filter(before_cutover))
        sheet_counts = actions.groupBy("source_sheet").agg(
            count_if(before_cutover).alias("loaded"),
            count_if(~before_cutover).alias("skipped"),
        )
        report_table.replace(sheet_counts)
    totals = (
        report_table.read().agg(count("*"), total("loaded"), total("skipped")).first()
    )
    log.info(
        "%d sheets: %d rows loaded, %d skipped; see %s",
        *totals,
        report_table.folder.path
    )
    return report_table.read()


def migrate_tickets(
    warehouse: Warehouse, actions: DataFrame, venue: Venue = DEFAULT_VENUE
) -> DataFrame:
    """Load the legacy tickets into the fact table, and return them with their `row_id`.

    Legacy tickets have no unique id, so all previously migrated rows are replaced.
    """
    fact_rows = to_fact_rows(build_ticket_history(actions, venue), venue)
    tickets = staged(fact_rows.withColumn("ingested_at", current_timestamp()))
    origin_key = warehouse.spark.range(1).select(lit(LEGACY_ORIGIN).alias("origin"))
    warehouse.table(analytics.FACT).swap(origin_key, tickets)
    return tickets
