"""CSV exports for use outside the warehouse. Each returns the rows read back from its files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    size,
)

from gatetally.functions.dates import month_start
from gatetally.functions.numbers import total
from gatetally.storage.text_files import read_csv, write_csv
from gatetally.tables.analytics import FACT
from gatetally.tables.reference import EVENT_DATES

log = logging.getLogger(__name__)


def export_fact(fact: DataFrame, folder: str) -> DataFrame:
    """Export only the ticket fact's declared columns, so no names or plaintext e-mails can leak."""
    write_csv(fact.select(FACT.columns), folder)
    log.info("Exported the ticket fact to %s", folder)
    return read_csv(fact.sparkSession, folder, FACT.schema)


def control_totals(fact: DataFrame) -> DataFrame:
    """Compute monthly control totals that let the recipient verify an export is complete."""
    return fact.groupBy(month_start("purchase_date").alias("purchase_month")).agg(
        count("*").alias("tickets"),
        count_if("was_redeemed").alias("redeemed_tickets"),
        count_if(isnull("gross_price")).alias("unpriced_tickets"),
        count_distinct("customer_email_hash").alias("buyers"),
        # There is one name per registered show, so this set is small.
        size(collect_set("event_name")).cast("bigint").alias("shows"),
        total("gross_price").alias("gross_total"),
        total("net_price").alias("net_total"),
    )


def export_event_dates(events: DataFrame, folder: str) -> DataFrame:
    """Export every listed event with its date and parent show, using the `event_dates` schema."""
    event_dates = events.select(EVENT_DATES.columns).replace("", None)
    write_csv(event_dates.filter("event_id IS NOT NULL"), folder)
    exported = read_csv(events.sparkSession, folder, EVENT_DATES.schema)
    counts = exported.agg(count_if(isnull("parent_id")), count("parent_id")).first()
    log.info("Exported %d shows and %d performances to %s", *counts, folder)
    return exported
