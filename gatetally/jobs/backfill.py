"""Backfill jobs: bulk-load history for all three feeds, and fill gaps in the stored scans."""

import calendar
import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from gatetally.functions.dates import utc_date
from gatetally.jobs.erasure import enforce_erasures
from gatetally.operators.dedup import earliest_by
from gatetally.operators.joins import union_by_name
from gatetally.operators.merge import ARRIVAL, last_arrival_wins
from gatetally.session import run_concurrently
from gatetally.sources import pages, records
from gatetally.sources.records import (
    FEEDS,
    SCANS,
    Feed,
    MissingFieldPolicy,
    fetched_records,
)
from gatetally.storage.text_files import read_ndjson, write_ndjson
from gatetally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_WEEK_MICROS = timedelta(weeks=1) // timedelta(microseconds=1)


def backfill_history(
    warehouse: Warehouse,
    landed_pages: DataFrame,
    until: datetime,
    months: int = 11,
    dry_run: bool = False,
) -> dict[str, int]:
    """Append recent months of tickets and orders, plus all scans. Return row counts per feed.

    Rows are staged as NDJSON, one directory per weekly batch, and the files are kept as an audit
    trail. A document is skipped if a previous attempt already appended it, or if the catch-up job
    or the change feed has stored a version of the record that is at least as recent.
    """
    documents = pages.documents(pages.page_items(landed_pages))
    since = _subtract_months(until, months)
    history = {
        feed.table: build_history_rows(documents, feed, since, until) for feed in FEEDS
    }
    history_to_load = history if dry_run else enforce_erasures(warehouse, history)

    def load_feed(feed: Feed) -> int:
        df = history_to_load[feed.table]
        table = warehouse.table(feed.table)
        if dry_run:
            return df.count()
        export_dir = warehouse.export_folder(f"backfill_{feed.name}")
        batched_df = df.withColumn("batch", col("ingestion_batch_id")).hint(
            "rebalance", "batch"
        )
        write_ndjson(batched_df, export_dir, ["batch"])
        staged_df = read_ndjson(warehouse.spark, export_dir, feed.table.stored_schema)
        existing_df = table.read_with_bookkeeping().filter(isnotnull(ARRIVAL))
        newer_df = last_arrival_wins(
            existing_df.filter(~records.was_backfilled()), staged_df, table.spec.key
        )
        table.append_new(newer_df, [feed.id_column, ARRIVAL])
        return staged_df.count()

    counts = run_concurrently(
        warehouse.spark, *(partial(load_feed, feed) for feed in FEEDS)
    )
    counts_by_feed = {
        feed.name: count for feed, count in zip(FEEDS, counts, strict=True)
    }
    log.info("Backfill %s: %s", "would load" if dry_run else "loaded", counts_by_feed)
    return counts_by_feed


def build_history_rows(
    documents: DataFrame, feed: Feed, since: datetime, until: datetime
) -> DataFrame:
    """Build a feed's rows with missing fields filled, batched by creation week except for scans."""
    df = fetched_records(documents, feed, MissingFieldPolicy.FILL)
    if feed is SCANS:
        return _with_batch_id(df, lit(feed.name))
    created_micros = unix_micros("created_at")
    start_micros = unix_micros(lit(since))
    week_start = timestamp_micros(
        created_micros - (created_micros - start_micros) % _WEEK_MICROS
    )
    in_range = (col("created_at") >= since) & (col("created_at") < until)
    return _with_batch_id(df.filter(in_range), utc_date(week_start).cast("string"))


def read_backfilled_rows(warehouse: Warehouse) -> DataFrame:
    """Read the backfilled rows of all feeds, with their source page and main columns."""

    def read_feed(feed: Feed) -> DataFrame:
        df = warehouse.table(feed.table).read_with_bookkeeping()
        return df.withColumns(
            {"feed": lit(feed.name), "record_id": col(feed.id_column)}
        )

    backfilled_df = union_by_name(*map(read_feed, FEEDS)).filter(
        records.was_backfilled()
    )
    return backfilled_df.selectExpr(
        "arrival.sequence AS page_id",
        "arrival.item AS item_no",
        "feed",
        "record_id",
        "ingestion_batch_id",
        "created_at",
        "sales_channel_id",
        "customer_name",
        "seller_id",
        "status",
        "currency",
        "real_price",
        "ticket_count",
    )


def backfill_scans(warehouse: Warehouse, landed_pages: DataFrame) -> DataFrame:
    """Append the earliest fetched version of each missing scan, and return the appended rows."""
    fetched_df = fetched_records(pages.documents(pages.page_items(landed_pages)), SCANS)
    (scrubbed_df,) = enforce_erasures(warehouse, {SCANS.table: fetched_df}).values()
    deduped_df = earliest_by(scrubbed_df, SCANS.table.key, ARRIVAL)
    return warehouse.table(SCANS.table).append_new(
        _with_batch_id(deduped_df, col("ingestion_batch_id"))
    )


def _with_batch_id(df: DataFrame, suffix: Column) -> DataFrame:
    return df.withColumn(
        "ingestion_batch_id", concat(lit(records.BACKFILL_PREFIX), suffix)
    )


def _subtract_months(timestamp: datetime, months: int) -> datetime:
    year, month_index = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    _, days_in_month = calendar.monthrange(year, month_index + 1)
    return timestamp.replace(
        year=year, month=month_index + 1, day=min(timestamp.day, days_in_month)
    )
