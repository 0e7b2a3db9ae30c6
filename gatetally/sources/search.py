"""Search performance rows: `{"keys": [date, query, page, device, country], "clicks": ...}`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, zeroifnull

from gatetally.functions.parsing import parse_iso_date
from gatetally.operators.days import drop_superseded
from gatetally.operators.decoding import with_parsed_json
from gatetally.sources.pages import page_items
from gatetally.tables.web import SEARCH

_KEYS_AFTER_DATE = ("query", "page", "device", "country")
_SCHEMA = (
    "struct<keys: array<string>, clicks: bigint, impressions: bigint, ctr: double,"
    " position: double>"
)


def filter_search_pages(pages: DataFrame) -> DataFrame:
    return pages.filter("feed = 'search'")


def parse_search_items(pages: DataFrame) -> DataFrame:
    """Parse search page items into typed rows. `report_date` is null for invalid items."""
    items = page_items(filter_search_pages(pages))
    return with_parsed_json(
        items, "row", expr("if(item_no > 0, document, NULL)"), _SCHEMA
    ).select(
        "page_id",
        "item_no",
        "fetched_at",
        "document",
        parse_iso_date(get("row.keys", 0)).alias("report_date"),
        *(
            coalesce(get("row.keys", index), lit("")).alias(name)
            for index, name in enumerate(_KEYS_AFTER_DATE, start=1)
        ),
        zeroifnull("row.clicks").alias("clicks"),
        zeroifnull("row.impressions").alias("impressions"),
        zeroifnull("row.ctr").alias("ctr"),
        zeroifnull("row.position").alias("avg_position"),
        col("batch_id").alias("ingestion_batch_id"),
    )


def filter_dated_rows(items: DataFrame) -> DataFrame:
    return items.filter("report_date IS NOT NULL")


def get_current_rows(items: DataFrame, pages: DataFrame) -> DataFrame:
    """Return rows with a valid date that no later fetch has superseded.

    Each fetch overwrites its date range, even if its pages are malformed.
    """
    current_rows = drop_superseded(
        filter_dated_rows(items), filter_search_pages(pages), "fetched_at"
    )
    return current_rows.select(SEARCH.columns)
