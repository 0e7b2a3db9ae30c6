"""Parsing for ticketing and search API response pages: `{"rows": [...]}` or `{"docs": [...]}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get_json_object,
    posexplode,
    when,
)

from gatetally.operators.decoding import with_pushdown_barrier, with_parsed_json

_PAGE_COLUMNS = ("feed", "batch_id", "fetched_at")


def page_items(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per document or malformed page, in a single pass.

    `item_no` is the document's 1-based position on the page. A malformed page yields a single row
    with `item_no` 0 and the raw body as its `document`. A page with an empty array yields no rows.
    """
    parsed = with_parsed_json(
        pages, "page", "body", "struct<rows: array<string>, docs: array<string>>"
    )
    # `page.rows` is also null when the field is present but is not an array.
    is_rows_field_missing = get_json_object("body", "$.rows").isNull()
    rows_or_docs = coalesce("page.rows", when(is_rows_field_missing, col("page.docs")))
    document_array = col("listed")
    items = with_pushdown_barrier(parsed, "listed", rows_or_docs).select(
        "page_id",
        *_PAGE_COLUMNS,
        document_array.isNotNull().cast("int").alias("first_item"),
        coalesce(document_array, array("body")).alias("items"),
    )
    items = items.select("*", posexplode("items").alias("index", "document"))
    item_no = col("first_item") + col("index")
    return items.select(
        "page_id",
        item_no.alias("item_no"),
        *_PAGE_COLUMNS,
        when(item_no > 0, get_json_object("document", "$._id")).alias("record_id"),
        "document",
    )


def documents(items: DataFrame) -> DataFrame:
    """Return the page items that are documents, without deduplicating them."""
    return items.filter("item_no > 0")


def rejected(items: DataFrame, is_invalid: Column, reason: str) -> DataFrame:
    """Return malformed pages and documents matching `is_invalid` as rows to quarantine."""
    is_malformed_page = col("item_no") == 0
    return items.filter(is_malformed_page | is_invalid).select(
        "page_id",
        "item_no",
        col("fetched_at").alias("landed_at"),
        when(is_malformed_page, "no readable list of documents")
        .otherwise(reason)
        .alias("reason"),
        col("document").alias("content"),
    )
