"""Freshness, completeness and schema drift checks for the source feeds."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    lower,
    unix_micros,
    unix_seconds,
    when,
)

from gatetally.functions.dates import SECONDS_PER_DAY
from gatetally.functions.numbers import total
from gatetally.operators.decoding import with_parsed_json
from gatetally.operators.joins import join_many_to_one, union_by_name
from gatetally.sources.records import (
    ORDERS,
    SCANS,
    TICKETS,
    Feed,
    filter_by_feeds,
    record_ids,
)

# Daily load interval plus a two-hour grace period.
STALE_AFTER_HOURS = 26

# Known ticket document fields that are not mapped to a column.
UNSTORED_TICKET_FIELDS = (
    "checkoutItemId",
    "triggeredBy",
    "addOns",
    "entryPermissions",
    "capabilities",
    "history",
    "street",
    "city",
    "state",
    "country",
    "postal",
    "posId",
    "company",
    "__v",
    "id",
)

# Maps each feed to (join key, related feed) for the referential integrity check.
_FOREIGN_KEYS = {
    TICKETS: ("transaction_id", ORDERS),
    ORDERS: ("transaction_id", TICKETS),
    SCANS: ("ticket_id", TICKETS),
}


def summarise_feed_health(
    raw_tables: Mapping[Feed, DataFrame], as_of: datetime
) -> DataFrame:
    """Return each raw table's row, distinct ID and orphan ID counts and its freshness at `as_of`."""
    age_hours = (unix_micros(lit(as_of)) - unix_micros("last_ingested_at")) / 3.6e9
    return union_by_name(
        *(_table_health(feed, raw_tables) for feed in raw_tables)
    ).withColumns(
        {
            "hours_since": age_hours,
            "is_stale": coalesce(age_hours > STALE_AFTER_HOURS, lit(True)),
        }
    )


def _table_health(feed: Feed, raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    join_key, related_feed = _FOREIGN_KEYS[feed]
    related_keys = (
        raw_tables[related_feed]
        .select(join_key)
        .distinct()
        .withColumn("is_linked", lit(1))
    )
    records = (
        join_many_to_one(raw_tables[feed], related_keys, [join_key])
        .groupBy(feed.id_column)
        .agg(
            count("*").alias("versions"),
            count("is_linked").alias("linked_versions"),
            F.max("ingested_at").alias("ingested_at"),
        )
    )
    return records.agg(
        lit(feed.table.name).alias("table_name"),
        total("versions").alias("row_count"),
        count("*").alias("distinct_ids"),
        count_if(col("linked_versions") == 0).alias("orphan_ids"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def load_lag_histogram(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build a per-feed histogram of whole days between record creation and first ingestion."""

    def compute_lags(feed: Feed) -> DataFrame:
        lag_seconds = unix_seconds(F.min("ingested_at")) - unix_seconds(
            F.min("created_at")
        )
        lag_days = floor(lag_seconds / SECONDS_PER_DAY).alias("days_late")
        return (
            raw_tables[feed]
            .groupBy(feed.id_column)
            .agg(lit(feed.name).alias("feed"), lag_days)
        )

    histogram = (
        union_by_name(*map(compute_lags, raw_tables))
        .groupBy("feed", "days_late")
        .count()
        .dropna()
    )
    window = Window.partitionBy("feed")
    cumulative_share = F.sum("count").over(window.orderBy("days_late")) / F.sum(
        "count"
    ).over(window)
    return histogram.withColumn("cumulative_share", cumulative_share).withColumnRenamed(
        "count", "records"
    )


def missed_by_change_feed(
    documents: DataFrame, deliveries: DataFrame, raw_tables: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return fetched records absent from both the raw tables and processed change feed messages."""
    record_keys = ["feed", "record_id"]
    fetched = (
        filter_by_feeds(documents)
        .groupBy(*record_keys)
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            count_distinct("fetched_at").alias("runs"),
            count("record_id").alias("with_id"),
        )
        .filter("with_id > 0")
        .drop("with_id")
    )
    delivered_ids = deliveries.filter("outcome = 'processed'").selectExpr(
        "target AS feed", "record_id"
    )
    known_ids = delivered_ids.unionByName(record_ids(raw_tables))
    return fetched.join(known_ids.distinct(), record_keys, "left_anti")


def field_usage(documents: DataFrame, token: str = "dist") -> DataFrame:
    """Profile top-level fields in ticket and order documents, flagging unexpected ticket fields.

    A field may identify a distributor if its name contains `token`, or if its value starts with
    `token` followed by an underscore, which is the service's ID format.
    """
    parsed = with_parsed_json(
        filter_by_feeds(documents, TICKETS, ORDERS),
        "fields",
        "document",
        "map<string, string>",
    )
    field_name = col("field_name")
    is_expected = field_name.isin(*TICKETS.fields, *UNSTORED_TICKET_FIELDS)
    prefix_matches = count_if(col("value").startswith(f"{token}_"))
    hit_count = when(lower(field_name).contains(token), count("*")).otherwise(
        prefix_matches
    )
    return (
        parsed.select("feed", explode("fields").alias("field_name", "value"))
        .groupBy("feed", "field_name")
        .agg(
            count("*").alias("documents"),
            when(col("feed") == TICKETS.name, ~is_expected).alias("is_unexpected"),
            hit_count.alias("distributor_hits"),
        )
    )
