"""Warehouse setup: create the tables and register tables and views with Spark SQL."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit

from gatetally.jobs.erasure import enforce_erasures
from gatetally.operators.joins import anti_join, union_by_name
from gatetally.operators.merge import ARRIVAL
from gatetally.plans import campaigns, views
from gatetally.plans import web as web_views
from gatetally.plans.model import StoredModel
from gatetally.session import run_concurrently
from gatetally.sources.landing import LandingReader
from gatetally.sources.records import was_backfilled
from gatetally.storage import live_views
from gatetally.storage.spec import TableSpec
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import WAREHOUSE_TABLES, raw, web


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing tables in the three layers, including their seed rows."""
    run_concurrently(
        warehouse.spark, *(warehouse.table(spec).create for spec in WAREHOUSE_TABLES)
    )


def publish_raw_layer(warehouse: Warehouse, landing: LandingReader) -> None:
    """Write the landing data to the three raw tables, partitioned by day and clustered.

    Replaces previously published rows. Rows fetched or delivered since then take precedence.
    """

    def publish(spec: TableSpec, source_df: DataFrame) -> None:
        def merge_with_later_arrivals(existing_df: DataFrame) -> DataFrame:
            arrivals_df = existing_df.filter(isnotnull(ARRIVAL))
            superseded_keys_df = arrivals_df.filter(~was_backfilled()).select(*spec.key)
            return union_by_name(anti_join(source_df, superseded_keys_df), arrivals_df)

        warehouse.table(spec).rewrite(merge_with_later_arrivals)

    sources = enforce_erasures(
        warehouse, {spec: landing.read(spec) for spec in raw.FEED_TABLES}
    )
    run_concurrently(
        warehouse.spark, *(partial(publish, *source) for source in sources.items())
    )


def raw_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct ID count and last ingestion time per raw table partition."""

    def partition_stats(spec: TableSpec) -> DataFrame:
        partition_date = spec.partition_value().alias("partition_date")
        return (
            warehouse.read(spec)
            .groupBy(lit(spec.name).alias("table_name"), partition_date)
            .agg(
                count("*").alias("row_count"),
                count_distinct(*spec.key).alias("distinct_ids"),
                F.max("ingested_at").alias("last_ingested_at"),
            )
        )

    return union_by_name(*map(partition_stats, raw.FEED_TABLES))


def register_views(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Register all tables and views as live session views. Return a snapshot of each view."""
    definitions = {
        "daily_combined_summary": lambda model: model.combined,
        "yoy_weekly_comparison": lambda model: views.by_iso_week(model.combined),
        "daily_web_summary": lambda model: model.daily_web,
        "campaign_summary": lambda model: campaigns.aggregate_campaign_metrics(
            model.web(web.PURCHASES),
            model.orders,
            model.fact,
            as_of,
            campaigns.BY_CAMPAIGN,
        ),
        "page_performance": lambda model: web_views.page_performance(
            model.web(web.PAGES)
        ),
        "user_acquisition": lambda model: web_views.user_acquisition(
            model.web(web.ACQUISITION)
        ),
    }
    for table in map(warehouse.table, WAREHOUSE_TABLES):
        live_views.register_view(table.spec.name, table.read, [table.location])
    return {
        name: StoredModel(warehouse).view(name, build)
        for name, build in definitions.items()
    }


def build_inventory(
    warehouse: Warehouse, named_views: dict[str, DataFrame]
) -> DataFrame:
    """Return one row per table and view with its layer, schema metadata and row count."""

    def build_entry(
        name: str, df: DataFrame, spec: TableSpec | None = None
    ) -> DataFrame:
        column_metadata = [column.metadata for column in df.schema]
        properties = {
            "layer": spec.layer if spec else "analytics",
            "name": name,
            "kind": "table" if spec else "view",
            "columns": len(column_metadata),
            "described_columns": sum(
                "comment" in metadata for metadata in column_metadata
            ),
            "columns_with_default": sum(
                "fill" in metadata for metadata in column_metadata
            ),
            "partitioned_by": (spec and spec.partition_column) or "",
            "clustered_by": ", ".join(spec.cluster_by if spec else ()),
        }
        literal_cols = (
            lit(value).alias(column) for column, value in properties.items()
        )
        return df.agg(*literal_cols, count("*").alias("row_count"))

    return union_by_name(
        *(
            build_entry(spec.name, warehouse.read(spec), spec)
            for spec in WAREHOUSE_TABLES
        ),
        *(build_entry(name, df) for name, df in named_views.items()),
    )
