"""Staged rollout of a warehouse, with the dashboard views available from the first stage."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gatetally.defaults import BUDGET_YEAR, CUTOVER, LOAD_AT
from gatetally.functions.numbers import total
from gatetally.jobs import backfill, catchup, legacy, reference, setup, transforms, web
from gatetally.operators.joins import union_by_name
from gatetally.plans.model import StoredModel
from gatetally.session import run_concurrently, staged
from gatetally.sources.landing import LandingReader
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import landed, raw

# The metrics used to validate each view, and the aliases that some views use for them.
_METRIC_TYPES = {
    "tickets_sold": "bigint",
    "net_revenue": "double",
    "redemptions": "bigint",
    "conversions": "double",
}
_METRIC_ALIASES = {
    "ticket_net_revenue": "net_revenue",
    "tickets_redeemed": "redemptions",
}


def roll_out(landing: LandingReader, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Create the tables, then load budgets and web reports, the feeds, and the legacy data.

    Returns each view's totals after every stage. Every job is idempotent, so an interrupted
    rollout can simply be rerun.
    """
    spark = warehouse.spark
    file_lines = landing.read(landed.FILE_LINES)

    def load_budgets_and_web() -> None:
        run_concurrently(
            spark,
            partial(reference.load_budgets, warehouse, file_lines, BUDGET_YEAR),
            partial(web.load_new_web_reports, landing, warehouse),
        )

    def load_feeds() -> None:
        backfill.backfill_history(warehouse, landing.read(landed.PAGES), LOAD_AT)
        catchup.catch_up(warehouse, landing.stream(landed.PAGES), file_lines, LOAD_AT)

    def load_legacy_data() -> None:
        legacy.load_audit(warehouse, landing.read(landed.LEGACY_AUDIT), CUTOVER)
        legacy.migrate_tickets(warehouse, warehouse.read(raw.LEGACY_ACTIONS))

    setup.create_tables(warehouse)
    views = list(setup.register_views(warehouse, as_of))
    totals = [_view_totals(spark, views, stage=1)]
    for stage, load in enumerate(
        (load_budgets_and_web, load_feeds, load_legacy_data), start=2
    ):
        load()
        transforms.refresh_fact(warehouse)
        run_concurrently(
            spark,
            partial(transforms.rebuild_revenue, warehouse, StoredModel(warehouse)),
            partial(transforms.rebuild_capacity, warehouse, StoredModel(warehouse)),
            partial(
                transforms.rebuild_campaigns, warehouse, StoredModel(warehouse), as_of
            ),
        )
        totals.append(_view_totals(spark, views, stage))
    return union_by_name(*totals)


def _view_totals(spark: SparkSession, views: list[str], stage: int) -> DataFrame:
    def aggregate_view(view_name: str) -> DataFrame:
        df = spark.table(view_name).withColumnsRenamed(_METRIC_ALIASES)
        metric_cols = (
            (total(metric) if metric in df.columns else lit(0))
            .cast(data_type)
            .alias(metric)
            for metric, data_type in _METRIC_TYPES.items()
        )
        label_cols = lit(stage).alias("stage"), lit(view_name).alias("view_name")
        return df.agg(*label_cols, count("*").alias("row_count"), *metric_cols)

    return staged(union_by_name(*map(aggregate_view, views)))
