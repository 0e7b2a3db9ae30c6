"""Build the analytics layer: upsert the fact table and overwrite the marts."""

from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from gatetally.jobs.fact_basis import FACT_SOURCES, Basis
from gatetally.operators.merge import changed_rows, find_change_candidates
from gatetally.plans import campaigns, marts
from gatetally.plans.model import Model, StoredModel
from gatetally.session import cached, run_concurrently
from gatetally.storage.spec import TableSpec
from gatetally.storage.table import IdempotencyKey
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import analytics, web
from gatetally.venue import DEFAULT_VENUE, Venue


def refresh_fact(
    warehouse: Warehouse, venue: Venue = DEFAULT_VENUE, in_full: bool = False
) -> None:
    """Incrementally refresh the fact table by recomputing tickets whose sources have changed.

    Runs a full refresh if `in_full` is set or `Basis` cannot identify the changed tickets.
    """
    previous = None if in_full else Basis.of_fact(warehouse, venue)
    if previous and previous.is_current():
        return
    current = Basis.current(warehouse, venue)
    step = _get_source_version(warehouse, *FACT_SOURCES)
    ticket_ids = current.tickets_changed_since(previous) if previous else None
    with current.recorded():
        if ticket_ids is None or not ticket_ids.isEmpty():
            merge_fact(warehouse, current.model(ticket_ids).enriched, ticket_ids, step)


def merge_fact(
    warehouse: Warehouse,
    fact: DataFrame,
    ticket_ids: DataFrame | None = None,
    step: IdempotencyKey | None = None,
) -> None:
    """Upsert tickets into the fact table, retaining those whose raw rows were purged.

    Only files containing changed tickets are rewritten. If the rows' `ticket_ids` are provided,
    only their files are compared. `step` makes the initial load idempotent.
    """
    table = warehouse.table(analytics.FACT)
    if not table.has_files:
        return table.append(fact, step)
    old_df = table.read_at(table.version, ticket_ids)
    new_df = fact.to(table.spec.stored_schema)
    key = table.spec.key
    if ticket_ids is not None:
        return table.merge(changed_rows(old_df, new_df, key))
    # Most rows are unchanged in a full refresh, so filter them out before the comparison join.
    with ExitStack() as stack:
        with cached(new_df):
            changed_df = changed_rows(
                old_df, find_change_candidates(old_df, new_df, key), key
            )
            stack.enter_context(cached(changed_df))
        table.merge(changed_df)


def refresh_daily_marts(warehouse: Warehouse) -> None:
    """Refresh the fact table, then rebuild the revenue and attendance marts."""
    refresh_fact(warehouse)
    model = StoredModel(warehouse)
    rebuilds = (rebuild_revenue, rebuild_capacity)
    run_concurrently(
        warehouse.spark, *(partial(rebuild, warehouse, model) for rebuild in rebuilds)
    )


def rebuild_revenue(warehouse: Warehouse, model: Model) -> None:
    step = _get_source_version(warehouse, analytics.FACT)
    warehouse.table(analytics.REVENUE).replace(marts.daily_revenue(model.fact), step)


def rebuild_capacity(warehouse: Warehouse, model: Model) -> None:
    step = _get_source_version(warehouse, analytics.FACT)
    warehouse.table(analytics.CAPACITY).replace(marts.daily_capacity(model.fact), step)


def rebuild_campaigns(warehouse: Warehouse, model: Model, as_of: date) -> None:
    metrics_df = campaigns.aggregate_campaign_metrics(
        model.web(web.PURCHASES), model.orders, model.fact, as_of
    )
    warehouse.table(analytics.CAMPAIGNS).replace(metrics_df)


def _get_source_version(
    warehouse: Warehouse, *sources: TableSpec
) -> IdempotencyKey | None:
    """Return a key that increases with every source change, or None if a source is unwritten."""
    versions = [warehouse.table(spec).version for spec in sources]
    return IdempotencyKey("sources", sum(versions)) if all(versions) else None
