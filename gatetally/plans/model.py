"""Dependencies between the derived tables, and the sources that queries read them from.

Queries select only the tables and columns they need and Spark prunes the rest, including joins.
For example, a pricing report built on the full fact table reads neither ticket scans nor orders.
"""

import copy
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatetally import defaults
from gatetally.operators.days import Days
from gatetally.operators.joins import broadcast_if_small, union_by_name
from gatetally.plans import legacy, marts, tickets, views
from gatetally.plans import web as web_views
from gatetally.session import staged
from gatetally.sources import search, sheets, web_reports
from gatetally.sources.landing import LandingReader
from gatetally.sources.legacy import legacy_actions
from gatetally.storage import live_views
from gatetally.storage.spec import TableSpec
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import analytics, landed, raw, reference, web
from gatetally.venue import DEFAULT_VENUE, Venue

# Fact columns required by the sales and attendance rollups and the digests.
_ROLLUP_COLUMNS = (
    "transaction_id",
    "purchase_date",
    "checkin_date",
    "event_date",
    "was_redeemed",
    "sales_channel_id",
    "partner_name",
    "partner_type",
    "channel_group",
    "gross_price",
    "net_price",
    "is_complimentary",
    "ticket_category",
    "event_name",
)


class Model:
    """Derives every table on demand from the raw and landed tables."""

    def __init__(self, source: LandingReader | Warehouse, venue: Venue = DEFAULT_VENUE):
        self.source, self.venue = source, venue

    def read(self, spec: TableSpec) -> DataFrame:
        if isinstance(self.source, Warehouse):
            return self.source.table(spec).read_with_bookkeeping()
        return self.source.read(spec)

    @cached_property
    def tickets(self) -> DataFrame:
        return tickets.current_tickets(self.read(raw.TICKETS))

    @cached_property
    def orders(self) -> DataFrame:
        return tickets.current_orders(self.read(raw.ORDERS))

    @cached_property
    def checkins(self) -> DataFrame:
        return tickets.first_checkins(self.read(raw.SCANS), self.venue)

    @cached_property
    def enriched(self) -> DataFrame:
        """The fact table before anonymisation, including the raw ticket columns."""
        read, venue = self.read, self.venue
        df = tickets.with_first_checkin(self.tickets, self.checkins)
        df = tickets.with_order(df, self.orders, venue)
        df = tickets.with_pricing(
            df, read(reference.TICKET_TYPES), read(reference.PARTNERS), venue
        )
        df = tickets.with_payment(df, venue)
        return tickets.with_dates(
            df, read(reference.SHOWS), read(reference.EVENT_DATES), venue
        )

    @cached_property
    def fact(self) -> DataFrame:
        return self.enriched.to(analytics.FACT.schema)

    @property
    def wide_fact(self) -> DataFrame:
        """The fact table with each ticket's venue, shop and performance date."""
        return self.enriched.to(analytics.FACT.stored_schema)

    @cached_property
    def legacy_history(self) -> DataFrame:
        actions = legacy_actions(self.read(landed.LEGACY_AUDIT), defaults.CUTOVER)
        return legacy.build_ticket_history(actions, self.venue)

    @property
    def all_time_fact(self) -> DataFrame:
        """The union of current and legacy tickets, with an `is_legacy` flag."""
        legacy_fact = legacy.to_fact_rows(self.legacy_history, self.venue).drop(
            "row_id"
        )
        current_fact = self.fact.withColumn("is_legacy", lit(False))
        return current_fact.unionByName(legacy_fact.withColumn("is_legacy", lit(True)))

    @property
    def sales(self) -> DataFrame:
        return marts.daily_sales(self.fact)

    @property
    def capacity(self) -> DataFrame:
        return marts.daily_capacity(self.fact)

    @property
    def sold_and_admitted(self) -> DataFrame:
        return views.metrics_from_fact(self.fact)

    @property
    def budgets(self) -> DataFrame:
        return sheets.daily_budgets(self.read(landed.FILE_LINES), defaults.BUDGET_YEAR)

    @property
    def combined(self) -> DataFrame:
        return views.daily_combined(self.sales, self.capacity, self.budgets, self.fact)

    def web(self, report: web.Report) -> DataFrame:
        return web_reports.build_report_table(self._live_report_rows, report)

    def web_together(self, *reports: "web.Report") -> DataFrame:
        """Return the union of several reports, identified by the `report` column."""
        return web_reports.decode(self._live_report_rows, *reports)

    @property
    def search(self) -> DataFrame:
        pages = self.read(landed.PAGES)
        return search.get_current_rows(search.parse_search_items(pages), pages)

    @property
    def traffic(self) -> DataFrame:
        return web_views.traffic_split(self.web_together(web.SESSIONS, web.TECHNOLOGY))

    @property
    def daily_web(self) -> DataFrame:
        details = self.web_together(web.SESSIONS, web.TECHNOLOGY, web.PURCHASES)
        return web_views.daily_web(self.web(web.OVERVIEW), details, self.sales)

    def around(
        self, bought: Sequence[Days] = (), scanned: Sequence[Days] = ()
    ) -> "Model":
        """Return a model with at least the tickets purchased or first checked in on given dates.

        Only those tickets' versions and scans are sorted and joined. The caller must still filter,
        since another version or an earlier scan may move a ticket to a different date.
        """
        versions, scans = self.read(raw.TICKETS), self.read(raw.SCANS)
        ids = broadcast_if_small(
            tickets.find_affected_ticket_ids(
                versions, bought, scans, scanned, self.venue
            )
        )
        versions, scans = (
            df.join(ids, "ticket_id", "left_semi") for df in (versions, scans)
        )
        model = Model(self.source, self.venue)
        model.tickets = tickets.current_tickets(versions)
        model.checkins = tickets.first_checkins(scans, self.venue)
        return model

    def for_several_rollups(self) -> "Model":
        """Return a copy of this model that computes the fact table once instead of per rollup."""
        model = copy.copy(self)
        model.fact = staged(self.fact.select(*_ROLLUP_COLUMNS))
        return model

    def view(self, name: str, build_view: Callable[["Model"], DataFrame]) -> DataFrame:
        """Register the result of `build_view` as a Spark SQL view and return it."""
        return live_views.register_view(name, lambda: build_view(self))

    @cached_property
    def _live_report_rows(self) -> DataFrame:
        return web_reports.live_rows(self.read(landed.REPORT_ROWS))


class StoredModel(Model):
    """Reads the tables that jobs materialise in the warehouse and derives only the rest."""

    def __init__(self, source: Warehouse, venue: Venue = DEFAULT_VENUE):
        super().__init__(source, venue)
        self._tables_read: set[str] = set()

    def read(self, spec: TableSpec) -> DataFrame:
        table = self.source.table(spec)
        if not table.version:
            raise LookupError(f"no job has written {spec.name} in {self.source.path()}")
        self._tables_read.add(table.location)
        return table.read_with_bookkeeping()

    @cached_property
    def fact(self) -> DataFrame:
        return self.wide_fact.select(analytics.FACT.columns)

    @property
    def wide_fact(self) -> DataFrame:
        return self.read(analytics.FACT)

    @cached_property
    def legacy_history(self) -> DataFrame:
        return legacy.build_ticket_history(self.read(raw.LEGACY_ACTIONS), self.venue)

    @property
    def all_time_fact(self) -> DataFrame:
        return self.fact.withColumn(
            "is_legacy", col("origin").eqNullSafe(legacy.LEGACY_ORIGIN)
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self.read(analytics.REVENUE)

    @cached_property
    def capacity(self) -> DataFrame:
        return self.read(analytics.CAPACITY)

    @property
    def sold_and_admitted(self) -> DataFrame:
        return views.metrics_from_marts(self.sales, self.capacity)

    @property
    def budgets(self) -> DataFrame:
        return self.read(reference.BUDGETS)

    def web(self, report: web.Report) -> DataFrame:
        return self.read(web.REPORT_TABLES[report])

    def web_together(self, *reports: "web.Report") -> DataFrame:
        return union_by_name(
            *(
                self.web(report).withColumn("report", lit(report.name))
                for report in reports
            )
        )

    @property
    def search(self) -> DataFrame:
        return self.read(web.SEARCH)

    def around(
        self, bought: Sequence[Days] = (), scanned: Sequence[Days] = ()
    ) -> Model:
        return self

    def for_several_rollups(self) -> Model:
        return self

    def view(self, name: str, build_view: Callable[[Model], DataFrame]) -> DataFrame:
        """Register a view that refreshes when the tables read by `build_view` change."""
        dependencies: set[str] = set()

        def build_latest() -> DataFrame:
            model = StoredModel(self.source, self.venue)
            df = build_view(model)
            dependencies.update(model._tables_read)
            return df

        return live_views.register_view(name, build_latest, dependencies)


class WorkingModel(Model):
    """Model for jobs that reuses the warehouse's fact and web tables when they exist."""

    def __init__(
        self, landing: LandingReader, warehouse: Warehouse, venue: Venue = DEFAULT_VENUE
    ):
        super().__init__(warehouse, venue)
        self._landed = Model(landing, venue)
        self._stored = StoredModel(warehouse, venue)
        self._has_fact = bool(warehouse.table(analytics.FACT).version)
        if self._has_fact:
            self.fact = self._stored.fact

    def web(self, report: web.Report) -> DataFrame:
        is_loaded = self.source.table(web.REPORT_TABLES[report]).version
        return (self._stored if is_loaded else self._landed).web(report)

    def around(
        self, bought: Sequence[Days] = (), scanned: Sequence[Days] = ()
    ) -> Model:
        return self if self._has_fact else super().around(bought, scanned)

    def for_several_rollups(self) -> Model:
        return self if self._has_fact else super().for_several_rollups()


def open_model(
    spark: SparkSession, data_dir: str, venue: Venue = DEFAULT_VENUE
) -> Model:
    """Open a model over a directory containing either input tables or a built warehouse."""
    if Warehouse.is_at(spark, data_dir):
        return StoredModel(Warehouse(spark, data_dir), venue)
    return Model(LandingReader(spark, data_dir), venue)
