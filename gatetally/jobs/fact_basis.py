"""Track the source versions the fact table was built from, so it can be refreshed incrementally.

A ticket's row depends on its own versions and scans, on its order, and on one row of each reference
table. Comparing a source's removed files with its added files gives the changed keys, which are
then mapped to the affected tickets. Change detection does not use row timestamps, so late-arriving
and backdated rows are picked up like any other.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gatetally import __version__
from gatetally.operators.joins import union_by_name
from gatetally.plans.model import Model
from gatetally.session import staged, generate_unique_name
from gatetally.storage.spec import TableSpec
from gatetally.storage.table import VersionBookmark
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import analytics, raw, reference
from gatetally.venue import Venue

# Join keys for each source of the fact table, as (source column, ticket column).
FACT_SOURCES = {
    raw.TICKETS: ("ticket_id", "ticket_id"),
    raw.SCANS: ("ticket_id", "ticket_id"),
    raw.ORDERS: ("transaction_id", "transaction_id"),
    reference.TICKET_TYPES: ("ticket_type_id", "ticket_type_id"),
    reference.PARTNERS: ("sales_channel_id", "sales_channel_id"),
    reference.SHOWS: ("event_id", "root_event_id"),
    reference.EVENT_DATES: ("event_id", "event_id"),
}

_RECORDS = "basis"


@dataclass(frozen=True)
class Basis:
    """A snapshot that pins one version of each source, isolating reads from concurrent loads."""

    warehouse: Warehouse
    venue: Venue
    marks: Mapping[TableSpec, VersionBookmark]

    @classmethod
    def current(cls, warehouse: Warehouse, venue: Venue) -> "Basis":
        return cls(
            warehouse,
            venue,
            {spec: warehouse.table(spec).mark() for spec in FACT_SOURCES},
        )

    @classmethod
    def of_fact(cls, warehouse: Warehouse, venue: Venue) -> "Basis | None":
        """Load the last refresh's basis if it completed with the same rules and only stored sources."""
        folder = warehouse.table(analytics.FACT).folder
        file_names = folder.names(_RECORDS)
        record = (
            json.loads(folder.read_text(f"{_RECORDS}/{file_names[-1]}"))
            if file_names
            else {}
        )
        if record.get("rules") != _get_rules_version(venue):
            return None
        bookmarks = {
            spec: VersionBookmark(*record["sources"][spec.name])
            for spec in FACT_SOURCES
        }
        return (
            cls(warehouse, venue, bookmarks)
            if all(b.version for b in bookmarks.values())
            else None
        )

    def is_current(self) -> bool:
        get_table = self.warehouse.table
        return all(
            get_table(spec).version == bookmark.version
            for spec, bookmark in self.marks.items()
        )

    def tickets_changed_since(self, previous: "Basis") -> DataFrame | None:
        """Return each `ticket_id` that may have changed, or None if the files to compare are gone."""
        changed_ids = []
        for spec, (source_key, ticket_key) in FACT_SOURCES.items():
            start = previous.marks[spec]
            end = self.marks[spec]
            if start == end:
                continue
            if (
                keys := self.warehouse.table(spec).changed_between(
                    start, end, source_key
                )
            ) is None:
                return None
            if ticket_key != "ticket_id":
                keys = self._read(raw.TICKETS, staged(keys.toDF(ticket_key))).select(
                    "ticket_id"
                )
            changed_ids.append(keys)
        return staged(union_by_name(*changed_ids).distinct())

    def model(self, ticket_ids: DataFrame | None = None) -> Model:
        """Build the model for `ticket_ids` (default: all), reading only the files containing them."""
        rows, keys = {raw.TICKETS: self._read(raw.TICKETS, ticket_ids)}, {}
        if ticket_ids is not None:
            order_ids = rows[raw.TICKETS].select("transaction_id").distinct()
            keys = {raw.SCANS: ticket_ids, raw.ORDERS: staged(order_ids)}
        rows |= {
            spec: self._read(spec, keys.get(spec))
            for spec in FACT_SOURCES.keys() - rows
        }
        return _SourceSubset(self.warehouse, self.venue, rows)

    @contextmanager
    def recorded(self) -> Iterator[None]:
        """Persist this basis once the fact is written. An interrupted write leaves no valid basis."""
        folder = self.warehouse.table(analytics.FACT).folder
        folder.create_text(f"{_RECORDS}/{generate_unique_name()}.json", "{}")
        yield
        sources = {spec.name: bookmark for spec, bookmark in self.marks.items()}
        record = {"rules": _get_rules_version(self.venue), "sources": sources}
        folder.create_text(
            f"{_RECORDS}/{generate_unique_name()}.json", json.dumps(record)
        )

    def _read(self, spec: TableSpec, keys: DataFrame | None) -> DataFrame:
        return self.warehouse.table(spec).read_at(self.marks[spec].version, keys)


class _SourceSubset(Model):
    def __init__(
        self, source: Warehouse, venue: Venue, rows: Mapping[TableSpec, DataFrame]
    ):
        super().__init__(source, venue)
        self._rows = rows

    def read(self, spec: TableSpec) -> DataFrame:
        return self._rows[spec]


def _get_rules_version(venue: Venue) -> str:
    return f"{__version__} {venue}"
