"""The jobs' output directory: tables at `<root>/<layer>/<table>`, plus exports, payloads and logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatetally.session import REWRITE_CONF, tune_session, generate_unique_name
from gatetally.storage.files import Folder
from gatetally.storage.spec import TableSpec
from gatetally.storage.table import Table
from gatetally.tables.analytics import FACT


class Warehouse:
    """The tables under one root directory. `seed` returns a new table's initial rows, if any."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: Callable[[TableSpec], DataFrame | None] = lambda spec: None,
    ):
        self.spark = tune_session(spark, REWRITE_CONF)
        self.folder = Folder(spark, root)
        self._seed = seed
        self._tables: dict[TableSpec, Table] = {}

    @staticmethod
    def is_at(spark: SparkSession, root: str) -> bool:
        """Return whether `root` is a warehouse whose ticket fact table has been created."""
        return Folder(spark, root).has(f"{FACT.layer}/{FACT.name}/versions")

    def table(self, spec: TableSpec) -> Table:
        if spec.layer == "landed":
            raise ValueError(
                f"{spec.name} is an input, which a warehouse does not keep"
            )
        if spec not in self._tables:
            path = self.path(spec.layer, spec.name)
            self._tables.setdefault(
                spec, Table(self.spark, path, spec, self._seed(spec))
            )
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def compact(self) -> None:
        """Compact the fragmented partitions of every table accessed through this instance."""
        for table in list(self._tables.values()):
            table.compact()

    def path(self, *parts: str) -> str:
        return "/".join((self.folder.path, *parts))

    def export_folder(self, name: str) -> str:
        """Return a unique output path for an export, leaving earlier exports intact."""
        return self.path("exports", name, generate_unique_name())
