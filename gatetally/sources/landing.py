"""Reader for the landing directory, where each table is a `<table>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, regexp_replace, split

from gatetally.session import ensure_parallelism, tune_session
from gatetally.storage.files import Folder
from gatetally.storage.spec import TableSpec
from gatetally.tables import landed

TEXT_FILES_FOLDER = "files"

# Split a larger backlog into micro-batches so that a restart reprocesses at most one of them.
BYTES_PER_BATCH = 64 << 30

# Parsing these rows costs far more than shuffling them, so even small inputs are repartitioned.
_DECODE_HEAVY_TABLES = (landed.PAGES, landed.MESSAGES, landed.LEGACY_AUDIT)


class LandingReader:
    """Reads input tables with their declared schemas, in batch or streaming mode."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = tune_session(spark)
        self.folder = Folder(spark, path)

    def has(self, spec: TableSpec) -> bool:
        return self.folder.has(f"{spec.name}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        if spec is landed.FILE_LINES and not self.has(spec):
            return self._text_files()
        reader = self.spark.read.schema(spec.schema)
        df = reader.parquet(f"{self.folder.path}/{spec.name}.parquet")
        return ensure_parallelism(df) if spec in _DECODE_HEAVY_TABLES else df

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        reader = self.spark.readStream.schema(spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # Never skip files because of their age. The braces make the path a glob pattern, which
        # the file source accepts for a single file as well as for a directory.
        reader = reader.option("maxFileAge", "36500d")
        return reader.parquet(f"{self.folder.path}/{{{spec.name}.parquet}}")

    def existing_rows(self, spec: TableSpec) -> DataFrame | None:
        """Return the seed data for a warehouse table, or None if the inputs include none."""
        return self.read(spec) if self.has(spec) else None

    def _text_files(self) -> DataFrame:
        """Read small text files as numbered lines, for inputs that did not land as a table."""
        files = self.spark.read.text(
            f"{self.folder.path}/{TEXT_FILES_FOLDER}", wholetext=True
        )
        lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
        numbered_lines = files.select(
            "_metadata.file_name", posexplode(lines).alias("index", "line")
        )
        return numbered_lines.selectExpr("file_name", "index + 1L AS line_no", "line")
