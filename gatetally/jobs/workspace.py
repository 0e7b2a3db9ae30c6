"""A job's workspace: the landing directory it reads and the warehouse it writes."""

from pyspark.sql import SparkSession

from gatetally.session import new_scratch_path
from gatetally.sources.landing import LandingReader
from gatetally.storage.warehouse import Warehouse


def open_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> tuple[LandingReader, Warehouse]:
    """Return the landing reader and a warehouse in `output_dir` or a new shared scratch path.

    Each table is seeded with the existing rows in the input data, whichever job writes it first.
    """
    landing = LandingReader(spark, data_dir)
    root = output_dir or new_scratch_path(spark, "warehouse")
    return landing, Warehouse(spark, root, landing.existing_rows)
