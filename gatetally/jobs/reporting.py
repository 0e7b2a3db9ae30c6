"""Logging helpers for jobs. Rows are aggregated in Spark before anything is logged."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from gatetally.storage.text_files import write_csv
from gatetally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_IDS = 100


class MergeCounts(NamedTuple):
    inserted: int
    updated: int


def log_merge_counts(table_name: str, actions: DataFrame) -> MergeCounts:
    """Log and return how many keys a merge inserted and how many it updated."""
    count_exprs = (count_if(col("action") == action) for action in MergeCounts._fields)
    counts = MergeCounts(*actions.agg(*count_exprs).first())
    log.info("%s: %d inserted, %d updated", table_name, *counts)
    return counts


def warn_with_ids(
    warehouse: Warehouse, df: DataFrame, id_column: str, description: str
) -> str | None:
    """Log and return a warning with the ids, or their export path if too many; None if `df` is empty."""
    ids = df.select(id_column).orderBy(id_column)
    collected_ids = [row[0] for row in ids.take(_MAX_LOGGED_IDS + 1)]
    if not collected_ids:
        return None
    if len(collected_ids) <= _MAX_LOGGED_IDS:
        warning = (
            f"{len(collected_ids)} {description}: {', '.join(map(repr, collected_ids))}"
        )
    else:
        folder = warehouse.export_folder("warnings")
        write_csv(ids, folder)
        warning = f"{ids.count()} {description}; they are listed in {folder}"
    log.warning(warning)
    return warning
