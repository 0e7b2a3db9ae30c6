"""Stream a landed table into a warehouse in micro-batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from gatetally.session import ensure_parallelism
from gatetally.storage.table import IdempotencyKey
from gatetally.storage.warehouse import Warehouse


class Pace(NamedTuple):
    """Streaming trigger settings. By default the query processes all available data and stops.

    With `every`, such as "5 minutes", it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()

# Each micro-batch adds folders to the tables, so compact them periodically.
BATCHES_PER_COMPACTION = 50


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply: Callable[[DataFrame, IdempotencyKey], None],
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Call `apply` on each micro-batch, resuming from the warehouse's checkpoint for job `name`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply(ensure_parallelism(batch_df), IdempotencyKey(name, batch_id))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            warehouse.compact()

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=warehouse.path("checkpoints", name))
    )
    query.awaitTermination()


def process_new_data(
    rows: DataFrame, warehouse: Warehouse, name: str, apply: Callable[[DataFrame], None]
) -> None:
    """Call `apply` on a batch DataFrame, or on streaming data not yet processed by job `name`."""
    if rows.isStreaming:
        run_stream(rows, warehouse, name, lambda batch_df, _: apply(batch_df))
    else:
        apply(rows)
