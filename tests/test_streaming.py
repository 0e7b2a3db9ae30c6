"""Streaming results match a full batch run regardless of input batching, ordering or restarts."""

import queue
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from gatetally.sources.landing import LandingReader
from gatetally.storage.spec import TableSpec
from gatetally.streaming import runner
from gatetally.tables import landed, raw
from tests.builders import (
    INPUT_TABLES,
    utc_timestamp,
    append_input_file,
    make_message,
    make_scan,
    table,
    to_sorted_tuples,
)

ONE_FILE_PER_BATCH = runner.Pace(files_per_batch=1)


def split_into_random_batches(
    data_dir: str, streamed_spec: TableSpec, target_dir: Path, num_batches: int
) -> list:
    """Split the streamed table into random batches and copy the other inputs to `target_dir`."""
    input_tables = {
        spec: pq.read_table(f"{data_dir}/{spec.name}.parquet") for spec in INPUT_TABLES
    }
    streamed_table = input_tables.pop(streamed_spec)
    for spec, arrow_table in input_tables.items():
        append_input_file(target_dir, spec, arrow_table)
    shuffled_indices = random.Random(5).sample(
        range(streamed_table.num_rows), streamed_table.num_rows
    )
    return [
        streamed_table.take(shuffled_indices[i::num_batches])
        for i in range(num_batches)
    ]


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    last_commit = max(Path(checkpoint_dir).glob("*/commits/[0-9]*"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def test_micro_batch_partition_count_scales_with_file_count(
    spark, warehouse, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    parallelism = spark.sparkContext.defaultParallelism
    partition_counts = []
    for num_files in (1, 3 * parallelism):
        for i in range(num_files):
            append_input_file(
                tmp_path / "inputs", landed.MESSAGES, [make_message(i, "other", {})]
            )
        stream_df = LandingReader(spark, str(tmp_path / "inputs")).stream(
            landed.MESSAGES
        )
        runner.process_new_data(
            stream_df,
            warehouse,
            "count",
            lambda batch_df: partition_counts.append(batch_df.rdd.getNumPartitions()),
        )
    assert partition_counts == [parallelism, 3 * parallelism]


def test_processing_time_trigger_picks_up_new_files(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inputs"
    processed_batches = queue.Queue()
    append_input_file(input_dir, raw.SCANS, [make_scan("first", "t", None)])
    stream_df = LandingReader(spark, str(input_dir)).stream(raw.SCANS)
    trigger = runner.Pace(every="1 second")

    def record_batch(batch_df, _idempotency_key) -> None:
        processed_batches.put(to_sorted_tuples(batch_df, "scan_id"))

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            runner.run_stream, stream_df, warehouse, "watch", record_batch, trigger
        )
        try:
            assert processed_batches.get(timeout=60) == [("first",)]
            append_input_file(input_dir, raw.SCANS, [make_scan("second", "t", None)])
            assert processed_batches.get(timeout=60) == [("second",)]
        finally:
            for query in spark.streams.active:
                query.stop()


def test_long_running_stream_compacts_small_files(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 9)
    for i in range(9):
        append_input_file(
            tmp_path / "inputs", raw.SCANS, [make_scan(str(i), "t", "2026-08-01")]
        )
    stream_df = LandingReader(spark, str(tmp_path / "inputs")).stream(
        raw.SCANS, files_per_batch=1
    )
    runner.run_stream(stream_df, warehouse, "copy", warehouse.table(raw.SCANS).append)
    scans_df = warehouse.read(raw.SCANS)
    assert (scans_df.count(), len(scans_df.inputFiles())) == (9, 1)
