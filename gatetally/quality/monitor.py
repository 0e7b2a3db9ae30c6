"""Daily health check that derives each scheduled job's status from the run log."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    substring,
    when,
)

from gatetally.functions.dates import utc_date
from gatetally.functions.rules import first_match
from gatetally.operators.joins import union_by_name
from gatetally.sources.text_lines import parse_json_lines
from gatetally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Function jobs log messages with a severity. Transform jobs log one state entry per run.
FUNCTIONS = ("catchup", "web_ingest")
TRANSFORMS = ("fact", "revenue", "capacity", "campaign")
ERROR_SEVERITIES = ("ERROR", "CRITICAL", "ALERT", "EMERGENCY")
COMPLETION_MARKER = "Complete:"
LOG_FOLDER = "logs"
_LOG_FIELDS = "job string, time timestamp, severity string, state string, text string"

# CHECK_TIME is an offset from midnight UTC. The lookback window applies only to function jobs.
CHECK_TIME = timedelta(hours=11, minutes=30)
LOOKBACK_WINDOW = timedelta(hours=3)
ERROR_EXCERPT_LENGTH = 200


def parse_log_entries(file_lines: DataFrame) -> DataFrame:
    """Parse a landed run log, dropping entries without a valid timestamp."""
    return parse_json_lines(file_lines, "job_log.ndjson", _LOG_FIELDS).filter(
        "time IS NOT NULL"
    )


def read_warehouse_logs(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's log entries, stored as one file per daily run."""
    reader = warehouse.spark.read.schema(_LOG_FIELDS).option(
        "recursiveFileLookup", "true"
    )
    return reader.json(warehouse.path(LOG_FOLDER)).withColumn("line_no", lit(1))


def job_statuses(entries: DataFrame) -> DataFrame:
    """Return 'OK', 'FAILED' or 'NO_RUN' for each monitored job on each date present in the log."""
    check_dates = entries.select(utc_date("time").alias("check_date")).distinct()
    monitored_job = explode(lit([*FUNCTIONS, *TRANSFORMS])).alias("job")
    expected = check_dates.select(
        "check_date", monitored_job, lit(True).alias("is_checked")
    )

    logged_at = col("time")
    next_check_date = utc_date(
        logged_at + (timedelta(days=1, microseconds=-1) - CHECK_TIME)
    )
    in_lookback = (
        utc_date(logged_at + (LOOKBACK_WINDOW - CHECK_TIME)) == next_check_date
    )
    entry = struct("time", "line_no", "state", "text")
    observed = entries.select(
        next_check_date.alias("check_date"),
        "job",
        entry.alias("latest"),
        when(in_lookback & col("severity").isin(*ERROR_SEVERITIES), entry).alias(
            "latest_error"
        ),
        (in_lookback & col("text").contains(COMPLETION_MARKER)).alias("completed"),
    )
    agg_columns = ("is_checked", "latest", "latest_error", "completed")
    cumulative_window = Window.partitionBy("job").orderBy("check_date")
    daily = (
        union_by_name(expected, observed)
        .groupBy("check_date", "job")
        .agg(*(F.max(name).alias(name) for name in agg_columns))
        .withColumn("latest", F.max("latest").over(cumulative_window))
    )
    return daily.filter("is_checked").select("check_date", "job", *_status_columns())


def report_latest_check(statuses: DataFrame) -> list[Row]:
    """Log the result of the latest check and return the jobs whose status is not 'OK'."""
    latest = statuses.orderBy(desc("check_date"), "job").take(
        len(FUNCTIONS + TRANSFORMS)
    )
    unhealthy_jobs = [job for job in latest if job.status != "OK"]
    log.info(
        "%d jobs checked, %d failed or did not run", len(latest), len(unhealthy_jobs)
    )
    for job in unhealthy_jobs:
        log.warning(
            "%s on %s: %s %s", job.job, job.check_date, job.status, job.error or ""
        )
    return unhealthy_jobs


def _status_columns() -> list[Column]:
    def choose_by_job_type(function_value: object, transform_value: object) -> Column:
        return when(col("job").isin(*FUNCTIONS), function_value).otherwise(
            transform_value
        )

    failure = choose_by_job_type(
        col("latest_error"), expr("if(latest.state = 'FAILED', latest, NULL)")
    )
    has_run = choose_by_job_type(col("completed"), isnotnull("latest"))
    return [
        choose_by_job_type("function", "transform").alias("job_type"),
        first_match([(failure.isNotNull(), "FAILED"), (has_run, "OK")], "NO_RUN").alias(
            "status"
        ),
        substring(failure["text"], 1, ERROR_EXCERPT_LENGTH).alias("error"),
    ]
