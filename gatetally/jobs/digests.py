"""Write the JSON payloads used to render and send the morning email and chat digests."""

import json
import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, struct, to_json

from gatetally.operators.days import Days
from gatetally.plans.model import Model
from gatetally.reports import digest
from gatetally.session import generate_unique_name
from gatetally.storage.text_files import read_ndjson
from gatetally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class Payload(NamedTuple):
    """A written payload's file path, and its content as a single-row DataFrame."""

    path: str
    content: DataFrame


def write_email_payload(warehouse: Warehouse, model: Model, as_of: date) -> Payload:
    """Write the prior day's summary, with `events` and `channels` sorted by net revenue."""
    summary, breakdowns = _compute_digest_metrics(model, as_of)
    content = summary.select("*", *_breakdown_arrays(breakdowns, "net_revenue"))
    payload, payload_dict = _write(warehouse, "email", content)
    if not (payload_dict["total_tickets_sold"] or payload_dict["total_redemptions"]):
        log.warning("%s has neither sales nor check-ins", payload_dict["report_date"])
    return payload


def write_chat_payload(warehouse: Warehouse, model: Model, as_of: date) -> Payload:
    """Write the prior day's metrics, orders and comps, with breakdowns sorted by gross revenue."""
    summary, breakdowns = _compute_digest_metrics(model, as_of)
    content = summary.select(
        "report_date",
        digest.headline_metrics().alias("metrics"),
        "orders",
        "comp_tickets",
        *_breakdown_arrays(breakdowns, "gross_revenue"),
    )
    payload, _ = _write(warehouse, "chat", content)
    return payload


def _compute_digest_metrics(model: Model, as_of: date) -> tuple[DataFrame, DataFrame]:
    date_ranges = [Days(day, day) for day in digest.get_comparison_dates(as_of)]
    model = model.around(bought=date_ranges, scanned=date_ranges).for_several_rollups()
    summary = digest.day_summary(model.sales, model.capacity, model.fact, as_of)
    return summary, digest.breakdowns(model.fact, as_of)


def _breakdown_arrays(breakdowns: DataFrame, sort_col: str) -> list[Column]:
    """Build one array of registered shows and one of channel buckets, by `sort_col` descending."""
    entry = struct(*breakdowns.drop("breakdown").columns).alias("entry")
    sorted_entries = array_sort(collect_list(struct(-col(sort_col), entry)))["entry"]
    return [
        breakdowns.filter(col("breakdown") == kind)
        .agg(sorted_entries)
        .scalar()
        .alias(f"{kind}s")
        for kind in ("event", "channel")
    ]


def _write(warehouse: Warehouse, kind: str, content: DataFrame) -> tuple[Payload, dict]:
    """Write a single row to a new JSON file. File names within a day sort chronologically."""
    payload_json = content.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).first()[0]
    payload_dict = json.loads(payload_json)
    relative_path = (
        f"outbox/{kind}/{payload_dict['report_date']}/{generate_unique_name()}.json"
    )
    path = warehouse.folder.create_text(relative_path, payload_json + "\n")
    log.info("Wrote the %s payload to %s", kind, path)
    return (
        Payload(path, read_ndjson(warehouse.spark, path, content.schema)),
        payload_dict,
    )
