"""Erase the records of customers who requested deletion, and suppress them in later loads.

An order is suppressed if it references an erased customer, a ticket if it references an erased
customer or a suppressed order, and a scan if it references a suppressed ticket. A reference in any
version is enough. Ids are added to the suppression list before anything is deleted, so a retry can
finish an interrupted erasure even if the references used to find them are already gone.
"""

import logging
from collections.abc import Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, split

from gatetally.operators.joins import (
    semi_join,
    anti_join,
    bloom_semi_join,
    union_by_name,
)
from gatetally.session import run_concurrently, staged
from gatetally.storage.spec import TableSpec
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import analytics, raw

log = logging.getLogger(__name__)

# Full rows, or only their ids, for a subset of the three raw tables.
DataFramesByTable = Mapping[TableSpec, DataFrame]

_PARENT_TABLES = {raw.ORDERS: None, raw.TICKETS: raw.ORDERS, raw.SCANS: raw.TICKETS}


def erase_customers(
    warehouse: Warehouse,
    customers: DataFrame,
    extra_versions: DataFramesByTable | None = None,
) -> DataFrame:
    """Delete all versions of the customers' orders, tickets and scans. Returns counts per record.

    References in `extra_versions` are also followed. Old table versions' files remain until `purge`.
    """
    requests = warehouse.table(raw.ERASED_CUSTOMERS)
    requests.append_new(
        customers.filter("customer_id != ''").select("customer_id").distinct()
    )
    records = _update_suppression_list(warehouse, extra_versions or {})
    _delete_suppressed_records(warehouse)

    remaining = (
        warehouse.read(spec).select("customer_id") for spec in (raw.ORDERS, raw.TICKETS)
    )
    if not bloom_semi_join(
        union_by_name(*remaining), _read_erased_customers(warehouse)
    ).isEmpty():
        raise RuntimeError("records of a customer who asked for deletion remain")
    log.info(
        "The erased records are in no table any more. Older files hold them until a purge."
    )
    return records.filter("rows_removed > 0")


def enforce_erasures(
    warehouse: Warehouse, incoming: DataFramesByTable
) -> DataFramesByTable:
    """Filter suppressed records out of the incoming raw rows. Every load must go through this.

    If an incoming version causes a record to be suppressed, its stored rows and children are deleted first.
    """
    if not warehouse.table(raw.ERASED_CUSTOMERS).has_files:
        return incoming
    suppressed_ids = {
        spec: get_suppressed_ids(warehouse, spec) for spec in _PARENT_TABLES
    }
    unsuppressed = {
        spec: anti_join(df, suppressed_ids[spec]) for spec, df in incoming.items()
    }
    linked_ids = (
        _find_linked_ids(warehouse, spec, df, suppressed_ids)
        for spec, df in unsuppressed.items()
    )
    if not union_by_name(*linked_ids).isEmpty():
        _update_suppression_list(warehouse, incoming)
    suppression_table = warehouse.table(raw.ERASED_RECORDS)
    if not suppression_table.folder.has(f"deleted/{suppression_table.version}"):
        _delete_suppressed_records(warehouse)
    return {
        spec: anti_join(df, get_suppressed_ids(warehouse, spec))
        for spec, df in incoming.items()
    }


def redact_erased_content(
    warehouse: Warehouse, spec: TableSpec, rejected: DataFrame
) -> DataFrame:
    """Null out `content` in the rejected rows that mention an erased customer or record."""
    if not warehouse.table(raw.ERASED_CUSTOMERS).has_files:
        return rejected
    matched_keys = find_rows_mentioning(
        rejected, get_all_erased_ids(warehouse), *spec.key
    )
    return union_by_name(
        anti_join(rejected, matched_keys),
        semi_join(rejected, matched_keys).drop("content"),
    )


def find_rows_mentioning(df: DataFrame, ids: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from rows whose `content`, even if malformed JSON, has a value in `ids.name`."""
    tokens = df.select(*columns, explode(split("content", '[",]')).alias("name"))
    return semi_join(tokens, ids.filter("name != ''")).select(*columns)


def get_all_erased_ids(warehouse: Warehouse) -> DataFrame:
    """Return the ids of all erased customers and records in a `name` column."""
    record_ids = warehouse.read(raw.ERASED_RECORDS).select("record_id")
    return _read_erased_customers(warehouse).union(record_ids).toDF("name")


def get_suppressed_ids(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    records = warehouse.read(raw.ERASED_RECORDS).filter(col("table_name") == spec.name)
    return records.select(col("record_id").alias(spec.key[0]))


def find_suppressed_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Find suppressed fact rows by ticket and by customer, since facts can outlive their raw rows."""
    key_dfs = get_suppressed_ids(warehouse, raw.TICKETS), _read_erased_customers(
        warehouse
    )
    return union_by_name(*(semi_join(facts, key_df) for key_df in key_dfs))


def _read_erased_customers(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(raw.ERASED_CUSTOMERS).select("customer_id")


def _find_linked_ids(
    warehouse: Warehouse,
    spec: TableSpec,
    versions: DataFrame,
    suppressed_ids: DataFramesByTable,
) -> DataFrame:
    """Find, in one pass, the ids of versions that reference an erased customer or suppressed parent."""
    key_dfs = (
        [_read_erased_customers(warehouse)] if "customer_id" in spec.columns else []
    )
    if parent := _PARENT_TABLES[spec]:
        key_dfs.append(suppressed_ids[parent].filter(col(parent.key[0]) != ""))
    foreign_keys = versions.unpivot(
        list(spec.key), [df.columns[0] for df in key_dfs], "link", "id"
    )
    suppressed_keys = union_by_name(
        *(df.unpivot([], df.columns, "link", "id") for df in key_dfs)
    )
    return bloom_semi_join(foreign_keys, suppressed_keys).select(*spec.key)


def _update_suppression_list(
    warehouse: Warehouse, extra_versions: DataFramesByTable
) -> DataFrame:
    """Add linked records to the suppression list, and return all entries with stored row counts."""
    suppressed_ids, counts = {}, []
    for spec in _PARENT_TABLES:
        stored = warehouse.read(spec)
        versions = (
            union_by_name(stored, extra_versions[spec])
            if spec in extra_versions
            else stored
        )
        linked_ids = _find_linked_ids(warehouse, spec, versions, suppressed_ids)
        suppressed_ids[spec] = staged(
            linked_ids.union(get_suppressed_ids(warehouse, spec)).distinct()
        )
        rows = union_by_name(
            suppressed_ids[spec],
            bloom_semi_join(stored, suppressed_ids[spec]).withColumn(
                "stored", lit(True)
            ),
        )
        group_cols = lit(spec.name).alias("table_name"), col(spec.key[0]).alias(
            "record_id"
        )
        counts.append(
            rows.groupBy(*group_cols).agg(count("stored").alias("rows_removed"))
        )
    records = staged(union_by_name(*counts))
    warehouse.table(raw.ERASED_RECORDS).append_new(records)
    return records


def _delete_suppressed_records(warehouse: Warehouse) -> None:
    """Delete all suppressed records, then mark this version of the suppression list as applied."""
    suppression_table = warehouse.table(raw.ERASED_RECORDS)
    version = suppression_table.version
    ids_to_delete = {
        spec: get_suppressed_ids(warehouse, spec) for spec in _PARENT_TABLES
    }
    if warehouse.table(analytics.FACT).version:
        facts = find_suppressed_facts(warehouse, warehouse.read(analytics.FACT))
        ids_to_delete[analytics.FACT] = facts.select("ticket_id")
    deletions = (
        partial(warehouse.table(spec).delete, ids)
        for spec, ids in ids_to_delete.items()
    )
    run_concurrently(warehouse.spark, *deletions)
    with suppress(FileExistsError):
        suppression_table.folder.create_text(f"deleted/{version}", "")
