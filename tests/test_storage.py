import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from gatetally.operators.days import Days
from gatetally.storage import text_files
from gatetally.storage.spec import (
    Partitioning,
    TableSpec,
    count,
    day,
    boolean,
    timestamp,
    number,
    text,
)
from gatetally.storage.table import IdempotencyKey, Table
from tests.builders import (
    Stopped,
    utc_timestamp,
    make_df,
    parse_date,
    crash_before_commit,
    table,
    to_sorted_tuples,
)

MON = parse_date("2026-03-30")
TUE = parse_date("2026-03-31")
WED = parse_date("2026-04-01")
FIELDS = (
    text("id", "Identifies the thing.", required=True),
    day("made_on", "When it was made."),
    count("size", default="1"),
)
DAILY_SPEC = TableSpec(
    "test", "things", "Things.", FIELDS, ("id",), Partitioning("made_on"), ("id",)
)
MONTHLY_SPEC = TableSpec(
    "test", "things", "", FIELDS, ("id",), Partitioning("made_on", monthly=True)
)
UNPARTITIONED_SPEC = TableSpec("test", "things", "", FIELDS, ("id",))


def make_things_df(spark, *rows: tuple):
    return table(
        spark,
        DAILY_SPEC,
        *(dict(zip(DAILY_SPEC.columns, row, strict=True)) for row in rows),
    )


@pytest.fixture
def stored(spark, tmp_path) -> Table:
    things_table = Table(spark, str(tmp_path / "things"), DAILY_SPEC)
    things_table.replace(
        make_things_df(
            spark, ("a", MON, 1), ("b", TUE, 1), ("b", TUE, 2), ("c", None, 1)
        )
    )
    return things_table


def test_new_table_reads_seed_rows_and_persists_them_on_first_write(spark, tmp_path):
    assert to_sorted_tuples(Table(spark, str(tmp_path), DAILY_SPEC).read()) == []
    seeded_table = Table(
        spark, str(tmp_path), DAILY_SPEC, make_things_df(spark, ("a", MON, 1))
    )
    assert (seeded_table.version, to_sorted_tuples(seeded_table.read())) == (
        0,
        [("a", MON, 1)],
    )
    seeded_table.append(make_things_df(spark, ("b", TUE, 2)))
    assert to_sorted_tuples(Table(spark, str(tmp_path), DAILY_SPEC).read()) == [
        ("a", MON, 1),
        ("b", TUE, 2),
    ]


def test_write_resolves_columns_by_name_and_fills_defaults(spark, stored):
    stored.replace(make_df(spark, colour=["red"], made_on=[MON], id=["a"]))
    assert to_sorted_tuples(stored.read()) == [("a", MON, 1)]
    assert stored.read().schema["made_on"].metadata["comment"] == "When it was made."
    assert (
        json.loads(stored.folder.read_text("schema.json"))["partitioned_by"]
        == "made_on"
    )


def test_append_rejects_null_in_required_column(spark, stored):
    rows_before = to_sorted_tuples(stored.read())
    with pytest.raises(Exception, match="things.id is required"):
        stored.append(make_things_df(spark, ("d", MON, 1), (None, MON, 1)))
    assert to_sorted_tuples(stored.read()) == rows_before


@pytest.mark.parametrize("spec", [DAILY_SPEC, MONTHLY_SPEC, UNPARTITIONED_SPEC])
def test_merge_replaces_all_rows_for_key_across_partitions(spark, tmp_path, spec):
    target_table = Table(spark, str(tmp_path), spec)
    target_table.replace(
        make_things_df(
            spark, ("a", MON, 1), ("b", TUE, 1), ("b", WED, 2), ("c", None, 1)
        )
    )
    target_table.merge(
        make_things_df(spark, ("b", None, 7), ("c", WED, 8), ("d", MON, 9))
    )
    assert to_sorted_tuples(target_table.read()) == [
        ("a", MON, 1),
        ("b", None, 7),
        ("c", WED, 8),
        ("d", MON, 9),
    ]


def test_merge_rewrites_only_partitions_with_matching_keys(spark, stored):
    snapshot_df = stored.read()
    stored.merge(make_things_df(spark, ("b", TUE, 7), ("d", MON, 1)))
    replaced_files = set(snapshot_df.inputFiles()) - set(stored.read().inputFiles())
    assert {Path(file).parent.name for file in replaced_files} == {f"made_on={TUE}"}
    assert [Path(folder).name for folder in stored.superseded()] == [f"made_on={TUE}"]
    assert len(to_sorted_tuples(snapshot_df.filter("id = 'b'"))) == 2


def test_merge_rejects_duplicate_source_keys(spark, stored):
    with pytest.raises(ValueError, match="several rows for one key"):
        stored.merge(make_things_df(spark, ("a", MON, 1), ("a", MON, 2)))


def test_noop_writes_do_not_create_new_version(spark, stored):
    stored.merge(make_things_df(spark))
    stored.append_new(make_things_df(spark, ("a", WED, 5)))
    stored.delete(make_df(spark, id=["absent"]))
    stored.create()
    stored.compact()
    assert stored.version == 1


def test_append_is_applied_once_per_idempotency_key(spark, stored):
    for idempotency_key in (
        IdempotencyKey("feed", 0),
        IdempotencyKey("feed", 0),
        IdempotencyKey("feed", 1),
        IdempotencyKey("other", 0),
    ):
        Table(spark, stored.folder.path, DAILY_SPEC).append(
            make_things_df(spark, ("x", MON, 1)), idempotency_key
        )
    assert stored.read().filter("id = 'x'").count() == 3


def test_crash_before_commit_leaves_table_unchanged(spark, stored, monkeypatch):
    rows_before = to_sorted_tuples(stored.read())
    updates_df = make_things_df(spark, ("a", TUE, 5))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        crash_before_commit(patch, DAILY_SPEC)
        stored.merge(updates_df)
    reopened_table = Table(spark, stored.folder.path, DAILY_SPEC)
    assert to_sorted_tuples(reopened_table.read()) == rows_before
    reopened_table.merge(updates_df)
    assert to_sorted_tuples(reopened_table.read()) == [("a", TUE, 5), *rows_before[1:]]


def test_merge_retries_on_commit_conflict_without_losing_writes(spark, stored):
    def merge_with_concurrent_append(_target_df, source_df, _key):
        concurrent_writer = Table(spark, stored.folder.path, DAILY_SPEC)
        concurrent_writer.append(
            make_things_df(spark, ("fast", MON, 1), ("slow", TUE, 1)),
            IdempotencyKey("rival"),
        )
        return source_df

    stored.merge(make_things_df(spark, ("slow", MON, 2)), merge_with_concurrent_append)
    assert to_sorted_tuples(stored.read().filter("length(id) > 1")) == [
        ("fast", MON, 1),
        ("slow", MON, 2),
    ]


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(stored):
    def try_create(name: str, writer_id: int) -> list[int]:
        with suppress(FileExistsError):
            stored.folder.create_text(name, str(writer_id))
            return [writer_id]
        return []

    with ThreadPoolExecutor(8) as pool:
        for name in map(str, range(20)):
            (winner,) = sum(pool.map(partial(try_create, name), range(8)), [])
            assert stored.folder.read_text(name) == str(winner)


def test_single_row_change_does_not_rewrite_other_files_in_partition(
    spark, stored, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "1"})
    stored.replace(
        make_things_df(spark, *((row_id, MON, 1) for row_id in "abcdefghijkl"))
    )
    files_before = set(stored.read().inputFiles())
    superseded_before = stored.superseded()
    stored.merge(make_things_df(spark, ("b", MON, 2)))
    stored.delete(make_df(spark, id=["c"]))
    stored.compact()
    replaced_files = {
        file.removeprefix("file://")
        for file in files_before - set(stored.read().inputFiles())
    }
    assert len(replaced_files) == 2 and set(stored.superseded()) == {
        *superseded_before,
        *replaced_files,
    }
    assert to_sorted_tuples(stored.read({MON}), "id", "size") == [
        (row_id, 1 + (row_id == "b")) for row_id in "abdefghijkl"
    ]


def test_cleanup_removes_only_superseded_files_written_by_same_instance(spark, stored):
    reopened_table = Table(spark, stored.folder.path, DAILY_SPEC)
    reopened_table.merge(make_things_df(spark, ("a", MON, 2)))
    superseded_before = reopened_table.superseded()
    reopened_table.merge(make_things_df(spark, ("a", MON, 3)))
    reopened_table.remove_own_superseded()
    assert reopened_table.superseded() == superseded_before != []
    assert to_sorted_tuples(
        reopened_table.read_all_files().filter("id = 'a'"), "size"
    ) == [(1,), (3,)]


def test_read_prunes_partitions_by_date(stored):
    for days in (Days(TUE, WED), {TUE}):
        files = stored.read(days).inputFiles()
        assert {Path(file).parent.name for file in files} == {f"made_on={TUE}"}


def test_each_file_is_sorted_by_the_cluster_columns(spark, stored):
    stored.replace(
        make_things_df(
            spark,
            *((row_id, made_on, 1) for row_id in "dbca" for made_on in (TUE, MON)),
        )
    )
    files = [file.removeprefix("file://") for file in stored.read().inputFiles()]
    assert [pq.ParquetFile(file).read()["id"].to_pylist() for file in files] == [
        list("abcd")
    ] * 2


def test_compaction_merges_files_and_preserves_rows(spark, stored):
    for row_id in "xy":
        stored.append(make_things_df(spark, (row_id, MON, 1)))
    rows_before = to_sorted_tuples(stored.read())
    stored.compact(most_folders=2)
    assert to_sorted_tuples(stored.read()) == rows_before
    assert len(stored.read({MON}).inputFiles()) == 1


MIXED_TYPES_SPEC = TableSpec(
    "test",
    "mixed",
    "",
    (text("a"), text("b"), number("n"), boolean("f"), timestamp("t"), day("d")),
)
EDGE_CASE_TEXT = st.none() | st.text(st.sampled_from(" ,\"'\\\n\r\t#é予a"), max_size=6)


@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=40, max_size=80)
)
def test_csv_and_ndjson_round_trip(spark, tmp_path_factory, pairs):
    typed_row = {
        "a": "",
        "n": 0.1 + 0.2,
        "f": False,
        "t": utc_timestamp("2026-03-01 01:02:03.456789"),
        "d": MON,
    }
    edge_case_rows = [
        typed_row,
        {},
        {"a": "one\r\ntwo", "b": "\r"},
        {"a": "#", "b": " null "},
    ]
    df = table(
        spark, MIXED_TYPES_SPEC, *edge_case_rows, *({"a": a, "b": b} for a, b in pairs)
    )
    output_dir = tmp_path_factory.mktemp("files")
    text_files.write_csv(df, f"{output_dir}/csv")
    text_files.write_ndjson(df, f"{output_dir}/json")
    assert to_sorted_tuples(
        text_files.read_csv(spark, f"{output_dir}/csv", MIXED_TYPES_SPEC.schema)
    ) == to_sorted_tuples(df)
    assert to_sorted_tuples(
        text_files.read_ndjson(spark, f"{output_dir}/json", MIXED_TYPES_SPEC.schema)
    ) == to_sorted_tuples(df)
