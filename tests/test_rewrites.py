"""Tests for rewriting a table without shuffling unchanged rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gatetally.operators import joins
from gatetally.storage.spec import Partitioning, TableSpec, count, day, text
from gatetally.storage.table import Table
from tests.builders import make_df, parse_date, table, to_sorted_tuples

FIELDS = text("id"), day("made_on"), count("size")
TEST_SPEC = TableSpec(
    "test", "things", "", FIELDS, ("id",), Partitioning("made_on"), ("id",)
)
FIRST = parse_date("1970-01-01")
SECOND = parse_date("1970-01-02")
EDGE_CASE_ROWS = (
    {"id": "late", "made_on": parse_date("1970-02-01")},
    {"id": "undated"},
    {"made_on": FIRST},
)


def make_two_day_df(spark, num_rows: int) -> DataFrame:
    exprs = "string(id) AS id", "date_from_unix_date(id % 2) AS made_on", "1L AS size"
    return spark.range(num_rows).selectExpr(*exprs)


def make_seeded_table(spark, base_dir, seed_df: DataFrame, files: int = 1) -> Table:
    seed_df.repartition(files).write.parquet(str(base_dir / "given"))
    return Table(
        spark,
        str(base_dir / "things"),
        TEST_SPEC,
        spark.read.parquet(str(base_dir / "given")),
    )


def get_partition_files(target: Table, partition_date) -> list[pq.ParquetFile]:
    paths = target.read({partition_date}).inputFiles()
    return [pq.ParquetFile(path.removeprefix("file://")) for path in paths]


@pytest.mark.parametrize("written", [False, True])
def test_merge_does_not_shuffle_unchanged_rows_with_new_rows(spark, tmp_path, written):
    target = make_seeded_table(spark, tmp_path, make_two_day_df(spark, 4000))
    if written:
        target.create()
    target.merge(table(spark, TEST_SPEC, {"id": "0", "made_on": FIRST, "size": 2}))
    files = get_partition_files(target, FIRST)
    assert sorted(file.metadata.num_rows for file in files) == [1, 1999]
    for file in files:
        ids = file.read()["id"].to_pylist()
        assert ids == sorted(ids)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_fragmented_partition_is_compacted_into_one_file(spark, tmp_path):
    target = make_seeded_table(spark, tmp_path, make_two_day_df(spark, 4000), files=8)
    target.create()
    assert [file.metadata.num_rows for file in get_partition_files(target, FIRST)] == [
        2000
    ]


@pytest.mark.parametrize("words", [1, 16])
def test_saturated_bloom_filter_does_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    seed_df = (
        make_two_day_df(spark, 4000)
        .union(make_two_day_df(spark, 900))
        .union(table(spark, TEST_SPEC, *EDGE_CASE_ROWS))
    )
    target, expected = make_seeded_table(spark, tmp_path, seed_df), to_sorted_tuples(
        seed_df
    )
    for step in (13, 17):
        ids = {str(number) for number in range(0, 4500, step)}
        target.merge(make_df(spark, id=ids).withColumn("made_on", lit(SECOND)))
        expected = [row for row in expected if row[0] not in ids] + [
            (i, SECOND, None) for i in ids
        ]
        assert to_sorted_tuples(target.read()) == sorted(expected, key=repr)


def test_merge_reuses_existing_file_listing(spark, tmp_path, monkeypatch):
    target = make_seeded_table(spark, tmp_path, make_two_day_df(spark, 10))
    target.create()
    rows_before = to_sorted_tuples(target.read())
    original_scan, listed_paths = target._scan, []
    monkeypatch.setattr(
        target,
        "_scan",
        lambda paths: listed_paths.extend(paths) or original_scan(paths),
    )
    target.merge(
        make_df(spark, id=["0"]),
        lambda existing_df, _source_df, _key: existing_df.drop("size"),
    )
    assert [path.split("/")[1] for path in listed_paths] == [f"made_on={FIRST}"] * 2
    assert to_sorted_tuples(target.read()) == [("0", FIRST, None), *rows_before[1:]]


def test_bloom_filter_passes_few_false_positives_to_join(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    assert 20_000 <= joins.bloom_filter_candidates(df, keys_df).count() < 20_100
    assert to_sorted_tuples(joins.bloom_semi_join(df, keys_df)) == to_sorted_tuples(
        keys_df
    )
