"""Verify that each query with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gatetally.audience import queries as audience
from gatetally.cli import COMMANDS
from gatetally.jobs import queries as jobs
from gatetally.quality import queries as quality
from gatetally.statements import build_statement
from tests.comparison import assert_same_rows, run_sql
from tests.dirt import write_fuzzed_tables

# Each read-only query has a reference SQL statement with the same name.
READ_ONLY_QUERIES = [
    query
    for query in COMMANDS.values()
    if query.__module__.split(".")[1] in ("sources", "plans", "reports", "quality")
    and query is not quality.order_value_percentiles
] + [audience.repeat_visitors, audience.visitor_identity_clusters]

LOAD_TIMESTAMP_COLUMNS = {
    jobs.legacy_ticket_migration: ("ingested_at",),
    jobs.partner_list_reload: ("created_at", "updated_at"),
}


@pytest.fixture(scope="module")
def folders(small_dir, tiny_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "given": small_dir,
        "dirty": write_fuzzed_tables(tiny_dir, tmp_path_factory.mktemp("dirty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Run concurrently, as one query leaves most cores idle."""

    def run_query(query, dataset: str):
        return query(spark, folders[dataset]).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    ["1::BIGINT, 0.5001::DOUBLE", "1::BIGINT, NULL::DOUBLE", "1::INTEGER, 0.5::DOUBLE"],
)
def test_assert_same_rows_detects_value_and_type_mismatches(spark, tmp_path, other):
    mismatched_result = run_sql(tmp_path, f"FROM (SELECT {other}) t(a, b)")
    with pytest.raises(AssertionError):
        assert_same_rows(spark.sql("SELECT 1L AS a, 0.5D AS b"), mismatched_result)
