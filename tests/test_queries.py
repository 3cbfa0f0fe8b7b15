"""Compare each query with its DuckDB reference SQL on shared, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickledger.plans.sequences import MIN_SLICE_ROWS_SETTING
from clickledger.queries.expected import list_queries_with_sql
from tests.odd_tables import (
    generate_chained_hits,
    generate_edge_case_tables,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir

# Force hot-key slicing, disable automatic broadcast joins and use a non-default session time zone.
CLUSTER_LIKE_CONFIG = {
    MIN_SLICE_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons concurrently, since small Spark jobs spend most of their time waiting."""
    cluster_like_spark = spark.newSession()
    for key, value in CLUSTER_LIKE_CONFIG.items():
        cluster_like_spark.conf.set(key, value)
    edge_cases = generate_edge_case_tables()
    inputs = {
        "shared": (spark, get_data_dir("sf0.01")),
        "odd": (
            cluster_like_spark,
            write_tables(edge_cases, tmp_path_factory.mktemp("odd")),
        ),
        "chained": (
            spark,
            write_tables(
                {"hits": generate_chained_hits()}, tmp_path_factory.mktemp("chained")
            ),
        ),
        "empty": (
            spark,
            write_tables(
                {name: edge_cases[name][:0] for name in edge_cases},
                tmp_path_factory.mktemp("empty"),
            ),
        ),
    }

    def compare(tables: str, name: str) -> None:
        session, data_dir = inputs[tables]
        assert_matches_sql(session, name, data_dir)

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_queries_with_sql())
@pytest.mark.parametrize("tables", ["shared", "odd", "empty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "name", ["stitch_visitors", "cross_device_revenue", "keyword_spelling_groups"]
)
@pytest.mark.parametrize("tables", ["chained"])
def test_links_are_resolved_transitively(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "other", [[("a", 1.001)], [("b", 1.0)], [("a", None)], [("a", 1.0)] * 2, []]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
