"""Compare each query that has reference SQL against that SQL, on sample and edge-case data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from civicline.queries.catalog import get_all_queries, has_sql, get_query_sql
from tests.awkward_data import write_edge_case_data
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()

ORDERED_QUERIES = {
    *(
        "daily_totals",
        "top_complaints",
        "borough_totals",
        "resolution_by_borough",
        "open_by_age",
    ),
    *("channel_mix", "health_30d", "anomaly_days", "recent_check_results"),
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected test cases in a thread pool, since a small query leaves most cores idle."""
    data_dirs = {
        "sample": sample,
        "awkward": write_edge_case_data(tmp_path_factory.mktemp("awkward")),
    }

    def compare_with_sql(name: str, data: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[data])
        assert_matches_sql(
            result_df,
            data_dirs[data],
            get_query_sql(name),
            ordered=name in ORDERED_QUERIES,
        )

    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case.name: pool.submit(compare_with_sql, **case.callspec.params)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.name].result()
