"""Compare every query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from tests.compare import REFERENCE_SQL, assert_matches_sql, find_query

# Exclude the end-to-end job on empty tables, where it is expected to fail.
CASES = [
    case
    for case in product(["sample_dir", "awkward_dir", "empty_dir"], REFERENCE_SQL)
    if case != ("empty_dir", "trip_equal_width_job")
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases four at a time, since a single small query leaves most cores idle."""

    def check_query(data_dir, query_name):
        assert_matches_sql(
            find_query(query_name)(spark, data_dir), data_dir, query_name
        )

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (dataset, query_name): pool.submit(
            check_query, request.getfixturevalue(dataset), query_name
        )
        for dataset, query_name in (
            test.callspec.params["case"] for test in module_tests
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
