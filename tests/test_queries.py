"""Test every catalog query against its equivalent SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest

from curbline.plans.catalog import QUERIES, equivalent_sql
from tests.support import assert_matches_sql, get_physical_plan

ORDERED_QUERIES = {
    "daily_report",
    "weekday_profile",
    "yearly_trip_totals",
    "calendar_histogram",
    "calendar_histogram_preview",
}
CASES = [
    (name, data_fixture)
    for data_fixture in ("sample_dir", "awkward_dir", "empty_dir")
    for name in QUERIES
    if equivalent_sql(name) or data_fixture == "empty_dir"
]


def check(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result),
    )
    if expected_sql := equivalent_sql(name):
        assert_matches_sql(
            result, data_dir, expected_sql, ordered=name in ORDERED_QUERIES
        )
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases in a thread pool and yield their futures, keyed by case.

    A single small query leaves most cores idle, and concurrent queries must not interfere with each other.
    """
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.function is test_query
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for name, data_fixture in selected_cases:
        with suppress(pytest.skip.Exception):
            futures[name, data_fixture] = pool.submit(
                check, spark, name, request.getfixturevalue(data_fixture)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(request, checks, case):
    request.getfixturevalue(case[1])
    checks[case].result()


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parent.parent / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented_queries == list(QUERIES)
