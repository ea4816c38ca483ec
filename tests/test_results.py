"""Check every job that produces an exact result against its DuckDB reference query.

Each job runs on sample data with the default plans and on edge-case data with large-table plans.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.stated import REFERENCE_SQL
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql, get_query_plan
from travel_mart.operators import skew
from travel_mart.plans import incremental, loads, quality
from travel_mart.streaming import reports as live_reports

MAX_CONCURRENT_JOBS = 5


def compare(spark, export, job):
    result = job(spark, export)
    assert assert_matches_sql(result, REFERENCE_SQL[job], export) > 0
    return result


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single job leaves most cores idle."""
    export = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward":
        for name, value in LARGE_TABLE_SETTINGS.items():
            session.conf.set(name, value)
    test_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    test_params = [item.callspec.params for item in test_items]
    jobs = [
        params["job"]
        for params in test_params
        if params["comparisons"] == request.param
    ]

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {job: pool.submit(compare, session, export, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql_without_cross_joins_or_row_wise_udfs(
    comparisons, job
):
    plan = get_query_plan(comparisons[job].result())
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def test_jobs_match_reference_sql_with_key_prefiltering_enabled(
    spark, awkward, monkeypatch
):
    """Force key prefiltering, which is skipped for tiny tables and under large-table settings."""
    monkeypatch.setattr(skew, "TINY_TABLE_BYTES", 0)
    jobs = [
        loads.load_flight_bookings,
        loads.flight_merge_changes,
        quality.unmatched_airports,
        incremental.refresh_report_from_batch,
        live_reports.stream_daily_country_counts,
        live_reports.stream_season_report,
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        list(pool.map(partial(compare, spark, awkward), jobs))
