"""Run every job on each test dataset and compare the result with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import (
    assert_matches_sql,
    physical_plan,
    planning_as_if_large,
    plans_of_all_steps,
)
from waybook.jobs import JOBS, load_reference_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(plan: str) -> None:
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan
    ] == [], plan


def check(spark, job, source) -> None:
    result_df = job(spark, source)
    assert_scalable(physical_plan(result_df))
    if load_reference_sql(job):
        assert_matches_sql(job, result_df, source)
    else:
        has_input = not spark.read.parquet(f"{source}/shipments.parquet").isEmpty()
        assert bool(result_df.collect()) == has_input


@pytest.fixture(scope="module", params=["sample", "odd", "odd as if large", "empty"])
def checks(request, spark):
    """Check the selected jobs concurrently, as small jobs mostly wait. Return futures by name."""
    dataset, _, simulate_large = request.param.partition(" ")
    source = request.getfixturevalue(dataset)
    callspecs = [
        item.callspec for item in request.session.items if "checks" in item.fixturenames
    ]
    names = [
        spec.params["name"]
        for spec in callspecs
        if spec.params["checks"] == request.param
    ]
    with planning_as_if_large(spark) if simulate_large else nullcontext():
        with plans_of_all_steps() as plans, ThreadPoolExecutor(6) as pool:
            futures = {
                name: pool.submit(check, spark, JOBS[name], source) for name in names
            }
    for plan in plans:
        assert_scalable(plan)
    return futures


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()
