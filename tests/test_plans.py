"""Plan checks: no Python UDF, no un-broadcast product of two tables, filters reach the scan.

One-row aggregates are attached with a broadcast (a nested-loop join whose
build side has a single row); a product of two tables would appear as a
CartesianProduct.
"""

import inspect

import pytest

from crossrate.plans import coverage, gold, ingest, profiling, silver, snapshots
from tests.jobs import JOBS

def is_job(f) -> bool:
    """Whether ``f`` runs on (spark, root) alone."""
    given, more = (list(inspect.signature(f).parameters.values())[k] for k in (slice(2), slice(2, None)))
    return [p.name for p in given] == ["spark", "root"] and all(p.default is not p.empty for p in more)


NAMES = sorted(name for module in (ingest, silver, gold, coverage, profiling, snapshots)
               for name, f in inspect.getmembers(module, inspect.isfunction) if f.__module__ == module.__name__ and is_job(f))

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct")


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_udf_and_no_product(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, found


def test_population_filters_and_columns_reach_the_scan(spark, sf001):
    plan = JOBS["build_population"](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(titleType,movie)" in plan and "GreaterThanOrEqual(numVotes,5000)" in plan
    assert "isAdult" not in plan and "endYear" not in plan


@pytest.mark.parametrize("name", ["parse_request_log", "request_state"])
def test_responses_are_reduced_to_their_fields_before_they_are_shuffled(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()  # printed from the last step to the scan
    assert plan.rindex("Exchange") < plan.index("from_json")
