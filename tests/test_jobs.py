"""Test every job on typical, edge-case and empty tables, against reference SQL where available."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fairlead import plans
from fairlead.plans.statements import has_sql_query
from tests.support import (
    to_multiset,
    get_physical_plan,
    collect_records,
    run_reference_sql,
)

JOBS = plans.jobs()
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture(scope="module", params=["odd_folder", "small_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def checked_plans(spark):
    """Fail on a slow operator in any physical plan a job executes, including intermediate ones."""

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            assert not SLOW_OPERATORS.findall(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
            )
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        yield


@pytest.fixture(scope="module")
def outcomes(spark, folder, checked_plans, request):
    """Run the selected jobs concurrently, since each leaves most cores idle on small tables."""

    def run_job(name):
        result_df = JOBS[name](spark, folder)
        return result_df, collect_records(result_df)

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(outcomes, folder, empty_folder, name):
    result_df, rows = outcomes[name].result()
    assert rows or folder == empty_folder
    if has_sql_query(name):
        expected = run_reference_sql(name, folder)
        assert to_multiset(rows) == to_multiset(expected)
        assert all(list(row) == result_df.columns for row in expected)
