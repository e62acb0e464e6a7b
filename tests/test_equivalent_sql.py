"""Test that each job with an equivalent SQL query returns the same schema and rows.

Query planning dominates the runtime on small tables, so the jobs run concurrently.
"""

from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.awkward_data import INDICATORS, generate_edge_case_rows
from tests.compare import assert_matches_sql
from tests.plans import find_antipatterns
from tests.tables import Tables
from warnpanel.equivalent_sql import equivalent_sql
from warnpanel.jobs import JOBS
from warnpanel.operators import joins

FIXED_TABLES = ("indicator_catalog", "logistic_terms", "forest_nodes")

pytestmark = pytest.mark.parametrize(
    "name", [name for name in JOBS if equivalent_sql(JOBS[name])]
)


def compare_selected_jobs(request, spark, data_dir: str) -> dict[str, Future]:
    """Compare selected jobs with their SQL; return futures (result or error) keyed by job name."""

    def run_and_compare(name: str) -> DataFrame:
        spark.sparkContext.setLocalProperty("job", name)
        result = JOBS[name](spark, data_dir)
        assert_matches_sql(result, JOBS[name], data_dir)
        return result

    selected = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_and_compare, name) for name in job_names}


@pytest.fixture(scope="module")
def stored_frames(spark):
    """Capture every DataFrame that is written or checkpointed, keyed by job name."""
    dfs_by_job = defaultdict(list)
    df_class = type(spark.range(0))

    def spy_on(method):
        def wrapper(df):
            dfs_by_job[spark.sparkContext.getLocalProperty("job")].append(df)
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
        patch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
        yield dfs_by_job


@pytest.fixture(scope="module")
def on_generated_data(request, spark, data_root, stored_frames):
    return compare_selected_jobs(request, spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        return compare_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    tables = Tables(tmp_path_factory.mktemp("empty"))
    for table, rows in generate_edge_case_rows().items():
        tables.add(table, rows if table in FIXED_TABLES else [], INDICATORS)
    return compare_selected_jobs(request, spark, tables.dir)


def test_matches_sql_on_generated_data_without_antipatterns(
    on_generated_data, stored_frames, name
):
    assert not find_antipatterns(
        [on_generated_data[name].result(), *stored_frames[name]]
    )


def test_matches_sql_on_edge_cases_with_lookups_over_broadcast_threshold(
    on_awkward_data, name
):
    on_awkward_data[name].result()


def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
