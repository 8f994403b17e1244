"""Run every query against the sample, edge-case and empty datasets."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from tillwise import plain_sql
from tillwise.plans.report_pack import REPORTS
from tillwise.registry import QUERIES
from tillwise.sources.store import OutputFolder

ORDERED_QUERIES = {*REPORTS, "category_margin", "segment_summary"}
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def slow_steps():
    """Map each query to the poorly scaling operators in the plans it writes or returns."""
    operators_by_query = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def spy_init(writer: DataFrameWriter, df) -> None:
        operators_by_query[
            df.sparkSession.sparkContext.getLocalProperty("query")
        ] += find_slow_operators(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", spy_init)
        yield operators_by_query


def find_slow_operators(df) -> list[str]:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return re.findall("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, slow_steps):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        spark.sparkContext.setLocalProperty("query", name)
        df = QUERIES[name](spark, data_dir)
        slow_steps[name] += find_slow_operators(df)
        return df, df.collect()

    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(
        t.callspec.params["name"] for t in tests if hasattr(t, "callspec")
    )
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_cross_joins_or_row_at_a_time_udfs(results, slow_steps, name):
    results[name].result()
    assert not slow_steps[name]


def test_detects_cross_join_in_write_plan(spark, slow_steps):
    spark.sparkContext.setLocalProperty("query", "planted")
    pairs_df = spark.range(2).crossJoin(spark.range(3).toDF("n"))
    OutputFolder(spark).save_all({"pairs": lambda: pairs_df})
    spark.sparkContext.setLocalProperty("query", None)
    assert slow_steps["planted"]
