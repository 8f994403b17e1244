"""Test that query results can be recomputed after executor loss."""

import pytest

from tests.compare import assert_matches_sql
from tillwise import plain_sql
from tillwise.registry import QUERIES


def lose_executor_storage(spark) -> None:
    """Simulate executor loss by unregistering all shuffle output and dropping cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["product_revenue_rank", "segment_summary", "legacy_identity_clusters"]
)
def test_result_can_be_recomputed_after_executor_loss(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    result_df.collect()
    lose_executor_storage(spark)
    assert_matches_sql(result_df, awkward_dir, plain_sql.statement(name))
