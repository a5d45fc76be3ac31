"""Verify that job results are unchanged when executor loss discards shuffle output and cached blocks."""

from pyspark.sql import SparkSession

from fitwright.models.training import Training
from fitwright.plans import scoring, scoring_sql
from tests.support import assert_matches_sql


def simulate_executor_loss(spark: SparkSession) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_ranks_survive_executor_loss_between_planning_and_collection(
    spark, tiny_dir, as_if_large
):
    decisions = scoring.decision_rules(spark, tiny_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(decisions, tiny_dir, scoring_sql.DECISIONS_SQL)
