import math

from fitwright.operators import joins
from fitwright.plans import evaluation
from tests.support import load, get_physical_plan, collect_sorted_rows


def test_partition_count_scales_with_log_size_and_log_is_shuffled_once(
    spark, tiny_dir, monkeypatch
):
    expected = collect_sorted_rows(evaluation.read_latest_scores(spark, tiny_dir))
    num_log_rows = len(load(tiny_dir, "prediction_log"))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", math.ceil(num_log_rows / 20))
    scores = evaluation.read_latest_scores(spark, tiny_dir)
    assert (
        collect_sorted_rows(scores) == expected and scores.rdd.getNumPartitions() == 20
    )
    expected_exchanges = (
        3  # One each for the prediction log, the labels and the counts.
    )
    plan = get_physical_plan(evaluation.binary_threshold_metrics(spark, tiny_dir))
    assert plan.count("Exchange") == expected_exchanges
