import pytest

from fitwright.plans import comparisons
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "variants"),
    [
        (
            comparisons.income_encoding_comparison,
            {"one_hot", "ordinal", "capped_one_hot"},
        ),
        (comparisons.sentiment_pooling_comparison, {"mean", "max", "flatten"}),
    ],
)
def test_binary_variants_reach_min_auc_and_are_ranked_on_same_rows(
    spark, data_dir, job, variants
):
    leaderboard = job(spark, data_dir).toPandas().sort_values("rank")
    assert set(leaderboard.variant) == variants and leaderboard.examples.nunique() == 1
    assert (
        leaderboard.auc.is_monotonic_decreasing
        and leaderboard.auc.is_unique
        and leaderboard.auc.min() >= 0.72
    )


def test_all_garment_networks_reach_min_accuracy(spark, data_dir):
    leaderboard = comparisons.garment_network_comparison(spark, data_dir).toPandas()
    assert set(leaderboard.variant) == {"shallow", "deep", "deep_l2"}
    assert leaderboard.accuracy.min() >= 0.78 and leaderboard.log_loss.is_unique


def test_all_pooling_methods_include_first_word_of_long_text(table, both_sizes):
    documents = table(
        [(1, ["rare"] + ["common"] * 499), (2, ["rare"]), (3, [])],
        "id int, words array<string>",
    )
    vectors = table(
        [("rare", [501.0]), ("common", [1.0])], "word string, vector array<double>"
    )
    pooled = comparisons.whole_text_poolings(
        documents, "id", vectors, width=1, stretches=2
    )
    assert collect_sorted_rows(pooled) == [
        (1, [2, 501, 3, 1]),
        (2, [501, 501, 0, 501]),
        (3, [0, 0, 0, 0]),
    ]


def test_pooling_with_small_vector_table_avoids_shuffle(table):
    documents = table(
        [(1, ["good", "other", "good"]), (2, None)], "id int, words array<string>"
    )
    vectors = table([("good", [3.0, -3.0])], "word string, vector array<double>")
    pooled = comparisons.whole_text_poolings(
        documents, "id", vectors, width=2, stretches=2
    )
    assert collect_sorted_rows(pooled) == [
        (1, [2, -2, 3, 0, 3, -3, 1.5, -1.5]),
        (2, [0] * 8),
    ]
    assert "Exchange" not in get_physical_plan(pooled)
