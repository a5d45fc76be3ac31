from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from fitwright.operators import splits
from tests.support import get_physical_plan, collect_sorted_rows


@given(st.integers(0, 10**13))
def test_layouts_use_exact_arithmetic(count):
    expected_test_size = -(-count // 5)
    assert splits.two_way_layout(0.2)(count) == {
        "test": expected_test_size,
        "train": count - expected_test_size,
    }
    assert splits.three_way_layout(0.2)(count)["valid"] == -(
        -(count - expected_test_size) // 5
    )
    assert splits.holdout_layout(0.2)(count)["valid"] == (count + 2) // 5
    assert splits.head_rest_layout(0.715, "a", "b")(count)["a"] == 715 * count // 1000
    test_size, *fold_sizes = splits.folds(3, 0.2)(count).values()
    assert (
        test_size == expected_test_size
        and sum(fold_sizes) == count - expected_test_size
        and max(fold_sizes) - min(fold_sizes) <= 1
    )


def test_rejects_fraction_outside_unit_interval():
    with pytest.raises(ValueError, match="within 0..1"):
        splits.two_way_layout(25)(100)


@pytest.mark.parametrize("count", [0, 1, 2, 35, 30_000])
def test_random_splits_have_exact_sizes(spark, count):
    sizes = dict(
        splits.three_way_split(spark.range(count), "id")
        .groupBy("split")
        .count()
        .collect()
    )
    assert sizes == {
        name: size for name, size in splits.three_way_layout(0.2)(count).items() if size
    }


def test_kfold_is_independent_of_partitioning_and_avoids_shuffle(spark):
    df = spark.range(500)
    folds_df = splits.assign_kfold(df, "id", 3)
    assert collect_sorted_rows(folds_df) == collect_sorted_rows(
        splits.assign_kfold(df.orderBy(desc("id")).repartition(5), "id", 3)
    )
    assert collect_sorted_rows(folds_df) != collect_sorted_rows(
        splits.assign_kfold(df, "id", 3, seed=1)
    )
    assert "Exchange" not in get_physical_plan(folds_df)


def test_ordered_split_finds_boundary_with_clustered_and_extreme_keys(table):
    keys = sorted(
        [-(2**63), 2**63 - 1, *range(-50, 50), *range(10**15, 10**15 + 9000, 3)]
    )
    split_df = splits.ordered_split(
        table([(key,) for key in keys], "id long"), "id", 0.5, "head", "rest"
    )
    assert [
        key for key, name in collect_sorted_rows(split_df) if name == "head"
    ] == keys[: len(keys) // 2]


def test_bernoulli_split_is_independent_of_other_rows(spark):
    def assign_splits(count: int) -> list[tuple]:
        return collect_sorted_rows(
            spark.range(count).withColumn("split", splits.bernoulli_split_column("id"))
        )

    assert assign_splits(4000)[:100] == assign_splits(100)
    assert Counter(name for _, name in assign_splits(4000))["train"] == pytest.approx(
        3400, abs=100
    )


def test_batches_are_reshuffled_each_epoch_and_keep_partial_last_batch(
    spark, both_sizes
):
    batches_pdf = splits.shuffle_batches(
        spark.range(250), "id", batch_size=100, epochs=2
    ).toPandas()
    first_epoch, second_epoch = (
        epoch.sort_values("id") for _, epoch in batches_pdf.groupby("epoch_no")
    )
    assert (
        sorted(first_epoch.position)
        == sorted(second_epoch.position)
        == list(range(250))
    )
    assert first_epoch.position.tolist() != second_epoch.position.tolist()
    assert Counter(zip(first_epoch.batch_no, first_epoch.batch_size)) == {
        (0, 100): 100,
        (1, 100): 100,
        (2, 50): 50,
    }
