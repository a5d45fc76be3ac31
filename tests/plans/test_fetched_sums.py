"""The census networks have many weights, so the driver must not collect a separate weight update from every shard."""

import pytest

from fitwright.models.training import Training
from fitwright.plans import income

ONE_EPOCH = Training(epochs=1)


@pytest.fixture
def fetched(spark, monkeypatch) -> list[int]:
    """Record the number of partial sums collected to the driver in each pass."""
    counts, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect

    def counting_collect(df) -> list:
        rows = original_collect(df)
        if "mask" in df.columns:
            counts.append(len(rows))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", counting_collect)
    return counts


def test_weighted_network_collects_one_sum_per_pass(spark, data_dir, fetched):
    income.income_weighted_network(spark, data_dir, training=ONE_EPOCH)
    assert set(fetched) == {1}


def test_one_hot_network_collects_one_sum_per_pass(spark, data_dir, fetched):
    income.income_onehot_network(spark, data_dir, training=ONE_EPOCH)
    assert set(fetched) == {1}
