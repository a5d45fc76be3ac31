import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from fitwright.functions.matrices import to_lists
from fitwright.models.shards import Shards


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(7)


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records each ``Shards.total`` call, one entry per pass over the training shards."""
    calls, original_total = [], Shards.total
    monkeypatch.setattr(
        Shards,
        "total",
        lambda shards, term: calls.append(term) or original_total(shards, term),
    )
    return calls


@pytest.fixture
def examples(spark):
    """Return a factory that builds a training DataFrame with an ``id`` column from NumPy arrays."""

    def build(
        features: np.ndarray, label: np.ndarray, **extra_columns: np.ndarray
    ) -> DataFrame:
        columns = {
            "id": np.arange(len(features)),
            "features": features,
            "label": label,
            **extra_columns,
        }
        return spark.createDataFrame(
            pa.table({name: to_lists(values) for name, values in columns.items()})
        )

    return build
