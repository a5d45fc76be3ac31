import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr, lit

from fitwright.models.estimators import NotConvergedError
from fitwright.models.linear import fit_logistic
from fitwright.models.sparse import (
    IndicatorEncoder,
    SparseLogistic,
    fit_sparse_logistic,
)
from tests.support import collect_model_outputs, collect_sorted_rows

SPARSE_SCHEMA = (
    "id long, slots array<int>, entries array<double>, label int, weight double"
)


def test_one_hot_encodes_feature_crosses_and_ignores_unseen_values(
    spark, table, tmp_path
):
    schema = "id int, a string, b string, x double"
    train_df = table(
        [(0, "p,q", "r", 1.0), (1, "p", "q,r", 3.0), (2, None, "r", None)], schema
    )
    IndicatorEncoder.fit(train_df, [("b",), ("a", "b")], ["x"]).save(
        spark, str(tmp_path)
    )
    encoder = IndicatorEncoder.load(spark, str(tmp_path))
    encoded_df = encoder.transform(
        train_df.union(table([(3, "p", "r", float("inf"))], schema)).toDF(
            "id", "A", "B", "X"
        )
    )
    expected = [
        (0, [1, 4, 5], [1, 1, -1]),
        (1, [0, 3, 5], [1, 1, 1]),
        (2, [1, 2], [1, 1]),
        (3, [1], [1]),
    ]
    assert encoder.width == 6 and collect_sorted_rows(encoded_df) == expected


def test_sparse_fit_matches_dense_fit_on_narrow_table(
    spark, table, examples, random, tmp_path
):
    dense = np.column_stack(
        [np.eye(4)[random.integers(3, size=300)], random.normal(size=300)]
    )
    labels = (dense @ [2, 0, -1, 0, 1] + random.logistic(size=300) > 0) * 1
    weights = random.uniform(0, 5, 300)
    dense[0] = 0
    sparse_vectors = [
        (np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in dense
    ]
    sparse_df = table(
        [(idx, *sparse_vectors[idx], labels[idx], weights[idx]) for idx in range(300)],
        SPARSE_SCHEMA,
    )
    fit_sparse_logistic(sparse_df, "id", 5, penalty=0.01, tolerance=1e-12).save(
        spark, str(tmp_path)
    )
    model = SparseLogistic.load(spark, str(tmp_path))
    dense_df = examples(dense, labels, weight=weights)
    expected = fit_logistic(dense_df, "id", 5, penalty=0.01, tolerance=1e-12)
    np.testing.assert_allclose(model.coefficients, expected.coefficients[0], atol=1e-4)
    np.testing.assert_allclose(
        collect_model_outputs(model, sparse_df),
        collect_model_outputs(expected, dense_df),
        atol=1e-5,
    )
    with pytest.raises(NotConvergedError):
        fit_sparse_logistic(sparse_df, "id", 5, max_passes=1)


def test_weighted_fit_converges_with_a_million_one_hot_features(spark):
    num_rows, penalty = 250_000, 1e-5
    df = spark.range(num_rows).select(
        "id",
        expr(
            "transform(sequence(0, 3), at -> int(4 * id + at)) || array(int(1000000 + id % 2))"
        ).alias("slots"),
        array_repeat(lit(1.0), 5).alias("entries"),
        (col("id") % 6 == 0).cast("int").alias("label"),
        (col("id") % 7).alias("weight"),
    )
    model = fit_sparse_logistic(df, "id", 1_000_002, penalty)
    ids = np.arange(num_rows)
    row_coefficients = model.coefficients[:-2].reshape(num_rows, 4)
    scores = 1 / (
        1
        + np.exp(
            -model.intercept
            - row_coefficients.sum(axis=1)
            - model.coefficients[-2:][ids % 2]
        )
    )
    optimal_coefficients = (
        ids % 7 / (ids % 7).sum() * ((ids % 6 == 0) - scores) / penalty
    )
    assert (
        np.abs(row_coefficients - optimal_coefficients[:, None]).max()
        < 0.005
        < 0.1
        < row_coefficients.max()
    )
    assert model.predict(df).agg(F.sum(col("output")[1])).first()[0] == pytest.approx(
        scores.sum()
    )
