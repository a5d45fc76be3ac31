import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitwright.functions import arrays
from fitwright.functions.matrices import map_vectors, to_bytes, to_lists, to_matrix
from fitwright.functions.signals import log_spectrum, rbf_features
from tests.support import evaluate_expression


def test_softmax_handles_extreme_and_tied_logits(table):
    df = table(
        [([5000.0, 5000.0, -5000.0],), ([0.0, math.log(3), 0.0],)], "x array<double>"
    )
    first, second = evaluate_expression(df, arrays.softmax(col("x")))
    assert first == [0.5, 0.5, 0.0] and second == pytest.approx([0.2, 0.6, 0.2])
    assert evaluate_expression(df, arrays.argmax(col("x"))) == [0, 1]
    expected = [-10000 - math.log(2), math.log(0.2)]
    assert evaluate_expression(
        df, arrays.log_softmax_at(col("x"), lit(2))
    ) == pytest.approx(expected)


def test_is_valid_vector(table):
    df = table(
        [([1.0, 2.0],), ([1.0],), ([1.0, None],), ([1.0, math.nan],), (None,)],
        "x array<double>",
    )
    assert evaluate_expression(df, arrays.is_valid_vector(col("x"), 2)) == [
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("padding", "truncating", "expected"),
    [
        ("pre", "pre", [[2, 3], [0, 1], [0, 0]]),
        ("post", "post", [[1, 2], [1, 0], [0, 0]]),
        ("post", "pre", [[2, 3], [1, 0], [0, 0]]),
    ],
)
def test_pad_sequences(table, padding, truncating, expected):
    df = table([([1, 2, 3],), ([1],), ([],)], "ids array<int>")
    assert (
        evaluate_expression(
            df, arrays.pad_sequences(col("ids"), 2, padding, truncating)
        )
        == expected
    )


@pytest.mark.parametrize("shape", [(12,), (3, 4), (2, 3, 2), (3, 4, 1)])
def test_reshape_is_row_major(table, shape):
    df = table([(list(range(12)),)], "x array<int>")
    assert evaluate_expression(df, arrays.reshape_array(col("x"), shape)) == [
        np.arange(12).reshape(shape).tolist()
    ]


def test_one_hot_ignores_null_and_out_of_range_indices(table):
    df = table([(0,), (2,), (3,), (-1,), (None,)], "at int")
    assert evaluate_expression(df, arrays.one_hot(col("at"), 3)) == [
        [1, 0, 0],
        [0, 0, 1],
        *[[0, 0, 0]] * 3,
    ]


def test_map_vectors_preserves_nulls(table):
    df = table([(None,), ([1.0, 2.0],), (None,), ([3.0, 4.0],)], "x array<double>")
    doubled = map_vectors(col("x"), lambda matrix: matrix * 2)
    assert (
        evaluate_expression(df.coalesce(1), doubled)
        == evaluate_expression(df, doubled)
        == [None, [2.0, 4.0], None, [6.0, 8.0]]
    )


@pytest.mark.parametrize("encode", [to_lists, to_bytes])
def test_matrices_round_trip_through_sliced_arrow_arrays(encode):
    matrix = np.arange(12.0).reshape(4, 3)
    np.testing.assert_array_equal(to_matrix(encode(matrix)[1:3]), matrix[1:3])


def test_log_spectrum_is_shift_invariant(table):
    signal = np.sin(np.arange(40) * np.pi / 5)
    df = table([(signal.tolist(),), (np.roll(signal, 3).tolist(),)], "x array<double>")
    original, shifted = evaluate_expression(df, log_spectrum(col("x")))
    assert original == pytest.approx(shifted, abs=1e-9) and np.argmax(original) == 4


def test_rbf_features_approximate_rbf_kernel(table):
    df = table([([0.0, 0.0],), ([0.6, 0.8],)], "x array<double>")
    first, second = evaluate_expression(
        df, rbf_features(col("x"), 2, gamma=0.85, count=20001)
    )
    assert np.dot(first, second) == pytest.approx(math.exp(-0.85), abs=0.02)
