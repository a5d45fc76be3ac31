"""Helpers for comparing job results with reference SQL, plus NumPy metrics for model quality tests."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

# Allow a difference of one in the sixth decimal place, since a floating-point sum may round either way.
TOLERANCE = 1.1e-6


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def load_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def derive_data_dir(data_dir: str, folder: Path, **table_queries: str) -> str:
    """Run each query against ``data_dir``, write the results as tables in ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, sql in table_queries.items():
        pq.write_table(run_sql(data_dir, sql), folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate_expression(df: DataFrame, expression: Column) -> list:
    """Evaluate an expression on each row of a local DataFrame and return the values in row order."""
    return [row[0] for row in df.select(expression).collect()]


def collect_model_outputs(model, df: DataFrame) -> np.ndarray:
    """Return the model's outputs for ``df``, ordered by ``id``."""
    return np.array(
        [output for _, output in collect_sorted_rows(model.predict(df), "id", "output")]
    )


def read_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the total number of rows output by the Parquet scans of an already collected DataFrame."""
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
    return total


def pairwise_roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def accuracy(predictions: pd.DataFrame) -> float:
    return float((predictions.label == predictions.predicted).mean())


def assert_class_probabilities(predictions: pd.DataFrame, num_classes: int) -> None:
    probabilities = np.stack(predictions.probabilities)
    assert probabilities.shape[1] == num_classes and (probabilities >= 0).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == predictions.predicted).all()


def assert_binary_scores(predictions: pd.DataFrame) -> None:
    assert predictions.score.between(0, 1).all()
    assert (predictions.predicted == (predictions.score > 0.5)).all()


def assert_clusters_converged(
    points: np.ndarray, assignments: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Assert that no cluster is empty and at least 98% of points are assigned to their nearest centroid.

    Return each point's squared distance to its assigned centroid.
    """
    assert set(assignments) == set(range(num_clusters))
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.98
    return squared_distances[np.arange(len(points)), assignments]


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _assert_same_values(actual: pa.Array, expected: pa.Array, column_name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {column_name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {column_name}"
        return _assert_same_values(actual.flatten(), expected.flatten(), column_name)
    assert (
        actual.type == expected.type
    ), f"{column_name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        actual_values = actual.drop_null().to_numpy()
        expected_values = expected.drop_null().to_numpy()
        return np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=1e-9,
            atol=TOLERANCE,
            err_msg=column_name,
        )
    mismatch_mask = pc.not_equal(actual, expected)
    assert (
        actual.filter(mismatch_mask)[:5].to_pylist()
        == expected.filter(mismatch_mask)[:5].to_pylist()
    ), column_name
