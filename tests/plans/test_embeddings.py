import math

import numpy as np

from fitwright.models.network import Architecture, Network
from fitwright.plans import embeddings
from tests.support import assert_clusters_converged, load, collect_sorted_rows


def test_kmeans_distances_are_measured_to_cluster_centroids(spark, data_dir):
    clustered = (
        embeddings.kmeans_embeddings(spark, data_dir)
        .toPandas()
        .merge(load(data_dir, "embeddings"))
    )
    distances = assert_clusters_converged(
        np.stack(clustered.embedding).astype(float), clustered.cluster_id.values, 5
    )
    np.testing.assert_allclose(clustered.distance, distances, atol=1e-9)


def test_inference_returns_nulls_for_invalid_embeddings(spark, table, tmp_path):
    vectors = [[0.5, -1.0], None, [1.0], [1.0, None], [math.inf, 0.0]]
    table(enumerate(vectors), "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    network = Network.initial(Architecture(2, (3,), 2, activation="tanh"))
    network.save(spark, str(tmp_path / "model"))
    (_, features, score), *invalid_rows = collect_sorted_rows(
        embeddings.frozen_model_inference(spark, str(tmp_path), str(tmp_path / "model"))
    )
    (hidden_weights, _), (head_weights, _) = network.layers
    np.testing.assert_allclose(features, np.tanh(vectors[0] @ hidden_weights))
    np.testing.assert_allclose(
        score, 1 / (1 + np.exp(features @ (head_weights[:, 0] - head_weights[:, 1])))
    )
    assert invalid_rows == [(vec_id, None, None) for vec_id in range(1, 5)]
