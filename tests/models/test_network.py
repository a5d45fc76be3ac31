from dataclasses import replace

import numpy as np
import pytest

from fitwright.models.network import Architecture, Network

ARCHITECTURES = [
    Architecture(4, (5, 3), 3),
    Architecture(4, (), 2, classifier=False),
    Architecture(4, (5,), 2, activation="tanh", code_counts=(0, 3, 0, 3)),
    Architecture(
        4,
        (5, 3),
        1,
        classifier=False,
        code_counts=(0, 3, 0, 0),
        deep=(1, 2, 3),
        wide=(0, 1),
    ),
]


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_gradient_matches_finite_differences(architecture, random):
    network = Network(
        architecture, random.normal(size=Network.initial(architecture).weights.shape)
    )
    features = random.integers(0, 3, (6, 4)).astype(float)
    sample_weights = random.uniform(size=6)
    labels = (
        random.integers(0, 2, 6)
        if architecture.classifier
        else random.normal(size=(6, architecture.outputs))
    )

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = replace(network, weights=network.weights + delta)
        return (
            perturbed.losses(perturbed.forward(features)[-1], labels) @ sample_weights
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    (indices, values), gradient = network.gradient(
        features, labels, sample_weights
    ), np.zeros(len(numerical_gradient))
    gradient[indices] = values
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


def test_sparse_gradient_skips_categories_absent_from_batch():
    network = Network.initial(Architecture(2, (4,), 2, code_counts=(200_000, 0)))
    indices, values = network.gradient(
        np.array([[7.0, 1.0], [199_999.0, 2.0]]), np.array([0, 1]), np.ones(2), 0.01
    )
    assert len(indices) == len(values) == 3 * 4 + 4 + 5 * 2 and set(
        indices[:12] // 4
    ) == {7, 199_999, 200_000}


def test_category_codes_are_one_hot_encoded():
    architecture = Architecture(3, (), 1, code_counts=(2, 0, 3))
    features = np.array([[1.0, -7.5, 0.0]])
    assert architecture.expand(features, ())[0].tolist() == [[0, 1, -7.5, 1, 0, 0]]
    compact, active_indices = architecture.expand(features, (), compact=True)
    assert compact.tolist() == [[1, -7.5, 1]] and active_indices.tolist() == [1, 2, 3]


def test_compact_encoding_matches_dense_one_hot_outputs(random):
    categorical_network = Network.initial(
        Architecture(2, (4,), 3, code_counts=(50, 20))
    )
    dense_network = Network(Architecture(70, (4,), 3), categorical_network.weights)
    features = random.integers(0, 20, (5, 2)).astype(float)
    np.testing.assert_allclose(
        categorical_network.apply(features),
        dense_network.apply(categorical_network.architecture.expand(features, ())[0]),
    )


def test_replacing_head_preserves_hidden_layers():
    network = Network.initial(ARCHITECTURES[0])
    *hidden, head = network.with_new_head(7, seed=1).layers
    assert head[0].shape == (3, 7)
    np.testing.assert_equal(hidden, network.layers[:-1])


def test_load_rejects_checkpoint_with_mismatched_layer_sizes(spark, tmp_path):
    network = Network.initial(ARCHITECTURES[3])
    network.save(spark, str(tmp_path))
    loaded = Network.load(spark, str(tmp_path), expected=ARCHITECTURES[3])
    assert (
        loaded.architecture == network.architecture
        and (loaded.weights == network.weights).all()
    )
    with pytest.raises(ValueError, match="does not fit the layer sizes"):
        Network.load(spark, str(tmp_path), expected=ARCHITECTURES[0])
    replace(network, weights=network.weights[:-1]).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="does not fit the layer sizes"):
        Network.load(spark, str(tmp_path))


def test_rejects_network_too_large_to_broadcast():
    with pytest.raises(ValueError, match="cap its vocabularies"):
        Architecture(1, (32,), 2, code_counts=(10_000_000,))
