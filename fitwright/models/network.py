"""Dense neural networks: architecture, per-batch forward and backward passes, and serialization.

MLlib's multilayer perceptron does not support ReLU, regression, sample weights or validation, so this small NumPy
implementation runs inside the tasks of :mod:`fitwright.models.training` instead.
"""

import io
import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitwright import storage
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.functions.matrices import map_vectors

# Weights are broadcast as float32 and may take up to 1 GiB, as may each of the two optimizer moments during training.
MAX_WEIGHTS = 2**28
INDICATOR_SCALE = 0.03
MAX_VALUES_PER_CHUNK = 200_000
# Each row can add new one-hot columns, so the size of an encoded batch is quadratic in its row count.
MAX_CATEGORICAL_ROWS_PER_CHUNK = 512

# Row indices into a weight matrix, or element indices into the flat weight array.
ActiveIndices = np.ndarray | slice


@dataclass(frozen=True)
class Architecture:
    """The architecture of a dense network.

    ``code_counts`` gives the cardinality of each categorical input, or 0 for a numeric input; categorical inputs are
    one-hot encoded. ``deep`` selects the inputs to the hidden layers (all by default). ``wide`` selects inputs that
    skip the hidden layers and feed the output layer directly. Classifiers apply a softmax to the output.
    """

    inputs: int
    hidden: tuple[int, ...]
    outputs: int
    classifier: bool = True
    activation: Literal["relu", "tanh"] = "relu"
    code_counts: tuple[int, ...] = ()
    deep: tuple[int, ...] = ()
    wide: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if sum((fan_in + 1) * fan_out for fan_in, fan_out in self.shapes) > MAX_WEIGHTS:
            raise ValueError(
                f"The network has over {MAX_WEIGHTS} weights; cap its vocabularies or its layers."
            )

    @cached_property
    def shapes(self) -> list[tuple[int, int]]:
        """The ``(fan_in, fan_out)`` of each layer."""
        fan_in = [int(self.widths(self.deep).sum()), *self.hidden]
        fan_in[-1] += int(self.widths(self.wide).sum()) if self.wide else 0
        return list(zip(fan_in, [*self.hidden, self.outputs]))

    def widths(self, places: tuple[int, ...]) -> np.ndarray:
        """Return the encoded width of each input indexed by ``places``, or of every input if it is empty."""
        return np.maximum(self.code_counts or np.zeros(self.inputs, int), 1)[
            list(places) or slice(None)
        ]

    @property
    def rows_at_once(self) -> int:
        """The maximum number of rows per matrix multiplication."""
        return (
            MAX_CATEGORICAL_ROWS_PER_CHUNK
            if any(self.code_counts)
            else max(1, MAX_VALUES_PER_CHUNK // self.inputs)
        )

    def expand(
        self, rows: np.ndarray, places: tuple[int, ...], compact: bool = False
    ) -> tuple[np.ndarray, ActiveIndices]:
        """Select the inputs indexed by ``places`` (all if empty) and one-hot encode the categorical ones.

        Returns the encoded matrix and the indices of its columns in the full encoding. ``compact`` drops one-hot
        columns that are zero in every row, which keeps large vocabularies cheap.
        """
        selected = list(places) or slice(None)
        if not any(self.code_counts):
            return rows[:, selected], slice(None)
        values = rows[:, selected]
        is_categorical = np.array(self.code_counts)[selected] > 0
        widths = self.widths(places)
        encoded_idx = (
            np.cumsum(widths)
            - widths
            + np.where(is_categorical, values, 0).astype(np.intp)
        )
        active_idx, column_idx = (
            np.unique(encoded_idx, return_inverse=True)
            if compact
            else (slice(None), encoded_idx)
        )
        encoded = np.zeros(
            (len(rows), len(active_idx) if compact else widths.sum()), rows.dtype
        )
        np.put_along_axis(
            encoded,
            column_idx.reshape(encoded_idx.shape),
            np.where(is_categorical, 1, values),
            axis=1,
        )
        return encoded, active_idx


@dataclass(frozen=True)
class Network:
    """A dense network with all parameters in one flat array, ordered by layer, with each layer's biases last."""

    architecture: Architecture
    weights: np.ndarray

    @classmethod
    def initial(cls, architecture: Architecture, seed: int = DEFAULT_SEED) -> "Network":
        """Create a network with Glorot-initialized weights (Glorot and Bengio, 2010) and zero biases.

        Scales are independent of vocabulary size. One-hot weights start small so rarely updated ones add little noise.
        """
        rng = np.random.default_rng(seed)
        widths = architecture.widths(architecture.deep)
        fan_sums = [sum(shape) for shape in architecture.shapes]
        fan_sums[0] -= widths.sum() - len(widths)
        layers = [
            (rng.normal(0, np.sqrt(2 / fan_sum), shape), np.zeros(shape[1]))
            for fan_sum, shape in zip(fan_sums, architecture.shapes)
        ]
        layers[0][0][
            np.flatnonzero(np.repeat(widths > 1, widths))
        ] *= INDICATOR_SCALE / np.sqrt(2 / fan_sums[0])
        return cls.of_layers(architecture, layers)

    @classmethod
    def of_layers(
        cls, architecture: Architecture, layers: list[tuple[np.ndarray, np.ndarray]]
    ) -> "Network":
        """Create a network from one weight matrix and one bias vector per layer."""
        if [matrix.shape for matrix, _ in layers] != architecture.shapes:
            raise ValueError(f"The layer sizes do not fit {architecture.shapes}.")
        return cls(
            architecture, np.concatenate([np.vstack(layer).ravel() for layer in layers])
        )

    @property
    def inputs(self) -> int:
        """The number of input features before one-hot encoding."""
        return self.architecture.inputs

    @property
    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Views of each layer's weight matrix and biases."""
        offset, layers = 0, []
        for fan_in, fan_out in self.architecture.shapes:
            block = self.weights[offset : offset + (fan_in + 1) * fan_out].reshape(
                fan_in + 1, fan_out
            )
            layers.append((block[:-1], block[-1]))
            offset += block.size
        return layers

    def with_new_head(
        self, outputs: int, classifier: bool = True, seed: int = DEFAULT_SEED
    ) -> "Network":
        """Return a network with the same hidden layers and a newly initialized output layer."""
        architecture = replace(
            self.architecture, outputs=outputs, classifier=classifier
        )
        return Network.of_layers(
            architecture,
            [*self.layers[:-1], Network.initial(architecture, seed).layers[-1]],
        )

    def forward(self, rows: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the input to each layer, followed by the network outputs."""
        return self._trace(rows)[0]

    def _trace(self, rows: np.ndarray) -> tuple[list[np.ndarray], ActiveIndices]:
        architecture, (*hidden_layers, (output_matrix, output_bias)) = (
            self.architecture,
            self.layers,
        )
        inputs, active_idx = architecture.expand(
            rows, architecture.deep, compact=bool(hidden_layers)
        )
        activations = [inputs]
        for layer_idx, (hidden_matrix, hidden_bias) in enumerate(hidden_layers):
            preactivation = (
                activations[-1]
                @ (hidden_matrix if layer_idx else hidden_matrix[active_idx])
                + hidden_bias
            )
            activations.append(
                np.maximum(preactivation, 0)
                if architecture.activation == "relu"
                else np.tanh(preactivation)
            )
        if architecture.wide:
            activations[-1] = np.hstack(
                [activations[-1], architecture.expand(rows, architecture.wide)[0]]
            )
        outputs = activations[-1] @ output_matrix + output_bias
        if architecture.classifier:
            outputs = np.exp(outputs - outputs.max(axis=1, keepdims=True))
            outputs /= outputs.sum(axis=1, keepdims=True)
        return [*activations, outputs], active_idx

    def losses(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the per-row loss: cross-entropy for classification, mean squared error for regression."""
        if self.architecture.classifier:
            return -np.log(np.maximum(outputs[np.arange(len(labels)), labels], 1e-15))
        return np.square(outputs - labels.reshape(outputs.shape)).mean(axis=1)

    def gradient(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        selection: float = 0.0,
    ) -> tuple[ActiveIndices, np.ndarray]:
        """Return the active indices into ``weights`` and the gradient of the weighted :meth:`losses` at those indices.

        First-layer rows for categories absent from the batch are omitted, so the cost of a step is independent of
        vocabulary size. ``selection`` is the strength of a group lasso penalty (Yuan and Lin, 2006), which drives all
        the weights of an input to zero together.
        """
        (*activations, delta), active_idx = self._trace(rows)
        if self.architecture.classifier:
            delta[np.arange(len(labels)), labels] -= 1
        else:
            delta = (delta - labels.reshape(delta.shape)) * (2 / delta.shape[1])
        delta *= sample_weights[:, None]
        grads = []
        for layer_idx, (matrix, _) in reversed(list(enumerate(self.layers))):
            grads = [activations[layer_idx].T @ delta, delta.sum(axis=0), *grads]
            if layer_idx:
                hidden_outputs = activations[layer_idx][
                    :, : self.architecture.hidden[layer_idx - 1]
                ]
                activation_grad = (
                    hidden_outputs > 0
                    if self.architecture.activation == "relu"
                    else 1 - hidden_outputs**2
                )
                delta = delta @ matrix[: hidden_outputs.shape[1]].T * activation_grad
        if selection:
            grads[0] += selection * self._group_directions(active_idx)
        return self._places(active_idx), np.concatenate(
            [grad.ravel() for grad in grads]
        )

    def _group_directions(self, active_idx: ActiveIndices) -> np.ndarray:
        """Return the group lasso gradient: the active first-layer rows, scaled to unit norm per input feature."""
        matrix = self.layers[0][0]
        group_ends = np.cumsum(self.architecture.widths(self.architecture.deep))
        group_ids = np.searchsorted(
            group_ends,
            np.arange(len(matrix)) if isinstance(active_idx, slice) else active_idx,
            "right",
        )
        norms = np.sqrt(
            np.bincount(group_ids, np.square(matrix[active_idx]).sum(axis=1))
        )
        return matrix[active_idx] / (norms[group_ids, None] + 1e-6).astype(matrix.dtype)

    def _places(self, active_idx: ActiveIndices) -> ActiveIndices:
        """Return the indices into ``weights`` of the active first-layer rows and all subsequent parameters."""
        if isinstance(active_idx, slice):
            return active_idx
        fan_in, fan_out = self.architecture.shapes[0]
        return np.append(
            active_idx[:, None] * fan_out + np.arange(fan_out),
            np.arange(fan_in * fan_out, len(self.weights)),
        )

    def apply(self, rows: np.ndarray, last: int = 1) -> np.ndarray:
        """Run :meth:`forward` in chunks and concatenate its final ``last`` results column-wise."""
        chunk_size = self.architecture.rows_at_once
        return np.vstack(
            [
                np.hstack(self.forward(rows[i : i + chunk_size])[-last:])
                for i in range(0, len(rows), chunk_size)
            ]
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add an ``output`` column computed from ``features``."""
        return rows.withColumn("output", map_vectors(col("features"), self.apply))

    def embed(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but also add an ``embedding`` column holding the input to the output layer."""
        embedding_dim, num_outputs = self.architecture.shapes[-1]
        embedding_and_output = map_vectors(col("features"), partial(self.apply, last=2))
        columns = {
            "embedding": F.slice("_both", 1, embedding_dim),
            "output": F.slice("_both", embedding_dim + 1, num_outputs),
        }
        return (
            rows.withColumn("_both", embedding_and_output)
            .withColumns(columns)
            .drop("_both")
        )

    def embedder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function mapping examples to their embeddings (the input to the output layer)."""
        return lambda rows: self.apply(rows, last=2)[
            :, : self.architecture.shapes[-1][0]
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the architecture and weights to ``network.npz``."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            architecture=json.dumps(asdict(self.architecture)),
            weights=self.weights,
        )
        storage.write_bytes(
            spark, storage.join(folder, "network.npz"), buffer.getvalue()
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, expected: Architecture | None = None
    ) -> "Network":
        """Load a saved network, raising an error if its layer shapes do not match its weights or ``expected``."""
        checkpoint = np.load(
            io.BytesIO(storage.read_bytes(spark, storage.join(folder, "network.npz")))
        )
        fields = json.loads(checkpoint["architecture"].item()).items()
        architecture = Architecture(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields
            }
        )
        expected_shapes = (expected or architecture).shapes
        weights = checkpoint["weights"]
        if architecture.shapes != expected_shapes or len(weights) != sum(
            (fan_in + 1) * fan_out for fan_in, fan_out in expected_shapes
        ):
            raise ValueError(
                f"The checkpoint in {folder} does not fit the layer sizes {expected_shapes}."
            )
        return cls(architecture, weights)
