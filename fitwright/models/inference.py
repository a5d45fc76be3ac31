"""Batch inference with pretrained models over a DataFrame."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitwright import storage
from fitwright.functions.matrices import TensorSpec, map_tensors, to_matrix
from fitwright.models.network import Network

MAX_MODEL_BYTES = 2**30


@dataclass(frozen=True)
class OnnxModel:
    """An ONNX graph with one float input whose first axis is the batch. Requires ``onnxruntime`` on the executors."""

    graph: bytes
    shape: list[int]

    @classmethod
    def of(cls, graph: bytes) -> "OnnxModel":
        """Create a model from a serialized ONNX graph, reading the input shape from the graph."""
        if len(graph) > MAX_MODEL_BYTES:
            raise ValueError("The ONNX graph is too large to be held by every task.")
        return cls(graph, create_onnx_session(graph).get_inputs()[0].shape[1:])

    @property
    def inputs(self) -> int:
        """The flattened input size of one example."""
        return int(np.prod(self.shape))

    def embedder(self) -> Callable[[np.ndarray], np.ndarray]:
        """Create an inference session and return a function mapping flattened examples to the graph's first output."""
        session = create_onnx_session(self.graph)
        input_name = session.get_inputs()[0].name
        return lambda batch: session.run(
            None, {input_name: batch.astype(np.float32).reshape(-1, *self.shape)}
        )[0]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the graph to ``model.onnx``."""
        storage.write_bytes(spark, storage.join(folder, "model.onnx"), self.graph)


def batch_infer(
    df: DataFrame, model: Network | OnnxModel, input_spec: TensorSpec | None = None
) -> DataFrame:
    """Replace the input columns (``features`` by default), which must be non-null, with the model's ``embedding``.

    The model is loaded once per task. Inputs built inside a task, such as resized images, stay local to that task.
    """
    default_spec = TensorSpec(
        ("features",), model.inputs, lambda batch: to_matrix(batch["features"])
    )
    return map_tensors(df, input_spec or default_spec, "embedding", model.embedder)


def load_inference_model(spark: SparkSession, path: str) -> Network | OnnxModel:
    """Load a model from an ``.onnx`` file or a saved network directory."""
    return (
        OnnxModel.of(storage.read_bytes(spark, path))
        if path.endswith(".onnx")
        else Network.load(spark, path)
    )


def create_onnx_session(graph: bytes):
    """Create an ONNX inference session. The runtime is imported lazily because only ONNX jobs need it."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        graph, options, providers=["CPUExecutionProvider"]
    )
