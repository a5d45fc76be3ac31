"""Minimal ONNX graph builder for tests."""

import math

from fitwright.models.onnx_writer import GraphWriter


def build_flatten_graph(shape: tuple[int, ...]) -> bytes:
    """Build a serialized ONNX graph that flattens each float input of the given shape and applies ``tanh``."""
    graph = GraphWriter()
    flattened = graph.apply("Flatten", graph.input("x", "float32", ["batch", *shape]))
    return graph.finish(
        graph.apply("Tanh", flattened), "float32", ["batch", math.prod(shape)]
    )
