"""Serialize small computation graphs to ONNX without an ONNX library. Numeric tags are protobuf field numbers."""

from collections.abc import Sequence

import numpy as np

IR_VERSION, OPERATOR_SET = 8, 13
# ONNX TensorProto.DataType codes.
ELEMENT_TYPES = {"float32": 1, "int32": 6, "int64": 7, "bool": 9, "float64": 11}
INTEGER_ATTRIBUTE, INTEGERS_ATTRIBUTE = 2, 7

# The size of each dimension, or a symbolic name for a dynamic dimension.
Shape = Sequence[int | str]


class GraphWriter:
    """Builds an ONNX graph. Each method that adds a tensor returns its name for use as an operand."""

    def __init__(self) -> None:
        self._parts: list[bytes] = []

    def input(self, name: str, element_type: str, shape: Shape) -> str:
        """Declare the next graph input."""
        self._parts.append(
            _encode_field(11, _encode_value_info(name, element_type, shape))
        )
        return name

    def constant(self, value: np.ndarray | list | float) -> str:
        """Add a constant tensor as a graph initializer."""
        tensor = np.asarray(value)
        name = self._fresh_name()
        dims = b"".join(_encode_field(1, dim) for dim in tensor.shape)
        raw_data = _encode_field(
            9, tensor.astype(tensor.dtype.newbyteorder("<")).tobytes()
        )
        self._parts.append(
            _encode_field(
                5,
                dims
                + _encode_field(2, ELEMENT_TYPES[tensor.dtype.name])
                + _encode_field(8, name)
                + raw_data,
            )
        )
        return name

    def apply(
        self,
        operator: str,
        *operands: str | np.ndarray | list | float,
        **attributes: int | list[int],
    ) -> str:
        """Add a node with a single output. Operands that are not tensor names are added as constants."""
        inputs = b"".join(
            _encode_field(
                1, operand if isinstance(operand, str) else self.constant(operand)
            )
            for operand in operands
        )
        encoded_attrs = b"".join(
            _encode_field(5, _encode_attribute(*attr)) for attr in attributes.items()
        )
        name = self._fresh_name()
        self._parts.append(
            _encode_field(
                1,
                inputs
                + _encode_field(2, name)
                + _encode_field(4, operator)
                + encoded_attrs,
            )
        )
        return name

    def finish(self, output: str, element_type: str, shape: Shape) -> bytes:
        """Return the serialized ONNX model with ``output`` as the graph output."""
        graph = b"".join(
            [
                *self._parts,
                _encode_field(2, "graph"),
                _encode_field(12, _encode_value_info(output, element_type, shape)),
            ]
        )
        return (
            _encode_field(1, IR_VERSION)
            + _encode_field(7, graph)
            + _encode_field(8, _encode_field(2, OPERATOR_SET))
        )

    def _fresh_name(self) -> str:
        return f"tensor_{len(self._parts)}"


def _encode_value_info(name: str, element_type: str, shape: Shape) -> bytes:
    dims = b"".join(
        _encode_field(1, _encode_field(2 if isinstance(dim, str) else 1, dim))
        for dim in shape
    )
    return _encode_field(1, name) + _encode_field(
        2,
        _encode_field(
            1, _encode_field(1, ELEMENT_TYPES[element_type]) + _encode_field(2, dims)
        ),
    )


def _encode_attribute(name: str, value: int | list[int]) -> bytes:
    if isinstance(value, int):
        return (
            _encode_field(1, name)
            + _encode_field(3, value)
            + _encode_field(20, INTEGER_ATTRIBUTE)
        )
    return (
        _encode_field(1, name)
        + b"".join(_encode_field(8, item) for item in value)
        + _encode_field(20, INTEGERS_ATTRIBUTE)
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value % 2**64)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
