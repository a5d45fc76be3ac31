"""Split texts into terms: maximal runs of ASCII letters, digits and non-ASCII characters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fitwright.llm.rows import text_or_empty
from fitwright.llm.strips import Strip, Words

# Maps A-Z to a-z, and every non-alphanumeric ASCII byte to a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def to_utf8_bytes(text: str) -> Column:
    """Convert a text column to the UTF-8 bytes that :func:`extract_terms` expects, treating null as empty."""
    return text_or_empty(text).cast("binary")


def extract_terms(texts: pa.Array) -> Words:
    """Extract the terms from non-null UTF-8 texts, lowercasing only A-Z."""
    return Strip.of_bytes(
        [text.translate(NORMALIZATION_TABLE) for text in texts.to_pylist()]
    ).words()


def dictionary_encode_terms(terms: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and the dictionary index of each occurrence."""
    offsets = np.append(terms.starts, len(terms.units)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(terms.units)]
    with_spaces = pa.Array.from_buffers(
        pa.binary(), len(terms.starts), buffers
    ).dictionary_encode()
    return (
        pc.binary_slice(with_spaces.dictionary, 0, -1).cast(pa.string()),
        with_spaces.indices.to_numpy(),
    )
