"""Vectorized CRC-32 for large batches of short byte strings.

Strings of equal length form the rows of a byte matrix. The rows are deduplicated, and the table-driven update
(Sarwate, 1988) then advances the registers of all rows together, one column per step.
"""

import numpy as np
import pyarrow as pa

# The reflected CRC-32 polynomial used by zlib and Spark.
POLYNOMIAL = 0xEDB88320
ALL_ONES = 0xFFFFFFFF
# Matrices wider than MAX_COLUMNS have few rows to vectorize over, so they are split into FOLDED_COLUMNS-byte chunks.
MAX_COLUMNS, FOLDED_COLUMNS = 48, 16


def span_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the unsigned CRC-32 of each non-empty span of the byte array ``data``. Spans may overlap."""
    order = np.argsort(
        lengths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
    )
    crcs = np.empty(len(order), np.uint32)
    for span_indices in np.split(
        order, np.flatnonzero(np.diff(lengths[order], prepend=0))
    )[1:]:
        matrix, row_indices = deduplicate_spans(
            data, starts[span_indices], int(lengths[span_indices[0]])
        )
        crcs[span_indices] = row_crcs(matrix)[row_indices]
    return crcs


def deduplicate_spans(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per distinct span of the given length, and the row index of each input span."""
    sliding_windows = np.ndarray(
        len(data) - length + 1, f"V{length}", data, strides=(1,)
    )
    spans = pa.Array.from_buffers(
        pa.binary(length), len(starts), [None, pa.py_buffer(sliding_windows[starts])]
    )
    encoded = spans.dictionary_encode()
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1], np.uint8, len(encoded.dictionary) * length
    )
    return distinct.reshape(-1, length), encoded.indices.to_numpy()


def row_crcs(matrix: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each row of a byte matrix."""
    if matrix.shape[1] > MAX_COLUMNS:
        return ~_chunked_crc_registers(matrix)
    return ~_update_registers(np.full(len(matrix), ALL_ONES, np.uint32), matrix)


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in matrix.T:
        registers = BYTE_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _chunked_crc_registers(matrix: np.ndarray) -> np.ndarray:
    """Compute the final CRC registers of long rows by splitting them into chunks and combining the chunks pairwise.

    This relies on CRC linearity. Leading zero bytes leave a zero register unchanged, and an all-ones initial value is
    equivalent to inverting the first four bytes. Two chunks are combined by advancing the first register by as many
    zero bytes as the second chunk is long, then XORing it with the second register.
    """
    length = matrix.shape[1]
    num_rounds = ((length - 1) // FOLDED_COLUMNS).bit_length()
    padded = np.zeros((len(matrix), FOLDED_COLUMNS << num_rounds), np.uint8)
    padded[:, -length:] = matrix
    padded[:, -length : 4 - length] ^= 0xFF
    chunks = padded.reshape(-1, FOLDED_COLUMNS)
    registers = _update_registers(np.zeros(len(chunks), np.uint32), chunks)
    zeros_table = ZEROS_TABLE
    for _ in range(num_rounds):
        registers = _advance_by_zeros(registers[::2], zeros_table) ^ registers[1::2]
        zeros_table = _advance_by_zeros(zeros_table, zeros_table)
    return registers


def _advance_by_zeros(registers: np.ndarray, zeros_table: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [row.take(registers >> 8 * i & 0xFF) for i, row in enumerate(zeros_table)]
    )


def _build_byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * POLYNOMIAL)
    return table


def _build_zeros_table() -> np.ndarray:
    """Build the lookup table that advances a register by ``FOLDED_COLUMNS`` zero bytes, one row per register byte."""
    registers = (np.arange(256) << 8 * np.arange(4)[:, None]).astype(np.uint32)
    return _update_registers(registers, np.zeros((1, FOLDED_COLUMNS), np.uint8))


BYTE_TABLE = _build_byte_table()
ZEROS_TABLE = _build_zeros_table()
