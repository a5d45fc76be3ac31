"""Fixed feature maps for vector columns: random Fourier features and signal spectra."""

import numpy as np
from pyspark.sql import Column

from fitwright.functions.draws import DEFAULT_SEED
from fitwright.functions.matrices import map_vectors


def rbf_features(
    vector: Column, width: int, gamma: float, count: int = 100, seed: int = DEFAULT_SEED
) -> Column:
    """Compute random Fourier features, whose dot products approximate ``exp(-gamma * squared distance)``.

    See Rahimi and Recht (2007). Features come in pairs that share a frequency and differ in phase by 90 degrees.
    Each is still a standard random feature, but the noise from the random phase cancels within a pair (Sutherland
    and Schneider, 2015).
    """
    rng = np.random.default_rng(seed)
    num_pairs = (count + 1) // 2
    frequencies = rng.normal(0, np.sqrt(2 * gamma), (width, num_pairs)).repeat(
        2, axis=1
    )[:, :count]
    phase_cycles = (
        rng.uniform(0, 1, num_pairs).repeat(2)[:count] + np.arange(count) % 2 / 4
    )
    phases = 2 * np.pi * (phase_cycles % 1)
    return map_vectors(
        vector,
        lambda matrix: np.sqrt(2 / count) * np.cos(matrix @ frequencies + phases),
    )


def log_spectrum(signal: Column) -> Column:
    """Compute ``ln(1 + amplitude)`` for each of the ``length // 2 + 1`` frequency bins of a signal.

    The result is invariant to circular shifts of the signal, like the pooled output of a convolution.
    """
    return map_vectors(signal, lambda matrix: np.log1p(np.abs(np.fft.rfft(matrix))))
