"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given as a row of `bits`-bit coordinates.

    Consecutive indices correspond to adjacent cells.
    """
    if bits * cells.shape[1] > 63:
        raise ValueError("a position must fit 63 bits")
    axes = cells.T.astype(np.int64)
    # From the highest bit down, rotate and reflect the lower bits into the orientation of the current sub-cube.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), dtype=np.int64)
    parity = 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            keys = keys << 1 | parity
    return keys
