"""Vectors as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def whole_numbers(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a list column of equal lengths are usable, and floor(scale * x) of their components.

    Rows with a null or non-finite component are not usable.
    """
    if not len(column):
        return np.zeros(0, bool), np.zeros((0, 0), np.int64)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    components = flat.reshape(len(column), -1)
    usable = np.isfinite(components).all(axis=1)
    return usable, np.floor(scale * components[usable]).astype(np.int64)
