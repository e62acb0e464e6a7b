"""Conversion of Arrow batches to NumPy matrices for executor-side code."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix; nulls become NaN."""
    elements = pc.list_flatten(arrays).cast(pa.float64())
    return elements.to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
