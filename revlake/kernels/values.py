"""Conversion of Arrow arrays to Python values."""

import pyarrow as pa


def python_values(array: pa.Array) -> list:
    """Convert strings, or numbers without nulls, to a list via NumPy. Several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()
