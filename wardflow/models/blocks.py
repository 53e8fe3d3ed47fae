"""Serialize NumPy arrays into a single binary value to avoid per-row conversion on each pass over the data."""

import json
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_WORD_BYTES = 8


def to_bytes(arrays: Iterable[np.ndarray]) -> bytes:
    arrays = list(arrays)
    header = json.dumps([(array.dtype.str, array.shape) for array in arrays]).encode()
    parts = [
        len(header).to_bytes(_WORD_BYTES),
        header,
        *(array.tobytes() for array in arrays),
    ]
    return b"".join(
        chunk for part in parts for chunk in (part, bytes(-len(part) % _WORD_BYTES))
    )


def from_bytes(data: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialize the output of :func:`to_bytes` into zero-copy array views of ``data``."""
    data, arrays = memoryview(data), []
    end = _WORD_BYTES + int.from_bytes(bytes(data[:_WORD_BYTES]))
    for dtype, shape in json.loads(bytes(data[_WORD_BYTES:end])):
        start = end + -end % _WORD_BYTES
        arrays.append(
            np.frombuffer(data, dtype, math.prod(shape), start).reshape(shape)
        )
        end = start + arrays[-1].nbytes
    return arrays
