"""Helpers for Spark ML vectors in Arrow format: structs of ``type``, ``size``, ``indices`` and ``values``."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardflow.models.blocks import from_bytes, to_bytes

BLOCK_SCHEMA = "block binary"

_SPARSE, _DENSE = 0, 1


class Entries(NamedTuple):
    """A batch of vectors in a CSR-like layout: entry counts per vector, and the concatenated indices and values."""

    lengths: np.ndarray
    positions: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "Entries":
        vector_types, _, indices, values = vectors.flatten()
        lengths = values.value_lengths().to_numpy()
        positions = indices.flatten().to_numpy()
        if len(positions) < lengths.sum():
            sparse_idx = positions
            positions = np.arange(lengths.sum()) - np.repeat(
                np.cumsum(lengths) - lengths, lengths
            )
            positions[np.repeat(vector_types.to_numpy() == _SPARSE, lengths)] = (
                sparse_idx
            )
        return cls(lengths, positions, values.flatten().to_numpy())

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def pack_block(vectors: pa.StructArray, labels: pa.Array) -> pa.RecordBatch:
    """Serialise labelled vectors into a single ``block``, downcasting the arrays where that is lossless."""
    lengths, positions, values = Entries.of(vectors)
    positions = positions.astype(np.min_scalar_type(positions.max(initial=0)))
    with np.errstate(invalid="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.int8, np.int16, np.int32))
        downcast = next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )
    return pa.record_batch(
        {
            "block": [
                to_bytes(
                    [lengths, positions, downcast, labels.to_numpy().astype(np.int8)]
                )
            ]
        }
    )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Entries, np.ndarray]]:
    """Deserialise blocks written by :func:`pack_block`, yielding the entries and labels of each."""
    for block in (block for batch in batches for block in batch["block"]):
        lengths, positions, values, labels = from_bytes(block.as_buffer())
        yield Entries(lengths, positions.astype(np.intp), values.astype(float)), labels


def dense_vectors(values: np.ndarray) -> pa.StructArray:
    """Convert each row of a matrix to a dense vector."""
    num_rows, size = values.shape
    lists = pa.ListArray.from_arrays(np.arange(num_rows + 1) * size, values.ravel())
    return _build_vector_array(
        _DENSE,
        pa.nulls(num_rows, pa.int32()),
        pa.nulls(num_rows, pa.list_(pa.int32())),
        lists,
    )


def sparse_vectors(
    size: int, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Build one sparse vector per row from matrices of ascending ``indices`` and their ``values``, omitting zeros."""
    nonzero = values != 0
    offsets = np.r_[0, np.cumsum(nonzero.sum(axis=1))]
    lists = (
        pa.ListArray.from_arrays(offsets, arr[nonzero])
        for arr in (indices.astype(np.int32, copy=False), values)
    )
    return _build_vector_array(
        _SPARSE, pa.array(np.full(len(values), size, np.int32)), *lists
    )


def _build_vector_array(
    vector_type: int, sizes: pa.Array, indices: pa.Array, values: pa.Array
) -> pa.StructArray:
    vector_types = pa.array(np.full(len(values), vector_type, np.int8))
    return pa.StructArray.from_arrays(
        [vector_types, sizes, indices, values], ["type", "size", "indices", "values"]
    )
