"""NumPy and Arrow helpers for processing ragged arrays on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    range_offsets = offsets(lengths)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], lengths
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value lengths of a string or binary array that has no nulls."""
    binary = values.cast(pa.large_binary())
    _, value_offsets, data = binary.buffers()
    value_offsets = np.frombuffer(value_offsets, dtype=np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data or b"", dtype=np.uint8)[
        value_offsets[0] : value_offsets[-1]
    ], np.diff(value_offsets)


def flatten_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened items and per-list lengths of a list array, treating null lists as empty."""
    items = pc.list_flatten(values)
    lengths = pc.list_value_length(values).fill_null(0)
    return items.to_numpy(zero_copy_only=False), lengths.to_numpy(zero_copy_only=False)


def to_list_array(
    items: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), items)


def sliding_uint64(data: bytes | np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a big-endian uint64, zero-padded past the end of the data."""
    return np.ndarray(len(data), dtype=">u8", buffer=bytes(data) + bytes(8), strides=1)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column `key`, so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][-1].as_py() != keys[0]
            ):
                yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
                pending = []
            pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
