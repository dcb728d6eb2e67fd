"""Arrow batches of bounded size for functions that work on whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def bounded(batches: Iterable[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` so that the texts in ``column`` hold about ``most`` bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def list_array(values: np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """An Arrow list column from its concatenated values and each row's length."""
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of whole groups, with the row at which each group starts.

    The rows must come ordered by ``keys``, whole numbers without NULLs; what
    is held at a time is one batch and one group.
    """
    held: list[pa.RecordBatch] = []
    last = None

    def starts_of(batch: pa.RecordBatch) -> np.ndarray:
        new = np.zeros(batch.num_rows, bool)
        new[0] = True
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        if not held or len(starts_of(batch)) > 1 or tuple(batch.column(k)[0] for k in keys) != last:
            whole = pa.concat_batches([*held, batch])
            starts = starts_of(whole)
            if len(starts) > 1:
                yield whole.slice(0, starts[-1]), starts[:-1]
            held = [whole.slice(starts[-1])]
        else:
            held.append(batch)
        last = tuple(batch.column(k)[batch.num_rows - 1] for k in keys)
    if held:
        whole = pa.concat_batches(held)
        yield whole, starts_of(whole)
