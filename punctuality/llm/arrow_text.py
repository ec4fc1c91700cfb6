"""Arrow text columns as numpy byte arrays, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punctuality.llm.tables import ROW, TEXT

SLICE_BYTES = 1 << 20


def text_of(batch: pa.RecordBatch, inside: str | None) -> pa.Array:
    """The texts of a batch of rows made by ``packed_with_text``."""
    return batch.column(ROW).field(inside) if inside else batch.column(TEXT)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of whole rows of about ``max_bytes``.

    Yields ``(first row, end row, bytes, offsets)``: row ``first + i`` holds
    ``bytes[offsets[i]:offsets[i + 1]]``. Null counts as empty. A longer row
    comes as a slice of its own.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1)
        yield first, end, raw[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end
