"""Arrow columns as numpy arrays, without copying the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def parts(batches, rows: int = 500):
    """Batches in parts of so many rows, so that what is made from them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins (one more than rows).

    A null row is empty.
    """
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def spans(offsets: np.ndarray, limit: int, overlap: int = 0) -> list[tuple[int, int]]:
    """Cut the bytes of a column into stretches of about `limit` bytes.

    They end where a row ends. Only a longer row is cut itself, into stretches
    that overlap.
    """
    out, i, n = [], 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1
        if j > i:
            out.append((int(offsets[i]), int(offsets[j])))
            i = j
            continue
        lo, hi = int(offsets[i]), int(offsets[i + 1])
        out += [(max(lo, s - overlap), min(hi, s + limit)) for s in range(lo, hi, limit)]
        i += 1
    return out
