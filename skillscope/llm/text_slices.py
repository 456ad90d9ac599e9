"""Arrow batches of texts in slices, so that what a task holds at once doesn't follow a batch's size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, size: int) -> list[pa.Array]:
    """``texts`` in order, in slices of about ``size`` bytes. A longer text is a slice of its own or ends one."""
    before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // size
    ends = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(ends, ends[1:])]
