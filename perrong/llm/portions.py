"""Handing the texts of Arrow batches to a task in portions of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in turn, about ``size`` bytes of the column ``text`` at a time; longer texts alone."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        portion, start = np.cumsum(length, dtype=np.int64) // size, 0
        for end in [*np.flatnonzero(np.diff(portion)) + 1, len(length)]:
            yield batch.slice(start, end - start)
            start = end


cloudpickle.register_pickle_by_value(sys.modules[__name__])
