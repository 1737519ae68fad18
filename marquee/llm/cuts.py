"""Cut byte ranges out of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import flat


def cut_texts(docs: DataFrame, cuts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes, n_removed, n_spans and ``kept``, the bytes that no range covers.

    ``cuts`` holds ``key``, ``start`` and ``end`` (exclusive) in bytes; ranges may
    overlap, and each maximal run of removed bytes counts as one span. A null text
    counts as empty. A row without a key keeps its whole text.
    """
    ranges = cuts.groupBy(key).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))  # at most as many as its text has bytes
    source = docs.select(key, text).join(ranges, key, "left").select(key, text, "ranges")

    def run(batches):
        for batch in batches:
            data, offsets = flat(batch.column(1))
            data = data[offsets[0] : offsets[-1]]
            starts = offsets - offsets[0]
            lists = batch.column(2)
            bounds = lists.flatten()
            count = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            base = np.repeat(starts[:-1], count)
            change = np.zeros(len(data) + 1, np.int64)
            if len(base):
                change += np.bincount(base + bounds.field(0).to_numpy(), minlength=len(change))
                change -= np.bincount(base + bounds.field(1).to_numpy(), minlength=len(change))
            gone = np.cumsum(change)[:-1] > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = starts[:-1][np.diff(starts) > 0]
            begins[inner] = gone[inner]
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[starts])
            removed = sums(gone)
            ends = np.concatenate([[0], np.cumsum(np.diff(starts) - removed)])
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(count), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[~gone]))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), pa.array(removed), pa.array(sums(begins)), kept.cast(pa.binary())],
                names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
