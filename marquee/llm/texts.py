"""Texts of an Arrow column as flat byte arrays, and columns computed from them.

Most operators here look at every byte of every text. They do so in numpy over
one flat array holding many texts, a few megabytes at a time, so the work per
text is small and memory does not depend on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text looked at together; an operator may need some 70 bytes of memory for each.
SLICE_BYTES = 1 << 20
#: A byte that UTF-8 never uses; it stands between texts.
GAP = 0xFF
#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D, GAP])


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and offsets: text i is ``data[offsets[i]:offsets[i + 1]]``. Null counts as empty."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string()).cast(pa.large_binary())
    else:
        column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding at most ``most`` bytes, or one longer text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def with_gaps(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with one ``GAP`` byte after each, and where each text starts."""
    count = len(offsets) - 1
    out = np.full(int(offsets[-1] - offsets[0]) + count, GAP, np.uint8)
    body = np.ones(len(out), bool)
    body[offsets[1:] - offsets[0] + np.arange(count)] = False
    out[body] = data[offsets[0] : offsets[-1]]
    return out, offsets - offsets[0] + np.arange(count + 1)


def add_columns(
    docs: DataFrame,
    column: str,
    fields: str,
    make: Callable[[np.ndarray, np.ndarray], list],
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with columns computed from the texts in ``column``.

    ``fields`` declares the new columns as DDL. ``make`` gets the bytes of some
    texts and their offsets and returns one array per new column. New columns
    replace existing ones of the same name. No shuffle; rows keep their partition.
    """
    added = StructType.fromDDL(fields)
    names = {x.lower() for x in added.names}
    kept = [x for x in docs.columns if x.lower() not in names and (keep_text or x != column)]
    at = kept.index(column) if column in kept else len(kept)  # a text that stays is sent once, as batches can be large
    free = "_".join(["text", *docs.columns])  # longer than any name in use
    source = docs.select(*[F.col(f"`{x}`") for x in kept], *([] if column in kept else [F.col(f"`{column}`").alias(free)]))
    schema = StructType(source.schema.fields[: len(kept)] + added.fields)

    def run(batches):
        for batch in batches:
            data, offsets = flat(batch.column(at))
            for i, j in slices(offsets):
                made = [pa.array(x) if not isinstance(x, pa.Array) else x for x in make(data, offsets[i : j + 1])]
                old = [batch.column(k).slice(i, j - i) for k in range(len(kept))]
                yield pa.RecordBatch.from_arrays(old + made, names=schema.names)

    return source.mapInArrow(run, schema)


class Hashes:
    """64-bit hashes of any substrings of one flat array, each in constant time.

    A polynomial in an odd base modulo 2**64 over random byte values; prefix sums
    give a substring's value, and the inverse power moves it to position 0.
    """

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, seed: int = 0):
        base = (0x9E3779B97F4A7C15 + 2 * seed * 0x632BE59BD9B4E019) % 2**64 | 1
        power, inverse = self._powers.get(seed, (np.empty(0, np.uint64),) * 2)
        if len(power) < len(data) + 1:
            size = max(len(data) + 1, 1 << 16)
            power, inverse = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
                for b in (base, pow(base, -1, 2**64))
            )
            self._powers[seed] = power, inverse
        values = np.random.default_rng(seed + 1).integers(1, 2**63, 256, dtype=np.uint64)
        self.inverse = inverse
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in an array made by ``with_gaps``."""
    blank = BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    return edges[::2], edges[1::2]
