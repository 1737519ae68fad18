"""Remove every byte of long strings that occur more than once in a corpus.

Texts are parsed into phrases at trigger positions: those whose rolling hash is the
smallest in some window. Equal strings of full length have their trigger at the
same place, so only phrases with the same trigger need comparing, and most triggers
of varied text occur once and end there. For the others, what lies before the
trigger (the dictionary) and what follows it (the parse) is put in order, each with
the lengths neighbours share. A string is a pair of places in these two orders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.cuts import cut_texts
from marquee.llm.tables import stored
from marquee.llm.texts import Hashes, flat, slices, with_gaps

LENGTH = 200
TRIGGER = 64


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, by doubling."""
    count, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[width - span : width - span + count])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int, trigger: int) -> tuple[np.ndarray, ...]:
    """Text, trigger position, first and last start of its strings, trigger hash and content hash of each phrase.

    Every string of full length belongs to the phrase whose trigger has the smallest
    hash in it, the leftmost if several have. Positions are bytes within the text.
    """
    text, starts = with_gaps(data, offsets)
    ends = np.repeat(starts[1:] - 1, np.diff(starts))  # of the text around each byte
    where = np.flatnonzero(np.arange(len(text)) + length <= ends)
    if not len(where):
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    hashes = Hashes(text)
    at = np.arange(len(text) - trigger + 1)
    rolling = hashes.of(at, at + trigger)
    low_bits = np.uint64(2 ** len(text).bit_length() - 1)
    least = window_minimum(rolling & ~low_bits | at.astype(np.uint64), length - trigger + 1)
    spot = (least[where] & low_bits).astype(np.int64)
    new = np.flatnonzero(np.diff(spot, prepend=-1))
    spot, first, last = spot[new], where[new], where[np.append(new[1:], len(where)) - 1]
    owner = np.searchsorted(starts, spot, "right") - 1
    content = hashes.of(first, last + length) + (spot - first).astype(np.uint64)
    return owner, spot - starts[owner], first - starts[owner], last - starts[owner], rolling[spot], content


def meet(batches):
    """Phrases whose trigger occurs again; ``same``: the whole phrase does too; ``open``: it must be compared with others."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    trigger, content = table["trigger"].to_numpy(), table["content"].to_numpy()
    order = np.lexsort((content, trigger))
    trigger, content = trigger[order], content[order]
    edge = np.ones(len(order) + 1, bool)
    edge[1:-1] = trigger[1:] != trigger[:-1]
    inner = edge.copy()
    inner[1:-1] |= content[1:] != content[:-1]
    same = ~(inner[:-1] & inner[1:])
    group = np.cumsum(edge[:-1]) - 1
    several = np.bincount(group, weights=inner[:-1])[group] > 1 if len(group) else np.zeros(0, bool)
    keep = same | several
    out = table.take(pa.array(order[keep])).drop_columns(["trigger", "content"])
    out = out.append_column("trigger", pa.array(trigger[keep])).append_column("same", pa.array(same[keep]))
    yield from out.append_column("open", pa.array((several & inner[:-1])[keep])).to_batches()


def in_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of strings, and how many first bytes each shares with the one before it in that order."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    wide = max(map(len, strings), default=0) + 1
    table = np.frombuffer(b"".join(strings[i].ljust(wide, b"\0") for i in order), np.uint8).reshape(-1, wide)
    size = np.array([len(strings[i]) for i in order])
    differ = table[1:] != table[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), wide)
    return np.array(order, np.int64), np.concatenate([[0], np.minimum(shared, np.minimum(size[1:], size[:-1]))])


def repeated_strings(before: list[bytes], after: list[bytes], least: np.ndarray, most: np.ndarray, length: int) -> np.ndarray:
    """For each phrase (row) and number of bytes before the trigger (column): whether that string is in another phrase too.

    ``before`` is read backwards from the trigger. A string is equal to another if
    both parts are, so it is a pair of classes in the two orders.
    """
    count = len(before)
    flags = np.zeros((count, int(most.max()) + 1 if count else 0), bool)
    orders = [in_order(before), in_order(after)]

    def classes(side: int, size: int) -> np.ndarray:
        order, shared = orders[side]
        out = np.empty(count, np.int64)
        out[order] = np.cumsum(shared < size)
        return out

    for size in range(flags.shape[1]):
        own = np.flatnonzero((least <= size) & (size <= most))
        if len(own) > 1:
            pair = classes(0, size)[own] * (count + 1) + classes(1, length - size)[own]
            _, group, times = np.unique(pair, return_inverse=True, return_counts=True)
            flags[own, size] = times[group] > 1
    return flags


def repeated_ranges(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """``key``, start and end (bytes) of ranges that together cover all repeated strings of ``length`` bytes."""
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))

    def parse(batches):
        for batch in batches:
            data, offsets = flat(batch.column(1))
            for i, j in slices(offsets):
                owner, *places, a, b = phrases(data, offsets[i : j + 1], length, trigger)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + i)), *(pa.array(x.astype(np.int32)) for x in places),
                     pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                    names=["id", "spot", "first", "last", "trigger", "content"])

    place = f"id {kind}, spot int, first int, last int"
    parsed = texts.mapInArrow(parse, f"{place}, trigger long, content long").repartition("trigger")
    shared = stored(parsed.mapInArrow(meet, f"{place}, trigger long, same boolean, open boolean"))
    whole = shared.where("same").select("id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    def surroundings(batches):
        names = ["id", "spot", "first", "last", "trigger", "same", "before", "after"]
        for batch in batches:
            lists = batch.column(2)
            fields = lists.flatten().flatten()
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            data, offsets = flat(batch.column(1))
            spot, first, last = (f.to_numpy() for f in fields[:3])
            base = offsets[rows]
            before = [data[a:b][::-1].tobytes() for a, b in zip(base + first, base + spot)]
            after = [data[a:b].tobytes() for a, b in zip(base + spot, base + last + length)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *fields, pa.array(before, pa.binary()), pa.array(after, pa.binary())], names=names)

    wanted = shared.where("open").groupBy("id").agg(F.collect_list(F.struct("spot", "first", "last", "trigger", "same")).alias("phrases"))
    around = texts.join(wanted, "id").select("id", "text", "phrases").mapInArrow(
        surroundings, f"{place}, trigger long, same boolean, before binary, after binary").repartition("trigger")

    def compare(batches):
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        spot, first, last = (table[c].to_numpy() for c in ("spot", "first", "last"))
        flags = repeated_strings(table["before"].to_pylist(), table["after"].to_pylist(), spot - last, spot - first, length)
        flags &= ~table["same"].to_numpy()[:, None]
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1] - 1
        out = pa.table([table["id"].take(pa.array(row)), pa.array(spot[row] - high.astype(np.int32)),
                        pa.array((spot[row] - low + length).astype(np.int32))], names=["id", "start", "end"])
        yield from out.to_batches()

    partly = around.mapInArrow(compare, f"id {kind}, start int, end int")
    return whole.unionByName(partly).withColumnRenamed("id", key)


def drop_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document what is left without any byte covered by a string of ``length`` bytes that starts anywhere else too.

    Returns ``key``, n_bytes, n_removed, n_spans and ``kept``, as binary since a cut
    can fall inside a character. Strings never cross documents, overlapping repeats
    count, and all copies go, the first included. A null text counts as empty. Rows
    without a key take no part and keep their text; keys are expected to be unique.
    """
    return cut_texts(docs, repeated_ranges(docs, key, text, length), key, text)
