"""Find stretches of words that repeat with a period, and collapse them to one copy.

Periods of a few words are found by comparing each word with the one so many words
on. Longer ones are proposed by string synchronising sets: at scale t, positions are
selected by the least hash among the t + 1 blocks of t words that begin there, so
equal contexts of 2 t words select equal positions. Two neighbouring selected
positions with the same context lie exactly one period apart. Blocks inside a stretch
of a period up to t / 4 select nothing; smaller scales have found those stretches. Every
stretch with a period from t to 2 t - 1 that repeats at least four times holds such
a pair, so none is missed, and the work grows with the length of the text times the number of
scales.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.texts import add_columns, mix

#: A stretch counts from so many repetitions and words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: The first scale; periods below it are compared directly.
FIRST_SCALE = 8
NEVER = np.uint64(2**64 - 1)


def direct_runs(word: np.ndarray, period: int) -> np.ndarray:
    """start, length, period of the runs with this small period."""
    same = np.concatenate([[False], word[:-period] == word[period:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2] + period
    long = length >= max(LEAST_WORDS, LEAST_REPEATS * period)
    start, length = start[long], length[long]
    for smaller in range(1, period):
        if period % smaller == 0:  # a period that divides this one is the run's own
            at = start[:, None] + np.arange(period)
            own = (word[at] != word[at + smaller]).any(axis=1)
            start, length = start[own], length[own]
    return np.stack([start, length, np.full(len(start), period)], axis=1)


def matching(word: np.ndarray, low: int, high: int, step: int) -> int:
    """How many words in a row are equal, going from positions ``low`` and ``high`` by ``step``, 1 or -1."""
    done, width = 0, 64
    while True:
        if step > 0:
            b = word[high + done : high + done + width]
            a = word[low + done : low + done + len(b)]
        else:
            a = word[max(low - done - width + 1, 0) : low - done + 1][::-1]
            b = word[high - done - len(a) + 1 : high - done + 1][::-1]
        differ = np.flatnonzero(a != b)
        if len(differ):
            return done + int(differ[0])
        done, width = done + len(a), 2 * width


def extended(word: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs around proposed pairs of equal contexts, each once."""
    order = np.lexsort((at, period))
    found, last, end = [], 0, 0
    for a, p in zip(at[order].tolist(), period[order].tolist()):
        if p == last and a + p < end:  # runs of one period overlap by less than it
            continue
        start = a - matching(word, a - 1, a + p - 1, -1)
        last, end = p, a + p + matching(word, a, a + p, 1)
        if end - start >= LEAST_REPEATS * p:
            found.append((start, end - start, p))
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(word: np.ndarray, longest: int) -> np.ndarray:
    """start, length and period of every run, sorted by start, then period.

    ``word`` numbers the words of some texts, with a number of its own before,
    between and after them; ``longest`` is the most words in one text.
    """
    runs = np.concatenate([direct_runs(word, p) for p in range(1, min(FIRST_SCALE, len(word)))] or [np.zeros((0, 3), np.int64)])
    block, scale = mix(word.astype(np.uint64) + np.uint64(1)), 1
    while LEAST_REPEATS * max(scale, FIRST_SCALE) <= longest:
        context = mix(mix(block[:-scale]) + block[scale:])
        if scale >= FIRST_SCALE:
            small = runs[(runs[:, 2] <= scale // 4) & (runs[:, 1] >= scale)]
            change = np.zeros(len(block) + 1, np.int64)
            np.add.at(change, small[:, 0], 1)
            np.add.at(change, small[:, 0] + small[:, 1] - scale + 1, -1)
            rank = np.where(np.cumsum(change[:-1]) > 0, NEVER, block)
            least, width = rank, 1
            while width < scale:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            first, last = rank[: len(context)], rank[scale:]
            least = np.minimum(least[: len(context)], last)
            chosen = np.flatnonzero((least != NEVER) & ((least == first) | (least == last)))
            chosen = chosen[np.argsort(context[chosen], kind="stable")]
            gap = np.diff(chosen)
            pairs = (context[chosen[1:]] == context[chosen[:-1]]) & (gap >= scale) & (gap < 2 * scale)
            runs = np.concatenate([runs, extended(word, chosen[:-1][pairs], gap[pairs])])
        block, scale = context, 2 * scale
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    Words are stretches without ASCII white space, numbered from 0. ``runs`` lists
    the start, length and smallest period of each maximal stretch of at least six words in
    which a period occurs four times or more, by start, then period. ``collapsed`` holds
    the words, joined by one space, without those that a run repeats after its first
    period. A null or empty text has no words, no runs and an empty ``collapsed``.
    Existing columns of the new names are replaced; rows stay where they are.
    """

    def make(data, offsets):
        texts = [data[a:b].tobytes().split() for a, b in zip(offsets, offsets[1:])]
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        first = np.cumsum(size + 1) - size  # position 0 is before the first text
        numbers: dict[bytes, int] = {}
        word = np.empty(int(size.sum()) + len(texts) + 1, np.int64)
        word[0] = -1
        for i, (at, found) in enumerate(zip(first.tolist(), texts)):
            word[at : at + len(found)] = [numbers.setdefault(w, len(numbers)) for w in found]
            word[at + len(found)] = -2 - i
        runs = find_runs(word, int(size.max(initial=0)))

        change = np.zeros(len(word) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        owner = np.searchsorted(first, runs[:, 0], "right") - 1
        count = np.bincount(owner, minlength=len(texts))
        joined = [
            b" ".join(compress(found, kept[at : at + len(found)].tolist()) if n else found)
            for at, found, n in zip(first.tolist(), texts, count.tolist())
        ]
        columns = [runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]]
        items = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["start", "length", "period"])
        ends = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
        return [size, pa.ListArray.from_arrays(ends, items), pa.array(joined, pa.binary()).view(pa.string())]

    fields = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return add_columns(docs, text, fields, make, keep_text)
