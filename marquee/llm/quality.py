"""Quality rules: text measures, and how much a text resembles trusted ones.

Two multinomials over hashed 4-byte grams are counted: one over all texts, one
over trusted texts. A text's score is its mean log-likelihood ratio between them.
Prose scores near zero whatever its language, as it makes up both; shouting,
symbol noise and tables are rare among trusted texts and score far below.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import flag_members
from marquee.llm.texts import BLANK, Hashes, add_columns, flat, mix, slices, with_gaps, words

BUCKETS = 1 << 14
LEAST_SCORE = -0.5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeats(key: np.ndarray) -> np.ndarray:
    """For each key, whether an equal one comes before it."""
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    return again


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    text, starts = with_gaps(data, offsets)
    count, starts = len(starts) - 1, starts[:-1]
    hashes = Hashes(text)
    owner = lambda at: np.searchsorted(starts, at, "right") - 1
    per_text = lambda flags: np.add.reduceat(flags.astype(np.int64), starts) if count else np.zeros(0, np.int64)
    inside = ~BLANK[text]

    first, last = words(text)
    doc = owner(first)
    word = hashes.of(first, last)
    same = doc[:-2] == doc[2:] if len(doc) > 2 else np.zeros(0, bool)
    windows = np.flatnonzero(same)
    a, b, c = word[windows], word[windows + 1], word[windows + 2]
    key = mix(mix(mix(a + doc[windows].astype(np.uint64)) + b) + c)
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    repeated = windows[size[group] > 1]
    covered = np.zeros(len(first), bool)
    for k in range(3):
        covered[repeated + k] = True

    ends = np.flatnonzero((text == 0x0A) | (text == 0xFF))
    begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    filled = np.concatenate([[0], np.cumsum(inside)])
    lines = filled[ends] > filled[begins]
    begins, ends = begins[lines], ends[lines]
    line_doc = owner(begins)
    again = repeats(mix(hashes.of(begins, ends) + line_doc.astype(np.uint64)))
    return [
        np.bincount(doc, minlength=count),
        per_text(inside & ((text & 0xC0) != 0x80)),
        per_text(SYMBOLS[text]),
        np.bincount(line_doc[again], minlength=count),
        np.bincount(doc[covered], minlength=count),
    ]


def grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the 4-byte gram that starts at each byte but the last three, and whether it stays out of the next text."""
    wide = data.astype(np.uint32)
    value = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    apart = np.ones(len(data), bool)
    for back in (1, 2, 3):
        apart[np.maximum(starts[1:] - back, 0)] = False
    return (value * np.uint32(2654435769)) >> np.uint32(32 - 14), apart[:-3]


def count_grams(docs: DataFrame, text: str, trusted: str) -> np.ndarray:
    """Two rows of bucket counts: over all texts, and over those where ``trusted`` holds."""

    def run(batches):
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            data, offsets = flat(batch.column(0))
            chosen = np.array(batch.column(1), bool)
            for i, j in slices(offsets):
                part, starts = with_gaps(data, offsets[i : j + 1])
                if len(part) < 4:
                    continue
                found, apart = grams(part, starts)
                own = np.repeat(chosen[i:j], np.diff(starts))[: len(found)] & apart
                totals[0] += np.bincount(found[apart], minlength=BUCKETS)
                totals[1] += np.bincount(found[own], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(t[seen]) for t in totals)], names=["bucket", "raw", "target"])

    counts = docs.select(F.col(text), F.col(trusted)).mapInArrow(run, "bucket long, raw long, target long")
    out = np.zeros((2, BUCKETS), np.int64)
    for bucket, raw, target in counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():  # at most BUCKETS rows
        out[:, bucket] = raw, target
    return out


def apply_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    least_score: float = LEAST_SCORE, keep_text: bool = True,
) -> DataFrame:
    """``docs`` with text measures, ``base_failed``, ``score`` and ``kept``.

    ``labels`` holds ``key`` and ``quality``; 1 marks trusted texts. A text fails
    the base rules with fewer than 50 words, or if more than half of its words lie
    in repeated three-word windows. It is kept if it passes them and scores at
    least ``least_score``. A null text has no words and fails. Without trusted
    texts every score is 0. Existing columns of the same names are replaced.
    """
    trusted = labels.where("quality = 1").select(key)
    raw, target = count_grams(flag_members(docs.select(key, text), trusted, key, "_trusted_"), text, "_trusted_")
    share = lambda counts: np.log((counts + 0.5) / (counts.sum() + 0.5 * BUCKETS))
    weight = share(target) - share(raw) if target.any() else np.zeros(BUCKETS)

    def make(data, offsets):
        part, starts = with_gaps(data, offsets)
        values = np.zeros(len(part))
        if len(part) >= 4:
            found, apart = grams(part, starts)
            values[:-3] = weight[found] * apart
        sums = np.add.reduceat(values, starts[:-1])
        return [*measure(data, offsets), sums / np.diff(starts)]

    found = add_columns(docs, text, f"{MEASURES}, score double", make, keep_text)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
