"""Remove passages of several sentences that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.cuts import cut_texts
from marquee.llm.texts import BLANK, Hashes, flat, mix, slices, with_gaps, words

#: A span is two consecutive sentences, or as many more as it takes to reach so many words.
LEAST_WORDS = 16
#: Bytes of text looked at together; four kinds of hashes are held for them.
SLICE = 1 << 20


def sentence_spans(data: np.ndarray, offsets: np.ndarray, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, ...]:
    """Text, first byte, end and two hashes of the shortest spans that begin and that end with each sentence.

    Those that end with a sentence cover the last ones of a passage, after which texts differ.
    A sentence ends with a line, or after . ! or ? before white space. Hashes see
    the words only, not the white space between them.
    """
    text, starts = with_gaps(data, offsets)
    first, last = words(text)
    if not len(first):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    doc = np.searchsorted(starts, first, "right") - 1
    breaks = np.concatenate([[0], np.cumsum((text == 0x0A) | (text == 0xFF))])
    stop = np.isin(text[last - 1], list(b".!?"))
    stop[:-1] |= breaks[first[1:]] > breaks[last[:-1]]
    stop[-1] = True
    ends = np.flatnonzero(stop) + 1  # in words, exclusive
    begins = np.concatenate([[0], ends[:-1]])
    each = np.arange(len(ends))
    to = np.maximum(np.searchsorted(ends, begins + least_words), each + 1)  # the last sentence of the span that begins here
    since = np.minimum(np.searchsorted(begins, ends - least_words, "right") - 1, each - 1)  # the first of the one that ends here
    pairs = np.concatenate([(each * len(ends) + to)[to < len(ends)], (since * len(ends) + each)[since >= 0]])
    since, to = np.divmod(np.unique(pairs), len(ends))
    begins, until = begins[since], ends[to]
    same = doc[begins] == doc[until - 1]
    begins, until = begins[same], until[same]
    keys = []
    for seed in (0, 1):
        word = mix(Hashes(text, seed).of(first, last))
        packed = np.ascontiguousarray(word).view(np.uint8)
        keys.append(Hashes(packed, seed + 2).of(begins * 8, until * 8))
    owner = doc[begins]
    # The white space after a span goes with it.
    following = np.minimum(np.append(first, len(text))[until], starts[owner + 1] - 1)
    return owner, first[begins] - starts[owner], following - starts[owner], *keys


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document its text without the sentences of any span that occurs earlier in the corpus.

    Returns ``key``, n_bytes, n_removed, n_spans and ``text``. Earlier means a
    smaller ``key`` or, within a document, a smaller position; the first occurrence
    stays. Spans count by their words, so other white space does not hide a copy. A
    null or empty text gives an empty one. Rows without a key keep their text.
    """

    def run(batches):
        for batch in batches:
            data, offsets = flat(batch.column(1))
            for i, j in slices(offsets, SLICE):
                owner, start, end, a, b = sentence_spans(data, offsets[i : j + 1], least_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + i)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                     pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["id", "start", "end", "a", "b"])

    kind = docs.schema[key].dataType.simpleString()
    spans = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), text).mapInArrow(run, f"id {kind}, start int, end int, a long, b long")
    place = F.struct("id", "start")
    firsts = spans.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    later = spans.join(firsts.drop("last"), ["a", "b"]).where(place != F.col("first"))
    cut = cut_texts(docs, later.select(F.col("id").alias(key), "start", "end"), key, text)
    return cut.select(key, "n_bytes", "n_removed", "n_spans", F.col("kept").cast("string").alias(text))
