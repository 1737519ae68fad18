"""Perplexity of texts under a word model of trusted text.

An interpolated modified Kneser-Ney model over pairs of neighbouring words. The pairs
of all trusted texts are counted in tables that grow with the corpus, and joins look
up what each document needs; no count is ever sent to one place. Trusted texts fall into two
halves with a model each, and every text is scored by the model of the other half.
So no text is judged by a model that has seen it, and thresholds hold for new texts too.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import discard, flag_members, written
from marquee.llm.texts import flat, mix, slices, with_gaps, words

START = np.uint64(0x5851F42D4C957F2D)  # stands for the word before the first one
LOW_BYTES = np.array([256**k - 1 for k in range(9)], np.uint64)  # masks for the first k of eight bytes
#: All pairs of words at once take many times the space of the texts. So they are counted in up to this many parts,
#: one after the other, and looked up in up to this many. Powers of two, as every part reads the texts again.
COUNT_PARTS, LOOK_UP_PARTS = 2, 16
#: What the most frequent words add is sent to all tasks, as nearly every text has them; joins look up all others.
COMMON_WORDS = 1 << 16


def word_hashes(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words from ``first`` to ``last``, read eight bytes at a time."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))  # the eight bytes from every position on
    size = last - first
    found = mix((eight[first] & LOW_BYTES[np.minimum(size, 8)]) + mix(size.astype(np.uint64)))
    longer, done = np.flatnonzero(size > 8), 8
    while len(longer):
        more = eight[first[longer] + done] & LOW_BYTES[np.minimum(size[longer] - done, 8)]
        found[longer] = mix(found[longer] * np.uint64(3) + more)
        done += 8
        longer = longer[size[longer] > done]
    return found


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash of the word before and hash of the word itself, for every word."""
    text, starts = with_gaps(data, offsets)
    first, last = words(text)
    word = word_hashes(text, first, last)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(np.searchsorted(first, starts)))
    before = np.concatenate([[START], word[:-1]])[: len(word)]
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = START
    return owner, before, word


def keys(model: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of words, different in each model. A pair's key is (2 * that of the word before) XOR that of the word."""
    return mix(word + model.astype(np.uint64))


def count_pairs(trusted: DataFrame, part: int, parts: int) -> DataFrame:
    """model, before, word, n: how often each half of the trusted texts (``half``, ``text``) holds each pair of words.

    Only pairs whose first word's key is in the given one of ``parts``, a power of two.
    """

    def run(batches):
        for batch in batches:
            half = np.array(batch.column(0)).astype(np.int64)
            data, offsets = flat(batch.column(1))
            for i, j in slices(offsets):
                owner, before, word = word_pairs(data, offsets[i : j + 1])
                model = half[i:j][owner]
                before = keys(model, before)
                own = np.flatnonzero(before & np.uint64(parts - 1) == part)
                model, before = model[own], before[own]
                word = keys(model, word[own])
                _, at, n = np.unique(before << np.uint64(1) ^ word, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (model[at], before[at].view(np.int64), word[at].view(np.int64), n)], names=["model", "before", "word", "n"])

    found = trusted.select("half", "text").mapInArrow(run, "model long, before long, word long, n long")
    return found.groupBy("model", "before", "word").agg(F.sum("n").alias("n"))


def times(n: str) -> list[Column]:
    """How many counts are 1, 2, 3 and 4."""
    return [F.count_if(F.col(n) == k).alias(f"n{k}") for k in (1, 2, 3, 4)]


def discounts(counts: tuple) -> list[float]:
    """What to take off a count of 1, of 2 and of more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(x or 0, 1) for x in counts)
    y = n1 / (n1 + 2 * n2)
    return [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def taken(n: str, cuts: list[float]) -> Column:
    return F.when(F.col(n) == 1, cuts[0]).when(F.col(n) == 2, cuts[1]).otherwise(cuts[2])


def word_gains(trusted: DataFrame, parts: int) -> tuple[DataFrame, DataFrame, list[float], dict[int, float]]:
    """What known words add to a text's log probability, the discounts of pairs, and the log probability of an unknown word in each model.

    What discounts take from the counts after a word goes to all words by the number of
    different words that each follows, and what they take from those numbers goes to all words alike.
    So a pair that was never counted has the probability left after its first word times that of its
    second word alone. The first table has ``before``, ``total`` and ``left``, the second ``word``, ``single`` and ``unknown``.
    """
    firsts, kinds = [], []
    for part in range(parts):
        pairs = written(count_pairs(trusted, part, parts))
        firsts.append(written(pairs.groupBy("before").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), *times("n"))))
        kinds.append(written(pairs.groupBy("model", "word").agg(F.count("*").alias("kinds"))))
        discard(pairs)
    first = reduce(DataFrame.unionByName, firsts)
    cuts = discounts(first.agg(*[F.sum(f"n{k}") for k in (1, 2, 3, 4)]).first())
    left = (cuts[0] * F.col("n1") + cuts[1] * F.col("n2") + cuts[2] * (F.col("kinds") - F.col("n1") - F.col("n2"))) / F.col("total")
    first = written(first.select("before", "total", left.alias("left")))
    second = written(reduce(DataFrame.unionByName, kinds).groupBy("model", "word").agg(F.sum("kinds").alias("kinds")))
    discard(*firsts, *kinds)

    cut = taken("kinds", discounts(second.agg(*times("kinds")).first()))
    models = second.groupBy("model").agg(F.sum("kinds").alias("all"), (F.sum(cut) / F.sum("kinds") / (F.count("*") + 1)).alias("unknown"))
    models = {r["model"]: (r["all"], r["unknown"]) for r in models.collect()}  # two rows
    of = lambda k: F.when(F.col("model") == 0, models.get(0, (1, 1.0))[k]).otherwise(models.get(1, (1, 1.0))[k])
    single = written(second.select("word", ((F.col("kinds") - cut) / of(0) + of(1)).alias("single"), of(1).alias("unknown")))
    discard(second)
    return first, single, cuts, {m: float(np.log(unknown)) for m, (_, unknown) in models.items()}


def gains(pairs: DataFrame, firsts: DataFrame, seconds: DataFrame, cuts: list[float], part: int, parts: int) -> DataFrame:
    """key, ``second``, ``first``: what words of one part of the keys add as the second and as the first of a pair.

    Counted pairs have rows of their own, with what they add to that.
    """
    nothing = F.lit(0.0)
    own = lambda key: F.col(key).bitwiseAND(F.lit(parts - 1)) == part
    firsts = firsts.where(own("before"))
    more = F.log1p((F.col("n") - taken("n", cuts)) / F.col("total") / F.col("left") / F.col("single"))
    key = F.shiftleft("before", 1).bitwiseXOR(F.col("word"))
    known = pairs.join(firsts.hint("shuffle_hash"), "before").join(seconds.hint("shuffle_hash"), "word")
    return (
        seconds.where(own("word")).select(F.col("word").alias("key"), F.log(F.col("single") / F.col("unknown")).alias("second"), nothing.alias("first"))
        .unionByName(firsts.select(F.col("before").alias("key"), nothing.alias("second"), F.log("left").alias("first")))
        .unionByName(known.select(key.alias("key"), more.alias("second"), nothing.alias("first"))))


def common_gains(firsts: DataFrame, seconds: DataFrame) -> np.ndarray:
    """key, ``second``, ``first`` of the ``COMMON_WORDS`` most frequent words, by key: what each adds as the second and as the first of a pair."""
    top = firsts.orderBy(F.desc("total")).limit(COMMON_WORDS)
    found = top.join(seconds, F.col("before") == F.col("word"), "left").select(
        "before", F.coalesce(F.log(F.col("single") / F.col("unknown")), F.lit(0.0)), F.log("left")).toArrow()
    key, second, first = (found.column(k).to_numpy() for k in range(3))
    table = np.rec.fromarrays([key.view(np.uint64), second, first], names=["key", "second", "first"])
    return np.sort(table, order="key")


def places(known: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the keys are in the sorted array ``known``, and where."""
    if not len(known):
        return np.zeros(len(key), bool), np.zeros(len(key), np.int64)
    at = np.minimum(np.searchsorted(known, key), len(known) - 1)
    return known[at] == key, at


def text_sums(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """row, half, ``words``, ``common``: the number of words in each text, and what those in ``common`` add."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        known, second, first = (np.ascontiguousarray(shared.value[c]) for c in ("key", "second", "first"))
        for batch in batches:
            half = np.array(batch.column(1)).astype(np.int64)
            data, offsets = flat(batch.column(2))
            for i, j in slices(offsets):
                owner, before, word = word_pairs(data, offsets[i : j + 1])
                model, gain = 1 - half[i:j][owner], np.zeros(len(owner))
                for key, added in ((word, second), (before, first)):
                    own, at = places(known, keys(model, key))
                    gain[own] += added[at[own]]
                sums = [np.bincount(owner, minlength=j - i), np.bincount(owner, gain, j - i).astype(float)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(i, j - i) for k in (0, 1)), *map(pa.array, sums)], names=["row", "half", "words", "common"])

    return texts.select("row", "half", "text").mapInArrow(run, "row long, half long, words long, common double")


def text_terms(texts: DataFrame, part: int, parts: int, common: np.ndarray = np.empty(0, np.uint64)) -> DataFrame:
    """row, key, seconds, firsts: how often each text has a word as second and as first of a pair, and how often a pair.

    Keys are those of the other half's model; words are in one part of the keys, and so are the first words of pairs.
    Words whose keys are in the sorted array ``common`` are left out, but not their pairs.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        for batch in batches:
            row, half = (np.array(batch.column(k)).astype(np.int64) for k in (0, 1))
            data, offsets = flat(batch.column(2))
            for i, j in slices(offsets):
                owner, before, word = word_pairs(data, offsets[i : j + 1])
                model = 1 - half[i:j][owner]
                before, word = keys(model, before), keys(model, word)
                second, first = (np.flatnonzero(x & np.uint64(parts - 1) == part) for x in (word, before))
                rare, rare_first = second[~places(shared.value, word[second])[0]], first[~places(shared.value, before[first])[0]]
                key = np.concatenate([word[rare], before[rare_first], before[first] << np.uint64(1) ^ word[first]])
                as_first = np.repeat([0, 1, 0], [len(rare), len(rare_first), len(first)])
                owner = np.concatenate([owner[rare], owner[rare_first], owner[first]])
                together = mix(key + mix(owner.astype(np.uint64)))
                order = np.argsort(together)
                new = np.flatnonzero(np.diff(together[order], prepend=~together[order[:1]]))
                firsts = np.add.reduceat(as_first[order], new) if len(new) else as_first
                seconds = np.diff(np.append(new, len(key))) - firsts
                at = order[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[i:j][owner[at]]), pa.array(key[at].view(np.int64)), pa.array(seconds.astype(np.int32)),
                     pa.array(firsts.astype(np.int32))], names=["row", "key", "seconds", "firsts"])

    return texts.select("row", "half", "text").mapInArrow(run, "row long, key long, seconds int, firsts int")


def score_texts(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    quantile: float = 0.99, slack: float = 1.15, part_bytes: int = 16 << 20,
) -> DataFrame:
    """Per row: ``key``, ``lang``, ``perplexity``, the language's ``threshold`` and ``kept``.

    ``labels`` holds ``key`` and ``quality``; 1 marks trusted texts. The threshold of a language is the
    given quantile of its trusted texts' perplexities times ``slack``; languages without trusted texts,
    and rows without a language, use that of all trusted texts. Rows without any word have no
    perplexity and are not kept. Without trusted texts all others are kept. Keys may be null or repeated.
    Texts of more than ``part_bytes`` are looked up in parts, which bounds the disk needed but not the result.
    """
    marked = flag_members(docs.select(key, text, lang), labels.where("quality = 1").select(key), key, "_trusted_")
    # Rows with the same number have the same text, so counting them together leaves their mean as it is.
    # The half goes by the text: no copy of a text is in the model that scores it.
    texts = marked.select(
        F.col(key).alias("key"), F.col(lang).alias("lang"), F.col("_trusted_").alias("trusted"), F.col(text).alias("text"),
        F.xxhash64(text).alias("row"), F.pmod(F.xxhash64(text, F.lit(1)), F.lit(2)).alias("half"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1
    while parts < LOOK_UP_PARTS and parts * part_bytes < size:
        parts *= 2
    firsts, seconds, cuts, unknown = word_gains(texts.where("trusted"), min(parts, COUNT_PARTS))
    common = common_gains(firsts, seconds)
    known = np.ascontiguousarray(common["key"])
    added = F.sum(F.col("seconds") * F.col("second") + F.col("firsts") * F.col("first")).alias("gain")
    found = []
    for part in range(parts):
        table = gains(count_pairs(texts.where("trusted"), part, parts), firsts, seconds, cuts, part, parts)
        found.append(written(text_terms(texts, part, parts, known).join(table.hint("shuffle_hash"), "key").groupBy("row").agg(added)))
    discard(firsts, seconds)
    gain = reduce(DataFrame.unionByName, found).groupBy("row").agg(F.sum("gain").alias("gain"))
    base = F.when(F.col("half") == 1, unknown.get(0, 0.0)).otherwise(unknown.get(1, 0.0))
    sums = text_sums(texts, common).where("words > 0").groupBy("row", "half").agg(*[F.sum(c).alias(c) for c in ("words", "common")])
    means = sums.join(gain, "row", "left").select(
        "row", F.exp(-base - (F.col("common") + F.coalesce("gain", F.lit(0.0))) / F.col("words")).alias("perplexity"))
    scored = written(texts.select("key", "lang", "trusted", "row").join(means, "row", "left"))
    discard(*found)

    limit = (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("threshold")
    trusted = scored.where("trusted AND perplexity IS NOT NULL")
    everywhere = trusted.agg(limit).first()[0]
    by_lang = trusted.where("lang IS NOT NULL").groupBy("lang").agg(limit)
    threshold = F.coalesce("threshold", F.lit(everywhere).cast("double"))
    return scored.join(by_lang, "lang", "left").select(
        F.col("key").alias(key), F.col("lang").alias(lang), "perplexity", threshold.alias("threshold"),
        (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("kept"))
