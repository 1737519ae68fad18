"""Byte-level BPE encoding and decoding with a given vocabulary.

A piece of text is encoded from the longest vocabulary entries that an
Aho-Corasick automaton finds at each position. Two neighbouring tokens are
compatible if merging their joined bytes gives back just these two; a sequence
whose neighbours are all compatible is the one that merging by rank yields. Where
no entry fits, the search goes back one token, and no position is tried twice, so
the time is linear in the piece's length however long it is.
"""

from __future__ import annotations

import base64
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.texts import add_columns

#: The white space of the Unicode standard; Python's own set has four separators more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, then runs of letters, numbers or other signs with one leading space, then white space.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Words kept with their tokens in each worker; when full, the store starts anew.
MOST_WORDS = 400_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank in each line."""
    rows = spark.read.text(path).collect()  # a vocabulary: bounded, and it never grows with the texts
    return {base64.b64decode(token): int(rank) for token, rank in (r[0].split() for r in rows if r[0])}


class Encoder:
    """Encodes pieces of text; remembers compatible neighbours and whole words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.entries = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.entries.add_word(token.decode("latin-1"), (rank, len(token)))
        self.entries.make_automaton()
        self.prefix: dict[int, int | None] = {}
        self.fits: dict[tuple[int | None, int], bool] = {}
        self.pieces = regex.compile(PIECES)
        self.odd_space = re.compile(rf"[{SPACE}] | $")
        self.chunk = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.words: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        parts = [data[i : i + 1] for i in range(len(data))]
        none = len(self.ranks) + 1
        costs = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while costs and (best := min(costs)) != none:
            at = costs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del costs[at]
            for i in (at - 1, at):
                if 0 <= i < len(costs):
                    costs[i] = self.ranks.get(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def compatible(self, before: int | None, token: int) -> bool:
        key = before, token
        if (known := self.fits.get(key)) is None:
            if len(self.fits) > MOST_WORDS:
                self.fits.clear()
            pair = [token] if before is None else [before, token]
            known = self.fits[key] = self.merge(b"".join(self.token[t] for t in pair)) == pair
        return known

    def shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.prefix:
            data = self.token[token]
            ends = range(len(data) - 1, 0, -1)
            self.prefix[token] = next((self.ranks[data[:e]] for e in ends if data[:e] in self.ranks), None)
        return self.prefix[token]

    def encode_piece(self, data: bytes) -> list[int]:
        if (rank := self.ranks.get(data)) is not None:
            return [rank]
        longest: list[int | None] = [None] * len(data)
        for end, (rank, length) in self.entries.iter(data.decode("latin-1")):
            longest[end - length + 1] = rank  # ends ascend, so the longest comes last
        out: list[int] = []
        closed, at, token = set(), 0, longest[0]
        while at < len(data):
            before = out[-1] if out else None
            while token is not None:
                end = at + len(self.token[token])
                if end not in closed and self.compatible(before, token):
                    break
                token = self.shorter(token)
            if token is None:  # nothing fits here: shorten the token before
                closed.add(at)
                last = out.pop()
                at -= len(self.token[last])
                token = self.shorter(last)
                continue
            out.append(token)
            at = end
            token = longest[at] if at < len(data) else None
        return out

    def word(self, text: str) -> bytes:
        """The ids of a stretch of text that no piece crosses, as packed 32-bit integers."""
        if (known := self.words.get(text)) is None:
            if len(self.words) > MOST_WORDS:
                self.words.clear()
            ids = [i for piece in self.pieces.findall(text) for i in self.encode_piece(piece.encode())]
            known = array("i", ids).tobytes()
            if len(text) < 64:
                self.words[text] = known
        return known

    def encode(self, text: str) -> bytes:
        """No piece has white space after something else, so words can be encoded one by one."""
        if not text:
            return b""
        if self.odd_space.search(text):
            return b"".join(map(self.word, self.chunk.findall(text)))
        first, *rest = text.split(" ")
        return self.word(first) + b"".join([self.word(" " + w) for w in rest]) if first else b"".join([self.word(" " + w) for w in rest])


_current: list = [None, None]


def encoder_for(ranks: dict[bytes, int]) -> Encoder:
    """The worker's encoder, kept from task to task while the vocabulary is the same object."""
    if _current[0] is not ranks:
        _current[:] = ranks, Encoder(ranks)
    return _current[1]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``ids``, the token ids of each text, without special tokens.

    A null or empty text gives an empty array. An existing column ``ids`` is
    replaced. The vocabulary goes to every executor once; rows stay where they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make(data, offsets):
        encoder = encoder_for(shared.value)
        packed = [encoder.encode(data[a:b].tobytes().decode("utf-8", "replace")) for a, b in zip(offsets, offsets[1:])]
        ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))]

    return add_columns(docs, text, "ids array<int>", make, keep_text)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``decoded``, the bytes that the token ids stand for, in place of the ids.

    A null array gives null, an empty one no bytes. An id outside the vocabulary fails the job.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in docs.columns if c not in (ids, "decoded")]
    source = docs.select(*kept, ids)
    schema = StructType(source.schema.fields[:-1]).add("decoded", "binary")

    def run(batches):
        token = {rank: data for data, rank in shared.value.items()}
        for batch in batches:
            column = batch.column(len(kept))
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            texts = [
                b"".join(map(token.__getitem__, values[a:b].tolist())) if known else None
                for a, b, known in zip(ends, ends[1:], column.is_valid().to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], names=schema.names)

    return source.mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the number of tokens, and SHA-256 digests of the ids and of the bytes they decode to."""
    found = encode(docs.select(key, text), ranks, text, keep_text=False).select(
        key, "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
    )
    return decode(found, ranks).select(key, "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
