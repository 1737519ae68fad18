"""Count the tokens that a tokenizer of the ``tokenizers`` library gives for each text.

Only lengths leave the Arrow function. Texts are split between words, where no token
can reach across, and each different word is encoded once while it is remembered. The
new words of some texts are encoded in batches of about equal bytes, so memory doesn't
depend on how long texts are.
"""

from __future__ import annotations

import os
import re

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marquee.llm.bpe import SPACE
from marquee.llm.texts import add_columns

#: Bytes encoded together, and the length from which a word without white space is split.
BATCH_BYTES = 1 << 18
PART_CHARS = 1 << 16
#: Words remembered by each worker, in characters; when full, the store starts anew.
MOST_CHARS = 4_000_000
#: A word with the white space before it: no piece has white space after anything else.
WORD = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: After a letter and before a sentence sign every byte-level pattern ends a piece, too.
BOUNDARY = regex.compile(r"(?<=\p{L})(?=[\s.,;:!?。、，；：！？])")


def parts(text: str, size: int = PART_CHARS) -> list[str]:
    """The text, cut at the first boundary after every ``size`` characters; without boundaries it stays whole."""
    found, start = [], 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        found.append(text[start : cut.start()])
        start = cut.start()
    return [*found, text[start:]]


class Counter:
    """Counts tokens; remembers the lengths of words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        self.chars = 0

    def encode(self, words: list[str]) -> None:
        """Remember the number of tokens of each word."""
        pieces = [(word, part) for word in words for part in parts(word)]
        batch = np.cumsum([len(part.encode()) for _, part in pieces], dtype=np.int64) // BATCH_BYTES
        edges = np.flatnonzero(np.diff(batch, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            found = self.tokenizer.encode_batch_fast([part for _, part in pieces[a:b]], add_special_tokens=False)
            for (word, _), tokens in zip(pieces[a:b], found):
                self.known[word] = self.known.get(word, 0) + len(tokens)
        self.chars += sum(map(len, words))

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if self.chars > MOST_CHARS:
            self.known, self.chars = {}, 0
        words = [WORD.findall(text) for text in texts]
        self.encode(list(set().union(*words).difference(self.known)))
        return np.array([sum(map(self.known.__getitem__, found)) for found in words], np.int64)


_current: list[Counter] = []


def counter_for(definition: str) -> Counter:
    """The worker's counter, kept from task to task while the definition is the same."""
    if not _current or _current[0].definition != definition:
        _current[:] = [Counter(definition)]
    return _current[0]


def read_definition(spark: SparkSession, path: str) -> str:
    """The JSON definition of a tokenizer: one small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def count_tokens(docs: DataFrame, definition: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_bytes``, the UTF-8 length, and ``n_tokens``.

    No begin or end tokens are added, nothing is cut or padded, and special strings
    inside a text count as the one token that they stand for. A null or empty text has no tokens.
    Existing columns of these names are replaced; rows stay where they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make(data, offsets):
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
        return [np.diff(offsets), counter_for(shared.value).count(texts)]

    return add_columns(docs, text, "n_bytes long, n_tokens long", make, keep_text)
