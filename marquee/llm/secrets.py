"""Find credentials in texts with one automaton for all rules."""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.automaton import Automaton, earliest, parse, required, reverse
from marquee.llm.texts import add_columns, with_gaps


class Rule(NamedTuple):
    """A kind of secret. A match counts if its last ``value`` part has at least ``least`` characters.

    ``value`` is the class of characters that the counted part consists of; empty
    means the whole match. A match that is too short still uses up its text.
    """

    kind: str
    pattern: str
    least: int = 1
    value: str = ""


KEYWORDS = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w) for w in
                    ("password", "passwd", "secret", "token", "api_?key"))
#: A key block goes on to its END line, whatever lies between, unless other dashes come first.
TO_END = r"([\x00-\x2C\x2E-\xFE]|-[\x00-\x2C\x2E-\xFE])*-----END [A-Z ]*PRIVATE KEY-----"
#: Without that line it takes headers, long runs of base64 and one shorter run on the line after them. Line
#: breaks may be written as in a string literal. If prose follows at once, its first word goes too.
BREAK = r"(\s|\\[nr])"
NO_END = (rf"({BREAK}+(Proc-Type|DEK-Info):[\x20-\x7E]*)*({BREAK}+[A-Za-z0-9+/]{{24,}}=*)+"
          r"((\x0D?\x0A|(\\r)?\\n)[\x20\x09]*[A-Za-z0-9+/]+=*)?")
#: The first three kinds are the base set; the others are well-known token formats.
RULES = (
    Rule("assign", rf"({KEYWORDS})[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+", 12, "[A-Za-z0-9+/_.=-]"),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", f"-----BEGIN [A-Z ]*PRIVATE KEY-----({TO_END}|{NO_END})?"),
    Rule("github", "gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("google", "AIza[A-Za-z0-9_-]+", 39),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)


class Scanner:
    """All rules in one automaton; a small one per rule and direction finds the borders of a hit."""

    def __init__(self, rules: tuple[Rule, ...]):
        trees = [parse(r.pattern) for r in rules]
        heads = [required(t) for t in trees]
        self.rules = rules
        self.all = Automaton([earliest(t) for t in heads], search=True)
        self.forward = [Automaton([t], search=False) for t in trees]
        self.backward = [Automaton([reverse(t)], search=False) for t in heads]
        self.again = [Automaton([earliest(t)], search=True) for t in heads]
        self.value = [np.isin(np.arange(256), list(parse(r.value)[1][0][1])) if r.value else None for r in rules]

    def spans(self, rule: int, text: bytes, ends: list[int]) -> list[tuple[int, int]]:
        """Leftmost matches that do not overlap, from the positions where the scan saw a match end."""
        found, done, i = [], 0, 0
        while i < len(ends):
            end = ends[i]
            start = self.backward[rule].longest(text, end, done, -1)
            if start is None:  # the match seen there began inside the one before
                end = self.again[rule].first_end(text, done)
                if end is None:
                    break
                start = self.backward[rule].longest(text, end, done, -1)
            done = self.forward[rule].longest(text, start, len(text))
            if self.long_enough(rule, text, start, done):
                found.append((start, done))
            i = bisect_right(ends, done)
        return found

    def long_enough(self, rule: int, text: bytes, start: int, end: int) -> bool:
        least, value = self.rules[rule].least, self.value[rule]
        if value is None:
            return end - start >= least
        if rule_start := self._value_start(rule, text, start, end):
            return end - rule_start >= least
        return False

    def _value_start(self, rule: int, text: bytes, start: int, end: int) -> int:
        """The value follows the separator: the first : or = after the keyword, then blanks and a quote."""
        at = min(x for x in (text.find(b":", start, end), text.find(b"=", start, end)) if x >= 0) + 1
        while at < end and not self.value[rule][text[at]]:
            at += 1
        return at

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list:
        flat, starts = with_gaps(data, offsets)
        ends, hit = self.all.scan(flat)
        found: list[list] = [[] for _ in range(len(starts) - 1)]
        text_of = np.searchsorted(starts, ends - 1, "right") - 1
        for i in np.unique(text_of):
            body = flat[starts[i] : starts[i + 1] - 1]
            text, here = body.tobytes(), slice(*np.searchsorted(text_of, [i, i + 1]))
            points = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])
            for rule, r in enumerate(self.rules):
                own = ends[here][(hit[here] >> rule) & 1 == 1] - starts[i]
                if len(own):
                    found[i] += [{"kind": r.kind, "start": int(points[a]), "end": int(points[b])}
                                 for a, b in self.spans(rule, text, own.tolist())]
            order = {r.kind: k for k, r in enumerate(self.rules)}
            found[i].sort(key=lambda x: (x["start"], order[x["kind"]]))
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(found, pa.list_(span))]


@lru_cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner for all tasks of a worker."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of kind, start and end, in code points, end exclusive.

    Matches of one kind never overlap; those of different kinds may. They come by
    start, then in the order of the rules. A null or empty text has none. An
    existing column ``secrets`` is replaced. Each row is scanned where it lies,
    without a shuffle.
    """
    return add_columns(docs, text, "secrets array<struct<kind:string,start:int,end:int>>",
                       lambda data, offsets: scanner(rules)(data, offsets), keep_text)


def spans_text(secrets: Column) -> Column:
    """kind:start:end of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the texts replaced by ``mask``; overlapping secrets get one mask. Null stays null."""
    found = find_secrets(docs, text)
    pieces = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.struct(
            F.when(s["start"] >= a["at"], F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"]), F.lit(mask)))
            .otherwise(a["out"]).alias("out"),
            F.greatest(a["at"], s["end"]).alias("at"),
        ),
        lambda a: F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, F.length(text))),
    )
    return found.withColumn(text, F.when(F.size("secrets") > 0, pieces).otherwise(F.col(text))).select(*docs.columns)
