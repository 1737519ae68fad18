"""Language identification by a small recurrent network over bytes.

Two gated recurrent units read each text, one forwards and one backwards; together
they give every byte a probability for each language, and a text's probabilities are
the means over its bytes. Texts are read in segments of equal length that advance
together in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import add_columns

SEGMENT = 128
HIDDEN = 8
#: The network learns from at most so many snippets of each language, taken by a hash of the ids.
SNIPPETS = 1024
STRATA = 64
PAD = 0x20


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Unit:
    """One direction: gates and candidate from the byte's own row and the state before."""

    def __init__(self, rng, hidden: int):
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.params = {"gates": draw(256, 2 * hidden), "new": draw(256, hidden), "to_gates": draw(hidden, 2 * hidden), "to_new": draw(hidden, hidden)}
        self.hidden = hidden

    def forward(self, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each of ``steps`` (time, lanes); ``keep`` returns what learning needs."""
        p, size = self.params, self.hidden
        state = np.zeros((steps.shape[1], size), np.float32)
        states, kept = np.empty((*steps.shape, size), np.float32), []
        for t, byte in enumerate(steps):
            gate = sigmoid(p["gates"][byte] + state @ p["to_gates"])
            update, reset = gate[:, :size], gate[:, size:]
            inner = state @ p["to_new"]
            new = np.tanh(p["new"][byte] + reset * inner)
            if keep:
                kept.append((state, update, reset, inner, new))
            state = new + update * (state - new)
            states[t] = state
        return states, kept

    def backward(self, steps: np.ndarray, kept: list, error: np.ndarray) -> dict:
        """Gradients by backpropagation through time, from the error of each state."""
        p = self.params
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        ahead = np.zeros_like(error[0])
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, inner, new = kept[t]
            ahead = ahead + error[t]
            d_new = ahead * (1 - update) * (1 - new * new)
            d_update = ahead * (state - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            d_gate = np.concatenate([d_update, d_reset], axis=1)
            np.add.at(grads["gates"], steps[t], d_gate)
            np.add.at(grads["new"], steps[t], d_new)
            grads["to_gates"] += state.T @ d_gate
            grads["to_new"] += state.T @ (d_new * reset)
            ahead = ahead * update + d_gate @ p["to_gates"].T + (d_new * reset) @ p["to_new"].T
        return grads


class Network:
    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.units = [Unit(rng, hidden), Unit(rng, hidden)]
        self.out = {"w": np.zeros((2 * hidden, len(languages)), np.float32), "b": np.zeros(len(languages), np.float32)}

    def chances(self, steps: np.ndarray, keep: bool = False):
        """Probabilities (time, lanes, languages) for the bytes in ``steps`` (time, lanes)."""
        ahead, kept = self.units[0].forward(steps, keep)
        back, kept_back = self.units[1].forward(steps[::-1], keep)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        score = states @ self.out["w"] + self.out["b"]
        score = np.exp(score - score.max(axis=2, keepdims=True))
        score /= score.sum(axis=2, keepdims=True)
        return score, states, kept, kept_back

    def fit(self, snippets: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.02, seed: int = 0) -> None:
        """Adam on the cross entropy of every byte; snippets (rows, time) are padded with spaces."""
        rng = np.random.default_rng(seed)
        groups = [self.units[0].params, self.units[1].params, self.out]
        means = [[{k: np.zeros_like(v) for k, v in g.items()} for g in groups] for _ in range(2)]
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        for step in range(1, steps + 1):
            rows = np.array([rng.choice(by_label[k]) for k in rng.integers(0, len(by_label), batch)])
            part = np.ascontiguousarray(snippets[rows].T)
            error, states, kept, kept_back = self.chances(part, keep=True)
            error[:, np.arange(batch), labels[rows]] -= 1
            error /= part.size
            down = error @ self.out["w"].T
            size = self.units[0].hidden
            found = [
                self.units[0].backward(part, kept, down[:, :, :size]),
                self.units[1].backward(part[::-1], kept_back, down[::-1, :, size:]),
                {"w": np.tensordot(states, error, ((0, 1), (0, 1))), "b": error.sum(axis=(0, 1))},
            ]
            for group, grads, first, second in zip(groups, found, *means):
                for k, g in grads.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    scaled = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8
                    group[k] -= (rate * min(1, 2 - 2 * step / steps) * first[k] / (1 - 0.9**step) / scaled).astype(np.float32)

    def pooled(self, data: np.ndarray, offsets: np.ndarray, lanes: int = 4096) -> np.ndarray:
        """Mean probabilities (texts, languages) over all bytes of each text."""
        size = np.diff(offsets)
        parts = -(-size // SEGMENT)
        owner = np.repeat(np.arange(len(size)), parts)
        begin = offsets[:-1][owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
        length = np.minimum(SEGMENT, offsets[1:][owner] - begin)
        total = np.zeros((len(size), len(self.languages)))
        for i in range(0, len(owner), lanes):
            at = begin[i : i + lanes] + np.arange(SEGMENT)[:, None]
            inside = np.arange(SEGMENT)[:, None] < length[i : i + lanes]
            steps = np.where(inside, data[np.minimum(at, len(data) - 1)], PAD)
            chance = self.chances(steps)[0]
            np.add.at(total, owner[i : i + lanes], np.einsum("tlc,tl->lc", chance, inside.astype(np.float32)))
        return total / np.maximum(size, 1)[:, None]


def snippets(docs: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    """lang and a snippet, from a random place, of at most ``SNIPPETS`` texts of each language."""
    place = F.pmod(F.xxhash64(key, F.lit(1)), F.greatest(F.length(text) - SEGMENT, F.lit(1)))
    rows = docs.select(
        F.col(lang).alias("lang"), F.substring(F.col(text), (place + 1).cast("int"), F.lit(SEGMENT)).alias("snippet"),
        F.pmod(F.xxhash64(key), F.lit(STRATA)).alias("stratum"), F.xxhash64(key, F.lit(2)).alias("order"))
    rank = F.row_number().over(Window.partitionBy("lang", "stratum").orderBy("order", "snippet"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= SNIPPETS // STRATA).orderBy("lang", "order", "snippet").select("lang", "snippet")


def identify(
    docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", keep_text: bool = True,
) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), the pooled probability of that language.

    The network learns from the texts and non-null languages of ``training`` and
    reads nothing but the text of a row it labels. A text that is null or has no
    letter gets ``und`` and score 0, and so do all if there is nothing to learn
    from. Existing columns of the same names are replaced.
    """
    letters = r"\p{L}"
    table = snippets(training.where(F.col(lang).isNotNull() & F.col(text).rlike(letters)), key, text, lang).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    network = Network(languages)
    if languages:
        raw = [s.encode()[:SEGMENT].ljust(SEGMENT, bytes([PAD])) for s in table["snippet"].to_pylist()]
        network.fit(np.frombuffer(b"".join(raw), np.uint8).reshape(-1, SEGMENT), np.array([languages.index(x) for x in table["lang"].to_pylist()]))

    def make(data, offsets):
        if not languages:
            return [pa.array(["und"] * (len(offsets) - 1)), np.zeros(len(offsets) - 1)]
        chance = network.pooled(data, offsets)
        best = chance.argmax(axis=1)
        return [pa.array(np.array(languages, object)[best], pa.string()), np.clip(chance.max(axis=1), 0, 1)]

    known = F.coalesce(F.col(text).rlike(letters), F.lit(False))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != text)]
    found = add_columns(docs.withColumn("_letters_", known), text, "lang_pred string, score double", make, keep_text)
    return found.select(*kept, F.when(F.col("_letters_"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("_letters_"), F.col("score")).otherwise(0.0).alias("score"))
