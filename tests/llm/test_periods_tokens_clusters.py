"""Periodic runs, token counts and vector clusters against plain restatements on small rows, odd ones included."""

import hashlib
import os
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import clusters, periodic, queries, token_counts


def plain_runs(words):
    """Every maximal stretch with a smallest period that occurs four times or more, by comparing all words."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                continue
            length = i - start + period
            if length >= max(6, 4 * period):
                if not any(words[start + p : i + period] == words[start : i + period - p] for p in range(1, period)):
                    found.append((start, length, period))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts():
    """Texts made up for this test: random words, parts of which repeat, of periods small and large."""
    rng = np.random.default_rng(5)
    for _ in range(120):
        words = []
        for _ in range(rng.integers(1, 5)):
            part = rng.integers(0, rng.integers(1, 6), rng.integers(1, 45)).tolist()
            words += (part * 8)[: rng.integers(1, 330)]
        yield " ".join(f"w{x}" for x in words)


ODD = [None, "", " \n\t ", "one", "a " * 5, "b " * 6, "é x " * 9 + "é x", "\v".join("cd" * 4), "x" * 5000]


def test_runs_equal_plain_comparison(spark):
    texts = [*ODD, *looping_texts()]
    rows = [(i, t, "kept", "old") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _text_ string, Runs string")
    found = {r.doc_id: r for r in periodic.collapse_runs(frame).collect()}
    digests = {r.doc_id: r for r in queries.run_digests(frame).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].runs, found[i].collapsed) == (len(words), runs, left.decode()) and found[i]._text_ == "kept"
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digests[i]) == (i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                                     hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left).hexdigest())


def test_long_loop_is_one_run_among_others(spark):
    base = " ".join(f"w{i}" for i in range(5000))
    frame = spark.createDataFrame([(1, f"start {' '.join([base] * 5)} end"), (2, "z " * 40000)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic.collapse_runs(frame).collect()}
    assert found[1].runs == [(1, 25000, 5000)] and found[1].collapsed == f"start {base} end"
    assert found[2].runs == [(0, 40000, 1)] and found[2].collapsed == "z"


@pytest.fixture(scope="module")
def definition(spark):
    return token_counts.read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))


def test_token_counts_equal_whole_texts(spark, definition, monkeypatch):
    tokenizer = Tokenizer.from_str(definition)
    # Texts made up for this test; the last ones are long enough to be split.
    texts = [None, "", " ", "it's here<|endoftext|> and  there", "日本語。テキスト", "we'll see, they'll  come.\n\n Then 12 more" * 3,
             "one's word, two's  words\n \n<|endoftext|>it's 3rd. " * 6000, "é" * 200_000]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, N_tokens int"), definition)
    assert found.columns == ["doc_id", "text", "n_bytes", "n_tokens"]
    for i, text, size, count in found.collect():
        assert (size, count) == (len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False)))


def test_split_parts_keep_every_token(definition):
    tokenizer = Tokenizer.from_str(definition)
    text = "they'll say 'twas  fine,\tI'd\n\nguess... <|endoftext|>é, then; 日本、語 x2y " * 20
    for size in (1, 7, 50, 333):
        cut = token_counts.parts(text, size)
        assert "".join(cut) == text and len(cut) > 1
        assert sum(len(tokenizer.encode(p)) for p in cut) == len(tokenizer.encode(text))


def plain_clusters(rows, count, rounds, scale, seed):
    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest()))
    centres = [v for _, v in kept[:count]]
    apart = lambda v: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            d = apart(v)
            groups[d.index(min(d))].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return sorted(((i, apart(v).index(min(apart(v))), min(apart(v))) for i, v in kept), key=repr), centres


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=64) + 3 * (i % 4)).round(2).tolist()) for i in range(150)]
    rows += [(500 + i, rows[7][1]) for i in range(30)]  # repeated vectors
    rows += [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (None, [0.5] * 64)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = clusters.cluster_vectors(frame, clusters=6, rounds=4, scale=16)
    members, centres = plain_clusters(rows, 6, 4, 16, 3)
    assert sorted(map(tuple, found.members.collect()), key=repr) == members and found.centroids == centres
    assert found.inertia == [sum(d for _, c, d in members if c == k) for k in range(6)]


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.0] * 64), (2, [-1.0] * 64)], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, clusters.cluster_vectors(frame).members.select("vec_id", "distance").collect())) == [(1, 0), (2, 0)]
    none = clusters.cluster_vectors(frame.limit(0))
    assert none.members.count() == 0 and none.centroids == []
    with pytest.raises(ValueError):
        clusters.cluster_vectors(frame.selectExpr("vec_id", "transform(embedding, x -> x * 1e9) AS embedding"))


def test_empty_documents_give_empty_results(spark, definition):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic.collapse_runs(none).count() == token_counts.count_tokens(none, definition).count() == queries.run_digests(none).count() == 0
