"""The recurrent network against plain computations, and likelihoods of whole texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.language_model import score_texts, words_of
from starloom.llm.recurrent import Network, Shape, first_parameters

SHAPE = Shape(words=10, alone=3, per_class=4, hidden=5)


def network(seed=1, rate=0.1):
    rng = np.random.default_rng(seed)
    made = first_parameters(SHAPE, np.arange(1.0, 14))
    for p in made.values():
        p += rng.normal(0, 0.5, p.shape).astype(np.float32)
    return Network(SHAPE, made, rate=rate)


def test_first_parameters_repeat_the_counts():
    counts = np.arange(1.0, 14)
    texts = [np.array([s]) for s in range(13)]
    found = Network(SHAPE, first_parameters(SHAPE, counts)).score(texts)
    assert np.exp(found) == pytest.approx(counts / counts.sum(), rel=1e-5)


def test_chances_after_any_text_add_up_to_one():
    start = np.array([3, 12, 7])
    scores = network().score([start, *(np.append(start, s) for s in range(13))])
    assert np.exp(scores[1:] - scores[0]).sum() == pytest.approx(1, rel=1e-4)


def test_scores_do_not_depend_on_windows_and_lanes():
    rng = np.random.default_rng(2)
    texts = [np.append(rng.integers(1, 13, n), 0) for n in (0, 1, 200, 3, 40, 7, 7)]
    whole = [network().score([t], steps=500)[0] for t in texts]
    for lanes, steps in ((1, 16), (2, 3), (50, 7)):
        assert network().score(texts, lanes, steps) == pytest.approx(whole, rel=1e-4)
    assert len(network().score([])) == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(1, 13, 11), 0)
    learner, seen = network(), {}
    learner._move = lambda values, squares, gradient, rows: seen.setdefault(id(values), []).append((gradient, rows))
    learner.train([text], lanes=1, steps=12)
    for name, values in learner.p.items():
        (gradient, rows), = seen[id(values)]
        full = np.zeros_like(values)
        full[rows] = gradient * len(text)
        for place in map(tuple, rng.integers(0, values.shape, (6, values.ndim))):
            old, ends = values[place], []
            for step in (1e-2, -1e-2):
                values[place] = old + step
                ends.append(learner.score([text], steps=12)[0])
            values[place] = old
            assert full[place] == pytest.approx((ends[0] - ends[1]) / 2e-2, abs=2e-2, rel=2e-2)


def test_likelihoods_of_whole_texts(spark):
    rng = random.Random(4)
    speech = {"a": ["bala", "bolo", "Bulu", "babo"], "b": ["kirre", "terrik", "krit", "ettir"]}
    texts = [" ".join(rng.choices(speech[rng.choice("ab")], k=rng.randint(20, 80))) for _ in range(600)]
    texts += [None, "", " \t\n", "x" + " " + "y İÉ é", "once only", "bala\x0bbolo\x1cz"]
    rows = [(i, t, i % 7 == 2, 5) for i, t in enumerate(texts)] + [(None, "bala unseen", True, 5), (0, texts[0], False, 5)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean, n_tokens int")
    counts = Counter()
    for _, text, held, _ in rows:
        if not held:
            counts.update([*words_of(text), b""])
    total = sum(counts.values()) + len(counts) + 1
    for lexicon in (0, 5, 1000):  # words looked up by a join, or held by every task
        got = score_texts(frame, ~F.col("held_out"), ["doc_id", "held_out", "n_tokens"], lexicon=lexicon).collect()
        assert len(got) == len(rows)
        expected = sorted(
            (-1 if i is None else i, len(tokens), sum(counts[w] > 0 for w in tokens), sum(counts.values()),
             round(sum(math.log10((counts[w] + 1) / total) for w in tokens), 6))
            for i, text, _, _ in rows for tokens in [[*words_of(text), b""]])
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens,
                       round(r.base_score, 6)) for r in got) == expected
        assert all(r.score < 0 for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)  # it knows the speech from the context
    assert score_texts(frame.limit(0), F.lit(True)).collect() == []
    untaught = score_texts(frame, F.lit(False)).collect()
    assert len(untaught) == len(rows) and all(r.n_known == 0 and r.base_score == 0 for r in untaught)
