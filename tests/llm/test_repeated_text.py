"""Repeated passages and document scores against brute-force versions on rows built here."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np

from martstar.llm import recurrent, repeated_text


def noise(seed, size):
    return "".join(random.Random(seed).choices("abcdé ", k=size))


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    result = []
    for d in data:
        cut = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                cut[i:i + 400] = True
        result.append((len(d), bytes(b for b, c in zip(d, cut) if not c), int((cut[1:] < cut[:-1]).sum())))
    return result


def test_common_prefixes_match_brute_force():
    for seed in range(20):
        parts = [noise(seed, 30).encode() + noise(seed // 4, 40).encode() for seed in range(seed, seed + 6)]
        seen = Counter(p[i:i + 12] for p in parts for i in range(len(p) - 11))
        for part, flags in zip(parts, repeated_text.repeated_starts(parts, 12)):
            assert flags.tolist() == [seen[part[i:i + 12]] > 1 for i in range(len(part) - 11)]


def test_memory_of_the_largest_transform():
    """Different surroundings of one passage, as many as one task takes at once."""
    passage = noise(1, 300)
    size = repeated_text.TRANSFORM_BYTES // 512
    parts = [(noise(i, 80) + passage + noise(-i, 200)).encode()[:511] for i in range(size)]
    tracemalloc.start()
    flags = repeated_text.repeated_starts(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not any(f.any() for f in flags) and peak < 400e6


def test_repeats_are_cut_like_brute_force(spark, monkeypatch):
    passage, long = noise(1, 700), noise(2, 9000)
    texts = [None, "", "short", long, long[:5000] + "X" + long[5001:], noise(3, 500) + passage + noise(4, 100), passage,
             "ab" * 700, noise(5, 399), noise(5, 399), noise(6, 360), noise(6, 360), noise(7, 2000) * 2]
    texts += [noise(100 + i, 50 + i) + passage[i:i + 395 + i] + noise(200 + i, 80) for i in range(30)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, "another text", 1)], "doc_id long, text string, row long")
    want = dict(enumerate(brute(texts)))
    for size in (repeated_text.TRANSFORM_BYTES, 1500):
        monkeypatch.setattr(repeated_text, "TRANSFORM_BYTES", size)
        rows = repeated_text.remove_repeats(docs.repartition(3)).collect()
        assert len(rows) == len(texts) + 1
        got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.spans)) for r in rows if bytes(r.kept) != b"another text"}
        assert got == want
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_likelihoods_beat_word_frequencies_on_held_out_texts(spark):
    """Texts in two made-up languages: words of one are never followed by words of the other."""
    texts = {}
    for i in range(400):
        pick = random.Random(i)
        texts[i] = " ".join(f"{'ab'[i % 2]}{int(pick.paretovariate(0.8)) % 300}" for _ in range(80))
    texts |= {400: None, 401: "", 402: "Never Seen", 403: "a1 " * 3000}
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in texts.items()], "doc_id long, text string, score double")
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    words = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i in words if i not in held for w in words[i])
    total = sum(counts.values())
    rows = recurrent.score(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(w in counts for w in own)
        assert abs(r.base_score - sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)) < 1e-6 * len(own)
    judged = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in judged) > 0.97 * sum(r.base_score for r in judged)
    assert sum(r.score > r.base_score for r in judged) > 0.9 * len(judged)
    assert recurrent.score(docs.limit(0)).count() == 0


def test_class_probabilities_sum_to_one_and_do_not_depend_on_lanes():
    unit, pick = recurrent.GatedUnit(), np.random.default_rng(1)
    classes = pick.integers(0, recurrent.END, 3000)
    starts = np.array([0, 5, 5, 900, 3000])
    whole = recurrent.class_scores(unit, classes, starts)
    for a, b in zip(starts[:-1], starts[1:]):
        alone = recurrent.class_scores(unit, classes[a:b], np.array([0, b - a])) if b > a else np.empty(0)
        assert np.allclose(whole[a:b], alone, atol=1e-4)
    every = [recurrent.class_scores(unit, np.array([3, c]), np.array([0, 2]))[1] for c in range(recurrent.CLASSES)]
    assert np.isclose(np.exp(every).sum(), 1, atol=1e-4)


def test_learning_follows_the_slope_of_the_likelihood():
    """The first step moves each weight against the sign of its slope, here measured by small changes of the weight."""
    pick = np.random.default_rng(2)
    before, after = pick.integers(0, recurrent.CLASSES, (2, 6, 5))
    after[4:, 2] = -1

    def loss(weights):
        unit = recurrent.GatedUnit(weights)
        states, _ = unit.run(before, np.zeros((5, recurrent.HIDDEN)))
        scores = unit.scores(states[after >= 0].astype(np.float64))
        return (np.log(np.exp(scores).sum(axis=1)) - scores[np.arange(len(scores)), after[after >= 0]]).mean()

    unit = recurrent.GatedUnit()
    start = {k: v.astype(np.float64) for k, v in unit.w.items()}
    unit.learn(before, after, np.zeros((5, recurrent.HIDDEN), np.float32), 0.01)
    for name, old in start.items():
        slopes = {}
        for place in pick.integers(0, old.size, 40) if name != "inputs" else before[0, 0] * old.shape[1] + np.arange(40):
            changed = [{**start, name: old.copy()} for _ in range(2)]
            for weights, by in zip(changed, (0.05, -0.05)):
                weights[name].flat[place] += by
            slopes[place] = (loss(changed[0]) - loss(changed[1])) / 0.1
        measured = np.array(list(slopes.values()))
        learned = unit.moments[name][0].flat[list(slopes)] / 0.1  # the first mean is a tenth of the slope
        assert np.allclose(learned, measured, atol=0.02 * np.abs(measured).max() + 1e-5)
