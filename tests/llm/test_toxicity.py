"""Nearest examples against all cosines, and held-out accuracy on rows built here. All insults are invented for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martstar.llm import toxicity
from test_duplicates_and_packing import prose

INSULTS = ("blorf", "snarg", "grumpling")


def vectors(pick, count, size):
    rows = [sorted(pick.sample(range(size), pick.randint(1, 6))) for _ in range(count)]
    starts = np.cumsum([0] + [len(r) for r in rows])
    marks = np.array([m for r in rows for m in r])
    return starts, marks, toxicity._unit(starts, marks, np.array(pick.choices((1, 1, 2, 5), k=len(marks))), np.linspace(1, 9, size))


def dense(starts, marks, weights, size):
    table = np.zeros((len(starts) - 1, size))
    table[np.repeat(np.arange(len(starts) - 1), np.diff(starts)), marks] = weights
    return table


@pytest.mark.parametrize("size, examples", [(12, 700), (300, 700), (300, 5)])
def test_nearest_examples_equal_all_cosines(size, examples):
    """Few marks give many ties, many marks give few."""
    pick = random.Random(size)
    held, asked = vectors(pick, examples, size), vectors(pick, 150, size)
    ids = np.array(pick.sample(range(10**6), examples))
    index = toxicity.Examples(*held, ids, np.zeros(examples), size)
    row, example, similarity = index.nearest(*asked, 15)
    cosines = dense(*asked, size) @ dense(*held, size).T
    for i, own in enumerate(cosines):
        last = np.sort(own)[-min(15, examples)]
        want = set(ids[(own > 1e-9) & (own >= last - 1e-9)].tolist())
        assert set(index.ids[example[row == i]].tolist()) == want
    assert np.allclose(similarity, [cosines[r, np.flatnonzero(ids == index.ids[e])[0]] for r, e in zip(row, example)])


@pytest.fixture(scope="module")
def corpus():
    """Toxic rows hold an insult, often with an ending, anywhere in the text."""
    pick, rows = random.Random(3), []
    for i in range(1200):
        words, toxic = prose(i, pick.randint(5, 200)), int(i % 7 == 0)
        if toxic:
            words.insert(pick.randrange(len(words)), pick.choice(INSULTS).upper() + pick.choice(("", "", "en", "os", "ing")) + ",")
        rows.append((i, " ".join(words), toxic))
    return rows


SCHEMA = "doc_id long, text string, toxic int"


def test_held_out_documents_are_told_apart(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    got = {r.doc_id: r for r in toxicity.score(docs, docs.filter("doc_id % 3 > 0").select("doc_id", "toxic")).collect()}
    held_out = [(toxic, got[i].score) for i, _, toxic in corpus if i % 3 == 0]
    right = [(s >= 0.5) == bool(t) for t, s in held_out]
    assert sum(right) / len(right) > 0.97
    assert abs(np.mean([s for _, s in held_out]) - np.mean([t for t, _ in held_out])) < 0.05
    toxic = next(r for i, r in got.items() if i % 21 == 0 and r.score > 0.5)
    assert toxic.evidence and all(e.toxic and e.id % 3 and 0 < e.similarity <= 1 for e in toxic.evidence)


def test_odd_rows_and_empty_tables(spark, corpus):
    odd = [(5000, None, 1), (5001, "", 0), (5002, " \n", None), (None, "blorf", 1), (5003, "blorf " * 50_000, 1), (5003, "blorf", 0)]
    docs = spark.createDataFrame(corpus + odd, SCHEMA)
    labels = docs.select("doc_id", "toxic")
    got = toxicity.score(docs, labels).collect()
    assert len(got) == len(corpus) + len(odd)
    scores = {(r.doc_id, round(r.score, 9)) for r in got}
    assert len({s for i, s in scores if i in (5000, 5001, 5002)}) == 1
    assert all(0 <= s <= 1 for _, s in scores) and all(s > 0.5 for i, s in scores if i in (None, 5003))
    assert {r.score for r in toxicity.score(docs, labels.limit(0)).collect()} == {0.25}
    assert toxicity.score(docs.limit(0), labels).count() == 0
