"""Ranked search against a plain Python version on rows built here."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from martstar.llm import lexical
from martstar.llm.terms import terms
from test_duplicates_and_packing import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_terms(text):
    return TERM.findall((text or "").translate(UPPER))


def brute_force(docs, items, limit=10):
    held = [(d, collections.Counter(plain_terms(t))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item].update(plain_terms(text))
    rows = []
    for item, words in wanted.items():
        scored = []
        for doc, counts in held:
            m = 10 + 90 * counts.total() * n_docs // n_terms if n_terms else 10
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * counts[w] // (1000 * counts[w] + 8 * m)) for w in words if w in counts)
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scored)[:limit])]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def docs():
    texts = [None, "", " .,;", "One", "ONE one", "É-é Éa", "naïve 日本 x1_x2", " ".join(prose(5, 4000))]
    texts += [" ".join(prose(i, 5 + i)) for i in range(60)]
    texts += ["w1 w2 same text"] * 15  # ties, more than an item may list
    return [(1000 - i, t) for i, t in enumerate(texts)] + [(None, "w1 w2 same text"), (7, "One"), (7, "One")]


@pytest.fixture(scope="module")
def items():
    return [(1, "w1 w2 same text"), (2, "one É"), (2, "x2 日本"), (3, None), (4, "unseen"), (None, "w1 w3 w5")] + [
        (10 + i, " ".join(prose(100 + i, 30))) for i in range(20)]


def test_terms_of_texts(docs):
    texts = [t for _, t in docs]
    found, starts = terms(pa.array(texts))
    words = [w.decode() for w in found.to_pylist()]
    assert [words[a:b] for a, b in zip(starts, starts[1:])] == [plain_terms(t) for t in texts]


@pytest.mark.parametrize("cells, passes", [(lexical.CELLS, lexical.PASS_TERMS), (200, 90)])
def test_ranks_equal_brute_force(spark, docs, items, monkeypatch, cells, passes):
    """Also when tiles are tiny and items take several passes."""
    monkeypatch.setattr(lexical, "CELLS", cells)
    monkeypatch.setattr(lexical, "PASS_TERMS", passes)
    rows = spark.createDataFrame([(i, t, "clash", 5) for i, t in docs], "doc_id long, text string, item_id string, score int")
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, doc_id int")
    got = lexical.rank(rows.repartition(5), queries)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items)


def test_empty_tables(spark, docs, items):
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    queries = spark.createDataFrame(items, "item_id int, text string")
    assert lexical.rank(rows.limit(0), queries).count() == 0
    assert lexical.rank(rows, queries.limit(0)).count() == 0


def test_sums_stay_exact_beyond_float_precision():
    tile = lexical.Tile(np.array([0]), np.arange(300_000), np.full((300_000, 1), 60_000.0))
    assert tile.scores(np.full((1, 300_000), 999_999.0))[0, 0] == 300_000 * 60_000 * 999_999
