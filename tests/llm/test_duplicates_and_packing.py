"""Deduplication, decontamination and packing against brute-force versions on rows built here."""

from __future__ import annotations

import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest

from martstar.llm import decontamination, exact_dedup, jobs, near_dedup, packing

SCHEMA = "doc_id long, text string, source string, id long, n_shingles string"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words; common ones repeat as in real text."""
    pick = random.Random(seed)
    return [f"w{int(pick.paretovariate(0.6)) % 5000}" for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    base, long = prose(1, 60), prose(2, 9000)
    texts = {10: None, 11: "", 12: " \t\n", 13: "One", 14: "one", 15: "one two", 16: "É x y z w", 17: "é x y z w",
             20: " ".join(long), 21: " ".join(long[:-40]), 22: " ".join(long).upper()}
    for i in range(60):  # a chain: neighbours are alike, far ones aren't
        texts[100 + i] = " ".join(base[i // 2:] + prose(3, i))
    for i in range(40):
        edited = list(prose(4, 80))
        edited[i], edited[(i * 7) % 80] = "new", "words"
        texts[300 + i] = " ".join(edited)
        texts[400 + i] = " ".join(prose(1000 + i, 30 + i))
    source = lambda i: None if i == 13 else "hot" if i % 3 else f"s{i % 5}"
    return [(i, t, source(i), -1, "clash") for i, t in texts.items()]


def lower(text):
    return (text or "").encode().lower()


def test_exact_duplicates_and_later_batches(spark, rows, tmp_path):
    index = exact_dedup.open_index(spark, f"file://{tmp_path}/index", 4)
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lower(text), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    for _ in range(2):  # a repeated batch changes nothing
        got = {r[0]: tuple(r[1:]) for r in exact_dedup.deduplicate(docs, index, buckets=4).collect()}
        assert got == want
    again = exact_dedup.open_index(spark, f"file://{tmp_path}/index", 4)
    later = spark.createDataFrame([(900, "ONE", "", 0, ""), (901, "unseen", "", 0, ""), (902, "Unseen", "", 0, "")], SCHEMA)
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, again, buckets=4).collect()}
    assert got == {900: (14, False), 901: (902, False), 902: (902, True)}
    assert exact_dedup.deduplicate(docs.limit(0), again, buckets=4).count() == 0


def brute_groups(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        words = lower(text).split()
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(spark, rows, size):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = near_dedup.near_duplicates(docs, size=size)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == brute_groups(rows, size, 80)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_texts_just_below_the_threshold_are_not_paired(spark, monkeypatch):
    # made up for the test: versions of one text, each with three words of its own, so that no two are quite alike
    text, versions = prose(7, 150), []
    for i in range(100):
        words, places = list(text), random.Random(i)
        for part in range(3):
            words[50 * part + places.randrange(5, 45)] = f"own{i}x{part}"
        versions.append((i, " ".join(words)))
    versions.append((100, versions[60][1] + " more"))
    counts, store = [], near_dedup.stored

    def counted(df, label):
        result = store(df, label)
        if label == "pairs":
            counts.append(result.count())
        return result

    monkeypatch.setattr(near_dedup, "stored", counted)
    got = near_dedup.near_duplicates(spark.createDataFrame(versions, "doc_id long, text string"), size=4).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute_groups(versions, 4, 80)
    assert counts[-1] < 500  # after the comparisons with leaders


def test_parities_never_differ_more_than_the_sets():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 3000, n).astype(np.uint64)) for n in (0, 1, 40, 400, 400, 2500)]
    bits = np.unpackbits(near_dedup.parities(sets), axis=1)
    for a, b in itertools.combinations(range(len(sets)), 2):
        assert (bits[a] != bits[b]).sum() <= len(np.setxor1d(sets[a], sets[b]))


def test_signatures_estimate_similarity():
    """The mean error over many pairs is below that of independent slots."""
    errors = []
    for i in range(200):
        values = np.unique(np.random.default_rng(i).integers(0, 2**63, 120).astype(np.uint64))
        one, two = near_dedup.signatures([values[:90], values[30:]])
        errors.append((one == two).mean() - 60 / len(values))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.044  # independent slots: 0.0442


def test_decontamination_tolerates_changed_words(spark):
    items = [(1, " ".join(prose(50, 40))), (2, " ".join(prose(51, 20))), (3, "six words make one short item"), (4, None), (None, "x")]
    changed = items[0][1].split()
    changed[5] = changed[17] = changed[30] = "other"
    texts = {1: prose(60, 50) + changed + prose(61, 9), 2: prose(62, 700), 3: ["a", "SIX", "words", "make", "one", "short", "item"],
             4: items[1][1].split()[:14] + prose(63, 30), 5: items[1][1].split()[:9] + prose(64, 30), 6: []}
    docs = spark.createDataFrame([(i, " ".join(t), "", 0, "") for i, t in texts.items()] + [(7, None, None, 0, "")], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.words, round(r.similarity, 3)) for r in
             decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(1, 1): (50, 40, 0.925), (3, 3): (1, 6, 1.0), (4, 2): (0, 14, 1.0)}
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_decontamination_finds_all_changed_items(spark):
    """Every choice of changed words that leaves 80% of an item, for the lengths with the fewest words per change."""
    sizes = {5: 1, 7: 1, 10: 2, 11: 2, 12: 2, 15: 3, 16: 3, 20: 4}
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in sizes}
    docs, want = [], set()
    for n, changes in sizes.items():
        for places in itertools.combinations(range(n), changes):
            want.add((len(docs), n))
            docs.append((len(docs), " ".join(["before", *("other" if i in places else w for i, w in enumerate(items[n])), "after"])))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.similarity >= 0.8 and r.words >= min(12, r.item_id) for r in found)


def test_packing_is_an_exact_round_trip(spark, rows):
    from tokenizers import Tokenizer

    tokenizer = jobs.tokenizer_json()
    model = Tokenizer.from_str(tokenizer)
    ids = {i: model.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in rows}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for shares in (None, {"hot": 1.0, "s0": 3.0, "s3": 1.0}):
        pieces = packing.pack(docs, tokenizer, 2, window=256, shares=shares, with_ids=True).collect()
        assert not any(p.length < 1 for p in pieces)
        sequences = {}
        for p in pieces:
            want = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4").tobytes()
            assert bytes(p.ids) == want and p.ids_crc32 == zlib.crc32(want) and p.doc_tokens == len(ids[p.doc_id])
            sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.source))
        assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
        assert sorted(sequences) == list(range(len(sequences)))
        for k, own in sequences.items():
            own.sort()
            assert [o[0] for o in own] == [sum(x[1] for x in own[:i]) for i in range(len(own))]
            assert sum(o[1] for o in own) == 256 or k == len(sequences) - 1
        if shares:
            first = [sum(n for _, n, s in sequences[0] if s == source) for source in ("hot", "s0", "s3")]
            assert np.allclose(first, [51.2, 153.6, 51.2], atol=2)
    assert packing.pack(docs.limit(0), tokenizer, 2).count() == 0
