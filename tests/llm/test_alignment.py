"""Token alignment against a plain Python version on rows built here."""

from __future__ import annotations

import collections
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest

from martstar.llm import alignment
from test_duplicates_and_packing import prose

FOLDER = Path(os.environ["TOKENIZER_DIR"])
A, B = (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8"), (FOLDER / "piece_bpe_32k.model").read_bytes()


def brute_force(texts):
    """Encode whole texts, then compare all token ends."""
    model = alignment.Tokenizers(A, B)
    found = []
    for text in texts:
        whole = b" " + (text or "").encode()
        ids = (model.a.encode(whole.decode(), add_special_tokens=False).ids, model.b.encode(text)) if text else ([], [])
        names = (model.bytes_a, model.bytes_b)
        if any(b"".join(own[i] for i in part) != whole for own, part in zip(names, ids)):
            ids = ([], [])
        ends, at = ({}, {}), (0, 0)
        for own, part, end in zip(names, ids, ends):
            at = 0
            for i, token in enumerate(part):
                at += len(own[token])
                end[at] = i + 1
        groups, last = [], (0, 0)
        for at in sorted(ends[0].keys() & ends[1].keys()):
            now = ends[0][at], ends[1][at]
            groups.append((ids[0][last[0]:now[0]], ids[1][last[1]:now[1]]))
            last = now
        found.append((len(ids[0]), len(ids[1]), groups, [(a, b) for x, y in groups for a in x for b in y]))
    held = collections.Counter(pair for *_, links in found for pair in set(links))
    best = collections.defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    rows = []
    for n_a, n_b, groups, links in found:
        note = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((n_a, n_b, len(groups), hashlib.sha256(note.encode()).hexdigest() if note else "", len(links),
                     sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links)))
    return rows


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    parts = ["a", "b", " ", "  ", "é", "\n", "\t", " ", "▁", "ab ", "中文", "😀", "'s", "<s>", "<|endoftext|>", "　", "1 2",
             "́", "１", "\r", "\x00", "\x85", "<0x41>", "the ", "unbelievable", "=" * 40]
    odd = ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(400)]
    return [None, "", " ", "a", " a ", "x" * 5000, "=" * 3000, "no▁piece", " ".join(prose(1, 9000)), "same text", "same text",
            *odd, *(" ".join(prose(i, 40)) for i in range(30))]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 50, 0])
def test_alignment_equals_brute_force(spark, texts, monkeypatch, frequent):
    """Also when most or all pairs are joined."""
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, key int")
    aligned = alignment.align(docs.repartition(3), A, B, with_groups=True)
    got = alignment.link_support(aligned, alignment.linked_pairs(aligned), 32000).collect()
    names = ["n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    want = brute_force(texts)
    for row in got:
        assert tuple(row[n] for n in names) == want[row.doc_id], texts[row.doc_id]
    assert len(got) == len(texts)
    for row in aligned.select("groups", "groups_sha256").collect():
        assert row.groups_sha256 == (hashlib.sha256(row.groups.encode()).hexdigest() if row.groups else "")


def test_links_of_large_groups_are_counted_alike(texts, monkeypatch):
    model = alignment.Tokenizers(A, B)
    rows = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["key", "text"])
    listed = alignment._align(model, rows, True)
    for limit in (0, 3):
        monkeypatch.setattr(alignment, "LISTED_LINKS", limit)
        assert alignment._align(model, rows, True).equals(listed)


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    aligned = alignment.align(docs, A, B)
    got = alignment.link_support(aligned, alignment.linked_pairs(aligned), 32000).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in got) == [(0, 1, 3), (1, 2, 5), (1, 2, 5)]
    empty = alignment.align(docs.limit(0), A, B)
    assert alignment.link_support(empty, alignment.linked_pairs(empty), 32000).count() == 0
