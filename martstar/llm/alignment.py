"""Alignment of two tokenizers' tokens over the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece model; each
encodes a space and the text. Where tokens of both end at the same byte, the
tokens up to there form a group, and each A token of a group is linked with
each of its B tokens.

Groups are found in lockstep: one state vector holds a pair of token pointers
for every lane of a batch, and each numpy step moves all pointers on by the
token that ends first, emits the links of the tokens just entered and the cuts,
and drops finished lanes. A long document runs in several lanes, split where
both tokenizers surely start a new token, so it doesn't hold up the others.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.frames import stored
from martstar.llm.terms import row_slices
from martstar.llm.words import text_bytes

#: Distinct stretches of text whose tokens a worker remembers.
REMEMBERED = 200_000
#: Bytes of text aligned at once; a longer document is aligned whole.
ALIGNED_BYTES = 1 << 20
#: About this many bytes of a document run in one lane.
LANE_BYTES = 512
#: Links of a group beyond this many are counted by distinct ids, not listed.
LISTED_LINKS = 1 << 16
#: The most frequent linked pairs, looked up in memory; all others are joined.
FREQUENT_PAIRS = 1 << 20

ALIGNED = ("key long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, "
           "pairs array<long>, times array<long>")


def _byte_symbols() -> dict[str, int]:
    """Byte-level BPE writes visible Latin-1 characters as themselves, and the other bytes, in order, as U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers, and the tokens of the stretches of text that were met so far."""

    def __init__(self, byte_level: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        symbols = _byte_symbols()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        added = {t["content"] for t in json.loads(byte_level)["added_tokens"]}
        bytes_a = {i: t.encode() if t in added else bytes(symbols[c] for c in t) for t, i in vocabulary.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = [bytes_a.get(i, b"") for i in range(max(bytes_a) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id("▁")
        self.lengths = [np.array([len(t) for t in own], np.int64) for own in (self.bytes_a, self.bytes_b)]
        # an id as text with what follows it: nothing, or one of the separators of the notation
        self.notes = pa.array([f"{i}{after}" for after in ("", ",", "|", ";") for i in range(max(self.sizes))], pa.large_string())
        self.forget()

    @property
    def sizes(self) -> tuple[int, int]:
        return len(self.bytes_a), len(self.bytes_b)

    def forget(self) -> None:
        self.known, self.whole = pa.array([], pa.binary()), np.empty(0, bool)
        self.ids = [np.empty(0, np.int32)] * 2
        self.starts = [np.zeros(1, np.int64)] * 2

    def find(self, stretches: pa.Array) -> np.ndarray:
        """The place of each stretch among the known ones; new ones are encoded first."""
        distinct = stretches.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.forget()
        places = pc.index_in(distinct.dictionary, value_set=self.known)
        new = distinct.dictionary.filter(pc.is_null(places))
        raw = new.to_pylist()
        texts = [s.decode() for s in raw]
        in_a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        in_b = self.b.encode([t[1:] for t in texts], num_threads=1)
        in_b = [ids if t != " " else [self.space] for t, ids in zip(texts, in_b)]
        for i, (own, names) in enumerate(((in_a, self.bytes_a), (in_b, self.bytes_b))):
            ends = np.cumsum([len(x) for x in own], dtype=np.int64) + self.starts[i][-1]
            self.starts[i] = np.concatenate([self.starts[i], ends])
            self.ids[i] = np.concatenate([self.ids[i], np.fromiter((t for x in own for t in x), np.int32)])
        self.whole = np.concatenate([self.whole, np.array(
            [b"".join(map(self.bytes_a.__getitem__, x)) == s == b"".join(map(self.bytes_b.__getitem__, y))
             for s, x, y in zip(raw, in_a, in_b)], bool)])
        places = places.to_numpy(zero_copy_only=False).copy()
        places[np.isnan(places)] = np.arange(len(self.known), len(self.known) + len(raw))
        self.known = pa.concat_arrays([self.known, new])
        return places.astype(np.int64)[distinct.indices.to_numpy()]

    def tokens(self, side: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of a sequence of known stretches, and each stretch's start among them."""
        begin = self.starts[side][places]
        counts = self.starts[side][places + 1] - begin
        starts = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[side][np.repeat(begin - starts[:-1], counts) + np.arange(starts[-1])], starts


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_level, piece_model)


def stretches_of(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where texts can be cut without a change to their tokens: before a space that follows a visible character.

    Neither tokenizer joins a visible character and a following space. Characters that may be white
    space themselves don't count as visible: only ASCII and the two-byte characters from U+00C0 on do.
    """
    before = np.concatenate([[32], data[:-1]])
    lead = np.concatenate([[32, 32], data[:-2]])[:len(data)]
    cut = (data == 32) & (((before > 32) & (before < 127)) | ((before >= 128) & (lead >= 0xC3) & (lead <= 0xDF)))
    cut[starts[:-1]] = True
    return np.append(np.flatnonzero(cut), len(data))


def lockstep(end_a: np.ndarray, end_b: np.ndarray, from_a: np.ndarray, from_b: np.ndarray,
             to_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Advance the A and B pointers of all lanes together until each has passed its last A token.

    ``end_a`` and ``end_b`` are the tokens' last bytes; a lane begins at ``from_a`` and ``from_b``.
    Returns which A and which B tokens close a group, and the links as runs: first and last A token,
    first and last B token, one of the two sides being a single token.
    """
    a, b, first_a, first_b = from_a.copy(), from_b.copy(), from_a.copy(), from_b.copy()
    new_a = new_b = np.ones(len(a), bool)
    closes_a, closes_b = np.zeros(len(end_a), bool), np.zeros(len(end_b), bool)
    runs = [[], [], [], []]
    while len(a):
        # a token just entered is linked with the other side's tokens of its group so far
        for run, part in zip(runs, (np.where(new_a, a, first_a), a, np.where(new_b, b, first_b), b)):
            run.append(part)
        left, right = end_a[a], end_b[b]
        new_a, new_b = left <= right, right <= left
        cut = new_a & new_b
        closes_a[a[cut]] = True
        closes_b[b[cut]] = True
        a, b = a + new_a, b + new_b
        first_a, first_b = np.where(cut, a, first_a), np.where(cut, b, first_b)
        going = a < to_a
        if not going.all():
            a, b, first_a, first_b, new_a, new_b, to_a = (
                x[going] for x in (a, b, first_a, first_b, new_a, new_b, to_a))
    return closes_a, closes_b, tuple(np.concatenate(run or [np.empty(0, np.int64)]) for run in runs)


def _listed(runs: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Links as pairs of an A and a B token, from runs."""
    low_a, high_a, low_b, high_b = runs
    span_a, span_b = high_a - low_a + 1, high_b - low_b + 1
    counts = span_a * span_b
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    wide = np.repeat(span_a > 1, counts)
    return np.repeat(low_a, counts) + step * wide, np.repeat(low_b, counts) + step * ~wide


def _pairs(doc_a: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, size_b: int, closes_a: np.ndarray, closes_b: np.ndarray,
           runs: tuple[np.ndarray, ...], all_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct linked id pairs, as one number ``document * all_pairs + a * size_b + b``, with their links."""
    bounds = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in (closes_a, closes_b)]
    large = np.diff(bounds[0]) * np.diff(bounds[1]) > LISTED_LINKS
    if large.any():
        group = np.cumsum(closes_a) - closes_a
        runs = tuple(r[~large[group[runs[1]]]] for r in runs)
    a, b = _listed(runs)
    found, times = np.unique(doc_a[a] * all_pairs + ids_a[a].astype(np.int64) * size_b + ids_b[b], return_counts=True)
    more = [(found, times)]
    for g in np.flatnonzero(large):
        (own_a, n_a), (own_b, n_b) = (np.unique(ids[bound[g]:bound[g + 1]], return_counts=True)
                                      for ids, bound in zip((ids_a, ids_b), bounds))
        codes = own_a.astype(np.int64)[:, None] * size_b + own_b
        more.append((doc_a[bounds[0][g]] * all_pairs + codes.ravel(), np.outer(n_a, n_b).ravel()))
    if len(more) > 1:
        found, place = np.unique(np.concatenate([m[0] for m in more]), return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, place, np.concatenate([m[1] for m in more]))
        times = total
    return found, times


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int64()))


def _align(model: Tokenizers, rows: pa.RecordBatch, with_groups: bool) -> pa.RecordBatch:
    texts = pc.fill_null(rows.column("text"), "").cast(pa.large_binary())
    count = rows.num_rows
    filled = np.flatnonzero(pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    data, starts = text_bytes(pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), texts.take(pa.array(filled)),
                                                          pa.scalar(b"", pa.large_binary())))
    cuts = stretches_of(data, starts) if len(filled) else np.zeros(1, np.int64)
    places = model.find(pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]))
    owner = np.searchsorted(starts, cuts[:-1], "right") - 1
    # a document of which any token bytes differ from the text has no tokens
    odd = np.bincount(owner[~model.whole[places]], minlength=len(filled)) > 0
    kept = ~odd[owner] if len(owner) else np.empty(0, bool)
    owner, places, at = filled[owner[kept]], places[kept], cuts[:-1][kept]
    (ids_a, from_a), (ids_b, from_b) = (model.tokens(side, places) for side in (0, 1))
    ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(model.lengths, (ids_a, ids_b))]
    lane = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(at // LANE_BYTES, prepend=-1) != 0))
    closes_a, closes_b, runs = lockstep(*ends, from_a[lane], from_b[lane], from_a[np.append(lane[1:], len(owner))])

    doc_a, doc_b = (np.repeat(owner, np.diff(starts)) for starts in (from_a, from_b))
    size_a, size_b = model.sizes
    all_pairs = size_a * size_b
    found, times = _pairs(doc_a, ids_a, ids_b, size_b, closes_a, closes_b, runs, all_pairs)
    n_a, n_b = (np.bincount(d, minlength=count) for d in (doc_a, doc_b))

    # notation: the A ids of a group, then its B ids, group after group
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    before_b = np.concatenate([[0], np.flatnonzero(closes_b) + 1])
    until_a = np.append(np.flatnonzero(closes_a) + 1, len(ids_a))
    base, codes = len(model.notes) // 4, np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + before_b[group_a]] = ids_a + base * np.where(closes_a, 2, 1)
    last = np.diff(doc_b, append=-1) != 0
    codes[np.arange(len(ids_b)) + until_a[group_b]] = ids_b + base * np.where(last, 0, np.where(closes_b, 3, 1))
    written = model.notes.take(pa.array(codes))
    offsets = np.frombuffer(written.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    notes = memoryview(written.buffers()[2] or b"")
    digests = [hashlib.sha256(notes[x:y]).hexdigest() if x < y else "" for x, y in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    groups = pa.LargeStringArray.from_buffers(count, pa.py_buffer(offsets), written.buffers()[2]).cast(
        pa.string()) if with_groups else pa.nulls(count, pa.string())

    per_doc = np.searchsorted(found, np.arange(count + 1) * all_pairs)
    return pa.RecordBatch.from_arrays(
        [rows.column("key"), pa.array(n_a), pa.array(n_b), pa.array(np.bincount(doc_a[closes_a], minlength=count)),
         pa.array(digests), groups, _lists(found % all_pairs, per_doc), _lists(times, per_doc)],
        ["key", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "pairs", "times"])


def align(docs: DataFrame, byte_level: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
          with_groups: bool = False) -> DataFrame:
    """Align both tokenizers' tokens in every text; one row per document, in a stored table.

    ``byte_level`` is tokenizer A's JSON text, ``piece_model`` B's model file as bytes. Columns: the id; ``key``,
    unique per row; ``n_a``, ``n_b`` and ``n_groups``; ``groups``, the aligned groups written as
    ``a1,a2|b1;a3|b2,b3`` (null unless ``with_groups``) and ``groups_sha256``, their SHA-256; ``pairs`` and ``times``,
    the distinct linked id pairs as ``a * (size of B's vocabulary) + b`` and how many links each has.
    Null and empty texts have no tokens, nor do texts that a tokenizer doesn't reproduce byte for byte;
    their ``groups`` and ``groups_sha256`` are empty. Repeated rows stay, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizers(byte_level, piece_model)
        for rows in row_slices(batches, ALIGNED_BYTES):
            yield _align(model, rows, with_groups)

    texts = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    aligned = texts.mapInArrow(run, ALIGNED)
    return stored(aligned.select(F.col("key").alias(id_col), F.monotonically_increasing_id().alias("key"),
                                 *aligned.columns[1:]), "alignment")


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How many documents hold each linked id pair (``pair``, ``n``), in a stored table."""
    return stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")


def _frequent(counts: DataFrame) -> int:
    """The least count for which at most ``FREQUENT_PAIRS`` pairs have it or more."""
    bins = counts.groupBy(F.floor(F.log2("n") * 16).alias("bin")).agg(
        F.count("*").alias("pairs"), F.min("n").alias("least"), F.max("n").alias("most")).orderBy(F.desc("bin")).collect()
    held, least = 0, bins[0].most + 1 if bins else 1
    for b in bins:
        held += b.pairs
        if held > FREQUENT_PAIRS:
            break
        least = b.least
    return least


def link_support(aligned: DataFrame, counts: DataFrame, size_b: int, id_col: str = "doc_id") -> DataFrame:
    """How well the corpus supports each document's links: ``n_links``, ``n_best`` and ``count_sum`` by document.

    ``n_best`` counts links whose pair is in as many documents as any pair with the same A token; ``count_sum``
    adds up the pairs' counts over all links. ``aligned`` and ``counts`` come from ``align`` and ``linked_pairs``.
    """
    best = counts.groupBy(F.floor(F.col("pair") / size_b).cast("long").alias("a")).agg(F.max("n").alias("most"))
    least = _frequent(counts)
    known, tops = counts.filter(F.col("n") >= least).toArrow(), best.toArrow()  # tops: a row per A token at most
    most = np.zeros(int(pc.max(tops["a"]).as_py() or 0) + 1, np.int64)
    most[tops["a"].to_numpy()] = tops["most"].to_numpy()
    order = np.argsort(known["pair"].to_numpy())
    pair, n = known["pair"].to_numpy()[order], known["n"].to_numpy()[order]

    def support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "pair", "n_links", "n_best", "count_sum"]
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                pairs, times = (rows.column(c).flatten().to_numpy() for c in ("pairs", "times"))
                doc = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows.column("pairs")).to_numpy())
                place = np.minimum(np.searchsorted(pair, pairs), max(0, len(pair) - 1))
                held = pair[place] == pairs if len(pair) else np.zeros(len(pairs), bool)
                count = np.where(held, n[place], 0) if len(pair) else np.zeros(len(pairs), np.int64)
                sums = np.zeros((3, rows.num_rows), np.int64)
                for total, part in zip(sums, (times, times * (held & (count == most[pairs // size_b])), times * count)):
                    np.add.at(total, doc, part)
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.nulls(rows.num_rows, pa.int64()), *map(pa.array, sums)], names)
                rest = np.flatnonzero(~held)
                nothing = pa.array(np.zeros(len(rest), np.int64))
                yield pa.RecordBatch.from_arrays([rows.column("key").take(pa.array(doc[rest])), pa.array(pairs[rest]),
                                                  pa.array(times[rest]), nothing, nothing], names)

    parts = stored(aligned.select("key", "pairs", "times").mapInArrow(
        support, "key long, pair long, n_links long, n_best long, count_sum long"), "support")
    rare = counts.filter(F.col("n") < least).withColumn("a", F.floor(F.col("pair") / size_b).cast("long")).join(best, "a")
    rare = parts.filter("pair is not null").select("key", "pair", F.col("n_links").alias("times")).join(rare, "pair").select(
        "key", F.lit(0).cast("long").alias("n_links"), F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0).alias("n_best"),
        (F.col("times") * F.col("n")).alias("count_sum"))
    sums = parts.filter("pair is null").drop("pair").unionByName(rare).groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))
    return aligned.select(id_col, "key", "n_a", "n_b", "n_groups", "groups_sha256").join(sums, "key").drop("key")
