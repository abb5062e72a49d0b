"""Packing tokenised documents into training sequences with a controlled mixture.

Every source is a queue of tokens. Sources are served by deficit round-robin:
in each round a source is owed ``window * share`` tokens, gets the whole tokens
of what it is owed so far, and carries the remaining deficit into the next
round. The rounds, laid end to end, are cut every ``window`` tokens, so all
sequences but the last are full and each holds the target mixture to within a
few tokens. When a queue runs dry, the others share its part.

What a source has received before a given round is a closed formula of the
round, so deficits cross windows and partitions without any task waiting for
another: each task places its own documents from their start in their queue.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martstar.llm.frames import stored
from martstar.llm.terms import row_slices, words

#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text tokenised at once. Each time the known words are indexed anew, so this is more than other operators take.
TOKENISED_BYTES = 4 << 20
#: Shares are rounded to this many parts, which keeps the schedule in 64-bit integers.
PARTS = 1 << 16

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "`offset` long, source string")


class WordIds:
    """A tokenizer's ids of the words met so far, in flat arrays that a Python worker keeps from task to task."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.starts = pa.array([], pa.binary()), np.empty(0, "<u4"), np.zeros(1, np.int64)

    def of(self, found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and each word's start among them."""
        distinct = found.dictionary_encode()
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        places = pc.index_in(distinct.dictionary, value_set=self.known)
        new = distinct.dictionary.filter(pc.is_null(places))
        ids = [e.ids for e in self.model.encode_batch_fast([w.decode() for w in new.to_pylist()], add_special_tokens=False)]
        places = pc.fill_null(places, -1).to_numpy(zero_copy_only=False).copy()
        places[places < 0] = np.arange(len(self.known), len(self.known) + len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, np.fromiter((i for own in ids for i in own), "<u4")])
        self.starts = np.concatenate([self.starts, np.cumsum([len(own) for own in ids], dtype=np.int64) + self.starts[-1]])
        places = places[distinct.indices.to_numpy()]
        begin, counts = self.starts[places], self.starts[places + 1] - self.starts[places]
        starts = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[np.repeat(begin - starts[:-1], counts) + np.arange(starts[-1])], starts


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, source_col: str,
              text_col: str) -> DataFrame:
    """Each document's token ids, with its start among the tokens of its source in the same task.

    The tokenizer lower-cases text and never joins it across white space, so each
    distinct word is encoded once per worker.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _word_ids(tokenizer)
        part, queued = TaskContext.get().partitionId(), {}
        for rows in row_slices(batches, TOKENISED_BYTES):
            found, texts = words(rows.column("text"))
            ids, begin = model.of(found)
            ends = begin[texts[1:]]  # each document is followed by the end token
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
            starts, sources = [], [s or "" for s in rows.column("source").to_pylist()]
            for source, size in zip(sources, np.diff(ends, prepend=0).tolist()):
                starts.append(queued.get(source, 0))
                queued[source] = starts[-1] + size
            offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sources), pa.array(np.full(len(ends), part, np.int32)), pa.array(starts, pa.int64()),
                 pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids))])],
                ["doc_id", "source", "part", "start", "ids"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                          F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(encode, "doc_id long, source string, part int, start long, ids binary")


@dataclass
class Phase:
    """Rounds during which the same queues hold tokens; arrays have one entry per source."""

    first_round: int
    rounds: int
    served: np.ndarray
    parts: np.ndarray


class Schedule:
    """What deficit round-robin gives to each source, as a function of the round."""

    def __init__(self, totals: Mapping[str, int], window: int, shares: Mapping[str, float] | None = None):
        """``shares`` are target proportions; by default the sources' own sizes. A source without one follows last."""
        self.sources = sorted(s for s in totals if totals[s])
        self.index = {s: i for i, s in enumerate(self.sources)}
        self.window, self.totals = window, np.array([totals[s] for s in self.sources], np.int64)
        wanted = np.array([(shares or totals).get(s, 0) for s in self.sources], float)
        self.phases: list[Phase] = []
        served, at = np.zeros(len(self.sources), np.int64), 0
        while (left := self.totals - served).any():
            share = np.where(left > 0, wanted, 0)
            share = share if share.any() else (left > 0).astype(float)
            parts = np.where(share > 0, np.maximum(1, np.round(share / share.sum() * PARTS)), 0).astype(np.int64)
            rounds = min(int(n) * int(parts.sum()) // (window * int(p)) for n, p in zip(left, parts) if p) + 1
            self.phases.append(Phase(at, rounds, served, parts))
            at += rounds
            served = self.before(np.array([at]), self.phases[-1])[0]

    def before(self, rounds: np.ndarray, phase: Phase) -> np.ndarray:
        """Tokens that each source (column) has received before each round (row) of a phase."""
        owed = (rounds[:, None] - phase.first_round) * (self.window * phase.parts) // phase.parts.sum()
        return np.minimum(phase.served + owed, self.totals)

    def place(self, source: str, start: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Cut tokens ``[start, start + length)`` of a queue: each piece's start in it and its final position."""
        k, cuts, places = self.index[source], [], []
        for i, phase in enumerate(self.phases):
            stop = self.phases[i + 1].served[k] if i + 1 < len(self.phases) else self.totals[k]
            low, high = max(start, int(phase.served[k])), min(start + length, int(stop))
            if low >= high:
                continue
            owed, whole = self.window * int(phase.parts[k]), int(phase.parts.sum())
            first, last = (-(-(x - int(phase.served[k]) + 1) * whole // owed) - 1 for x in (low, high - 1))
            rounds = np.arange(phase.first_round + first, phase.first_round + last + 2)
            before = self.before(rounds, phase)
            base = before[1:, :k].sum(axis=1) + before[:-1, k:].sum(axis=1)
            begin = np.maximum(before[:-1, k], low)
            filled = begin < np.minimum(before[1:, k], high)
            cuts.append(begin[filled])
            places.append((base + begin - before[:-1, k])[filled])
        return np.concatenate(cuts), np.concatenate(places)


def _pieces(schedule: Schedule, source: str, start: int, size: int) -> tuple[np.ndarray, ...]:
    """A document's pieces: start in it, length and position, also cut where a sequence ends."""
    begin, at = schedule.place(source, start, size)
    length = np.diff(begin, append=start + size)
    room = schedule.window - at % schedule.window
    over = np.flatnonzero(length > room)
    begin = np.concatenate([begin, begin[over] + room[over]])
    at = np.concatenate([at, at[over] + room[over]])
    length = np.concatenate([np.minimum(length, room), length[over] - room[over]])
    order = np.argsort(begin)
    return begin[order] - start, length[order], at[order]


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096,
         shares: Mapping[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source",
         text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens and return one row per piece.

    ``tokenizer`` is the tokenizer's JSON text. A document is its ids and then
    ``end_id``; null text gives the end token alone, a null source is the source
    ``""``, and repeated rows are packed as often as they occur. Only the last
    sequence may be short. ``with_ids`` adds each piece's ids as little-endian
    unsigned 32-bit integers. An empty table gives no rows.
    """
    tokens = stored(tokenised(docs, tokenizer, end_id, id_col, source_col, text_col), "tokens")
    sizes = tokens.groupBy("source", "part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("size"))
    order = Window.partitionBy("source").orderBy("part")
    sizes = stored(sizes.withColumn("base", F.sum("size").over(order) - F.col("size")), "queues")
    totals = {r.source: r.total for r in sizes.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    schedule = Schedule(totals, window, shares)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found, crcs, pieces, sources = [], [], [], []
                for doc, source, start, ids in zip(*(rows.column(i).to_pylist() for i in range(4))):
                    size = len(ids) // 4
                    begin, length, at = _pieces(schedule, source, start, size)
                    parts = [ids[4 * a:4 * (a + n)] for a, n in zip(begin.tolist(), length.tolist())]
                    crcs += map(zlib.crc32, parts)
                    pieces += parts if with_ids else ()
                    sources += [source] * len(parts)
                    found.append((doc, size, begin, length, at))
                counts = [len(f[2]) for f in found]
                docs_of = pa.array([f[0] for f in found], pa.int64()).take(pa.array(np.repeat(np.arange(len(found)), counts)))
                begin, length, at = (np.concatenate([f[i] for f in found]) for i in (2, 3, 4))
                arrays = [docs_of, begin, length, pa.array(crcs, pa.int64()),
                          np.repeat([f[1] for f in found], counts), at // window, at % window, pa.array(sources)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"]
                yield pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a, pa.int64()) for a in arrays]
                                                 + [pa.array(pieces, pa.binary())] * with_ids, names + ["ids"] * with_ids)

    placed = tokens.join(sizes.select("source", "part", "base"), ["source", "part"])
    return placed.select("doc_id", "source", (F.col("base") + F.col("start")).alias("start"), "ids").mapInArrow(
        cut, PIECES + ", ids binary" * with_ids)
