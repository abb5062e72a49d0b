"""Removing passages that repeat anywhere in the corpus, found with Burrows-Wheeler transforms.

A passage is a string of ``LENGTH`` bytes that starts in two or more places. Equal
strings must meet in one task, so each string is dealt by a core: the hash of a
part of it that its own smallest 64-byte sample points out. Neighbouring strings mostly
share their core and travel as one segment. A core that occurs once can't be part
of a repeat; equal segments repeat as a whole and are dealt with by counting.

What remains are different segments around the same core. They are joined to one
text per task, whose transform gives the common prefixes of neighbouring suffixes
by interval expansion: intervals of suffixes that start alike are extended backwards
by one byte, breadth first, and each extension at depth d marks borders with a common
prefix of d bytes. At depth ``LENGTH`` it stops: borders without a mark join repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.frames import stored
from martstar.llm.words import mix, powers, text_bytes

LENGTH = 400
SAMPLE = 64
WINDOW = LENGTH - SAMPLE + 1
#: Strings whose sample lies up to this many bytes further on share a core.
CELL = 113
#: Bytes of text that are searched for samples at once.
BLOCK_BYTES = 1 << 18
#: Bytes that are transformed at once, which takes about a hundred times as much memory. If the different segments around
#: one core are longer, their strings are counted instead.
TRANSFORM_BYTES = 3 << 20


def _blocks(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``BLOCK_BYTES`` that together hold every string; texts are cut only if longer."""
    row, last = 0, len(starts) - 1
    while row < last:
        to = max(row + 1, int(np.searchsorted(starts, starts[row] + BLOCK_BYTES, "right")) - 1)
        for at in range(int(starts[row]), int(starts[to]), 1 << 22) if to == row + 1 else (int(starts[row]),):
            yield at, min(int(starts[to]), at + (1 << 22) + LENGTH - 1)
        row = to


def segments(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first start, number of starts, core hash and content hash of all segments of the texts."""
    found = []
    for low, high in _blocks(starts):
        block = data[low:high]
        size = len(block)
        if size < LENGTH:
            continue
        up, down = powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(mix(np.arange(256, dtype=np.uint64) + np.uint64(77))[block] * up[:-1], out=sums[1:])

        def hashes(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix((sums[end] - sums[begin]) * down[begin])

        places = np.arange(size - SAMPLE + 1)
        samples = (mix((sums[SAMPLE:] - sums[:-SAMPLE]) * down[:len(places)]) & np.uint64(~0xFFFFFF & (2**64 - 1))) | places.astype(np.uint64)
        padded = np.full(-(-len(samples) // WINDOW) * WINDOW, 2**64 - 1, np.uint64)
        padded[:len(samples)] = samples
        grid = padded.reshape(-1, WINDOW)
        ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(grid, axis=1).ravel()
        count = size - LENGTH + 1
        sample = (np.minimum(ahead[:count], behind[WINDOW - 1:WINDOW - 1 + count]) & np.uint64(0xFFFFFF)).astype(np.int64)
        start = np.arange(count)
        cell = (sample - start) // CELL
        text = np.searchsorted(starts, start + low, "right") - 1
        inside = start + low + LENGTH <= starts[text + 1]
        change = np.ones(count, bool)
        change[1:] = (sample[1:] != sample[:-1]) | (cell[1:] != cell[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(change)
        length = np.diff(first, append=count)
        first, length = first[inside[first]], length[inside[first]]
        core = sample[first] - cell[first] * CELL
        found.append((text[first], first + low - starts[text[first]], length,
                      hashes(core, core - np.minimum(CELL, WINDOW - cell[first] * CELL) + 1 + LENGTH),
                      hashes(first, first + length + LENGTH - 1)))
    if not found:
        return (*(np.empty(0, np.int64) for _ in range(3)), *(np.empty(0, np.uint64) for _ in range(2)))
    return tuple(np.concatenate(x) for x in zip(*found))


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes at least, by doubling."""
    size = len(text)
    rank = np.zeros(size + 8, np.uint64)
    rank[:size] = text.astype(np.uint64) + np.uint64(1)
    packed = np.zeros(size, np.uint64)
    for i in range(7):  # nine bits a byte, as the end of the text comes before any byte
        packed = packed * np.uint64(512) + rank[i:i + size]
    known = 7
    while True:
        order = np.argsort(packed, kind="stable")
        ordered = packed[order]
        steps = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if known >= depth or steps[-1] == size - 1:
            return order
        rank = np.zeros(size + known, np.uint64)
        rank[order] = (steps + 1).astype(np.uint64)
        packed = rank[:size] * np.uint64(size + 1) + rank[known:known + size]
        known *= 2


def long_borders(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in the suffix order, whether the suffixes before and at it share ``length`` bytes or more.

    The text's last byte must occur nowhere else in it.
    """
    size = len(text)
    transform = text[order - 1]
    back = np.empty(size, np.int64)  # where the suffix one byte longer stands in the order
    back[np.argsort(transform, kind="stable")] = np.arange(size)
    unmarked = np.ones(size + 1, bool)
    unmarked[[0, size]] = False
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        single = high - low == 1
        one = back[low[single]]
        wide_low, sizes = low[~single], (high - low)[~single]
        if len(sizes):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(owner)) + np.repeat(wide_low - np.cumsum(sizes) + sizes, sizes)
            key = owner * 256 + transform[place]
            by_key = np.argsort(key, kind="stable")
            key = key[by_key]
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            last = np.append(first[1:], len(key)) - 1
            low = np.concatenate([one, back[place[by_key[first]]]])
            high = np.concatenate([one, back[place[by_key[last]]]]) + 1
        else:
            low, high = one, one + 1
        new = unmarked[high]
        low, high = low[new], high[new]
        unmarked[high] = False
        if not len(low):
            break
    return unmarked[:size]


def repeated_starts(parts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each part, which of its starts of whole strings begin a string that also starts elsewhere in the parts."""
    text = np.frombuffer(b"\xff".join(parts) + b"\xfe", np.uint8)  # neither byte occurs in UTF-8
    order = sorted_suffixes(text, length)
    borders = long_borders(text, order, length)
    repeated = np.zeros(len(text), bool)
    repeated[order] = borders | np.append(borders[1:], False)
    result, at = [], 0
    for part in parts:
        result.append(repeated[at:at + max(0, len(part) - length + 1)])
        at += len(part) + 1
    return result


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a 400-byte string which also starts anywhere else in the corpus.

    Returns per row the id, ``n_bytes``, ``spans`` (start and length of each maximal run
    that is cut) and ``kept``, the remaining bytes. Strings don't cross texts and are
    judged on the input, so all copies of a passage go. Null text is empty; a repeated
    row is a copy like any other; rows that share an id are told apart by their text.
    An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                text, start, count, core, whole = segments(*text_bytes(rows.column(1)))
                owner = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(owner), rows.column(2).take(owner), pa.array(start), pa.array(count),
                     pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], ["id", "row", "start", "n", "core", "whole"])

    parts = stored(texts.mapInArrow(find, "id long, row long, start long, n long, core long, whole long"), "segments")
    equal = parts.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("id", "row", "start", "n")).alias("one"))
    equal = stored(equal, "equal")
    cores = equal.groupBy("core").agg(F.count("*").alias("kinds"), (F.sum("one.n") + F.count("*") * LENGTH).alias("size")).filter("kinds > 1")
    whole = parts.join(equal.filter("copies > 1").select("core", "whole"), ["core", "whole"], "left_semi").select(
        "id", "row", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))

    different = equal.join(cores.select("core", "size"), "core").select("core", "size", "copies", "one.*")
    wanted = different.groupBy("id", "row").agg(F.collect_list(F.struct("core", "size", "copies", "start", "n")).alias("parts"))
    cut = texts.join(wanted, ["row"]).where(texts["id"].eqNullSafe(wanted["id"])).select(
        texts["id"], "row", F.encode("text", "UTF-8").alias("bytes"), F.explode("parts").alias("part")).select(
        "id", "row", "part.*", F.expr(f"substring(bytes, cast(part.start + 1 as int), cast(part.n + {LENGTH - 1} as int))").alias("content"))
    cut = stored(cut.dropDuplicates(["id", "row", "start"]).repartition("core").sortWithinPartitions("core"), "different")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, total, core = [], 0, None

        def compared() -> pa.RecordBatch:
            rows = []
            for (_, _, id_, row, start, copies, _), flags in zip(waiting, repeated_starts([w[6] for w in waiting])):
                if copies == 1:
                    rows += [(id_, row, start + a, start + b + LENGTH - 1) for a, b in zip(*(x.tolist() for x in _runs(flags)))]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], ["id", "row", "start", "end"])

        for batch in batches:
            for part in zip(*(c.to_pylist() for c in batch.columns)):
                if part[0] != core:
                    if waiting and total + part[1] > TRANSFORM_BYTES:
                        yield compared()
                        waiting, total = [], 0
                    core, total = part[0], total + part[1]
                waiting.append(part)
        if waiting:
            yield compared()

    columns = ["core", "size", "id", "row", "start", "copies", "content"]
    ordered = cut.filter(F.col("size") <= TRANSFORM_BYTES).select(columns).repartition("core").sortWithinPartitions("core")
    found = ordered.mapInArrow(compare, "id long, row long, start long, end long")

    # A core with longer segments than one task should hold: its strings are counted by their digest.
    strings = cut.filter(F.col("size") > TRANSFORM_BYTES).select("id", "row", "start", "copies", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i"), "content").select(
        "id", "row", (F.col("start") + F.col("i")).alias("start"), "copies",
        F.sha2(F.expr(f"substring(content, cast(i + 1 as int), {LENGTH})"), 256).alias("string"))
    often = strings.groupBy("string").agg(F.sum("copies").alias("times")).filter("times > 1")
    counted = strings.join(often, "string", "left_semi").select("id", "row", "start", (F.col("start") + LENGTH).alias("end"))

    ranges = whole.union(found).union(counted).groupBy("id", "row").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")).withColumnsRenamed({"id": "_id", "row": "_row"})

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                data, starts = text_bytes(rows.column(1))
                edges = np.zeros(len(data) + 1, np.int64)
                lists = rows.column(2)
                pairs = lists.flatten()
                owner = np.repeat(np.arange(len(rows)), lists.value_lengths().fill_null(0).to_numpy())
                np.add.at(edges, pairs.field(0).to_numpy() + starts[owner], 1)
                np.add.at(edges, pairs.field(1).to_numpy() + starts[owner], -1)
                removed = np.cumsum(edges[:-1]) > 0
                spans, kept = [], []
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    spans.append([{"start": x, "length": y - x} for x, y in zip(*(e.tolist() for e in _runs(removed[a:b])))])
                    kept.append(data[a:b][~removed[a:b]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.diff(starts)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(kept, pa.binary())],
                    ["id", "n_bytes", "spans", "kept"])

    both = texts.join(ranges, (F.col("row") == F.col("_row")) & F.col("id").eqNullSafe(F.col("_id")), "left")
    return both.select("id", "text", "ranges").mapInArrow(
        cut_out, "id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary").withColumnRenamed("id", id_col)
