"""Toxicity scores from the nearest labelled documents.

Documents are compared by the terms that mark toxic examples: whole words, and
beginnings of words, which also catch inflected forms. Over these marks each
document is a TF-IDF vector, and its nearest labelled examples by cosine vote
with their similarity as weight.

The search is exact. Examples lie in blocks, similar ones together; an inverted
index holds each mark's largest weight in a block, so a sum of a few products
bounds the similarity to all examples of a block. Blocks are visited by falling
bound until no further one can hold a nearer example.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.llm.frames import stored
from martstar.llm.terms import counts_of, row_slices, terms

#: About this many labelled documents serve as examples, chosen by a hash of their id.
EXAMPLES = 16_384
#: Bytes of a word's beginning that count as a mark; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6, 7)
#: A term is a mark if holding it multiplies the odds that an example is toxic by this or more, with a log-likelihood
#: ratio that chance reaches about once among all terms tested. Common words of long texts don't get there.
LEAST_LIFT = 4
MARKS = 4096
NEIGHBOURS = 15
#: Examples in a block of the index.
BLOCK = 64
#: The weight of the general share of toxic documents, in units of a fully similar example.
PRIOR_WEIGHT = 1.0
#: Nearest examples named as evidence.
EVIDENCE = 3
ROUNDING = 1e-9


def _forms(found: pa.Array) -> list[pa.Array]:
    return [pc.binary_slice(found, 0, n) if n else found for n in BEGINNINGS]


def _ranges(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``begin``, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(begin - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Examples:
    """Labelled documents as unit vectors, in an inverted index with each mark's largest weight by block."""

    def __init__(self, starts: np.ndarray, marks: np.ndarray, weights: np.ndarray, ids: np.ndarray, toxic: np.ndarray, size: int):
        """Vectors in compressed rows, none of them empty, over ``size`` marks."""
        n, owner = len(ids), np.repeat(np.arange(len(ids)), np.diff(starts))
        heaviest = marks[np.lexsort((-weights, owner))[starts[:-1]]] if n else np.empty(0, np.int64)
        order = np.lexsort((ids, np.diff(starts), heaviest))
        self.ids, self.toxic, self.blocks = ids[order], toxic[order].astype(float), -(-n // BLOCK)
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        key = marks * self.blocks + place[owner] // BLOCK
        by_key = np.argsort(key, kind="stable")
        self.first = np.searchsorted(key[by_key], np.arange(size * self.blocks + 1))
        self.place, self.weight = (place[owner] % BLOCK)[by_key], weights[by_key]
        self.top = np.zeros(size * self.blocks)
        np.maximum.at(self.top, key, weights)
        self.top = self.top.reshape(size, self.blocks)

    def nearest(self, starts: np.ndarray, marks: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """For each unit vector, none of them empty, its ``k`` most similar examples and all that tie with the last.

        Returns vector, example and similarity, in order of vector, falling similarity and example's id.
        """
        n = len(starts) - 1
        best, found = np.zeros((n, k)), [(np.empty(0, np.int64),) * 2 + (np.empty(0),)]
        if n and self.blocks:
            bound = np.add.reduceat(weights[:, None] * self.top[marks], starts[:-1], axis=0)
            order = np.argsort(-bound, axis=1, kind="stable")
            open_ones = np.arange(n)
            for turn in range(self.blocks):
                block = order[open_ones, turn]
                hopeful = bound[open_ones, block] >= np.maximum(best[open_ones].min(axis=1) - ROUNDING, ROUNDING)
                open_ones, block = open_ones[hopeful], block[hopeful]
                if not len(open_ones):
                    break
                counts = np.diff(starts)[open_ones]
                entry, slot = _ranges(starts[open_ones], counts), np.repeat(np.arange(len(open_ones)), counts)
                key = marks[entry] * self.blocks + block[slot]
                counts = self.first[key + 1] - self.first[key]
                posting = _ranges(self.first[key], counts)
                scores = np.bincount(np.repeat(slot, counts) * BLOCK + self.place[posting],
                                     np.repeat(weights[entry], counts) * self.weight[posting],
                                     len(open_ones) * BLOCK).reshape(-1, BLOCK)
                best[open_ones] = np.partition(np.hstack([best[open_ones], scores]), -k, axis=1)[:, -k:]
                row, column = np.nonzero(scores >= np.maximum(best[open_ones].min(axis=1) - ROUNDING, ROUNDING)[:, None])
                found.append((open_ones[row], block[row] * BLOCK + column, scores[row, column]))
        row, example, similarity = (np.concatenate(f) for f in zip(*found))
        near = similarity >= best.min(axis=1)[row] - ROUNDING
        row, example, similarity = row[near], example[near], similarity[near]
        order = np.lexsort((self.ids[example], -np.round(similarity, 9), row))
        return row[order], example[order], similarity[order]


def _unit(starts: np.ndarray, marks: np.ndarray, times: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights of vectors in compressed rows, each of length 1."""
    weights = (1 + np.log(times)) * rarity[marks]
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return weights / np.sqrt(np.bincount(owner, weights**2, len(starts) - 1))[owner]


def _find_marks(labelled: DataFrame) -> pa.Table:
    """The marks of toxic documents among labelled ones (text, toxic): ``kind``, a place in ``BEGINNINGS``, and ``term``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "term", "toxic", "clean"]
        for rows in row_slices(batches):
            found, starts = terms(rows.column("text"))
            toxic = rows.column("toxic").to_numpy()
            owner = np.repeat(np.arange(rows.num_rows), np.diff(starts))
            sums = [int(toxic.sum()), int((1 - toxic).sum())]
            yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([b""]), *(pa.array([s]) for s in sums)], names)
            for kind, form in enumerate(_forms(found)):
                form = form.dictionary_encode()
                size = max(1, len(form.dictionary))
                held = np.unique(owner * size + form.indices.to_numpy())
                counts = (np.bincount(held % size, part[held // size], len(form.dictionary)).astype(np.int64)
                          for part in (toxic, 1 - toxic))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(form.dictionary), kind, np.int32)), form.dictionary,
                                                  *map(pa.array, counts)], names)

    counts = stored(labelled.mapInArrow(count, "kind int, term binary, toxic long, clean long").groupBy("kind", "term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "marks")
    total, tested = counts.filter("kind = -1").first(), counts.count()
    n_toxic, n_clean = (total.toxic, total.clean) if total else (0, 0)

    def part(n: Column) -> Column:
        return F.when(n > 0, n * F.ln(n)).otherwise(0.0)

    toxic, clean, n = F.col("toxic"), F.col("clean"), n_toxic + n_clean
    ratio = 2 * (part(toxic) + part(clean) + part(n_toxic - toxic) + part(n_clean - clean) + part(F.lit(n))
                 - part(toxic + clean) - part(n - toxic - clean) - part(F.lit(n_toxic)) - part(F.lit(n_clean)))
    marked = counts.filter("kind >= 0").filter(toxic * n_clean >= clean * n_toxic * LEAST_LIFT).withColumn("ratio", ratio)
    return marked.filter(F.col("ratio") >= 2 * math.log(max(1, tested))).orderBy(F.desc("ratio"), "kind", "term").limit(MARKS).select("kind", "term").toArrow()


def _vectors(texts: DataFrame, marks: pa.Table) -> DataFrame:
    """Each document's marks and how often it holds them, in a stored table."""
    kinds = marks["kind"].to_numpy()
    own = [np.flatnonzero(kinds == kind) for kind in range(len(BEGINNINGS))]
    vocabularies = [pa.array(marks["term"].take(pa.array(places)).to_pylist(), pa.binary()) for places in own]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            found, starts = terms(rows.column("text"))
            held = [counts_of(form, starts, vocabulary) for form, vocabulary in zip(_forms(found), vocabularies)]
            text = np.concatenate([h[0] for h in held])
            order = np.argsort(text, kind="stable")
            mark = np.concatenate([places[h[1]] for places, h in zip(own, held)])[order]
            begin = pa.array(np.searchsorted(text[order], np.arange(rows.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(begin, pa.array(x, pa.int32())) for x in (mark, np.concatenate([h[2] for h in held])[order])]
            yield pa.RecordBatch.from_arrays([rows.column("id"), *lists], ["id", "marks", "times"])

    return stored(texts.mapInArrow(find, "id long, marks array<int>, times array<int>"), "mark-vectors")


def _rows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, marks and times of the vectors of a table or batch."""
    marks, times = (pa.chunked_array([table[c]]) if isinstance(table, pa.RecordBatch) else table[c] for c in ("marks", "times"))
    counts = pc.list_value_length(marks).to_numpy()
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]), pc.list_flatten(marks).to_numpy().astype(np.int64), pc.list_flatten(
        times).to_numpy()


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score every document from 0 (clean) to 1 (toxic) by its nearest labelled examples.

    ``labels`` holds ids and 0 or 1; of several labels for an id the largest counts, null labels don't. Marks and
    examples come from about ``EXAMPLES`` labelled documents; term rarity is counted over all documents. Returns
    the id, ``score`` and ``evidence``, the nearest examples with their similarity and label. A document without
    marks, such as null or empty text, scores the share of toxic ones among such examples. Without labels all
    documents score 0.25. Repeated rows stay, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(label_col).cast("int").alias("toxic"))
    share = int(min(1, EXAMPLES / max(1, known.count())) * (1 << 30))
    known = stored(known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= share), "examples")
    few = F.broadcast(known)  # about EXAMPLES rows
    marks = _find_marks(texts.join(few, "id").select("text", "toxic"))
    vectors = _vectors(texts, marks)

    counted = vectors.select(F.explode("marks").alias("mark")).groupBy("mark").agg(F.count("*").alias("n")).toArrow()
    held = np.zeros(len(marks))
    held[counted["mark"].to_numpy()] = counted["n"].to_numpy()
    rarity = np.log((1 + vectors.count()) / (1 + held)) + 1
    examples = vectors.join(few, "id").toArrow()
    starts, places, times = _rows(examples)
    toxic, marked = examples["toxic"].to_numpy(), np.diff(starts) > 0
    index = Examples(np.append(starts[:-1][marked], starts[-1]), places, _unit(starts, places, times, rarity),
                     examples["id"].to_numpy()[marked], toxic[marked], len(marks))
    prior = (toxic.sum() + 0.5) / (len(toxic) + 2)
    unmarked = (toxic[~marked].sum() + prior) / ((~marked).sum() + 1)
    evidence = pa.struct([("id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                starts, places, times = _rows(rows)
                filled = np.flatnonzero(np.diff(starts))
                row, example, similarity = index.nearest(np.append(starts[filled], starts[-1]), places,
                                                         _unit(starts, places, times, rarity), NEIGHBOURS)
                row = filled[row]
                count = np.bincount(row, minlength=rows.num_rows)
                # examples that tie with the last share the places that are left
                seats = np.minimum(1, NEIGHBOURS / np.maximum(count, 1))
                votes, against = (np.bincount(row, w, rows.num_rows) * seats for w in (similarity * index.toxic[example], similarity))
                scores = (votes + PRIOR_WEIGHT * prior) / (against + PRIOR_WEIGHT)
                scores[np.diff(starts) == 0] = unmarked
                first = np.arange(len(row)) - np.searchsorted(row, row) < EVIDENCE
                named = pa.StructArray.from_arrays([pa.array(index.ids[example[first]]), pa.array(np.minimum(1, similarity[first])),
                                                    pa.array(index.toxic[example[first]], pa.int32())], fields=list(evidence))
                begin = pa.array(np.searchsorted(row[first], np.arange(rows.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(scores), pa.ListArray.from_arrays(begin, named)],
                                                 ["id", "score", "evidence"])

    return vectors.mapInArrow(judge, "id long, score double, evidence array<struct<id:long,similarity:double,toxic:int>>").withColumnRenamed("id", id_col)
