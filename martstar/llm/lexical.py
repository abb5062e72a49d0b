"""Ranked lexical search: the best documents for each item of a query set, by dense blocked multiplication.

A document scores, for each distinct term that it shares with an item, the
term's rarity times an impact that grows with its occurrences and shrinks with
the document's length. All of this is integer arithmetic.

Items are dealt into tiles. A tile keeps only the vocabulary of its own items,
as a dense matrix of term weights; documents become dense matrices of impacts
over the same vocabulary, and one matrix product gives the scores of all
documents of a tile for all its items. The product runs in float64, which adds
whole numbers without error below 2**53, so the vocabulary is cut where a
partial sum could get larger. Each task keeps its best documents per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martstar.llm.frames import stored
from martstar.llm.terms import counts_of, row_slices, terms

#: Item terms held by one pass over the documents; more items take further passes.
PASS_TERMS = 1 << 19
#: Cells of one dense matrix (8 bytes each).
CELLS = 1 << 21
#: No impact reaches this.
IMPACT_LIMIT = 10**6
#: Exact whole numbers in float64 end here.
EXACT = 2**53
#: Parts into which an item's candidates are dealt before the last ranking.
PARTS = 64
#: Stands for a null id in tasks; it follows every other id among equal scores.
NO_ID = np.iinfo(np.int64).max


@dataclass
class Tile:
    """Items with their common vocabulary: places in the pass's vocabulary, and a weight for each term and item."""

    items: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """Scores of documents (rows) for the items (columns), exact for any number of terms."""
        step = max(1, EXACT // (IMPACT_LIMIT * int(self.weights.max(initial=1))))
        total = np.zeros((len(impacts), len(self.items)), np.int64)
        for at in range(0, len(self.vocabulary), step):
            total += (impacts[:, at:at + step] @ self.weights[at:at + step]).astype(np.int64)
        return total


def tiles(owner: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[Tile]:
    """Deal items, given as rows of item, term and weight in order of item, into tiles of at most ``CELLS`` cells.

    A single item may exceed that; it then has a tile of its own.
    """
    made, begin = [], 0
    edges = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(owner))
    for i in range(1, len(edges)):
        if i + 1 == len(edges) or (i + 1 - begin) * (edges[i + 1] - edges[begin]) > CELLS:
            rows = slice(edges[begin], edges[i])
            items, column = np.unique(owner[rows], return_inverse=True)
            vocabulary, place = np.unique(term[rows], return_inverse=True)
            weights = np.zeros((len(vocabulary), len(items)))
            weights[place, column] = weight[rows]
            made.append(Tile(items, vocabulary, weights))
            begin = i
    return made


class Best:
    """The best documents per item so far, as arrays in order of item, falling score and rising document id."""

    def __init__(self, limit: int, items: int):
        self.limit, self.least = limit, np.ones(items, np.int64)
        self.item = self.score = self.doc = np.empty(0, np.int64)

    def add(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        """Merge a tile's scores. Documents that equal the last one held stay candidates, as their id may be smaller."""
        least = self.least[items]
        if len(docs) > self.limit:
            least = np.maximum(least, np.partition(scores, -self.limit, axis=0)[-self.limit])
        row, column = np.nonzero(scores >= least)
        if not len(row):
            return
        item = np.concatenate([self.item, items[column]])
        score = np.concatenate([self.score, scores[row, column]])
        doc = np.concatenate([self.doc, docs[row]])
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = rank < self.limit
        self.item, self.score, self.doc = item[kept], score[kept], doc[kept]
        full = rank[kept] == self.limit - 1
        self.least[self.item[full]] = self.score[full]


def _statistics(texts: DataFrame, vocabulary: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sums = np.zeros(len(vocabulary), np.int64), np.zeros(2, np.int64)
        for rows in row_slices(batches):
            found, starts = terms(rows.column("text"))
            held += np.bincount(counts_of(found, starts, vocabulary)[1], minlength=len(held))
            sums += [np.count_nonzero(np.diff(starts)), len(found)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(held)), pa.int32()), pa.array(np.append(sums, held))],
                                         ["term", "n"])

    counted = texts.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(vocabulary) + 2, np.int64)
    n[counted["term"].to_numpy() + 2] = counted["n"].to_numpy()
    return int(n[0]), int(n[1]), n[2:]


def _candidates(texts: DataFrame, pairs: pa.Table, limit: int, item_type: str) -> DataFrame:
    """Each task's best documents for the items whose terms ``pairs`` (item, term) lists."""
    names = pairs["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = pairs["term"].combine_chunks().dictionary_encode()
    ids, vocabulary = names.dictionary, words.dictionary
    n_docs, n_terms, held = _statistics(texts, vocabulary)
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    order = np.argsort(names.indices.to_numpy(), kind="stable")
    term = words.indices.to_numpy()[order]
    dealt = tiles(names.indices.to_numpy()[order], term, rarity[term])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(limit, len(ids))
        for rows in row_slices(batches):
            docs = pc.fill_null(rows.column("id"), NO_ID).to_numpy(zero_copy_only=False)
            found, starts = terms(rows.column("text"))
            text, place, times = counts_of(found, starts, vocabulary)
            length = np.array([10 + 90 * int(n) * n_docs // max(1, n_terms) for n in np.diff(starts)], np.int64)
            impact = 10**9 * times // (1000 * times + 8 * length[text])
            for tile in dealt:
                column = np.searchsorted(tile.vocabulary, place)
                column[column == len(tile.vocabulary)] = 0
                own = tile.vocabulary[column] == place
                row, column, value = text[own], column[own], impact[own]
                step = max(1, CELLS // max(len(tile.vocabulary), len(tile.items)))
                for at in range(0, len(docs), step):
                    part = slice(*np.searchsorted(row, [at, at + step]))
                    dense = np.zeros((min(step, len(docs) - at), len(tile.vocabulary)))
                    dense[row[part] - at, column[part]] = value[part]
                    best.add(tile.items, docs[at:at + step], tile.scores(dense))
        doc = pa.array(best.doc, mask=best.doc == NO_ID)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(best.item)), doc, pa.array(best.score)], ["item", "doc", "score"])

    return texts.mapInArrow(search, f"item {item_type}, doc long, score long")


def rank(docs: DataFrame, items: DataFrame, limit: int = 10, id_col: str = "doc_id", text_col: str = "text",
         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each item, its ``limit`` best documents: the item's id, ``rank`` from 1, the document's id and ``score``.

    Only documents with a score above 0 are listed; of equal scores the smaller id comes
    first, a null id last. Null texts hold no terms. Items that share an id, or have none, are
    searched as one with all their terms; repeated documents are ranked each. Items without
    terms, and empty tables, give no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    item_type = wanted.schema["item"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_slices(batches):
            found, starts = terms(rows.column("text"))
            owner = pa.array(np.repeat(np.arange(rows.num_rows), np.diff(starts)))
            yield pa.RecordBatch.from_arrays([rows.column("item").take(owner), found], ["item", "term"])

    pairs = stored(wanted.mapInArrow(split, f"item {item_type}, term binary").distinct(), "item-terms")
    passes = -(-pairs.count() // PASS_TERMS)
    found = None
    for i in range(passes):
        part = pairs.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).toArrow()
        if part.num_rows:
            own = _candidates(texts, part, limit, item_type)
            found = own if found is None else found.union(own)
    if found is None:
        found = pairs.select("item", F.lit(0).cast("long").alias("doc"), F.lit(0).cast("long").alias("score")).limit(0)
    best_first = [F.desc("score"), F.asc_nulls_last("doc")]
    found = found.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(PARTS)))
    for group in (["item", "part"], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).filter(
            F.col("rank") <= limit)
    return found.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
