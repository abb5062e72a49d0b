"""Finding benchmark passages in training documents with spaced seeds.

A seed is a fixed mask over a run of words: the words it selects are hashed, the
others may differ. Equal seeds of a benchmark item and a document propose an
alignment, which is then compared word by word. One changed word breaks every
plain run of words that covers it, but only those masks that select it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.llm.frames import hash_filter, may_contain, stored
from martstar.llm.words import mix, word_hashes

#: Selected (1) and ignored (0) words of each seed. In every passage of 12 words or more of which 80% agree, at least one
#: of these selects only words that agree: this holds for 12, 15 and 20 words, and every such passage has one of these in it.
MASKS = ("11110111", "111010001011", "11000110111", "110111011", "11110100101", "1111001011")
#: For benchmark items below 12 words: of five words that agree but for one, one of these leaves out that one.
SHORT_MASKS = ("01111", "10111", "11011", "11101", "11110")
#: So many words that agree make up for one that doesn't, so at least 80% of a passage agree.
AGREEING = 4
#: A shared passage has at least this many words, or is the whole item.
PASSAGE_WORDS = 12

SEEDS = "seed long, id long, position int"


def seeds(words: np.ndarray, starts: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed hash, text and word position for every place where ``mask`` fits into one text."""
    fits = max(0, len(words) - len(mask) + 1)
    total = np.full(fits, int(mask, 2), np.uint64)
    for i, selected in enumerate(mask):
        if selected == "1":
            total = (total + words[i:i + fits]) * np.uint64(0xD6E8FEB86659FD93)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:fits]
    inside = np.arange(fits) + len(mask) <= starts[text + 1]
    return mix(total[inside]), text[inside], (np.arange(fits) - starts[text])[inside]


def _seed_rows(texts: DataFrame, id_col: str, text_col: str, allowed: np.ndarray | None = None) -> DataFrame:
    """Seeds of all texts; with ``allowed``, only those whose bits it has."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                words, starts = word_hashes(rows.column(1))
                short = np.diff(starts) < PASSAGE_WORDS
                for mask in MASKS + SHORT_MASKS:
                    found, text, position = seeds(words, starts, mask)
                    if allowed is not None:
                        keep = may_contain(allowed, found)
                    else:
                        keep = short[text] == (mask in SHORT_MASKS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[keep].view(np.int64)), rows.column(0).take(pa.array(text[keep])),
                         pa.array(position[keep], pa.int32())], ["seed", "id", "position"])

    return texts.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(emit, SEEDS)


def best_passage(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start in the document, length and equal words of the best passage when item word 0 lies at ``shift``.

    Of all passages that are long enough and at least 80% alike, it has the most equal
    words after ``AGREEING`` are taken off for each different one. Without any, the length is 0.
    """
    first, last = max(0, shift), min(len(document), shift + len(item))
    equal = document[first:last] == item[first - shift:last - shift]
    least = min(PASSAGE_WORDS, len(item))
    if len(equal) < least:
        return first, 0, 0
    value = np.concatenate([[0], np.cumsum(np.where(equal, 1, -AGREEING))])
    gain = value[least:] - np.minimum.accumulate(value[:len(value) - least])
    end = int(np.argmax(gain))
    if gain[end] < 0:
        return first, 0, 0
    start = int(np.argmin(value[:end + 1]))
    return first + start, end + least - start, int(equal[start:end + least].sum())


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The best shared passage of every document and benchmark item that share one.

    Returns the document's id, the item's id, ``start`` (word in the document),
    ``words`` (length) and ``similarity``. Passages have 12 words or more, or are
    whole items of 5 words or more, and at least 80% of their words agree in
    place. Null and empty texts and items below 5 words share nothing; rows with
    a null id are skipped; repeated rows count once; empty tables give no rows.
    """
    items = stored(benchmark.select(F.col(item_col).cast("long").alias("item"),
                                    F.col(item_text_col).cast("string").alias("item_text"))
                   .filter("item is not null"), "items")
    wanted = stored(_seed_rows(items, "item", "item_text"), "seeds").withColumnsRenamed(
        {"id": "item", "position": "item_position"}).distinct()
    bits = min(27, max(20, math.ceil(math.log2(1 + 200 * wanted.count()))))
    hits = _seed_rows(docs, id_col, text_col, hash_filter(wanted, "seed", bits)).filter("id is not null")
    aligned = (hits.join(wanted, "seed").select("id", "item", (F.col("position") - F.col("item_position")).alias("shift"))
               .distinct())
    aligned = stored(aligned.join(items, "item").groupBy("id").agg(
        F.collect_list(F.struct("item", "shift", "item_text")).alias("found")), "aligned")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc, best = word_hashes(batch.column(1).slice(i, 1))[0], {}
                for hit in batch.column(2)[i].as_py():
                    item = word_hashes(pa.array([hit["item_text"]]))[0]
                    start, length, same = best_passage(doc, item, hit["shift"])
                    if length:
                        best[hit["item"]] = max(best.get(hit["item"], (0, 0, 0)), (same, -start, length))
                if best:
                    same, start, length = (np.array(x) for x in zip(*best.values()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[i].as_py()] * len(best), pa.int64()), pa.array(list(best), pa.int64()),
                         pa.array(-start, pa.int32()), pa.array(length, pa.int32()), pa.array(same / length)],
                        ["id", "item", "start", "words", "similarity"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("document_text"))
    found = texts.join(aligned, "id").mapInArrow(
        verify, "id long, item long, start int, words int, similarity double")
    return found.dropDuplicates(["id", "item"]).withColumnsRenamed({"id": id_col, "item": item_col})
