"""Near-duplicate groups by SuperMinHash, banding, verification and union-find.

A text is the set of its word shingles. SuperMinHash gives each shingle one slot
of the signature per round, in an order of its own, with a rank that starts at
the round's number. Slots of one set are therefore correlated, which lowers the
variance of the estimate, and rounds stop as soon as no slot can improve.

Texts with equal sets are first reduced to one. Sets that share a band of their
signatures are candidates. Candidates are not expanded into all pairs: every
member of a bucket is compared with one leader, links are confirmed on the full
sets and merged by union-find, and only members of different groups are compared
again, if their whole signatures agree well enough and the parities of their sets
don't rule a link out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.llm.frames import hash_filter, may_contain, stored
from martstar.llm.words import mix, word_hashes
from martstar.operators.components import connected_components

#: 64 bands of 8 slots: a pair with similarity 0.8 shares no band with a probability of 8e-6, one with 0.3 shares
#: any with 4e-3, so texts that only have a common passage rarely meet.
BANDS, BAND_SLOTS = 64, 8
SLOTS = BANDS * BAND_SLOTS
#: Least number of slots in which the last bits of the ranks of two texts agree, if the texts are candidates. A pair
#: with similarity 0.8 has 461 on average, and fewer than this with a probability below 1e-6.
AGREEING = 424
#: Bits of a text's parities. A shingle that only one of two sets holds flips one bit, so parities never differ in more
#: bits than the sets do in shingles. For sets of a few hundred shingles both numbers are nearly the same.
PARITIES = 512
#: Bits of a rank below the number of its round.
_FRACTION = 23
#: Pairs of different groups that are compared directly, per row of the open buckets.
PAIRS_PER_ROW = 8
#: Leaders are tried as long as a turn leaves less than this share of the groups in the open buckets.
PROGRESS = 0.8


def shingle_sets(words: np.ndarray, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; one with fewer than ``size`` words is a single shingle."""
    fits = max(0, len(words) - size + 1)
    total = np.zeros(fits, np.uint64)
    for i in range(size):
        total = (total + words[i:i + fits]) * np.uint64(0xD6E8FEB86659FD93)
    total, sets = mix(total), []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(total[a:b - size + 1]))
        else:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mix(whole + np.array([word]))[0]
            sets.append(np.array([whole][:b - a], np.uint64))
    return sets


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` ranks (a power of two) per set; empty sets keep the largest rank."""
    result = np.full((len(sets), slots), np.iinfo(np.uint32).max, np.uint32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
    first = mix(shingles ^ np.uint64(0xA0761D6478BD642F))
    step, last = (first >> np.uint64(32)) | np.uint64(1), np.uint64(slots - 1)
    active = np.unique(owner)
    for level in range(slots):
        rank = (mix(shingles + np.uint64(level)) >> np.uint64(64 - _FRACTION)).astype(np.uint32)
        slot = ((first + np.uint64(level) * step) & last).astype(np.int64)
        np.minimum.at(result.reshape(-1), owner * slots + slot, rank + np.uint32(level << _FRACTION))
        improvable = result[active].max(axis=1) >= (level + 1) << _FRACTION
        if not improvable.all():
            active = active[improvable]
            keep = np.isin(owner, active)
            owner, shingles, first, step = owner[keep], shingles[keep], first[keep], step[keep]
        if not len(owner):
            break
    return result


def parities(sets: list[np.ndarray], bits: int = PARITIES) -> np.ndarray:
    """One row of ``bits`` bits (a power of two, packed) per set; each tells if an odd number of its shingles falls on it."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.concatenate([*sets, np.empty(0, np.uint64)]) & np.uint64(bits - 1)).astype(np.int64)
    odd = np.bincount(owner * bits + place, minlength=len(sets) * bits).astype(np.uint8) & np.uint8(1)
    return np.packbits(odd.reshape(len(sets), bits), axis=1)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Set size, two hashes of the set, the band hashes, the last bits of all ranks and the parities of every text."""
    factors = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)).reshape(BANDS, BAND_SLOTS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                sets = shingle_sets(*word_hashes(rows.column(1)), size)
                ranks = signatures(sets)
                last = np.packbits((ranks & np.uint32(1)).astype(np.uint8), axis=1).reshape(-1).view(np.int64)
                ranks = ranks.reshape(-1, BANDS, BAND_SLOTS).astype(np.uint64)
                bands = mix(((ranks + np.uint64(1)) * factors).sum(axis=2)).view(np.int64)
                keys = [np.array([(s * np.uint64(m)).sum() if m > 1 else mix(s).sum() for s in sets], np.uint64)
                        for m in (1, 0x9E3779B97F4A7C15)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(k.view(np.int64)) for k in keys),
                     *(pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * (len(x) // len(sets)), x)
                       for x in (bands.reshape(-1), last, parities(sets).reshape(-1).view(np.int64)))],
                    ["id", "n_shingles", "key_a", "key_b", "bands", "last_bits", "parities"])

    return docs.mapInArrow(sketch, "id long, n_shingles long, key_a long, key_b long, bands array<long>, last_bits array<long>, "
                                   "parities array<long>")


def _differing(one: str, two: str, bits: int) -> Column:
    """Number of bits in which the columns ``one`` and ``two``, each followed by 0, 1, ..., differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{one}{i}").bitwiseXOR(F.col(f"{two}{i}"))) for i in range(bits // 64)])


def _may_be_alike(percent: int) -> Column:
    """False if the parities show that two sets differ in too many shingles to be alike; never for alike sets."""
    return (100 + percent) * _differing("p", "q", PARITIES) <= (100 - percent) * (F.col("n_a") + F.col("n_shingles"))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are alike, contracted by union-find within each partition."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().select(F.xxhash64("id").alias("hash"))
    wanted = hash_filter(ids, "hash", 25)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(wanted, batch.column(1).to_numpy().view(np.uint64))))
            for rows in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                sets = shingle_sets(*word_hashes(rows.column(2)), size)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 ["id", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for batch in batches:
            for i in range(batch.num_rows):
                one, two = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint64) for c in (2, 3))
                both = len(one) + len(two) - len(np.union1d(one, two))
                if 100 * both >= percent * (len(one) + len(two) - both):
                    x, y = sorted((root(batch.column(0)[i].as_py()), root(batch.column(1)[i].as_py())))
                    parent[y] = x
        found = [(x, root(x)) for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    sets = docs.select("id", F.xxhash64("id").alias("hash"), "text").mapInArrow(sets_of, "id long, shingles binary")
    both = (pairs.join(sets.withColumnsRenamed({"id": "b", "shingles": "shingles_b"}), "b")
            .join(sets.withColumnsRenamed({"id": "a", "shingles": "shingles_a"}), "a"))
    return both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns per row of ``docs``: the id, ``n_shingles``, ``component_id`` (smallest
    id that links reach, itself included) and ``kept`` (the id is that smallest
    one). Shingles have ``size`` words; a text with fewer words is one shingle; null,
    empty and blank texts have none and link to nothing. A row with a null id is
    its own group with a null ``component_id`` and is kept. Rows that share an id
    count as one document with several texts. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(_sketches(texts, size), "sketches")
    own = ["key_a", "key_b", "n_shingles"]
    classes = stored(sketches.filter("n_shingles > 0 and id is not null").groupBy(own).agg(F.min("id").alias("first")),
                     "classes")
    # a pair meets once, in the first band that both share
    first_shared = F.array_position(F.zip_with("bands_a", "bands_b", lambda a, b: a == b), True) == F.col("band") + 1
    buckets = (sketches.join(classes.select(*own, F.col("first").alias("id")), [*own, "id"], "left_semi")
               .select("id", "n_shingles", F.posexplode("bands").alias("band", "hash"))
               .select("id", "n_shingles", "band", F.xxhash64("band", "hash").alias("bucket")))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    open_rows = stored(buckets.join(shared.select("bucket"), "bucket").withColumn("component", F.col("id")), "buckets")

    groups, turn, before = None, 0, 0
    while True:
        sizes = open_rows.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
            F.sum("n").alias("members"), F.sum(F.col("n") * F.col("n")).alias("within"), F.count("*").alias("groups"))
        total = sizes.agg(F.sum("members"), F.sum((F.col("members") * F.col("members") - F.col("within")) / 2),
                          F.sum(F.col("groups") - 1)).first()
        if not total[2]:
            break
        last = turn > 0 and (total[1] <= PAIRS_PER_ROW * total[0] or total[2] > PROGRESS * before)
        before, turn = total[2], turn + 1
        if last:
            one, two = (open_rows.join(sketches.select(
                "id", F.col("bands").alias(bands), *(F.col("last_bits")[i].alias(f"{side}{i}") for i in range(SLOTS // 64)),
                *(F.col("parities")[i].alias(f"{parity}{i}") for i in range(PARITIES // 64))), "id")
                for side, parity, bands in (("x", "p", "bands_b"), ("y", "q", "bands_a")))
            two = two.drop("band").withColumnsRenamed({"id": "a", "n_shingles": "n_a", "component": "component_a"})
            pairs = (one.withColumnRenamed("id", "b").join(two, "bucket").filter("component_a < component")
                     .filter(_may_be_alike(percent)).filter(_differing("x", "y", SLOTS) <= SLOTS - AGREEING).filter(first_shared))
        else:
            leaders = open_rows.groupBy("bucket").agg(F.min_by(
                F.struct(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("component").alias("component_a")),
                F.xxhash64("component", F.lit(turn)) if turn > 1 else F.col("id")).alias("leader"))
            pairs = (open_rows.withColumnRenamed("id", "b").join(leaders, "bucket").select("*", "leader.*")
                     .filter("component_a != component"))
        alike = f"100 * least(n_a, n_shingles) >= {percent} * greatest(n_a, n_shingles)"
        pairs = stored(pairs.filter(alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       "pairs")
        found = _confirmed(pairs, texts, size, percent)
        if groups is not None:
            found = found.union(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = connected_components(found)
        if last:
            break
        renewed = open_rows.drop("component").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        mixed = renewed.groupBy("bucket").agg((F.min("component") < F.max("component")).alias("mixed")).filter("mixed")
        open_rows = stored(renewed.join(mixed.select("bucket"), "bucket").select(open_rows.columns), "buckets")

    class_groups = classes.withColumn("node", F.col("first"))
    if groups is not None:
        class_groups = class_groups.join(groups, "node", "left").withColumn("first", F.coalesce("component", "first"))
    found = sketches.drop("bands", "last_bits", "parities").join(class_groups.select(*own, "first"), own, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("first", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("id").eqNullSafe(component).alias("kept"))
