"""Fixity audit of WARC replicas with Merkle trees over byte ranges.

The records of an archive are hashed; the hashes of each range of offsets, in
order, make a leaf, and nodes of neighbouring ranges are hashed again up to one
root per archive. Replicas with equal roots are equal. Where roots differ, only the
branches that differ are followed, down to the records that are changed, missing
or extra, so an audit of sound replicas compares one hash per archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martstar.llm.frames import stored

#: Bytes of an archive that a leaf covers, and children of a node.
LEAF_BYTES, CHILDREN = 1 << 20, 16
#: Usual size of one archive.
ARCHIVE_BYTES = 1 << 28


def archived(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Pages as WARC response records: (archive, id, record), dealt to archives of about 256 MB by their content.

    Every page makes one record, also without an id or with one that other pages share; a null url or body counts
    as empty. An empty table gives no rows.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    record = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit("")),
                      F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")),
                      F.lit(">\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    size = pages.agg(F.sum(F.octet_length(body) + 200)).first()[0] or 0
    records = pages.select(F.col(id_col).alias("id"), record.alias("record"))
    return records.select(F.format_string("crawl-%06d", F.pmod(F.xxhash64("id", "record"), F.lit(1 + size // ARCHIVE_BYTES))).alias("archive"),
                          "id", "record")


def indexed(records: DataFrame, *copies: str) -> DataFrame:
    """The place of every record in its archive, in order of id, and its hash: (archive, offset, hash).

    ``copies`` names columns with the same record as other replicas hold it; each adds its hash under its own name.
    Records are hashed where they are read, so only hashes and sizes are stored, sorted and shuffled.
    """
    hashes = [F.sha2(F.col(c).cast("binary"), 256).alias(name) for c, name in [("record", "hash"), *((c, c) for c in copies)]]
    sizes = stored(records.select("archive", "id", F.monotonically_increasing_id().alias("_row"),
                                  F.octet_length("record").alias("size"), *hashes), "index")
    order = Window.partitionBy("archive").orderBy("id", "hash", "_row").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("archive", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("offset"), "hash", *copies)


def record_hashes(records: DataFrame, archive_col: str = "archive", offset_col: str = "offset",
                  record_col: str = "record") -> DataFrame:
    """(archive, offset, hash), stored; null archives, offsets and records count as ``""``, -1 and empty."""
    return stored(records.select(
        F.coalesce(F.col(archive_col).cast("string"), F.lit("")).alias("archive"),
        F.coalesce(F.col(offset_col).cast("long"), F.lit(-1)).alias("offset"),
        F.sha2(F.coalesce(F.col(record_col).cast("binary"), F.lit(b"")), 256).alias("hash")), "records")


def _together(place: str, digest: str) -> Column:
    """One hash of all rows' hashes in order of their place."""
    rows = F.sort_array(F.collect_list(F.struct(place, digest)))
    return F.sha2(F.array_join(F.transform(rows, lambda r: F.concat_ws(":", r[place].cast("string"), r[digest])), ","), 256)


def tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """The tree's levels, leaves first, as (archive, node, hash); ``levels`` must suffice for one root per archive."""
    ranges = hashes.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES))
    nodes = [stored(ranges.groupBy("archive", "node").agg(_together("offset", "hash").alias("hash")), "leaves")]
    for _ in range(levels):
        above = nodes[-1].withColumn("parent", F.floor(F.col("node") / CHILDREN))
        nodes.append(stored(above.groupBy("archive", "parent").agg(_together("node", "hash").alias("hash"))
                            .withColumnRenamed("parent", "node"), "nodes"))
    return nodes


def _differing(one: DataFrame, two: DataFrame, place: str) -> DataFrame:
    """Rows of either side, by archive and place, whose hash the other side lacks."""
    right = two.withColumnRenamed("hash", "other_hash")
    return one.join(right, ["archive", place], "full").filter(~F.col("hash").eqNullSafe(F.col("other_hash")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``audit_index`` for replicas given as records: (archive, offset, record)."""
    return audit_index(record_hashes(original), record_hashes(replica))


def audit_index(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two replicas differ: archive, offset, ``problem`` and both hashes.

    Both sides are (archive, offset, hash), in stored tables. The problem is ``changed``, ``missing`` (from
    the replica) or ``extra``. Records repeated at one offset are compared as a whole.
    Equal replicas, empty ones too, give no rows.
    """
    sides = [original, replica]
    highest = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels = 1
    while highest // LEAF_BYTES >= CHILDREN ** levels:
        levels += 1
    trees = [tree(side, levels) for side in sides]
    wrong = None
    for level in range(levels, -1, -1):
        nodes = [t[level] for t in trees]
        if wrong is not None:
            above = wrong.withColumnRenamed("node", "parent")
            nodes = [n.withColumn("parent", F.floor(F.col("node") / CHILDREN)).join(above, ["archive", "parent"], "left_semi")
                     .drop("parent") for n in nodes]
        wrong = stored(_differing(*nodes, "node").select("archive", "node"), "differing")
        if wrong.isEmpty():
            break
    records = [side.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES)).join(wrong, ["archive", "node"], "left_semi")
               .groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_list("hash")), ",").alias("hash"))
               for side in sides]
    problem = F.when(F.col("other_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return _differing(*records, "offset").select("archive", "offset", problem.alias("problem"), "hash", "other_hash")
