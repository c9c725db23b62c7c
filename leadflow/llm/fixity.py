"""Fixity audit of web archives with hash trees.

Each archive record is hashed where it lies. Records of one offset range
form a leaf, 16 neighbouring nodes form the next, up to one root per
archive. Two replicas are compared from the roots down; only branches whose
hashes differ are opened, so an intact archive costs one comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, Window

from leadflow.llm.storage import stored

PAGES_PER_ARCHIVE = 1_000
RANGE_BYTES = 1 << 16
FAN_OUT = 16
#: Levels above the records; the top one spans 256 MiB, and a root joins an archive's top nodes.
LEVELS = 4


def archive_records(pages: DataFrame) -> DataFrame:
    """Lay pages out as WARC response records: ``archive``, ``offset``, ``length`` and ``digest``.

    Archives hold neighbouring page ids; a page without an id goes to one by
    its content. A null url or body counts as empty, repeated pages get a
    record each.
    """
    body = F.coalesce("html", F.lit(""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(head, body, F.lit("\r\n\r\n"))
    place = F.coalesce(F.col("page_id"), F.pmod(F.xxhash64("url"), F.lit(1 << 40)))
    rows = pages.select(F.floor(place / PAGES_PER_ARCHIVE).alias("archive"), place.alias("_place"), F.col("url").alias("_url"),
                        F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    before = (Window.partitionBy("archive").orderBy("_place", "_url", "length", "digest")
              .rowsBetween(Window.unboundedPreceding, -1))
    return rows.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "digest")


def _parents(nodes: DataFrame, index: str, span: int) -> DataFrame:
    """Join the hashes of neighbouring nodes, in order, to one hash per ``span`` positions."""
    return (nodes.groupBy("archive", F.floor(F.col(index) / span).alias("node"))
            .agg(F.sha2(F.concat_ws(";", F.transform(
                F.sort_array(F.collect_list(F.struct(index, "hash"))),
                lambda x: F.concat_ws(":", x[index].cast("string"), x["hash"]))), 256).alias("hash")))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The tree's levels from the records (``node`` is the offset) to one root per archive."""
    leaves = records.select("archive", F.col("offset").alias("node"), F.concat_ws("/", F.col("length").cast("string"), "digest").alias("hash"))
    levels = [stored(leaves, "tree-records")]
    for i in range(LEVELS):
        levels.append(stored(_parents(levels[-1], "node", RANGE_BYTES if i == 0 else FAN_OUT), f"tree-{i}"))
    top = levels[-1].withColumnRenamed("node", "at")
    return [*levels, _parents(top.withColumn("at", F.col("at")), "at", 1 << 40)]


def audit(primary: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Records that differ between two trees: ``archive``, ``offset``, ``fault`` and both ``length/digest`` pairs.

    ``fault`` is ``changed``, ``missing`` (from the replica) or ``extra``.
    """
    suspects = None
    for level in range(len(primary) - 1, -1, -1):
        sides = []
        for tree, name in ((primary, "expected"), (replica, "found")):
            nodes = tree[level].withColumnRenamed("hash", name)
            if suspects is not None:
                # From the roots any top node follows; further down the number names the parent.
                span = 1 << 40 if level == len(primary) - 2 else RANGE_BYTES if level == 0 else FAN_OUT
                open_nodes = suspects.select("archive", F.col("node").alias("_parent"))
                nodes = (nodes.withColumn("_parent", F.floor(F.col("node") / span))
                         .join(open_nodes, ["archive", "_parent"], "left_semi").drop("_parent"))
            sides.append(nodes)
        both = sides[0].join(sides[1], ["archive", "node"], "full")
        suspects = stored(both.where(~F.col("expected").eqNullSafe(F.col("found"))), "suspects")
    fault = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return suspects.select("archive", F.col("node").alias("offset"), fault.alias("fault"), "expected", "found")
