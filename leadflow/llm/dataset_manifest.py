"""Hash-tree manifest of a table, with a proof for every row.

Rows are leaves of one tree per partition value (such as a language), and
the trees' roots are leaves of a last one. Consecutive nodes form runs of
``fan_out``; a run's parent is the hash of its members. With the steps from
its leaf to the root, any single row can be checked without the others.

A node lives in the row of its first leaf. So on each level its siblings
are a fixed number of rows away, where lag and lead find them; its slot in
the run and the end of the tree mask those that it lacks. Windows cover
blocks of ``fan_out ** LEVELS`` consecutive leaves. The tops of these blocks
are the leaves of the same step above, so no task holds more than blocks,
however large a tree is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadflow.llm.storage import stored
from leadflow.operators.ordering import rank_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that one window covers.
LEVELS = 10


def leaf_hash(values: list[Column]) -> Column:
    """Hash of a row: each value after its length in bytes, ``-`` for a null, so that no two rows look alike."""
    def coded(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(coded, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _proofs(nodes: DataFrame, most: int, fan_out: int) -> DataFrame:
    """``root`` and ``proof`` of nodes (tree, pos, n, hash), where a tree of ``n`` nodes has positions from 0 to n - 1.

    ``most`` is the largest ``n``. A proof lists, level by level, the hashes
    ``before`` and ``after`` the node in its run.
    """
    col, span = F.col, fan_out ** LEVELS
    rows = nodes.withColumn("block", F.floor(col("pos") / span))
    ordered = Window.partitionBy("tree", "block").orderBy("pos")
    rows = rows.withColumn("node", col("hash"))
    steps = []
    for level in range(LEVELS):
        width = fan_out ** level
        if width >= most:
            break
        slot = F.floor(col("pos") / width) % fan_out
        before = F.concat(*(F.when(slot >= d, F.lag("node", d * width).over(ordered)).otherwise("") for d in range(fan_out - 1, 0, -1)))
        after = F.concat(*(F.coalesce(F.when(slot + d < fan_out, F.lead("node", d * width).over(ordered)), F.lit(""))
                           for d in range(1, fan_out)))
        here = (col("pos") % width == 0) & (col("n") > width)
        step, parent = f"step{level}", F.sha2(F.concat("node", f"step{level}.after"), 256)
        rows = (rows.withColumn(step, F.when(here, F.struct(before.alias("before"), after.alias("after"))))
                .withColumn("node", F.when(col("n") <= width, col("node")).when(col("pos") % (width * fan_out) == 0, parent)))
        steps.append((step, width))
    # Each leaf takes over the steps of the nodes above it, which lie in the rows of their first leaves.
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("tree", "pos", "n", "hash", "block", F.last("node", ignorenulls=True).over(upto).alias("root"), F.array(
        *(F.last(step, ignorenulls=True).over(upto).alias(step) for step, _ in steps)).cast("array<struct<before:string,after:string>>").alias("proof"))
    rows = rows.withColumn("proof", F.filter("proof", lambda s: s.isNotNull()))
    if most <= span:
        return rows.select("tree", "pos", "hash", "root", "proof")
    rows = stored(rows, "manifest-blocks")
    tops = rows.where(col("pos") % span == 0).select(
        "tree", col("block").alias("pos"), F.ceil(col("n") / span).alias("n"), col("root").alias("hash"))
    above = _proofs(tops, -(-most // span), fan_out).select("tree", col("pos").alias("block"), col("root").alias("_root"), col("proof").alias("_proof"))
    return rows.join(above, ["tree", "block"]).select("tree", "pos", "hash", col("_root").alias("root"), F.concat("proof", "_proof").alias("proof"))


def manifest(rows: DataFrame, fields: tuple[str, ...] = FIELDS, tree: str = "lang", key: str = "doc_id",
             received: dict[str, str] | None = None, fan_out: int = 2) -> DataFrame:
    """One row per row of the table: ``key``, ``leaf``, ``subroot`` of its tree, ``root`` and ``proof``.

    ``received`` names, for some fields, the column that holds the value as
    it was read elsewhere; ``leaf_received`` is the hash of the row with
    these values, which :func:`folded` takes to the root if they are intact.

    Within a tree, leaves ascend by ``key`` (nulls first), equal keys by
    their hash; trees ascend by their value, null first. Equal rows are a
    leaf each. An empty table has no rows and no root. Other columns are
    ignored.
    """
    received = received or {}
    leaves = stored(rows.select(
        F.col(tree).cast("string").alias("value"), F.col(key).alias("key"), leaf_hash([F.col(f) for f in fields]).alias("hash"),
        leaf_hash([F.col(received.get(f, f)) for f in fields]).alias("leaf_received")), "manifest-leaves")
    ranked = stored(rank_rows(leaves, [F.col(c).asc_nulls_first() for c in ("value", "key", "hash")], "rank"), "manifest-ranked")
    trees = ranked.groupBy("value").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = stored(rank_rows(trees, [F.col("value").asc_nulls_first()], "tree"), "manifest-trees")
    most, n_trees = trees.agg(F.coalesce(F.max("n"), F.lit(0)), F.count(F.lit(1))).first()

    placed = (ranked.join(trees.withColumnRenamed("value", "_value"), F.col("value").eqNullSafe(F.col("_value")))
              .select("tree", (F.col("rank") - F.col("first")).alias("pos"), "n", "hash", "key", "leaf_received"))
    proofs = stored(_proofs(placed.select("tree", "pos", "n", "hash"), most, fan_out), "manifest-proofs")
    subroots = proofs.where("pos = 0").select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("pos"), F.lit(n_trees).alias("n"), F.col("root").alias("hash"))
    top = _proofs(subroots, n_trees, fan_out).select((F.col("pos") + 1).alias("tree"), F.col("root").alias("_root"), F.col("proof").alias("_proof"))
    return (placed.drop("n", "hash").join(proofs, ["tree", "pos"]).join(top, "tree")
            .select(F.col("key").alias(key), F.col("hash").alias("leaf"), F.col("root").alias("subroot"), F.col("_root").alias("root"),
                    F.concat("proof", "_proof").alias("proof"), "leaf_received"))


def verified_rows(rows: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """The manifest with the received rows checked against it: ``folded_root`` and whether it is the root (``verified``)."""
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return (manifest(rows, received=received)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded(F.col("leaf_received"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
