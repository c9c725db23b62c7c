"""Exact join of texts by the Jaccard similarity of their word shingles, as groups of linked documents.

Texts with equal shingle sets are one node. Shingles are counted over all
nodes; one that no other node has cannot be shared, which alone rules out
most texts. Two similar sets must share at least two of their first few
shingles, taken from rare to common, and on these the join is size-aware. A
light set enumerates all pairs of its first shingles, and light sets meet
where a pair is equal. A heavy set, for which pairs would be too many, scans
the lists of nodes behind its single first shingles. The boundary between
both is where the rows of the join are fewest.

Links are checked exactly. As only groups are asked for, nodes are first
compared with representatives of their lists, in turns; nodes that this has
grouped are not compared again. The others are compared where their
differences from a representative agree.

Shingles travel as packed arrays, dealt by hash to groups of bounded size,
so a shingle in a third of all texts adds no more to one task than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadflow.llm.storage import documents, stored, unused
from leadflow.llm.words import cut_text, mix, split_words, text_chunks, windows
from leadflow.operators.components import connected_components

WIDTH = 4
PERCENT = 85
#: Shingles that one task counts at a time (about).
GROUP_SHINGLES = 1_000_000
_HELD = 1_000_000
#: Longer texts are hashed in parts.
_LONG_BYTES = 4 << 20


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes (48 bits) of each text; a text with fewer words is one shingle."""
    if len(texts) == 1 and len(texts[0]) > 2 * _LONG_BYTES:
        parts = [_shingles([part], width)[0] for part in cut_text(texts[0], _LONG_BYTES, width - 1)
                 if len(split_words([part]).starts) >= width]
        if parts:
            return [np.unique(np.concatenate(parts))]
    return _shingles(texts, width)


def _shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    words = split_words([t.lower() for t in texts])
    grams = windows(words.hashes, width) >> np.uint64(16)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = b - a
        if n >= width:
            found = np.sort(grams[a:b - width + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            out.append(windows(words.hashes[a:b], n) >> np.uint64(16) if n else np.zeros(0, np.uint64))
    return out


def _node(found: np.ndarray) -> int:
    """Name of a set: a hash of all its shingles."""
    parts = mix(found + np.uint64(1))
    return int(mix(np.array([parts.sum(dtype=np.uint64) ^ np.uint64(len(found))])).view(np.int64)[0])


def _pack(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def nodes_of(docs: DataFrame, key: str, text: str, width: int = WIDTH) -> DataFrame:
    """Per row its ``key``, set size ``n`` and ``node``; a text without words has size 0 and no node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for texts in text_chunks(batch.column(1)) for s in shingle_sets(texts, width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) if len(s) else None for s in sets], pa.int64())], ["key", "n", "node"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, "key long, n long, node long")


_PACKED = "part int, nodes binary, sizes binary, counts binary, shingles binary, uses binary"


def _dealt(part: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, uses: np.ndarray | None) -> Iterator[dict]:
    """Rows of shingles by part, each with its run-length coded nodes."""
    order = np.lexsort((nodes, part))
    part, nodes, sizes, shingles = part[order], nodes[order], sizes[order], shingles[order]
    uses = None if uses is None else uses[order]
    edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else []
    for a, b in zip(edges[:-1], edges[1:]):
        run = np.flatnonzero(np.concatenate([[True], nodes[a + 1:b] != nodes[a:b - 1]]))
        yield {"part": int(part[a]), "nodes": nodes[a:b][run].astype("<i8").tobytes(), "sizes": sizes[a:b][run].astype("<i4").tobytes(),
               "counts": np.diff(np.append(run, b - a)).astype("<i4").tobytes(), "shingles": _pack(shingles[a:b]),
               "uses": b"" if uses is None else uses[a:b].astype("<i4").tobytes()}


def _opened(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node, set size and shingle of every entry in packed rows."""
    counts = np.frombuffer(b"".join(rows["counts"]), "<i4")
    return (np.repeat(np.frombuffer(b"".join(rows["nodes"]), "<i8"), counts),
            np.repeat(np.frombuffer(b"".join(rows["sizes"]), "<i4"), counts), _unpack(b"".join(rows["shingles"])))


def shared_shingles(docs: DataFrame, text: str, parts: int, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Nodes that may have a similar one: ``node``, ``n``, ``first`` (rarest first) and all ``shared`` shingles."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def rows() -> pa.RecordBatch:
            lengths = np.array([len(s) for _, s in held])
            shingles = np.concatenate([s for _, s in held])
            nodes = np.repeat(np.array([n for n, _ in held], np.int64), lengths)
            part = (shingles % np.uint64(parts)).astype(np.int64)
            return pa.RecordBatch.from_pylist(list(_dealt(part, nodes, np.repeat(lengths, lengths), shingles, None)), schema)

        schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("nodes", "sizes", "counts", "shingles", "uses"))])
        seen: set[int] = set()
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                for found in shingle_sets(texts, width):
                    name = _node(found) if len(found) else None
                    if name is not None and name not in seen:
                        seen.add(name)
                        held.append((name, found))
                        size += len(found)
                if size > _HELD:
                    yield rows()
                    held, size = [], 0
                    seen.clear()
        if held:
            yield rows()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, sizes, shingles = _opened(rows)
        order = np.lexsort((nodes, shingles))
        nodes, sizes, shingles = nodes[order], sizes[order], shingles[order]
        # Copies of one node in different tasks count once.
        new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])])
        nodes, sizes, shingles = nodes[new], sizes[new], shingles[new]
        first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        uses = np.repeat(np.diff(np.append(first, len(shingles))), np.diff(np.append(first, len(shingles))))
        two = uses > 1
        part = (mix(nodes[two].view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        return pd.DataFrame(list(_dealt(part, nodes[two], sizes[two], shingles[two], uses[two])),
                            columns=["part", "nodes", "sizes", "counts", "shingles", "uses"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, sizes, shingles = _opened(rows)
        uses = np.frombuffer(b"".join(rows["uses"]), "<i4")
        order = np.lexsort((shingles, uses, nodes))
        nodes, sizes, shingles = nodes[order], sizes[order], shingles[order].view(np.int64)
        edges = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]]))
        out = []
        for a, b in zip(edges[:-1], edges[1:]):
            n, shared = int(sizes[a]), b - a
            least = -(-n * percent // 100)
            if shared >= least:
                # Shingles that no other node has come first in the order; they are not among these.
                out.append((nodes[a], n, shingles[a:a + (n - least + 2) - (n - shared)], np.sort(shingles[a:b])))
        return pd.DataFrame(out, columns=["node", "n", "first", "shared"])

    return (docs.select(text).mapInArrow(deal, _PACKED).groupBy("part").applyInPandas(count, _PACKED)
            .groupBy("part").applyInPandas(gather, "node long, n long, first array<long>, shared array<long>"))


def heavy_from(sets: DataFrame) -> int:
    """Number of first shingles from which a set is heavy, by the number of rows that the join would need."""
    sizes = sets.groupBy(F.size("first").alias("p")).count().orderBy("p").collect()
    best, boundary, pairs = float("inf"), 0, 0
    for i, (p, n) in enumerate(sizes):
        pairs += n * p * (p - 1) // 2
        # Heavy sets need the single lists of all sets that they can meet.
        cost = pairs + (sum(q * m for q, m in sizes) if i + 1 < len(sizes) else 0)
        if cost < best:
            best, boundary = cost, p + 1
    nothing_light = sum(q * m for q, m in sizes)
    return 0 if nothing_light <= best else boundary


def meeting_points(sets: DataFrame, boundary: int) -> DataFrame:
    """Lists (``point``) in which similar sets meet, with ``node``, ``n`` and ``most``.

    ``most`` bounds what a set can share with another if they first meet
    here: its shared shingles from this one on.
    """
    light = F.size("first") < boundary
    pairs = F.flatten(F.transform("first", lambda x, i: F.transform(
        F.slice("first", i + 2, F.size("first")), lambda y: F.struct(i.alias("at"), F.xxhash64(F.least(x, y), F.greatest(x, y)).alias("point")))))
    # Of two similar sets' first shingles at least two are equal, so the last one of each can be left out.
    first = F.slice("first", 1, F.greatest(F.size("first") - 1, F.lit(1)))
    singles = sets.select("node", "n", "shared", (~light).alias("heavy"), F.posexplode(first).alias("at", "point"))
    most = (F.size("shared") - F.col("at")).alias("most")
    singles = singles.select("node", "n", most, "heavy", "point")
    scanned = singles.groupBy("point").agg(F.max("heavy").alias("scan"), F.count(F.lit(1)).alias("n")).where(F.col("scan") & (F.col("n") > 1))
    return (sets.where(light).select("node", "n", "shared", F.inline(pairs)).select("node", "n", most, "point")
            .unionByName(singles.join(scanned.select("point"), "point", "left_semi").drop("heavy")))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that are similar enough, checked on all shared shingles."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("shared").alias(f"s_{name}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _links_by_difference(rest: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``links`` and those that are missing between nodes that meet in a list.

    Variants of one text share most shingles, which makes their lists long
    and says little. So each node is described by its difference from the
    list's representative: the shingles that only one of both has. Two nodes
    are similar if their differences are small, and then both are similar to
    the node with the smallest one, or if they have enough of them in common.
    The latter pairs meet where the rarest parts of their differences agree:
    first each node with the most central one there, which joins most groups,
    then all that are still in different groups.
    """
    both = F.size(F.array_intersect("shared", "base"))
    away = F.col("n") + F.size("base") - 2 * both
    # A pair is similar if its scores sum up to at most ``unit`` times the number of differences in common.
    unit = 2 * (100 + percent)
    members = stored(
        rest.select("node", "n", "component", F.col("one.b").alias("base_node")).distinct()
        .join(sets.select("node", "shared"), "node").join(sets.select(F.col("node").alias("base_node"), F.col("shared").alias("base")), "base_node")
        .select("base_node", "node", "component", ((100 + percent) * away - (100 - percent) * F.col("n")).alias("score"),
                F.array_union(F.array_except("shared", "base"), F.array_except("base", "shared")).alias("differences")), "differences")
    nearest = members.groupBy("base_node").agg(F.min(F.struct("score", "node", "component")).alias("nearest"))
    others = members.join(nearest, "base_node").where(F.col("node") != F.col("nearest.node"))
    to_nearest = others.where(F.col("component") != F.col("nearest.component")).select(F.col("node").alias("a"), F.col("nearest.node").alias("b"))

    least = others.groupBy("base_node").agg(F.min("score").alias("least"))
    needed = F.greatest(F.lit(1), F.ceil((F.col("score") + F.col("least")) / unit)).cast("int")
    others = (others.join(least, "base_node").withColumn("needed", needed).where(F.size("differences") >= F.col("needed"))
              .select("base_node", "node", "component", "score", "needed", F.explode("differences").alias("difference")))
    uses = others.groupBy("base_node", "difference").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    ranked = (others.join(uses, ["base_node", "difference"]).groupBy("base_node", "node", "component", "score", "needed")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "difference"))).alias("found")).where(F.size("found") >= F.col("needed")))
    first = F.slice("found", F.lit(1), F.size("found") - F.col("needed") + 1)
    ranked = stored(ranked.select("base_node", "node", "component", "score", F.size("found").alias("size"), F.posexplode(first).alias("at", "found"))
                    .select("base_node", "node", "component", "score", (F.col("size") - F.col("at")).alias("most"), "found.difference"), "rare-differences")
    lists = ["base_node", "difference"]

    def enough(*sides: str) -> Column:
        """Whether two nodes can have as many differences in common as they need."""
        return unit * F.least(*(f"most_{s}" for s in sides)) >= sum(F.col(f"score_{s}") for s in sides)

    def side(name: str, nodes: DataFrame) -> DataFrame:
        return nodes.select(*lists, *(F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "score", "most")))

    central = ranked.groupBy(*lists).agg(F.min(F.struct("score", "node", "component", "most")).alias("c")).select(*lists, "c.*")
    to_central = (side("a", ranked).join(side("b", central), lists).where((F.col("component_a") != F.col("component_b")) & enough("a", "b"))
                  .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    links = links.unionByName(stored(_linked(to_nearest.unionByName(to_central).distinct(), sets, percent), "links"))

    groups = stored(connected_components(links), "link-groups")
    ranked = ranked.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = (ranked.groupBy(*lists).agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select(*lists))
    ranked = stored(ranked.join(apart, lists), "apart")
    left = side("a", ranked).join(side("b", ranked).withColumnsRenamed({c: f"{c}_b" for c in lists}),
                                  (F.col("base_node") == F.col("base_node_b")) & (F.col("difference") == F.col("difference_b"))
                                  & (F.col("component_a") < F.col("component_b")) & enough("a", "b"))
    pairs = left.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    return links.unionByName(_linked(pairs, sets, percent))


def node_links(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that connect all similar sets, directly or through others."""
    def can_link(n: Column, m: Column, most: Column) -> Column:
        """Whether sets of ``n`` and ``m`` shingles can be similar if they share at most ``most``."""
        return (100 + percent) * most >= percent * (n + m)

    points = stored(meeting_points(sets, heavy_from(sets)), "points")
    links = groups = None
    turn = 0
    while True:
        # Lists whose nodes are all in one group are done with; so are nodes that no set in their list can match.
        rest = points.withColumn("component", F.col("node")) if groups is None else (
            points.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
        order = F.struct(F.xxhash64(F.lit(turn), "node").alias("turn"), F.col("node").alias("b"), F.col("component").alias("other"))
        lists = (rest.groupBy("point").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                           F.min("n").alias("least_n"), F.min(order).alias("one"))
                 .where("lo != hi").select("point", "least_n", "one"))
        # A match has at least ``percent`` of a node's shingles, and may be larger than the smallest set in the list.
        smallest_match = F.greatest("least_n", F.ceil(F.col("n") * percent / 100))
        rest = stored(rest.join(lists, "point").where(can_link(F.col("n"), smallest_match, F.col("most"))), "unlinked")
        # Each node meets one representative of its lists that is not in its group.
        met = (rest.where(F.col("one.other") != F.col("component")).groupBy(F.col("node").alias("a"))
               .agg(F.min("one").alias("one")).select("a", F.col("one.b").alias("b")))
        new = stored(_linked(met, sets, percent), "links")
        found, active = new.count(), rest.select("node").distinct().count()
        links = new if links is None else links.unionByName(new)
        # Once representatives seldom match, the nodes that are left are told apart by their differences.
        if 20 * found <= active:
            break
        groups = stored(connected_components(links), "link-groups")
        turn += 1
    return _links_by_difference(rest, links, sets, percent)


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per row ``key``, ``n_shingles`` and ``component_id``, the smallest key that links reach from it.

    A null text counts as empty; a text without words is linked with
    nothing. A row without a key is grouped with others but never names a
    group; repeated rows each get their row.
    """
    nodes = stored(nodes_of(docs, key, text, width), "nodes")
    total = nodes.agg(F.sum("n")).first()[0] or 0
    sets = stored(shared_shingles(docs, text, max(8, -(-total // GROUP_SHINGLES)), width, percent), "shared-shingles")
    groups = stored(connected_components(node_links(sets, percent)), "groups")
    named = (nodes.groupBy("node").agg(F.min("key").alias("key")).where(F.col("node").isNotNull())
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = stored(named.join(named.groupBy("component").agg(F.min("key").alias("component_id")), "component")
                   .select("node", "component_id"), "group-names")
    return nodes.join(names, "node", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(documents(spark, folder))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies, and the row with the smallest id of each group of them.

    Near copies share four fifths of their five-word shingles. Rows are told
    apart by a number of their own, as ids may be missing or repeated.
    """
    row = unused(docs, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = stored(similar_groups(rows, key=row, width=5, percent=80).join(rows.select(row, "doc_id"), row), "row-groups")
    # A row without an id is kept only if its whole group has none.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row")))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)
