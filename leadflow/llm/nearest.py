"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The trees grow with the table, so that a leaf always holds about as many
vectors. Their upper levels are fitted on a bounded sample; every vector is
filed under one leaf per tree. A query walks all trees through one shared
priority queue, which always opens the leaf that lies closest beyond the
splits passed so far, up to a distance at which the neighbours of some test
queries lie. These neighbours are found exactly, over the whole table. All
vectors in the opened leaves are scored exactly.

Equal vectors are searched once and expanded at the end, so a vector that
fills a third of the table costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from leadflow.llm.storage import stored

NEIGHBOURS = 20
QUERY_EVERY = 20
#: The most vectors that the upper levels are fitted on.
SAMPLE = 20_000
#: Sampled vectors that a split needs at least.
SPLIT_SAMPLE = 20
TREES = 8
#: Vectors in a leaf (about).
LEAF = 1_000
TESTS = 200
#: Share of the test queries' true neighbours that lie within reach.
RECALL = 0.95
BLOCK = 4_000


@dataclass
class Forest:
    """Binary trees over projections on random directions, one direction per tree and level.

    The upper levels split every node at its own median, found on the
    sample. Tables too large for that get more levels, which split each upper
    leaf at medians over all its vectors. Leaves are numbered over all trees.
    """

    directions: np.ndarray
    medians: np.ndarray
    lower: np.ndarray
    norm: float
    #: How far beyond the splits passed a query still opens leaves.
    reach: float = 0.0

    @property
    def levels(self) -> tuple[int, int]:
        """Number of upper and lower levels."""
        return self.directions.shape[1] - self.lower.shape[2], self.lower.shape[2]

    def places(self, vectors: np.ndarray, lifted: bool = True) -> np.ndarray:
        """Projections by vector, tree and level.

        Stored vectors get one more coordinate that gives all the same
        length, so that near means a large inner product; queries get a zero.
        """
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors ** 2).sum(1), 0)) if lifted else np.zeros(len(vectors))
        flat = np.hstack([vectors, rest[:, None]]) @ self.directions.reshape(-1, self.directions.shape[2]).T
        return flat.reshape(len(vectors), *self.directions.shape[:2])

    def file(self, vectors: np.ndarray, askers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each vector in each tree, and how far beyond its own leaf the query beside it finds it."""
        at = self.places(vectors)
        ask = at if askers is None else self.places(askers, lifted=False)
        upper, more = self.levels
        trees = np.arange(TREES)
        node, far = np.zeros(at.shape[:2], np.int64), np.zeros(at.shape[:2])
        for level in range(upper + more):
            split = (self.medians[trees, node + (1 << level) - 1] if level < upper
                     else self.lower[trees, node >> (level - upper), level - upper])
            right = at[:, :, level] > split
            margin = ask[:, :, level] - split
            far += np.where(right != (margin > 0), margin ** 2, 0)
            node = 2 * node + right
        return node + (trees << (upper + more)), far

    def open(self, queries: np.ndarray, trees: int = TREES) -> list[list[int]]:
        """For each query the leaves within reach, nearest first over all trees."""
        upper, more = self.levels
        depth = upper + more
        found = []
        for row in self.places(queries, lifted=False).tolist():
            queue = [(0.0, t, 0, 0) for t in range(trees)]
            opened: list[int] = []
            while queue:
                far, t, level, node = heapq.heappop(queue)
                for i in range(level, depth):
                    split = self.medians[t, node + (1 << i) - 1] if i < upper else self.lower[t, node >> (i - upper), i - upper]
                    margin = row[t][i] - split
                    right = margin > 0
                    if far + margin * margin <= self.reach:
                        heapq.heappush(queue, (far + margin * margin, t, i + 1, 2 * node + (not right)))
                    node = 2 * node + right
                opened.append((t << depth) + node)
            found.append(opened)
        return found


def fit(sample: np.ndarray, norm: float, count: int, leaf: int = LEAF) -> Forest:
    """A forest whose leaves hold about ``leaf`` of ``count`` vectors; lower levels still lack their medians."""
    rng = np.random.default_rng(3)
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / leaf))))
    upper = min(depth, max(0, int(np.log2(max(len(sample), 1) / SPLIT_SAMPLE))))
    directions = rng.normal(size=(TREES, depth, sample.shape[1] + 1))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    forest = Forest(directions, np.zeros((TREES, (1 << upper) - 1)), np.zeros((TREES, 1 << upper, depth - upper)), norm)
    at = forest.places(sample)
    for t in range(TREES):
        members = [np.arange(len(sample))]
        for level in range(upper):
            halves = []
            for i, rows in enumerate(members):
                place = at[rows, t, level]
                middle = forest.medians[t, (1 << level) - 1 + i] = np.median(place) if len(rows) else 0.0
                halves += [rows[place <= middle], rows[place > middle]]
            members = halves
    return forest


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lower_medians(groups: DataFrame, forest: Forest) -> np.ndarray:
    """Medians of the lower levels for each upper leaf, over all its vectors."""
    upper, more = forest.levels
    top = replace(forest, directions=forest.directions[:, :upper], lower=forest.lower[:, :, :0])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _vectors(batch.column(0)).astype(np.float64)
                at = forest.places(vectors)[:, :, upper:].reshape(-1, more)
                yield pa.RecordBatch.from_pydict({"leaf": top.file(vectors)[0].ravel(), "places": list(at)})

    middle = F.array(*(F.percentile_approx(F.col("places")[i], 0.5) for i in range(more)))
    out = forest.lower.copy()
    flat = out.reshape(-1, more)
    # At most one row for each upper leaf, whose number the sample bounds.
    for row in groups.select("vector").mapInArrow(place, "leaf long, places array<double>").groupBy("leaf").agg(middle.alias("m")).collect():
        flat[row.leaf] = row.m
    return out


def true_neighbours(groups: DataFrame, tests: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``tests`` and one of its nearest vectors, by comparison with all; a bounded number."""
    keep = neighbours + 1

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, found = np.zeros((len(tests), 0)), np.zeros((len(tests), 0, tests.shape[1]), np.float32)
        for batch in batches:
            if batch.num_rows:
                vectors = _vectors(batch.column(0))
                here = tests @ vectors.astype(np.float64).T
                top = np.argsort(-here, axis=1)[:, :keep]
                scores = np.hstack([scores, np.take_along_axis(here, top, 1)])
                found = np.concatenate([found, vectors[top]], 1)
                top = np.argsort(-scores, axis=1)[:, :keep]
                scores, found = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top[:, :, None], 1)
        if scores.size:
            yield pa.RecordBatch.from_pydict({
                "test": np.repeat(np.arange(len(tests)), scores.shape[1]), "score": scores.ravel(),
                "vector": [v.tobytes() for v in found.reshape(-1, tests.shape[1])]})

    nearest = F.row_number().over(Window.partitionBy("test").orderBy(F.desc("score")))
    rows = (groups.select("vector").mapInArrow(best, "test long, score double, vector binary")
            .withColumn("_n", nearest).where(F.col("_n") <= keep).select("test", "vector").collect())
    asked, near = tests[[r.test for r in rows]], _matrix([r.vector for r in rows])
    others = (asked != near).any(1)
    return asked[others], near[others]


def _matrix(values: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), "<f4").reshape(len(values), -1).astype(np.float64)


def distinct_vectors(rows: DataFrame, key: str, vector: str, keep: int) -> tuple[DataFrame, DataFrame]:
    """Usable rows as (key, group), and one row per group of equal vectors with its ``keep`` smallest keys.

    Only vectors of the commonest length with finite parts, not all zero,
    take part; rows without a key take none.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.where(F.col(key).isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))
    size = good.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    good = good.where(F.size(vector) == (size[0].n if size else 0))
    # Adding 0.0 turns -0.0 into 0.0.
    parts = F.transform(vector, lambda x: x.cast("float") + F.lit(0.0).cast("float"))
    grouped = good.select(F.col(key).cast("long").alias("key"), parts.alias("vector")).select(
        "key", "vector", F.concat_ws("/", F.xxhash64("vector").cast("string"), F.xxhash64(F.lit(1), "vector").cast("string")).alias("group"))
    first = Window.partitionBy("group").orderBy("key")
    members = (grouped.withColumn("n", F.row_number().over(first)).where(F.col("n") <= keep)
               .groupBy("group").agg(F.min_by("vector", "key").alias("vector"), F.sort_array(F.collect_list("key")).alias("keys")))
    return grouped.select("key", "group"), members


def _best(asked: DataFrame, filed: DataFrame, forest: Forest, sample: list, neighbours: int,
          trees: int = TREES) -> DataFrame:
    """Score each query (``group``, ``vector``) with all vectors in the leaves that it opens; the best of each leaf stay."""
    points, numbers = np.array([r.vector for r in sample], np.float64), {r.group: i for i, r in enumerate(sample)}
    leaves = forest.file(points)[0].ravel()
    order = np.argsort(leaves, kind="stable")
    names, starts = np.unique(leaves[order], return_index=True)
    in_leaf = dict(zip(names.tolist(), np.split(order // TREES, starts[1:])))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                vectors, queries = _vectors(part.column(1)), part.column(0).to_pylist()
                exact = vectors.astype(np.float64)
                scores, opened, least = exact @ points.T, forest.open(exact, trees), []
                for i, leaves in enumerate(opened):
                    # Sampled vectors in these leaves bound the score that a neighbour must reach.
                    there = np.zeros(len(points), bool)
                    for leaf in leaves:
                        there[in_leaf.get(leaf, [])] = True
                    there[numbers.get(queries[i], [])] = False
                    near = scores[i][there]
                    least.append(np.partition(near, -neighbours)[-neighbours] - 1e-6 if len(near) >= neighbours else -np.inf)
                times = [len(x) for x in opened]
                yield pa.RecordBatch.from_pydict({
                    "leaf": np.concatenate(opened), "query": np.repeat(np.array(queries, object), times),
                    "vector": np.repeat(np.array([v.tobytes() for v in vectors], object), times), "least": np.repeat(least, times)})

    probes = stored(asked.select("group", "vector").mapInArrow(ask, "leaf long, query string, vector binary, least double"), "probes")
    # A leaf with many vectors or queries is cut into blocks of both; every pair of blocks is one group.
    sizes = filed.select("leaf", F.lit(1).alias("v"), F.lit(0).alias("q")).unionAll(probes.select("leaf", F.lit(0), F.lit(1)))
    cuts = stored(sizes.groupBy("leaf").agg(F.ceil(F.sum("v") / BLOCK).alias("n_v"), F.ceil(F.sum("q") / BLOCK).alias("n_q"))
                  .where("n_v > 1 or n_q > 1"), "leaf-cuts")

    def blocks(df: DataFrame, name: str, own: str, other: str) -> DataFrame:
        def n(side: str) -> F.Column:
            return F.greatest(F.coalesce(f"n{side}", F.lit(1)), F.lit(1))
        return (df.join(cuts, "leaf", "left").withColumn(own, F.pmod(F.xxhash64(name), n(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), (n(other) - 1).cast("int")))).drop("n_v", "n_q"))

    def score(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        names, others, scores = [np.zeros(0, object)], [np.zeros(0, object)], [np.zeros(0)]
        if len(asked) and len(there):
            vectors, groups_ = _matrix(there["vector"]), there["group"].to_numpy(object)
            queries, least = asked["query"].to_numpy(object), asked["least"].to_numpy()
            for i in range(0, len(asked), 500):
                found, bound = _matrix(asked["vector"].iloc[i:i + 500]) @ vectors.T, least[i:i + 500]
                if len(vectors) > neighbours + 1:
                    # Equal scores at the end all stay, as keys decide between them.
                    bound = np.maximum(bound, np.partition(found, -neighbours - 1, axis=1)[:, -neighbours - 1])
                q, v = np.nonzero(found >= bound[:, None])
                names.append(queries[i + q])
                others.append(groups_[v])
                scores.append(found[q, v])
        return pd.DataFrame({"query": pd.Series(np.concatenate(names), dtype=object),
                             "group": pd.Series(np.concatenate(others), dtype=object), "score": np.concatenate(scores)})

    keys = ["leaf", "_q", "_v"]
    return (blocks(probes, "query", "_q", "_v").groupBy(*keys).cogroup(blocks(filed, "group", "_v", "_q").groupBy(*keys))
            .applyInPandas(score, "query string, group string, score double"))


def search(rows: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding",
           neighbours: int = NEIGHBOURS, sample_size: int = SAMPLE, leaf_size: int = LEAF) -> DataFrame:
    """The ``neighbours`` nearest rows found for each row for which ``is_query(key)`` holds.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's key and its
    inner product ``score``. Ties go to the smaller key. A query itself is
    never its own neighbour, its copies are.
    """
    members, groups = distinct_vectors(rows, key, vector, neighbours + 1)
    groups, members = stored(groups, "vector-groups"), stored(members, "vector-members")
    count, norm = groups.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, " + key + " long, score double")
    share = min(1.0, sample_size / count)
    sample = groups.where(F.pmod(F.xxhash64(F.lit("sample"), "group"), F.lit(1 << 30)) < share * (1 << 30)).select("group", "vector").collect()
    sample = sample or [groups.select("group", "vector").first()]
    points = np.array([r.vector for r in sample], np.float64)
    forest = fit(points, float(norm) ** 0.5, count, leaf_size)
    if forest.levels[1]:
        forest.lower = lower_medians(groups, forest)
    if sum(forest.levels):
        asked, near = true_neighbours(groups, points[::max(1, -(-len(points) // TESTS))], neighbours)
        forest.reach = float(np.quantile(forest.file(near, asked)[1].min(1), RECALL))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _vectors(batch.column(1))
                leaves, raw = forest.file(vectors.astype(np.float64))[0], pa.array([v.tobytes() for v in vectors], pa.binary())
                for t in range(TREES):
                    yield pa.RecordBatch.from_arrays([pa.array(leaves[:, t]), batch.column(0), raw], ["leaf", "group", "vector"])

    filed = stored(groups.select("group", "vector").mapInArrow(index, "leaf long, group string, vector binary"), "leaves")
    queries = members.where(is_query(F.col("key")))
    asked = groups.join(queries.select("group").distinct(), "group", "left_semi")
    # A query always knows itself, and so its copies.
    own = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    best = stored(_best(asked, filed, forest, sample, neighbours).unionByName(
        asked.select(F.col("group").alias("query"), "group", own.alias("score"))), "nearest")
    # Where few vectors lie within reach, the query is compared with all: one tree, opened whole.
    others = best.where(F.col("group") != F.col("query")).groupBy("query").agg(F.countDistinct("group").alias("n"))
    enough = others.where(F.col("n") >= min(neighbours, count - 1)).select(F.col("query").alias("group"))
    short = stored(asked.join(enough, "group", "left_anti"), "short") if count > 1 else asked.limit(0)
    if not short.isEmpty():
        best = best.unionByName(_best(short, filed, replace(forest, reach=float("inf")), sample, neighbours, trees=1))

    best = best.groupBy("query", "group").agg(F.max("score").alias("score"))
    nearest = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first"))
    found = (best.join(groups.select("group", "keys", F.col("keys")[0].alias("first")), "group")
             .withColumn("_n", nearest).where(F.col("_n") <= neighbours + 1)
             .groupBy("query").agg(F.collect_list(F.struct("score", "keys")).alias("found")))
    # All candidates by falling score, then key; enough remain after the query itself is left out.
    flat = F.flatten(F.transform("found", lambda x: F.transform(x["keys"], lambda k: F.struct((-x["score"]).alias("far"), k.alias("key")))))
    ranked = found.select("query", F.slice(F.array_sort(flat), 1, neighbours + 1).alias("found"))
    answers = queries.join(ranked, F.col("group") == F.col("query")).select(
        F.col("key").alias("query_id"),
        F.posexplode(F.slice(F.filter("found", lambda x: x["key"] != F.col("key")), 1, neighbours)).alias("pos", "x"))
    return answers.select("query_id", (F.col("pos") + 1).alias("rank"), F.col("x.key").alias(key), (-F.col("x.far")).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest 20 vectors of every 20th vector."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), lambda k: k % QUERY_EVERY == 0)
