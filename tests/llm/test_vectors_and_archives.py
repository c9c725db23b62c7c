"""Vector search and archive audit on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from leadflow.llm import fixity, nearest


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))]
    vectors[40:90] = [vectors[40]] * 50
    rows = [(i, v) for i, v in enumerate(vectors)] + [
        (300, None), (320, [0.0] * 8), (340, [float("nan")] + [1.0] * 7), (360, [None] + [1.0] * 7), (380, [float("inf")] * 8), (None, vectors[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.search(frame, lambda k: k % 20 == 0, neighbours=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    x = np.array(vectors, np.float32).astype(np.float64)
    for q in range(0, 300, 20):
        near = sorted(((-round(float(x[q] @ x[i]), 9), i) for i in range(300) if i != q))[:5]
        assert found[q] == [(i, -s) for s, i in near]
    assert set(found) == set(range(0, 300, 20))


def test_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6_000, 16)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    rows = nearest.search(frame, lambda k: k % 100 == 0, neighbours=10, sample_size=3_000).collect()
    exact = x.astype(np.float64) @ x[::100].astype(np.float64).T
    hits = 0
    for q in range(60):
        exact[100 * q, q] = -np.inf
        hits += len(set(np.argsort(-exact[:, q])[:10].tolist()) & {r.vec_id for r in rows if r.query_id == 100 * q})
    assert hits / 600 >= 0.9


def test_leaves_stay_small_and_far_queries_get_all_neighbours(spark):
    # Groups of 40 similar vectors, more than the sample can tell apart, and a few queries far from everything.
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(150, 16)), 40, axis=0) + rng.normal(size=(6_000, 16)) * 0.02
    x[[0, 1_000, 2_000]] *= 5
    x = x.astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    groups = nearest.distinct_vectors(frame, "vec_id", "embedding", 11)[1].cache()
    points = x[::20].astype(np.float64)
    forest = nearest.fit(points, float(np.linalg.norm(x.astype(float), axis=1).max()), len(x), leaf=100)
    assert forest.levels == (3, 3)
    forest.lower = nearest.lower_medians(groups, forest)
    sizes = np.bincount(forest.file(x.astype(np.float64))[0].ravel())
    assert sizes.sum() == len(x) * nearest.TREES and sizes.max() < 800

    rows = nearest.search(frame, lambda k: k % 100 == 0, neighbours=10, sample_size=300, leaf_size=100).collect()
    exact = x.astype(np.float64) @ x[::100].astype(np.float64).T
    hits = 0
    for q in range(60):
        exact[100 * q, q] = -np.inf
        found = [r.vec_id for r in rows if r.query_id == 100 * q]
        assert len(set(found)) == 10
        hits += len(set(np.argsort(-exact[:, q])[:10].tolist()) & set(found))
    assert hits / 600 >= 0.9


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert nearest.search(frame, lambda k: k >= 0).count() == 0


def test_audit_names_every_damaged_record(spark):
    # Pages made up for the test, with nulls and a repeated row.
    rows = [(i, f"http://x/{i}", "body " * (i % 50)) for i in range(2_500)] + [(None, None, None), (7, "http://x/7", "body " * 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    good = fixity.archive_records(pages)
    assert good.count() == len(rows)
    last = good.where("archive = 1").agg(F.max(F.struct("offset", "length")).alias("m")).first().m
    assert last.offset + last.length == good.where("archive = 1").agg(F.sum("length")).first()[0]
    tree = fixity.hash_tree(good)
    assert fixity.audit(tree, fixity.hash_tree(good)).count() == 0
    offsets = sorted(r.offset for r in good.where("archive = 1").collect())
    lost, wrong = offsets[10], offsets[700]
    copy = (good.where(~((F.col("archive") == 1) & (F.col("offset") == lost)))
            .withColumn("digest", F.when((F.col("archive") == 1) & (F.col("offset") == wrong), "0").otherwise(F.col("digest"))))
    copy = copy.unionByName(spark.createDataFrame([(77, 0, 5, "f")], "archive long, offset long, length long, digest string"))
    found = {(r.archive, r.offset, r.fault) for r in fixity.audit(tree, fixity.hash_tree(copy)).collect()}
    assert found == {(1, lost, "missing"), (1, wrong, "changed"), (77, 0, "extra")}
