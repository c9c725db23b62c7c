"""Language, toxicity and style models on small texts made up for the tests."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.llm import language_id, target_sampling, toxicity

SYLLABLES = {"aa": ["ba", "lo", "mi", "ra"], "bb": ["sch", "ung", "ter", "ein"], "cc": ["ou", "eux", "que", "ail"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_codewords_differ_in_many_places():
    for n in (2, 4, 7, 12):
        code = language_id.code_matrix(n)
        assert code.shape[0] == n
        distance = ((code[:, None] != code[None]).sum(2) + 10**6 * np.eye(n)).min()
        assert distance >= max(1, code.shape[1] // 4)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, 60), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(i, text(rng, lang, 20), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 10)]
    odd = [(100, None, None), (101, "", None), (102, "12 34 !? ²", None), (103, text(rng, "aa", 30_000), "aa")]
    found = (spark.createDataFrame(unseen + odd, "doc_id long, text string, lang string")
             .withColumn("r", language_id.identify(model, F.col("text"))).select("doc_id", "lang", "r.*").collect())
    assert all(r.lang_pred == (r.lang or "und") for r in found)
    assert all((r.score == 0) == (r.lang is None) and 0 <= r.score <= 1 for r in found)


def test_no_labels_means_unknown_language(spark):
    model = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    row = spark.createDataFrame([("abc",)], "text string").select(language_id.identify(model, F.col("text")).alias("r")).first().r
    assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0.0, True)


def test_segments_are_maximal():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.integers(-5, 6, rng.integers(0, 12)).astype(float)
        found = toxicity.segments(scores)
        best = max((scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
        assert max((x for *_, x in found), default=0) == max(best, 0)
        assert all(x == scores[a:b].sum() and x > 0 for a, b, x in found)
        assert all(b <= c for (_, b, _), (c, _, _) in zip(found, found[1:]))
        covered = {i for a, b, _ in found for i in range(a, b)}
        assert covered >= set(np.flatnonzero(scores > 0))


def test_segments_take_linear_time_and_equal_recursion():
    def plain(scores, at=0):
        """The best segment, then the same on either side of it."""
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        spans = [(sums[b] - sums[a], a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        best, size, start = max(spans, key=lambda s: (s[0], s[1]))
        a, b = -start, -start - size
        return [*plain(scores[:a], at), (at + a, at + b, best), *plain(scores[b:], at + b)]

    rng = np.random.default_rng(4)
    for _ in range(300):
        scores = rng.normal(size=rng.integers(0, 25))
        assert [s[:2] for s in toxicity.segments(scores)] == [s[:2] for s in plain(scores)]
    # Each step of this staircase joins all segments before it.
    stairs = np.concatenate([np.tile([2.0, -1.0], 50_000), np.tile([3.0, -2.0], 50_000)])
    started = time.process_time()
    toxicity.segments(stairs)
    assert time.process_time() - started < 5


def test_toxic_passages_are_found(spark):
    rng = random.Random(3)

    def doc(toxic: bool) -> str:
        words = text(rng, "aa", 80).split()
        if toxic:  # insults made up for the test
            words[30:36] = rng.choices(["grobnik", "flarn", "zutwit"], k=6)
        return " ".join(words)

    rows = [(i, doc(i % 2 == 1), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    unseen = [(i, doc(i % 2 == 1), i % 2) for i in range(40)] + [(50, None, 0), (51, "", 0), (52, "...", 0)]
    found = (spark.createDataFrame(unseen, "doc_id long, text string, toxic int")
             .withColumn("r", toxicity.toxicity(model, F.col("text"))).select("toxic", "r.*").collect())
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in found]) > 0.95
    spans = [p for r in found if r.toxic for p in r.passages]
    assert spans and all(25 <= p.first_word <= 36 and p.end_word <= 42 for p in spans)


def test_target_style_is_drawn(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, "aa" if i % 2 else "bb", 50)) for i in range(200)] + [(200, None), (201, ""), (1, text(rng, "aa", 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weighted = target_sampling.weigh(docs, docs.where("doc_id < 60 and doc_id % 2 = 1"))
    drawn = target_sampling.gumbel_top(weighted, 90).where("kept").collect()
    assert len(drawn) == 90 and all(r.doc_id % 2 for r in drawn)
    assert [r.log_weight for r in weighted.where("doc_id in (200, 201)").collect()] == [0.0, 0.0]


@pytest.mark.parametrize("n", [0, 5])
def test_top_of_few_rows(spark, n):
    rows = spark.createDataFrame([(i, 0.0) for i in range(5)], "doc_id long, log_weight double")
    assert target_sampling.gumbel_top(rows, n).where("kept").count() == n
