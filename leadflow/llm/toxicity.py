"""Toxic passages found by maximum-scoring segment search.

Tokens get log-odds of toxic against clean text, smoothed by a Dirichlet
prior that follows the whole sample's token shares. One pass over a
document finds all its maximal segments of high total log-odds. The chance
that a clean document of that length holds a segment as good follows an
extreme-value law, fitted on clean labelled documents; a document's score
combines the evidence of all its segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadflow.llm.sampling import count_features, is_held_out, labelled_sample
from leadflow.llm.storage import documents, labels, stored
from leadflow.llm.words import NON_LETTERS, Words, chunks, split_words, text_bytes

#: Labelled documents learned from, per label at most (about).
DOCS_PER_LABEL = 10_000
TOXIC_FROM = 0.7
_BUCKETS = 1 << 18
#: A word speaks through itself and through its first letters, which catch its inflected forms.
_STEMS = (4, 5)
_PRIOR_TOKENS = 2_000.0
#: Taken from every token's log-odds, so that a segment ends where toxic tokens grow rare.
DRIFT = 0.25
#: Segments likelier than e**-3 in clean text are noise.
SIGNIFICANT = 3.0


def _tokens(texts: list[bytes]) -> tuple[Words, list[np.ndarray]]:
    words = split_words([t.lower() for t in texts], NON_LETTERS)
    shift = np.uint64(64 - 18)
    return words, [words.hashes >> shift, *((words.prefixes(n) * np.uint64(2 * n + 1)) >> shift for n in _STEMS)]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) in one pass, by the positions of positive scores.

    A segment is kept apart from an earlier one unless joining them beats both.
    """
    at = np.flatnonzero(scores > 0)
    if not len(at):
        return []
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    out: list[tuple[int, int, float, float]] = []
    link: list[int] = []
    for i in at.tolist():
        start, end, low, high = i, i + 1, float(sums[i]), float(sums[i + 1])
        j = len(out) - 1
        while True:
            while j >= 0 and out[j][2] >= low:
                j = link[j]
            if j < 0 or out[j][3] >= high:
                break
            start, low, before = out[j][0], out[j][2], link[j]
            del out[j:], link[j:]
            j = before
        out.append((start, end, low, high))
        link.append(j)
    return [(s, e, high - low) for s, e, low, high in out]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    #: The best segment of clean text follows a Gumbel law: location = level + growth * ln(words), and scale.
    level: float = 0.0
    growth: float = 0.0
    scale: float = 1.0
    #: Logistic curve from evidence to probability.
    midpoint: float = 1.0
    slope: float = 1.0

    def passages(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int, float]]]]:
        """Per text its number of words and its segments as (first word, end, score)."""
        words, tokens = _tokens(texts)
        odds = sum(self.weights[k][t] for k, t in enumerate(tokens)) / len(tokens) - DRIFT
        return [(int(b - a), segments(odds[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the log of the chance that clean text of that length holds a segment this good."""
        z = (score - self.level - self.growth * np.log(max(n_words, 1))) / self.scale
        return float(-np.log(-np.expm1(-np.exp(-np.clip(z, -3, 300)))))

    def evidence(self, n_words: int, found: list[tuple[int, int, float]]) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed surprise of the significant segments, and these segments."""
        toxic = [(s, e, x) for s, e, score in found if (x := self.surprise(score, n_words)) > SIGNIFICANT]
        return np.log1p(sum(x for _, _, x in toxic)), toxic

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (evidence - self.midpoint), -60, 60)))


def _log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds under a Dirichlet prior with the sample's token shares, shrunk by two standard errors."""
    both = toxic + clean
    prior = _PRIOR_TOKENS * (both + 0.01) / (both.sum() + 0.01 * len(both))
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    return np.sign(odds) * np.maximum(np.abs(odds) - 2 * np.sqrt(1 / a + 1 / b), 0)


def _fit_clean(model: ToxicityModel, best: np.ndarray, n_words: np.ndarray) -> None:
    """Fit the Gumbel law to clean documents' best segments, by quantiles, which outliers hardly move."""
    size = np.log(np.maximum(n_words, 1))
    centred = size - size.mean()
    level = np.minimum(best, np.quantile(best, 0.98))
    model.growth = max(0.0, float(centred @ level / max(centred @ centred, 1e-9)))
    half, most = np.quantile(best - model.growth * size, [0.5, 0.9])
    model.scale = max(float(most - half) / 1.884, 0.1)
    model.level = float(half) - 0.3665 * model.scale


def _fit_curve(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> None:
    """One-variable logistic regression with both labels of equal weight, by Newton steps with a small penalty."""
    weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    x = np.stack([evidence, np.ones_like(evidence)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 1e-4 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -5, 5)
    model.slope = max(float(beta[0]), 1e-3)
    model.midpoint = -float(beta[1]) / model.slope


def train(docs: DataFrame, known: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
          docs_per_label: int = DOCS_PER_LABEL) -> ToxicityModel:
    """Learn from a bounded sample of ``known`` labels (1 toxic, 0 clean; nulls are left out).

    Only the sampled ids are broadcast, so texts are not shuffled. Without
    documents of both labels the model finds nothing toxic.
    """
    ids = labelled_sample(known, label, docs_per_label, key).select(key, label)
    sample = stored(docs.select(key, text).join(F.broadcast(ids), key), "toxicity-sample")
    first, second = (sample.where(F.pmod(F.xxhash64(F.lit("half"), key), F.lit(2)) == k) for k in (0, 1))

    def count(half: DataFrame) -> np.ndarray | None:
        n = len(_STEMS) + 1
        found = count_features(half, label, text, n * _BUCKETS, lambda texts: np.concatenate(
            [t.astype(np.int64) + k * _BUCKETS for k, t in enumerate(_tokens(texts)[1])]))
        if not {"0", "1"} <= set(found):
            return None
        tables = [found[x].reshape(n, _BUCKETS).astype(float) for x in ("1", "0")]
        return np.stack([_log_odds(t, c) for t, c in zip(*tables, strict=True)]).astype(np.float32)

    # Weights of one half are judged on the other, as a document's own words would flatter it.
    weights, all_weights = count(first), count(sample)
    if weights is None or all_weights is None:
        return ToxicityModel(np.zeros((len(_STEMS) + 1, _BUCKETS), np.float32), midpoint=10.0)
    trial = ToxicityModel(weights)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p for run in chunks(text_bytes(batch.column(1))) for p in trial.passages(run)]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0).cast(pa.int32()), "n_words": [n for n, _ in found],
                                              "segments": [[x for _, _, x in s] for _, s in found]})

    judged = second.select(label, text).mapInArrow(measure, "toxic int, n_words long, segments array<double>").collect()
    toxic = np.array([r.toxic == 1 for r in judged], bool)
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(all_weights)
    best, n_words = np.array([max(r.segments, default=0.0) for r in judged]), np.array([r.n_words for r in judged])
    _fit_clean(trial, best[~toxic], n_words[~toxic])
    evidence = np.array([trial.evidence(r.n_words, [(0, 0, x) for x in r.segments])[0] for r in judged])
    _fit_curve(trial, evidence, toxic)
    return replace(trial, weights=all_weights)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Struct of ``score`` (0 to 1) and the significant ``passages`` of a text column.

    A passage is (first word, end word, surprise); words are runs of
    letters. A text that is null or has no letter has no passage.
    """
    passage = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("surprise", pa.float64())])

    @F.arrow_udf("struct<score: double, passages: array<struct<first_word: long, end_word: long, surprise: double>>>")
    def answer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.evidence(n, s) for run in chunks(text_bytes(texts)) for n, s in model.passages(run)]
            scores = model.probability(np.array([x for x, _ in found], float))
            spans = [[{"first_word": s, "end_word": e, "surprise": x} for s, e, x in p] for _, p in found]
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(passage))], ["score", "passages"])

    return answer(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    known = labels(spark, folder).where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = train(docs, known)
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.score",
                        F.when(F.col("found.score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"), "found.passages")
