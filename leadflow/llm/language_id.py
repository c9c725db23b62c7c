"""Language identification with error-correcting output codes.

Each language gets a binary codeword. One n-gram classifier per bit tells
the languages with a 1 there from those with a 0. A text's language is the
one whose codeword fits the classifiers' answers best, where confident
answers and reliable classifiers weigh more; a text whose best and second
languages are close is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadflow.llm.sampling import count_features, is_held_out, labelled_sample
from leadflow.llm.storage import documents, unused
from leadflow.llm.words import NON_LETTERS, chunks

#: Documents learned from, per language at most (about).
DOCS_PER_LANGUAGE = 2_000
UNKNOWN = "und"
#: A best language with less than this share of the belief is ambiguous.
CLEAR = 0.6
_BUCKETS = 1 << 15
#: Overlapping n-grams of one text repeat each other; this many count in full.
_EVIDENCE = 15
_BLANK = bytes.maketrans(NON_LETTERS, b" " * len(NON_LETTERS))


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the byte trigram that starts at each place, and where each text starts.

    Bucket 0 stands for places without a trigram of their text's own.
    """
    data = np.frombuffer(b"\0\0".join(texts) + b"\0\0", np.uint8).astype(np.uint32)
    a, b, c = data[:-2], data[1:-1], data[2:]
    grams = (((a << 16) | (b << 8) | c) * np.uint32(0x9E3779B1)) >> np.uint32(17)
    grams[(c == 0) | (b == 0) | (a == 0) | ((a == 32) & (b == 32))] = 0
    return grams, np.concatenate([[0], np.cumsum([len(t) + 2 for t in texts])[:-1]])


def _letters(text: str) -> bytes:
    """The text in lower case between blanks, with a blank for whatever is no letter."""
    return b" " + text.lower().encode().translate(_BLANK) + b" "


def code_matrix(n: int) -> np.ndarray:
    """Codewords (rows of -1 and 1) of ``n`` languages: all splits of up to 7, else random splits far apart."""
    if n < 2:
        return np.zeros((n, 0), np.float32)
    if n <= 7:
        splits = [[1 if i == 0 or (k >> (i - 1)) & 1 == 0 else -1 for i in range(n)] for k in range(1, 2 ** (n - 1))]
        return np.array(splits, np.float32).reshape(-1, n).T
    rng, bits = np.random.default_rng(5), int(np.ceil(10 * np.log2(n)))
    tries = [np.where(rng.random((n, bits)) < 0.5, -1, 1).astype(np.float32) for _ in range(200)]
    return max(tries, key=lambda m: (-(m @ m.T - bits * np.eye(n)).max(), -abs(m.sum(0)).max()))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def answers(self, texts: list[bytes]) -> np.ndarray:
        """Each bit classifier's log-odds for each text."""
        grams, starts = _trigrams(texts)
        sums = np.add.reduceat(self.weights[grams], starts, axis=0)
        n = np.add.reduceat((grams != 0).astype(np.float32), starts)
        return sums * (np.minimum(n, _EVIDENCE) / np.maximum(n, 1))[:, None]

    def beliefs(self, texts: list[bytes]) -> np.ndarray:
        """Share of belief in each language, by the weighted logistic loss of its codeword."""
        fit = self.answers(texts)[:, None, :] * self.code[None]
        loss = (np.logaddexp(0, -fit) * self.reliability).sum(2)
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        return odds / odds.sum(1, keepdims=True)


def train(rows: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from a bounded sample of labelled rows; null labels are left out."""
    sample = labelled_sample(rows, lang, docs_per_language, key)

    def grams(texts: list[bytes]) -> np.ndarray:
        return _trigrams([_letters(t.decode()) for t in texts])[0]

    counts = count_features(sample, lang, text, _BUCKETS, grams)
    languages = sorted(counts)
    code = code_matrix(len(languages))
    if not code.size:
        return LanguageModel(languages, code, np.zeros((_BUCKETS, code.shape[1]), np.float32), np.ones(code.shape[1]))
    table = np.array([counts[x] for x in languages], np.float64)
    table[:, 0] = 0
    shares = table / np.maximum(table.sum(1, keepdims=True), 1)
    floor = 1e-6
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    p1 = (ones / ones.sum(0)).T @ shares + floor
    p0 = (zeros / zeros.sum(0)).T @ shares + floor
    weights = np.log(p1 / p0).T
    weights[0] = 0
    # A bit counts by how far apart it holds the languages that it separates.
    margins = (shares @ weights) * code
    reliability = np.clip(margins.min(0), 0.05, None)
    return LanguageModel(languages, code, weights.astype(np.float32), reliability / reliability.mean())


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    A text that is null or has no letter gets ``und`` with score 0.
    """
    def predict(texts: pa.Array) -> tuple[list, list]:
        values = [t if t and any(map(str.isalpha, t)) else None for t in texts.to_pylist()]
        found = [i for i, t in enumerate(values) if t is not None and model.languages]
        names, scores = [UNKNOWN] * len(values), [0.0] * len(values)
        done = 0
        for run in chunks([_letters(values[i]) for i in found]):
            beliefs = model.beliefs(run)
            for i, best, belief in zip(found[done:], beliefs.argmax(1), beliefs.max(1)):
                names[i], scores[i] = model.languages[best], min(1.0, float(belief))
            done += len(run)
        return names, scores

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def answer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = predict(texts)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([s < CLEAR for s in scores], pa.bool_())], ["lang_pred", "score", "ambiguous"])

    return answer(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), identify(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear, with ``lang`` set to what their text says."""
    model = train(docs)
    answer = unused(docs, "_found")
    found = docs.withColumn(answer, identify(model, F.col("text")))
    return (found.where((F.col(answer)["lang_pred"] != UNKNOWN) & ~F.col(answer)["ambiguous"])
            .withColumn("lang", F.col(answer)["lang_pred"]).select(docs.columns))
