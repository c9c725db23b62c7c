"""Importance resampling of documents towards a target style.

Two bag-of-n-grams models over hashed word pairs and single words describe
the target and the raw corpus. A document's weight is the ratio of its
chances under both; adding Gumbel noise to the log weights and taking the
largest draws a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.llm.sampling import count_features, labelled_sample
from leadflow.llm.storage import documents, labels, stored
from leadflow.llm.words import chunks, split_words, text_bytes, windows
from leadflow.operators.ordering import rank_rows

#: Target documents learned from at most (about); the raw model counts every document.
TARGET_DOCS = 10_000
_BITS = 16
_PRIOR_GRAMS = 1_000


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and neighbouring pairs, and the text that each belongs to."""
    words = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs = windows(words.hashes, 2)
    inside = owner[1:] == owner[:-1] if len(owner) > 1 else np.zeros(0, bool)
    shift = np.uint64(64 - _BITS)
    return (np.concatenate([words.hashes >> shift, pairs[inside] >> shift]).astype(np.int64),
            np.concatenate([owner, owner[1:][inside]]))


def raw_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all documents; the driver gets one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BITS, np.int64)
        for batch in batches:
            for run in chunks(text_bytes(batch.column(0))):
                total += np.bincount(_grams(run)[0], minlength=1 << _BITS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at.astype(np.int64), "n": total[at]})

    rows = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(1 << _BITS, np.int64)
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def weigh(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_grams`` and ``log_weight`` of every row; a null or empty text weighs 0.

    ``target`` must be a bounded set of documents.
    """
    wanted = count_features(target.select(F.lit("t").alias("label"), text), "label", text, 1 << _BITS, lambda t: _grams(t)[0])
    raw = raw_counts(docs, text) + 0.5
    raw /= raw.sum()
    # Where the target says little, it is taken to be like the raw corpus.
    near = wanted.get("t", np.zeros(1 << _BITS)) + _PRIOR_GRAMS * raw
    odds = np.log(near / near.sum()) - np.log(raw)

    @F.arrow_udf("struct<n_grams: long, log_weight: double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, sums = [], []
            for run in chunks(text_bytes(texts)):
                grams, owner = _grams(run)
                sizes.append(np.bincount(owner, minlength=len(run)))
                sums.append(np.bincount(owner, odds[grams], minlength=len(run)))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([[], *sizes]).astype(np.int64)),
                                              pa.array(np.concatenate([[], *sums]).astype(float))], ["n_grams", "log_weight"])

    return docs.select(key, score(text).alias("w")).select(key, "w.*")


def gumbel_top(weighted: DataFrame, n: int, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``sample_key`` and ``kept``: whether a row is among the ``n`` drawn. Ties go to the smaller key."""
    share = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighted.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(share)))
    return (rank_rows(drawn, [F.desc("sample_key"), F.asc(key)], "_rank")
            .withColumn("kept", F.col("_rank") <= n).drop("_rank"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw as large a share of all documents as the labels call good, towards the style of those."""
    docs, known = documents(spark, folder), labels(spark, folder).where(F.col("quality").isNotNull())
    good = known.where(F.col("quality") == 1)
    ids = labelled_sample(good, "quality", TARGET_DOCS, "doc_id").select("doc_id")
    target = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    weighted = stored(weigh(docs, target), "weights")
    share = good.count() / max(1, known.count())
    return gumbel_top(weighted, round(share * weighted.count()))
