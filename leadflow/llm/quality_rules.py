"""Quality rules whose cutoffs carry a guarantee against false rejection.

A document fails outright when it is very short or mostly repeats itself.
Further rules compare a ratio with a cutoff. Cutoffs are chosen per stratum
on labelled documents: going from lenient to strict, a cutoff passes while
an exact binomial test shows that it rejects few clean documents. The rules
of a stratum share ``RISK``, so that together they reject no more than that,
and the error level is divided among all tests, so that all guarantees hold
together with confidence ``1 - ERROR``.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from leadflow.llm.storage import documents, labels, stored
from leadflow.llm.words import SPACES, chunks, split_words, text_bytes, windows

RISK = 0.01
ERROR = 0.05
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: Ratios are compared in thousandths; larger ones count as this.
_TOP = 2_000
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(hashes: np.ndarray) -> int:
    """Words in three-word windows that occur twice or more."""
    grams = windows(hashes, 3)
    if len(grams) < 2:
        return 0
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(hashes), bool)
    at = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    for i in range(3):
        twice[at + i] = True
    return int(twice.sum())


def _measure(texts: list[bytes]) -> np.ndarray:
    words = split_words(texts)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])[:-1]])
    letter, symbol = np.ones(256, np.int64), np.zeros(256, np.int64)
    letter[list(SPACES)] = 0
    letter[0x80:0xC0] = 0  # later bytes of a code point
    symbol[list(SYMBOLS)] = 1
    lines = [[x for x in t.split(b"\n") if x and not x.isspace()] for t in texts]
    return np.stack([np.diff(words.first), np.add.reduceat(letter[data], starts), np.add.reduceat(symbol[data], starts),
                     [len(x) - len(set(x)) for x in lines],
                     [_repeated(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]])


def text_measures(text: Column) -> Column:
    """Struct of word, character, symbol, repeated-line and repeated-word counts; all 0 for a null text."""
    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in _COUNTS) + ">")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [_measure(run) for run in chunks(text_bytes(texts))]
            table = np.concatenate(found, axis=1) if found else np.zeros((len(_COUNTS), 0), np.int64)
            yield pa.StructArray.from_arrays([pa.array(row.astype(np.int64)) for row in table], list(_COUNTS))

    return measure(text)


def at_most(k: int, n: int, risk: float) -> float:
    """Chance of ``k`` or fewer successes in ``n`` trials of probability ``risk``, summed exactly."""
    i = np.arange(k + 1, dtype=float)
    steps = np.log(np.maximum(n - i[:-1], 1e-300)) - np.log(i[1:])
    terms = n * np.log1p(-risk) + np.concatenate([[0.0], np.cumsum(steps)]) + i * (log(risk) - np.log1p(-risk))
    return float(min(1.0, np.exp(terms[i <= n]).sum()))


def _ratios() -> Column:
    def part(name: str, value: Column) -> Column:
        share = F.least(F.floor(1000 * value / F.greatest(F.col("n_words"), F.lit(1))), F.lit(_TOP))
        return F.struct(F.lit(name).alias("rule"), share.cast("int").alias("ratio"))

    return F.array(part("symbols", F.col("n_symbols")), part("repeated_lines", 10 * F.col("n_dup_lines")),
                   part("repeated_words", F.col("n_repeat_words")), part("long_words", F.col("word_chars") / 20))


def choose_cutoffs(judged: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Per ``stratum`` a map from rule to the ratio from which it rejects.

    ``judged`` holds ``stratum``, ``quality`` (1 clean, 0 poor) and the
    counts. Among the cutoffs that pass, the most lenient of those that
    reject the most poor documents is taken. A stratum with too few clean
    documents to prove anything gets no cutoff.
    """
    ratios = judged.where(F.col("quality").isNotNull()).select("stratum", "quality", F.inline(_ratios()))
    bins = ratios.groupBy("stratum", "rule", "ratio").agg(
        F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("clean"),
        F.sum(F.when(F.col("quality") == 1, 0).otherwise(1)).alias("poor"))
    rule = Window.partitionBy("stratum", "rule")
    down = rule.orderBy(F.desc("ratio")).rowsBetween(Window.unboundedPreceding, 0)
    curves = stored(bins.select("stratum", "rule", "ratio", F.sum("clean").over(down).alias("lost"),
                                F.sum("poor").over(down).alias("caught"), F.sum("clean").over(rule).alias("n_clean")), "rule-curves")
    # Each rule is tested for every number of rules that may have to share the risk.
    tests = max(1, curves.select("stratum", "rule").distinct().count() * curves.select("rule").distinct().count())

    @F.arrow_udf("boolean")
    def proven(lost: pa.Array, n_clean: pa.Array, rules: pa.Array) -> pa.Array:
        return pa.array([k <= risk / m * n and at_most(k, n, risk / m) <= error / tests
                         for k, n, m in zip(lost.to_pylist(), n_clean.to_pylist(), rules.to_pylist(), strict=True)], pa.bool_())

    useful = curves.where((F.col("caught") > 0) & proven("lost", "n_clean", F.lit(1)))
    sharing = useful.groupBy("stratum").agg(F.count_distinct("rule").alias("rules"))
    chosen = (useful.join(sharing, "stratum").where(proven("lost", "n_clean", "rules")).groupBy("stratum", "rule")
              .agg(F.max_by("ratio", F.struct("caught", "ratio")).alias("cutoff")))
    return chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def apply_rules(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``broken_rules`` to rows with ``stratum`` and the counts."""
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words)
    broken = F.filter(_ratios(), lambda r: F.coalesce(r["ratio"] >= F.col("cutoffs")[r["rule"]], F.lit(False)))
    return (measured.join(stored(cutoffs, "rule-cutoffs"), "stratum", "left")
            .withColumn("base_failed", failed)
            .withColumn("broken_rules", F.transform(broken, lambda r: r["rule"]))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).drop("cutoffs"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document; cutoffs hold per language."""
    measured = stored(documents(spark, folder).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text_measures(F.col("text")).alias("m"))
        .select("doc_id", "stratum", "m.*"), "text-measures")
    passing = measured.where((F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= MAX_REPEAT_PERCENT * F.col("n_words")))
    known = passing.join(labels(spark, folder).select("doc_id", "quality"), "doc_id")
    return apply_rules(measured, choose_cutoffs(known)).select("doc_id", *_COUNTS, "base_failed", "kept", "broken_rules")
