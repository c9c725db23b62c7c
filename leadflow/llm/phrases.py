"""Phrases whose words occur together more often than their parts would by chance.

Counts are taken in three passes over the texts: words, then pairs of
frequent words, then all phrases whose neighbouring words form frequent
pairs. No rarer phrase can reach the least count, so the passes lose
nothing. What was frequent is handed on as bitmaps of fixed size; a bit set
by chance only lets a phrase be counted that the exact counts drop again.

The counts then form streams. Each way of cutting a phrase in two is a row
that a merge join in prefix order meets with the count of its left part,
and one in suffix order with that of its right part. The same two merges
tell how often a phrase is extended to either side, as a longer phrase
without its last or first word is such a part.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from leadflow.llm.storage import documents, stored
from leadflow.llm.words import mix, split_words, windows

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
#: A bitmap of what is frequent: 16 MiB whatever the corpus.
FILTER_BITS = 1 << 27
_BLOCK_BITS = 1 << 15
_RUN_BYTES = 1 << 20
_HELD_PHRASES = 400_000
_HELD_PAIRS = 2_000_000

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(b"\t" + _BREAKS, b" " + b"\n" * len(_BREAKS))
#: The words that follow a cut inside a piece, as far as a phrase can reach.
_REACH = re.compile(rb"(?: +[^ \n]+){0,%d}" % (LONGEST - 1))
_SPACE = re.compile(rb"[ \n]")


def text_runs(texts: list[str | None], size: int = _RUN_BYTES) -> Iterator[tuple[bytes, int]]:
    """Cleaned texts in runs of about ``size`` bytes, each with the end of the part whose words belong to it.

    Letters A-Z are lower case, words are apart by one space and pieces by
    newlines. A longer text is cut between words; the run then also holds
    the next few words, so that phrases across the cut are complete.
    """
    def clean(text: bytes) -> bytes:
        return re.sub(rb" {2,}", b" ", text.lower().translate(_CLEAN))

    held: list[bytes] = []
    held_size = 0
    for text in texts:
        data = clean((text or "").encode())
        at = 0
        while len(data) - at > size:
            cut = _SPACE.search(data, at + size)
            if cut is None:
                break
            yield data[at:_REACH.match(data, cut.start()).end()], cut.start() - at
            at = cut.start()
        held.append(data[at:])
        held_size += len(data) - at + 1
        if held_size > size:
            run = b"\n".join(held)
            yield run, len(run)
            held, held_size = [], 0
    if held:
        run = b"\n".join(held)
        yield run, len(run)


def _salt(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


class Frequent:
    """Word and pair hashes of a run, and which of them the bitmaps hold."""

    def __init__(self, run: bytes, lang: str):
        self.words = split_words([run], b" \n")
        self.hashes = mix(self.words.hashes ^ _salt(lang))
        lines = np.cumsum(np.frombuffer(run + b"\n", np.uint8) == 10, dtype=np.int32)
        line = lines[self.words.starts]
        self.together = line[1:] == line[:-1]

    def pairs(self, word_filter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each pair of neighbouring words, and whether both are frequent and in one piece."""
        known = in_filter(word_filter, self.hashes)
        return windows(self.hashes, 2), known[1:] & known[:-1] & self.together


def in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(FILTER_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def build_filter(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the column ``hash``, put together in blocks by Spark; its size does not depend on the rows."""
    bit = F.pmod(F.col("hash"), F.lit(FILTER_BITS))
    blocks = (hashes.groupBy(F.floor(bit / _BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(bit % _BLOCK_BITS).alias("bits")))
    out = np.zeros((FILTER_BITS // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
    for row in blocks.toLocalIterator(prefetchPartitions=True):
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def _by_language(batch: pa.RecordBatch) -> dict[str, list[str | None]]:
    texts: dict[str, list[str | None]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        texts.setdefault(lang, []).append(text)
    return texts


def _counted(docs: DataFrame, phrases: Callable[[bytes, int, str], Iterator[bytes]]) -> DataFrame:
    """How often each phrase occurs per language: (lang, phrase, n), added up within tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()).cast(pa.string()),
                     pa.array(found.values(), pa.int64())], ["lang", "phrase", "n"])
            counts.clear()

        for batch in batches:
            for lang, texts in _by_language(batch).items():
                for data, end in text_runs(texts):
                    counts.setdefault(lang, Counter()).update(phrases(data, end, lang))
                    if sum(map(len, counts.values())) > _HELD_PHRASES:
                        yield from rows()
        yield from rows()

    return (docs.mapInArrow(run, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def _word_filter(words: DataFrame) -> np.ndarray:
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            salts = {lang: _salt(lang) for lang in set(langs)}
            found = split_words([w.encode() for w in batch.column(1).to_pylist()], b" \n").hashes if langs else np.zeros(0, np.uint64)
            salted = mix(found ^ np.array([salts[x] for x in langs], np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(salted.view(np.int64))], ["hash"])
    return build_filter(words.select("lang", "phrase").mapInArrow(hashes, "hash long"))


def _pair_filter(docs: DataFrame, word_filter, least: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n.astype(np.int32))], ["hash", "n"])

        for batch in batches:
            for lang, texts in _by_language(batch).items():
                for data, end in text_runs(texts):
                    found = Frequent(data, lang)
                    pairs, good = found.pairs(word_filter.value)
                    held.append(pairs[good & (found.words.starts[:-1] < end)])
                    if sum(map(len, held)) > _HELD_PAIRS:
                        yield rows()
        if held:
            yield rows()

    return build_filter(docs.mapInArrow(run, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts of all frequent phrases of up to five words (lang, phrase, words, n), and of all words per language (lang, total)."""
    sc = docs.sparkSession.sparkContext

    def words(data: bytes, end: int, lang: str) -> Iterator[bytes]:
        return data[:end].split()

    counted = stored(_counted(docs, words), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counted.where(F.col("n") >= least)
    word_filter = sc.broadcast(_word_filter(frequent))
    pair_filter = sc.broadcast(_pair_filter(docs, word_filter, least))

    def phrases(data: bytes, end: int, lang: str) -> Iterator[bytes]:
        found = Frequent(data, lang)
        pairs, good = found.pairs(word_filter.value)
        good &= in_filter(pair_filter.value, pairs)
        starts, ends = found.words.starts, found.words.ends
        at = np.flatnonzero(good & (starts[:-1] < end))
        for more in range(1, LONGEST):
            for a, b in zip(starts[at].tolist(), ends[at + more].tolist()):
                yield data[a:b]
            at = at[at + more < len(good)]
            at = at[good[at + more]]

    longer = _counted(docs, phrases).where(F.col("n") >= least)
    size = F.size(F.split("phrase", " "))
    return stored(frequent.unionByName(longer).select("lang", "phrase", size.alias("words"), "n"), "phrase-counts"), totals


def cut_score() -> Column:
    """Score of a cut from ``a``, ``total``, ``l`` and ``r``, in decimals, as products pass 64 bits."""
    a, total, left, right = (f"cast({c} as decimal(18, 0))" for c in ("a", "total", "l", "r"))
    return F.expr(f"(cast(1000 as decimal(4, 0)) * {a} * {total}) div ({left} * {right})")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT,
                 top: int = TOP, covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of two to five words per language, by their weakest cut.

    Cutting a phrase that occurs ``a`` times into parts that occur ``l`` and
    ``r`` times scores floor(1000 * a * n / (l * r)), with ``n`` words in
    the language; the lowest score counts, the first cut among equals. A
    phrase is left out if a longer one that contains it occurs at least
    ``covered_percent`` as often. Equal scores are ranked by ``a``, then by
    the phrase.

    A null text counts as empty, a null language as ``und``; repeated rows
    count as often as they occur. Counts may reach 10**17.
    """
    col = F.col
    docs = docs.select(F.coalesce(col(lang).cast("string"), F.lit("und")).alias("lang"), col(text).cast("string").alias("text"))
    counts, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    cuts = (counts.where("words > 1").select("lang", "phrase", "words", col("n").alias("a"), F.explode(F.sequence(F.lit(1), col("words") - 1)).alias("k"))
            .select("*", F.array_join(F.slice(words, F.lit(1), col("k")), " ").alias("left"),
                    F.array_join(F.slice(words, col("k") + 1, col("words") - col("k")), " ").alias("right")))
    by_prefix = counts.select("lang", col("phrase").alias("left"), col("n").alias("l")).hint("merge")
    by_suffix = counts.select("lang", col("phrase").alias("right"), col("n").alias("r")).hint("merge")
    cuts = stored(cuts.join(by_prefix, ["lang", "left"]).join(by_suffix, ["lang", "right"]), "phrase-cuts")

    # If any longer phrase covers this one, so does one that is a single word longer: it occurs at least as often.
    covering = 100 * col("a") >= covered_percent * F.when(col("side") == "left", col("l")).otherwise(col("r"))
    extended = (cuts.withColumn("side", F.explode(F.array(F.lit("left"), F.lit("right"))))
                .where(F.when(col("side") == "left", col("k") == col("words") - 1).otherwise(col("k") == 1) & (col("words") > 2) & covering)
                .select("lang", F.when(col("side") == "left", col("left")).otherwise(col("right")).alias("phrase")).distinct())

    weakest = (cuts.join(totals, "lang").groupBy("lang", "phrase", "a", col("total").alias("n"))
               .agg(F.min(F.struct(cut_score().alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(col("score").desc(), col("a").desc(), "phrase")
    return (weakest.join(extended, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "n", "cut.*")
            .withColumn("rank", F.row_number().over(order)).where(col("rank") <= top)
            .select("lang", col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the folder's documents."""
    return collocations(documents(spark, folder))
