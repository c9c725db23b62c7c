"""Bounded, repeatable samples of labelled rows, and feature counts over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Tasks that count features; the sample is small whatever the corpus.
COUNT_TASKS = 12


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str) -> DataFrame:
    """About ``per_label`` rows of each label (all of them where there are fewer), chosen by the hash of ``key``."""
    sizes = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < share * (1 << 30))


def count_features(rows: DataFrame, label: str, text: str, n_features: int,
                   features: Callable[[list[bytes]], np.ndarray]) -> dict[object, np.ndarray]:
    """Per label, how often each feature (0..n_features-1) occurs in the texts of ``rows``.

    ``rows`` must be a bounded sample: each of a fixed number of tasks sends
    one array per label to the driver.
    """
    from leadflow.llm.words import chunks, text_bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[object, np.ndarray] = {}
        for batch in batches:
            values, texts = np.array(batch.column(0).to_pylist(), object), text_bytes(batch.column(1))
            for value in set(values):
                total = sums.setdefault(value, np.zeros(n_features, np.int64))
                for run in chunks([texts[i] for i in np.flatnonzero(values == value)]):
                    total += np.bincount(features(run), minlength=n_features)
        for value, total in sums.items():
            yield pa.RecordBatch.from_pylist([{"label": str(value), "counts": total.astype("<i4").tobytes()}])

    found = (rows.select(F.col(label).cast("string"), text).repartition(COUNT_TASKS)
             .mapInArrow(count, "label string, counts binary"))
    totals: dict[object, np.ndarray] = {}
    for row in found.toLocalIterator():
        counts = np.frombuffer(row.counts, "<i4").astype(np.int64)
        totals[row.label] = totals.get(row.label, 0) + counts
    return totals
