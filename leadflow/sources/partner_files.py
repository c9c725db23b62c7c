"""Partner files as they land, read by the names in their own headers.

A file lies in a folder that tells where it came from:
``partner=<name>/batch=<id>/landed=<time>/``. Its format is that of
:mod:`leadflow.sources.csv_files`. Names count whatever their case, outer
spaces and order; a file that lacks an agreed column or has others is not
read before someone has looked at it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadflow.schemas import DELIVERY_LEAD_FIELDS
from leadflow.sources.csv_files import _NULL

AGREED = ["line_no", "partner_lead_id", *DELIVERY_LEAD_FIELDS]
DROP = ["partner", "batch", "landed"]
_DROP_SCHEMA = ", ".join(f"{c} string" for c in DROP)
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _many_folders(spark: SparkSession) -> Iterator[None]:
    """Folders are looked through by a few tasks per core; Spark would start a task for each, up to 10,000."""
    usual = spark.conf.get(_LISTING, None)
    spark.conf.set(_LISTING, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(_LISTING) if usual is None else spark.conf.set(_LISTING, usual)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The (partner, batch, landed) of all files; none of them is opened."""
    schema = f"path string, modificationTime timestamp, length long, content binary, {_DROP_SCHEMA}"
    with _many_folders(spark):
        found = spark.read.format("binaryFile").schema(schema).load(folder)
    return found.select(*DROP).distinct()


def _among(drops: list[tuple[str, str, str]] | None) -> Column:
    """Filter on folder names, so that only these folders are read."""
    if drops is None:
        return F.lit(True)
    return F.concat_ws("\x1f", *DROP).isin(["\x1f".join(d) for d in drops])


def file_headers(spark: SparkSession, folder: str, drops: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Per file its ``names`` as written and ``keys``, the same in lower case."""
    with _many_folders(spark):
        found = spark.read.schema(f"value string, {_DROP_SCHEMA}").text(folder)
    lines = (found.where(_among(drops)).where(F.col("_metadata.file_block_start") == 0)
             .select(*DROP, F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("at"), "value"))
    first = lines.groupBy("source_file", *DROP).agg(F.min(F.struct("at", "value")).alias("line"))
    names = F.transform(F.split(F.regexp_replace("line.value", "^﻿", ""), ",", -1), lambda n: F.trim(F.regexp_replace(n, r'^\s*"|"\s*$', "")))
    return first.select("source_file", *DROP, names.alias("names")).withColumn("keys", F.transform("names", F.lower))


def header_findings(headers: DataFrame) -> DataFrame:
    """One row per departure of a file from the agreed columns.

    An unknown column at the place of a missing one is that column, renamed.
    A name that occurs twice is unknown the second time.
    """
    agreed = F.array(*map(F.lit, AGREED))
    keys, names = F.col("keys"), F.col("names")

    def unknown(at: Column) -> Column:
        key = F.get(keys, at)
        return key.isNotNull() & (~F.array_contains(agreed, key) | (F.array_position(keys, key) != at + 1))

    def missing(at: Column) -> Column:
        return (at < len(AGREED)) & ~F.array_contains(keys, F.coalesce(F.get(agreed, at), F.lit("")))

    def finding(name: Column, kind: Column, found: Column) -> Column:
        return F.struct(name.alias("column_name"), kind.alias("finding"), found.alias("found_as"))

    places = F.sequence(F.lit(0), F.greatest(F.size(keys), F.lit(len(AGREED))) - 1)
    lacking = F.transform(F.filter(places, missing), lambda i: finding(
        F.get(agreed, i), F.when(unknown(i), "renamed").otherwise("missing"), F.when(unknown(i), F.get(names, i))))
    added = F.transform(F.filter(places, lambda i: unknown(i) & ~missing(i)), lambda i: finding(
        F.get(keys, i), F.lit("unknown"), F.get(names, i)))
    return headers.select("source_file", *DROP, F.inline(F.concat(lacking, added)))


def read_lines(spark: SparkSession, folder: str, headers: DataFrame, drops: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """All lines of the files in ``headers``, every field as text, with ``source_file``, ``batch_id`` and ``landed_at``."""
    places = [f"_{i}" for i in range(len(AGREED))]
    with _many_folders(spark):
        rows = (spark.read.schema(", ".join(f"{p} string" for p in places) + f", {_DROP_SCHEMA}").option("header", True)
                .option("enforceSchema", True).option("multiLine", True).option("escape", '"').option("nullValue", _NULL)
                .option("emptyValue", "").csv(folder))
    rows = rows.where(_among(drops)).withColumn("source_file", F.col("_metadata.file_path"))
    values = F.array(*places)
    rows = rows.join(headers.select("source_file", "keys"), "source_file")
    named = {c: F.get(values, F.array_position("keys", F.lit(c)).cast("int") - 1) for c in AGREED}
    return rows.select("source_file", F.col("batch").alias("batch_id"), named["line_no"].try_cast("int").alias("line_no"),
                       F.col("landed").try_cast("timestamp_ntz").alias("landed_at"), *(v.alias(c) for c, v in named.items() if c != "line_no"))
