"""Intermediate tables of corpus jobs, written to the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, Spark reads the
table again instead of repeating the costly work on the texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadflow.session import work_path

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back."""
    spark = df.sparkSession
    path = work_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    usual = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, 1_000)
    try:
        # Writers and Python workers hold a row group or batch in memory, and rows here are whole texts.
        df.write.option("parquet.block.size", 16 << 20).parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, usual)
    return spark.read.schema(df.schema).parquet(path)
