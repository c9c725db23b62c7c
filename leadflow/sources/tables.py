"""Parquet tables of a data folder, read with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name)).select(schema.fieldNames())


def read_leads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "leads")


def read_attempts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "outreach_attempts")
