"""Local hours of log times in other zones, around the days on which clocks change."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from leadflow.functions.time import to_zone
from leadflow.operators.zones import offset_name, with_zone_offsets

ZONES = ["America/Chicago", "America/Phoenix", "Asia/Kolkata", "America/St_Johns", "UTC"]


def times(spark):
    days = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2026-03-07 20:00:00.5', TIMESTAMP_NTZ'2026-10-31 20:00:59', TIMESTAMP_NTZ'1969-12-31 12:00:00')) AS day")
    quarters = days.crossJoin(spark.range(0, 1801, 15)).select(F.timestamp_add("MINUTE", F.col("id").cast("int"), "day").alias("at"))
    return quarters.unionByName(spark.sql("SELECT CAST(NULL AS TIMESTAMP_NTZ) AS at"))


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_offsets_equal_converted_times(spark, session_zone):
    pairs = [(a, b) for a in ZONES for b in ZONES]
    usual = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        found = with_zone_offsets(times(spark), "at", pairs)
        wrong = [F.count_if(~F.timestamp_add("MINUTE", F.col(offset_name(a, b)), "at").eqNullSafe(to_zone(F.col("at"), a, b))).alias(f"{a} {b}")
                 for a, b in pairs]
        assert {k: n for k, n in found.agg(*wrong).first().asDict().items() if n} == {}
    finally:
        spark.conf.set("spark.sql.session.timeZone", usual)


def test_zones_are_not_looked_up_for_every_row(spark):
    out = io.StringIO()
    with redirect_stdout(out):
        with_zone_offsets(times(spark), "at", [("America/Chicago", z) for z in ZONES]).explain()
    assert not re.search("convert_timezone|converttimezone", out.getvalue(), re.IGNORECASE)
