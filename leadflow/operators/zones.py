"""Local wall-clock hours of log timestamps in other time zones.

A timestamp is read as an instant once, however many zones it is needed in,
and each zone's offset follows from that instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def offset_name(from_zone: str, to_zone_name: str) -> str:
    clean = lambda z: z.replace("/", "_").replace("-", "_").replace("+", "p")
    return f"_off__{clean(from_zone)}__{clean(to_zone_name)}"


def with_zone_offsets(df: DataFrame, ts: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Add, for each (from_zone, zone) pair, the minutes to add to column
    ``ts`` (wall time in from_zone) to get wall time in zone.

    A repeated autumn hour is its later occurrence, as in
    :func:`leadflow.functions.time.instant`. The functions used here look a
    zone up once per task, ``convert_timezone`` does so for every row.
    """
    pairs = sorted(set(pairs))
    sources = sorted({a for a, _ in pairs})
    wall = df.select("*", F.unix_timestamp(ts).alias("_wall"))

    def utc(seconds: Column, zone: str) -> Column:
        return F.unix_timestamp(F.to_utc_timestamp(F.timestamp_seconds(seconds), F.lit(zone)))
    later = {a: F.greatest(utc(F.col("_wall"), a), utc(F.col("_wall") + 3600, a) - 3600) for a in sources}
    instants = wall.select("*", *(e.alias(f"_utc{i}") for i, e in enumerate(later.values())))

    def local(source: str, zone: str) -> Column:
        return F.unix_timestamp(F.from_utc_timestamp(F.timestamp_seconds(F.col(f"_utc{sources.index(source)}")), F.lit(zone)))
    return instants.select(*df.columns, *(
        ((local(a, b) - F.col("_wall")) / 60).cast("int").alias(offset_name(a, b)) for a, b in pairs))


def shifted_hour(ts: str, from_zone: str, zone: str) -> Column:
    """Hour of ``ts`` in ``zone``, using the offset column of the pair."""
    return F.hour(F.timestamp_add("MINUTE", F.col(offset_name(from_zone, zone)), F.col(ts)))
