"""Position, neighbours and running totals of rows ordered within a group,
without a window over a whole group.

A window partitioned by the group sends all of a group's rows to one task,
and a group here can be very large (the digit-less phone ``+1`` gathers all
junk numbers; any person, lead or agent may be hot). Rows are therefore cut
into slices by a value that never decreases along the order (for example
the hour of the ordering timestamp). Windows run per (group, slice); one
summary row per (group, slice) carries the slice's row count, first and
last rows and partial totals, and a window over those summaries (at most
one row per slice, so small even for a hot group) turns them into offsets.

This deals the rows out several times. Where all groups are known to be
small, plain windows over them need to do so only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


#: Rows of one group from which it is spread over several tasks.
LARGE_GROUP = 100_000
#: Rows that one task can sort in memory beside others.
ROWS_PER_TASK = 500_000


def hour_slice(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))


def large_groups(df: DataFrame, key: str, most: int = LARGE_GROUP) -> list:
    """The few values of ``key`` that more than ``most`` rows have."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") > most).select(key).collect()]


def gathered(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``key`` in parts that a task can sort without spilling."""
    parts = rows // ROWS_PER_TASK
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key) if parts > usual else df.repartition(key)


def ordered_within(df: DataFrame, group: list[str], order: list[str], slice_of: Column | None,
                   rank: str | None = None, previous: list[str] = (), following: list[str] = (),
                   running_sum: dict[str, Column] | None = None,
                   running_min: dict[str, Column] | None = None,
                   group_min: dict[str, Column] | None = None) -> DataFrame:
    """Add, for each row in ``order`` within ``group``:

    * ``rank``: its position from 1;
    * ``previous_<c>`` / ``next_<c>``: column ``c`` of the row before / after;
    * ``running_sum`` / ``running_min`` names: totals of the given expressions
      over the group's rows up to and including this one;
    * ``group_min`` names: the minimum of the expression over the whole group.

    ``slice_of`` must not decrease along ``order`` within a group. None
    means that every group is small enough for one task.
    """
    col = F.col
    rs, rm, gm = running_sum or {}, running_min or {}, group_min or {}
    if slice_of is None:
        whole = Window.partitionBy(*group)
        w = whole.orderBy(*order)
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        return df.select(
            "*", *([F.row_number().over(w).cast("bigint").alias(rank)] if rank else []),
            *[F.lag(c).over(w).alias(f"previous_{c}") for c in previous],
            *[F.lead(c).over(w).alias(f"next_{c}") for c in following],
            *[F.sum(e).over(upto).alias(n) for n, e in rs.items()],
            *[F.min(e).over(upto).alias(n) for n, e in rm.items()],
            *[F.min(e).over(whole).alias(n) for n, e in gm.items()])
    base = df.select("*", slice_of.alias("_s"),
                     *[e.alias(f"_rs_{n}") for n, e in rs.items()],
                     *[e.alias(f"_rm_{n}") for n, e in rm.items()],
                     *[e.alias(f"_gm_{n}") for n, e in gm.items()])
    w = Window.partitionBy(*group, "_s").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = base.select(
        "*", F.row_number().over(w).alias("_lr"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in previous],
        *[F.lead(c).over(w).alias(f"_lead_{c}") for c in following],
        *[F.sum(f"_rs_{n}").over(upto).alias(f"_lrs_{n}") for n in rs],
        *[F.min(f"_rm_{n}").over(upto).alias(f"_lrm_{n}") for n in rm])

    aggs = [F.count(F.lit(1)).alias("_n")]
    if previous:
        aggs.append(F.max(F.struct(*[col(c) for c in order], *[col(c).alias(f"v_{c}") for c in previous]))
                    .alias("_last"))
    if following:
        aggs.append(F.min(F.struct(*[col(c) for c in order], *[col(c).alias(f"v_{c}") for c in following]))
                    .alias("_first"))
    aggs += [F.sum(f"_rs_{n}").alias(f"_srs_{n}") for n in rs]
    aggs += [F.min(f"_rm_{n}").alias(f"_srm_{n}") for n in rm]
    aggs += [F.min(f"_gm_{n}").alias(f"_sgm_{n}") for n in gm]
    # Summaries come from the windowed rows, already partitioned by (group,
    # slice): no second pass over the input and no extra exchange.
    summary = local.groupBy(*group, "_s").agg(*aggs)
    ws = Window.partitionBy(*group).orderBy(col("_s").asc_nulls_first())
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = summary.select(
        *group, "_s", "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *([F.lag("_last").over(ws).alias("_prev_last")] if previous else []),
        *([F.lead("_first").over(ws).alias("_next_first")] if following else []),
        *[F.sum(f"_srs_{n}").over(before).alias(f"_prs_{n}") for n in rs],
        *[F.min(f"_srm_{n}").over(before).alias(f"_prm_{n}") for n in rm],
        *[F.min(f"_sgm_{n}").over(whole).alias(f"_ggm_{n}") for n in gm])

    joined = local.join(offsets, [*group, "_s"], "inner", ) if group else local.crossJoin(offsets)
    out = joined.select(
        *df.columns,
        *([(col("_off") + col("_lr")).cast("bigint").alias(rank)] if rank else []),
        *[F.when(col("_lr") == 1, col(f"_prev_last.v_{c}")).otherwise(col(f"_lag_{c}"))
          .alias(f"previous_{c}") for c in previous],
        *[F.when(col("_lr") == col("_n"), col(f"_next_first.v_{c}")).otherwise(col(f"_lead_{c}"))
          .alias(f"next_{c}") for c in following],
        *[(F.coalesce(col(f"_prs_{n}"), F.lit(0)) + col(f"_lrs_{n}")).alias(n) for n in rs],
        *[F.least(col(f"_prm_{n}"), col(f"_lrm_{n}")).alias(n) for n in rm],
        *[col(f"_ggm_{n}").alias(n) for n in gm])
    return out
