"""Mix sources to target weights by iterative proportional fitting.

Documents are summed to cells of source, language and topic. Raking scales
the cells' token weights in turn until the share of every source, language
and topic meets its target. Each document is then drawn with its cell's
calibrated probability; where a target needs more text than a cell has, its
documents count several times. Only built-in DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from leadflow.llm.storage import documents, stored, unused

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the corpus's own, flattened by this power: 1 keeps them, 0 makes all equal.
FLATTEN = 0.9
SWEEPS = 8
#: Raking ends when every share is this close to its target, as a part of it, or comes no closer.
TOLERANCE = 0.001
#: Tokens of the mix, as a multiple of the corpus's own.
TOKEN_BUDGET = 1.0
NONE = "(none)"


def length_class(text: Column) -> Column:
    """Topic of documents that carry none: what kind of text their length suggests."""
    n = F.length(F.coalesce(text, F.lit("")))
    return F.when(n < 1_000, "note").when(n < 10_000, "article").otherwise("book")


def _value(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(NONE))


def flattened_targets(cells: DataFrame, dimension: str, power: float = FLATTEN) -> DataFrame:
    """Target share of each value of ``dimension``: its token share to the ``power``, made to sum to 1."""
    sizes = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), power).alias("size"))
    return sizes.crossJoin(sizes.agg(F.sum("size").alias("all"))).select(dimension, (F.col("size") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = SWEEPS) -> DataFrame:
    """Add ``ratio``, by which each cell's tokens must be scaled, to cells with ``tokens``.

    ``targets`` gives per dimension the ``target`` share of each value; a
    value without one gets no weight. The last dimension is met exactly, the
    others as closely as the sweeps bring them.
    """
    out = cells.where(F.col("tokens") > 0)
    for d, target in targets.items():
        out = out.join(target.withColumnRenamed("target", f"_{d}"), d)
    out = out.withColumn("_w", F.col("tokens").cast("double"))
    for _ in range(sweeps):
        for d in targets:
            total = F.sum("_w").over(Window.partitionBy(d))
            out = out.withColumn("_w", F.when(total > 0, F.col("_w") * F.col(f"_{d}") / total).otherwise(0.0))
    return out.select(*cells.columns, (F.col("_w") / F.col("tokens")).alias("ratio"))


def _farthest(raked: DataFrame, targets: dict[str, DataFrame]) -> float:
    """How far the worst share is from its target, as a part of it."""
    worst = 0.0
    for d, target in targets.items():
        shares = raked.groupBy(d).agg(F.sum(F.col("ratio") * F.col("tokens")).alias("share")).join(target.where("target > 0"), d)
        worst = max(worst, shares.agg(F.max(F.abs(F.col("share") / F.col("target") - 1))).first()[0] or 0.0)
    return worst


def rake_until_met(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Rake in turns of some sweeps until all shares are met or, where targets contradict each other, come no closer."""
    raked = stored(rake(cells, targets), "mix-raked")
    away, before = _farthest(raked, targets), float("inf")
    while tolerance < away < 0.9 * before:
        scaled = raked.withColumn("tokens", F.col("tokens") * F.col("ratio")).drop("ratio")
        again = rake(scaled, targets).select(*DIMENSIONS, F.col("ratio").alias("more"))
        raked = stored(raked.join(again, list(DIMENSIONS)).withColumn("ratio", F.col("ratio") * F.col("more")).drop("more"), "mix-raked")
        away, before = _farthest(raked, targets), away
    return raked


def drawing_rates(sized: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per cell its ``weight`` (scaled to its tokens) and the ``probability`` to draw a document.

    ``targets`` gives the ``target`` share of each value of a dimension;
    dimensions without one follow the corpus, flattened.

    The token budget sets the scale, so a rare cell has no say in how much of
    the others is drawn. A cell that has less than its part is drawn whole.
    """
    cells = stored(sized.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    raked = rake_until_met(cells, {d: (targets or {}).get(d) or flattened_targets(cells, d) for d in DIMENSIONS})
    total = cells.agg(F.sum("tokens").alias("_all"))
    weight = F.col("ratio") * F.col("_all")
    return stored(raked.crossJoin(total).select(
        *DIMENSIONS, weight.alias("weight"), F.least(F.lit(1.0), weight * TOKEN_BUDGET).alias("probability")), "mix-rates")


def is_drawn(key: Column, probability: Column, seed: int = 0) -> Column:
    """A repeatable draw: equal keys share their fate, whatever the order of rows."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) < probability * float(1 << 52)


def _draw_key(docs: DataFrame) -> Column:
    """What a document is drawn by: its id, or its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def copies(key: Column, weight: Column) -> Column:
    """How often a document is used, so that the tokens meet all targets in expectation."""
    wanted = weight * TOKEN_BUDGET
    return F.floor(wanted) + is_drawn(key, wanted - F.floor(wanted)).cast("long")


def _sized(docs: DataFrame, *keep: str) -> DataFrame:
    topic = F.col("topic") if "topic" in docs.columns else length_class(F.col("text"))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.select(*keep, _value(F.col("source")).alias("source"), _value(F.col("lang")).alias("lang"),
                       _value(topic).alias("topic"), words.alias("tokens"))


def mixed_documents(spark: SparkSession, folder: str, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every document's tokens, weight, probability, whether it is drawn and how many copies the mix takes.

    A document without words belongs to a mix of any shares and is never
    drawn unless its cell is.
    """
    docs = documents(spark, folder)
    sized = stored(_sized(docs.withColumn("draw", _draw_key(docs)), "doc_id", "draw"), "mix-sizes")
    rates = drawing_rates(sized, targets)
    return (sized.join(rates, list(DIMENSIONS), "left")
            .select("doc_id", "draw", *DIMENSIONS, "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                    F.coalesce("probability", F.lit(0.0)).alias("probability"))
            .withColumn("drawn", is_drawn(F.col("draw"), F.col("probability")))
            .withColumn("copies", copies(F.col("draw"), F.col("weight"))).drop("draw"))


def draw_mix(spark: SparkSession, docs: DataFrame, folder: str, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """The documents drawn for the target mix, once each, with their own columns.

    As no text is repeated, a source with less than its target stays below it.
    """
    rates = drawing_rates(_sized(docs), targets)
    topic = F.col("topic") if "topic" in docs.columns else length_class(F.col("text"))
    values = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    names = {d: unused(docs, f"_{d}") for d in (*DIMENSIONS, "probability")}
    keyed = docs.select("*", *(_value(v).alias(names[d]) for d, v in values.items()))
    rates = rates.select(*(F.col(d).alias(name) for d, name in names.items()))
    return (keyed.join(rates, [names[d] for d in DIMENSIONS])
            .where(is_drawn(_draw_key(docs), F.col(names["probability"]))).select(docs.columns))
