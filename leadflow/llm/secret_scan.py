"""Secrets in documents, told from copied examples by who owns them.

Three patterns find assigned credentials, cloud access keys and long hex
strings. A fourth finds other key-like words. Each string is counted by
distinct repositories (documents) and owners (sources). One that a large
part of all owners share is an example that people copy, unless most of its
repositories belong to one owner. All others look live, however many
documents repeat them. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadflow.llm.storage import documents, stored, unused

#: Letters of the keyword match in either case.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
#: 16 letters and digits in a row, with a digit before a letter.
_PLAIN_RUN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9]+[A-Za-z])[A-Za-z0-9]{16}"
#: Digits, capitals and small letters that change often, unlike the words of a path or a title.
_MIXED = (f"(?={_KEY_CHARACTER}*?[0-9])(?={_KEY_CHARACTER}*?[A-Z])(?={_KEY_CHARACTER}*?[a-z])"
          f"(?:{_KEY_CHARACTER}*?(?:[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z])){{4}}")
#: A whole word of 16 or more characters of base64, in either alphabet, that looks random.
KEY_LIKE = f"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}*?{_PLAIN_RUN}|{_MIXED}){_KEY_CHARACTER}{{16,}}={{0,2}}"
KINDS = ("assign", "access", "hex", "key")
#: A copied example is shared by more than this part of all owners, and by more than two.
COPIED_SHARE = 0.25
#: A string stays its main owner's if that one has this part of its repositories.
MAIN_SHARE = 0.8


def _matches(text: Column, pattern: str, kind: int, value_group: int = 0, least: int = 0) -> Column:
    """Non-overlapping matches from the left as structs of start, kind, end and the hash of the value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    gaps = F.split(text, pattern, -1)
    spans = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("match"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,hash:bigint,size:int>>").alias("spans")),
        lambda done, x: F.when(x["match"].isNull(), done).otherwise(F.struct(
            (done["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"), F.lit(kind).alias("kind"),
                (done["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                F.xxhash64(x["value"]).alias("hash"), F.length(x["value"]).alias("size")))).alias("spans"))),
        lambda done: done["spans"])
    none = F.array().cast("array<struct<start:int,kind:int,end:int,hash:bigint,size:int>>")
    # Most texts hold no match; the search alone is cheap.
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["size"] >= least)).otherwise(none)


def find_candidates(docs: DataFrame, key: str, text: str, owner: str) -> DataFrame:
    """One row per document: a row number, ``key``, its owner and all candidate spans."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(_matches(body, ASSIGNED, 0, value_group=2, least=6), _matches(body, ACCESS_KEY, 1),
                     _matches(body, HEX, 2), _matches(body, KEY_LIKE, 3))
    return docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("key"), F.col(owner).alias("owner"),
                       found.alias("spans"))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per candidate hash its ``repositories``, its ``owners`` (nulls count as one) and whether it looks ``live``."""
    uses = (candidates.where(F.size("spans") > 0)
            .select("owner", F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"), F.explode("spans.hash").alias("hash")).distinct())
    per_owner = uses.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    counts = per_owner.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"),
                                           F.max("repositories").alias("main"))
    all_owners = candidates.select("owner").distinct().agg(F.count(F.lit(1)).alias("all_owners"))
    shared = F.col("owners") > F.greatest(F.lit(2), COPIED_SHARE * F.col("all_owners"))
    return counts.crossJoin(all_owners).select(
        "hash", "repositories", "owners", (~shared | (F.col("main") >= MAIN_SHARE * F.col("repositories"))).alias("live"))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """One row per input row with ``spans``: start, kind, end, and ``live`` unless the string is a copied example.

    Key-like words appear only if live; spans of the other kinds always stay.
    A null or empty text has no spans; repeated rows are scanned each on
    their own.
    """
    candidates = stored(find_candidates(docs, key, text, owner), "secret-candidates")
    counts = ownership(candidates).select("hash", "live")
    judged = (candidates.where(F.size("spans") > 0).select("_row", F.inline("spans")).join(counts, "hash")
              .where((F.col("kind") < 3) | F.col("live"))
              .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("found")))
    # A key-like word inside another span is that span's own value.
    new = F.filter("found", lambda s: (s["kind"] < 3) | ~F.exists("found", lambda b: (
        b["kind"] < 3) & (b["start"] <= s["start"]) & (b["end"] >= s["end"])))
    judged = judged.select("_row", new.alias("found"))
    return (candidates.select("_row", "key").join(judged, "_row", "left")
            .select(F.col("_row"), F.col("key").alias(key), F.coalesce("found", F.array()).alias("spans")))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    found = scan(documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", _number(0), _number(1), _number(2),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with every secret found replaced by its kind in angle brackets."""
    row, spans = unused(docs, "_id"), unused(docs, "_spans")
    kept = stored(docs.withColumn(row, F.monotonically_increasing_id()), "secret-texts")
    found = scan(kept, key=row).where(F.size("spans") > 0).select(row, F.col("spans").alias(spans))
    names = F.array(*map(F.lit, KINDS))
    # Overlapping spans are cut where the earlier one ends.
    masked = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))),
                     F.lit("<"), names[s["kind"]], F.lit(">")).alias("out"))),
        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    joined = kept.join(found, row, "left")
    text = F.when(F.col(spans).isNotNull(), masked).otherwise(F.col("text"))
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
