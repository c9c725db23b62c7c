"""Write conversations as training text that reads back exactly.

Each turn becomes ``<s>role[INST]text</s>``, or ``<s>role[/INST]text</s>``
where the model is to learn the text. A fixed parser reads the written text
back and the turns that it finds are compared with the source. A turn that
comes back changed holds control strings, or what looks like an escaped one.
It is written again with a backslash inside each of these, which the parser
removes. That always suffices: an escaped text holds no control string, and
taking one backslash from each place undoes adding one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TRAINED_ROLE = "assistant"
#: A control string's first character, then any backslashes, then its rest.
_CONTROL = r"(?:(?<=<){0}(?=\\*/?s>)|(?<=\[){0}(?=\\*/?INST\]))"
_TURN = "struct<role:string,text:string>"


def escaped(text: Column) -> Column:
    """Put one more backslash into every control string, escaped or not."""
    return F.regexp_replace(text, _CONTROL.format(""), r"\\")


def unescaped(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, _CONTROL.format(r"\\"), "")


def _head(role: Column, trained_role: str) -> Column:
    return F.concat(F.lit("<s>"), role, F.when(role == trained_role, "[/INST]").otherwise("[INST]"))


def parsed(written: Column) -> Column:
    """The turns (role, text) that the grammar finds in a written conversation."""
    parts = F.split(written, "</s>")
    # What follows the last end mark is no turn.
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        sides = F.split(part, r"\[/?INST\]", 2)
        return F.struct(unescaped(F.regexp_replace(F.get(sides, F.lit(0)), "^<s>", "")).alias("role"),
                        unescaped(F.coalesce(F.get(sides, F.lit(1)), F.lit(""))).alias("text"))
    return F.transform(turns, turn).cast(f"array<{_TURN}>")


def _conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its ``turns`` in order."""
    rows = turns.select(F.col("conv_id"), F.struct(
        F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("row"))
    known = (rows.where("conv_id is not null").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("row")).alias("rows")))
    # Turns without an id may be very many and belong to no common conversation.
    alone = rows.where("conv_id is null").select("conv_id", F.array("row").alias("rows"))
    return known.unionByName(alone).select("conv_id", F.transform(
        "rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).cast(f"array<{_TURN}>").alias("turns"))


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Write the conversations of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, the text ``formatted``, its ``loss_spans`` (start
    and length in code points of each text to learn, as written) and
    ``exact``, whether it reads back as the source, which holds for any text.

    Turns are ordered by ``turn``, missing numbers first, ties by role and
    text; repeated rows are repeated turns. A null role or text counts as
    empty. A turn without a conversation id is a conversation of its own.
    A conversation is one training example and must fit into a row; other
    columns are ignored.
    """
    def written(turn: Column, change) -> Column:
        return F.concat(_head(change(turn["role"]), trained_role), change(turn["text"]), F.lit("</s>"))

    def faithful(turn: Column) -> Column:
        """The turn as it is if the parser returns it unchanged, else escaped."""
        plain = written(turn, lambda c: c)
        return F.when(parsed(plain) == F.array(turn), plain).otherwise(written(turn, escaped))

    def span(state: Column, turn: Column) -> Column:
        """Move on by one written turn and note where its text lies, if it is to be learnt."""
        head = len(f"<s>{trained_role}[/INST]")
        found = F.array(F.struct((state["at"] + head).alias("start"), (F.length(turn) - head - len("</s>")).cast("long").alias("length")))
        return F.struct((state["at"] + F.length(turn)).alias("at"), F.when(
            F.startswith(turn, F.lit(f"<s>{trained_role}[/INST]")), F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))
    out = _conversations(turns).withColumn("parts", F.transform("turns", faithful))
    out = out.withColumn("formatted", F.array_join("parts", ""))
    return out.select("conv_id", "formatted", F.aggregate("parts", start, span, lambda s: s["spans"]).alias("loss_spans"),
                      (parsed(F.col("formatted")) == F.col("turns")).alias("exact"))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def format_digests(turns: DataFrame) -> DataFrame:
    """Digests of the formatted conversations, all taken from the written text.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    newline, and ``loss_sha256`` the text under the loss mask.
    """
    read = format_conversations(turns).select(
        "conv_id", "exact", F.length("formatted").cast("long").alias("formatted_chars"),
        parsed(F.col("formatted")).alias("found"), learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    lines = F.transform("found", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("found").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       "formatted_chars", "exact")
