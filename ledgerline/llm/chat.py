"""Conversations as training text, with a mask of what the model should learn.

Each block of a conversation reads ``### <role>: <text></turn>``. Adjacent turns
of one role share a block: ``### user: <text></turn><text></turn>``. Inside texts
and roles the control strings are escaped by a backslash after their first
character, and backslashes are doubled, so that any text comes back unchanged.

The output keeps the text in segments, each either wholly under the loss mask or
wholly outside it. Everything is done by Spark's own array and string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "### ", ": ", "</turn>"


def escape(text: Column, *controls: str) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in controls:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column, *controls: str) -> Column:
    for mark in controls:
        text = F.replace(text, F.lit(f"{mark[0]}\\{mark[1:]}"), F.lit(mark))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: its formatted text as ``segments`` of (text, loss).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows
    are ordered by turn (null first), then role and text, so repeated rows and
    ties give the same output on every run. A null role or text counts as empty;
    turns without a conv_id form one conversation. ``learn`` names the role whose
    texts lie under the loss mask. One conversation must fit in one row.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    # A block starts where the role changes; each one takes the turns up to the next start.
    starts = ordered.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i).role != F.get("turns", i - 1).role)))
    merged = starts.withColumn("blocks", F.transform("starts", lambda start, k: F.slice(
        "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start)))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def rendered(block: Column) -> Column:
        role = F.get(block, F.lit(0)).role
        opening = F.concat(F.lit(OPEN), escape(role, OPEN, ROLE_END, CLOSE), F.lit(ROLE_END))
        return F.concat(F.array(segment(opening, F.lit(False))), F.flatten(F.transform(
            block, lambda t: F.array(segment(escape(t.text, OPEN, CLOSE), role == learn),
                                     segment(F.lit(CLOSE), F.lit(False))))))

    return merged.select("conv_id", F.flatten(F.transform("blocks", rendered)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned_text(segments: Column) -> Column:
    """The unescaped text under the loss mask, nothing between its parts."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss),
                                    lambda s: unescape(s.text, OPEN, CLOSE)), "")


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted text; a turn without a role of its own is null there."""
    parts = F.split(formatted, CLOSE, -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last mark

    def turn(part: Column) -> Column:
        opens = F.startswith(part, F.lit(OPEN))
        end = F.locate(ROLE_END, part)
        role = F.when(opens, unescape(F.substring(part, F.lit(len(OPEN) + 1), end - len(OPEN) - 1),
                                      OPEN, ROLE_END, CLOSE))
        text = F.when(opens, F.substring(part, end + len(ROLE_END), F.length(part))).otherwise(part)
        return F.struct(role.alias("role"), unescape(text, OPEN, CLOSE).alias("text"))

    return F.transform(turns, turn)


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back, as lengths and digests per conversation.

    ``turns_sha256`` covers role, line break, text and line break of each turn as
    parsed from the formatted text; ``loss_sha256`` covers the learned text.
    """
    read = format_conversations(turns).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"))
    parsed = read.withColumn("turns", parse_turns(F.col("formatted")))
    # The role of a merged turn stands at the start of its block.
    opened = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda i: F.get("turns", i).role.isNotNull())
    blocks = parsed.withColumn("opened", opened).withColumn("blocks", F.transform(
        "opened", lambda start, k: F.slice(
            "turns", start + 1, F.coalesce(F.get("opened", k + 1), F.size("turns")) - start)))
    plain = F.flatten(F.transform("blocks", lambda block: F.transform(block, lambda t: F.concat(
        F.get(block, F.lit(0)).role, F.lit("\n"), t.text, F.lit("\n")))))
    return blocks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
