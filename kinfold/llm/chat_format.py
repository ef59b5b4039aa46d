"""Conversations as training text, with the assistant's words marked for the loss.

A turn is written as ``<|im_start|>role``, a line feed, its text and
``<|im_end|>``.  Neighbouring turns of one role share these marks; their texts
are kept apart by ``<|im_next|>``, so the turns can be read back one by one.
Control strings inside texts and roles get a backslash after their ``<`` and
lose it again on reading.

Everything is a Spark expression: the turns of a conversation are collected,
sorted, merged and joined as arrays.  A conversation becomes one value, so it
must fit a row (2 GB).

Defined cases: null texts and roles count as empty; turns are ordered by
number, nulls first, equal numbers by role and text; repeated rows are turns of
their own; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<|im_start|>", "<|im_next|>", "<|im_end|>"
_LINE_IN_ROLE = "<|im_line|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``: each one gets a backslash more than it has."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"), -1)


def _segment(text: Column | str, learned: Column | bool = False) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    learned = F.lit(learned) if isinstance(learned, bool) else learned
    return F.struct(text.alias("text"), learned.alias("learned"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` holds the pieces of the training text in order, each with
    ``learned``, which is true for the assistant's texts alone; ``formatted``
    is the whole training text.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(_LINE_IN_ROLE))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # Where a role begins: at the first turn and wherever the role changes.
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    merged = F.transform("starts", lambda start, k: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.slice("turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start)["text"].alias("texts")))

    def segments(turn: Column) -> Column:
        learned = turn["role"] == LEARNED_ROLE
        texts = F.flatten(F.transform(turn["texts"], lambda text, i: F.when(i == 0, F.array(_segment(text, learned))).otherwise(
            F.array(_segment(NEXT), _segment(text, learned)))))
        return F.concat(F.array(_segment(F.concat(F.lit(OPEN), turn["role"], F.lit("\n")))), texts,
                        F.array(_segment(f"{CLOSE}\n")))

    return (sorted_turns.withColumn("starts", starts).select("conv_id", merged.alias("merged"))
            .select("conv_id", F.flatten(F.transform("merged", segments)).alias("segments"))
            .select("conv_id", "segments", F.array_join(F.col("segments")["text"], "").alias("formatted")))


def turns_of(formatted: Column) -> Column:
    """The turns written in a training text: an array of ``role, text``, unescaped."""

    def read(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.char_length(role) + 2,
                           F.char_length(block) - F.char_length(role) - F.lit(len(CLOSE) + 2))
        plain_role = unescape(F.replace(role, F.lit(_LINE_IN_ROLE), F.lit("\n")))
        return F.transform(_split(body, NEXT), lambda text: F.struct(plain_role.alias("role"), unescape(text).alias("text")))

    blocks = _split(formatted, OPEN)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), read))


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped, with nothing between the pieces."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def format_report(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe each conversation by what its output says when read back."""
    read = formatted_conversations(turns).select(
        "conv_id", turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
