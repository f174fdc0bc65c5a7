"""Conversations as training text, with a loss mask, by Spark expressions only.

A conversation becomes a sequence of blocks, one per run of turns with the same
role::

    <turn assistant>first text<next>second text</turn>

Strings in a text that look like a mark are escaped with a backslash, and so are
backslashes; ``read_turns`` undoes it.  ``loss_runs`` tells which characters a
model is trained on: pairs of a number of characters to skip and a number to
learn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<turn ", "<next>", "</turn>"
#: Escapes, in the order in which they are made.
ESCAPES = [("\\", "\\0"), (OPEN, "\\1"), (NEXT, "\\2"), (CLOSE, "\\3")]
#: In a role also the character that ends the opening mark.
ROLE_ESCAPES = [*ESCAPES, (">", "\\4")]


def escape(text: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), escapes, text)


def unescape(text: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(escapes), text)


def format_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text", learned_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_runs``.

    Turns are ordered by number, those without one first; equal numbers by role
    and text, and repeated rows stay.  Null roles and texts count as empty.  Rows without a
    conversation id form one conversation.  Only texts of ``learned_role`` are
    learned, not the marks around them.  Further columns are not read.
    """
    empty = F.lit("")
    rows = turns.select(
        F.col(id_column).alias("conv_id"),
        F.struct(
            F.col(turn_column).alias("turn"),
            escape(F.coalesce(F.col(role_column), empty), ROLE_ESCAPES).alias("role"),
            escape(F.coalesce(F.col(text_column), empty)).alias("text"),
        ).alias("said"),
    )
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    def piece(said: Column, i: Column) -> Column:
        """A turn with the marks before and after it; neighbours of one role share a block."""
        same_before = F.coalesce(F.get("turns", i - 1)["role"] == said["role"], F.lit(False))
        same_after = F.coalesce(F.get("turns", i + 1)["role"] == said["role"], F.lit(False))
        return F.struct(
            F.when(same_before, NEXT).otherwise(F.concat(F.lit(OPEN), said["role"], F.lit(">"))).alias("before"),
            said["text"].alias("text"),
            F.when(same_after, "").otherwise(CLOSE + "\n").alias("after"),
            (said["role"] == learned_role).alias("learned"),
        )

    pieces = ordered.select("conv_id", F.transform("turns", piece).alias("pieces"))

    def run(p: Column, i: Column) -> Column:
        carried = F.coalesce(F.length(F.get("pieces", i - 1)["after"]), F.lit(0))
        size = F.length(p["text"])
        return F.struct(
            (carried + F.length(p["before"]) + F.when(p["learned"], 0).otherwise(size)).alias("skip"), F.when(p["learned"], size).otherwise(0).alias("learn")
        )

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.transform("pieces", run).alias("loss_runs"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.filter(F.split(formatted, CLOSE + "\n", -1), lambda b: b != "")

    def block(b: Column) -> Column:
        end = F.instr(b, ">")
        role = unescape(F.substring(b, F.lit(len(OPEN) + 1), end - len(OPEN) - 1), ROLE_ESCAPES)
        texts = F.split(F.substring(b, end + 1, F.length(b)), NEXT, -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, block))


def learned_texts(formatted: Column, loss_runs: Column) -> Column:
    """The unescaped stretches of a formatted conversation that its loss runs select, in order."""

    def end(ends: Column, run: Column) -> Column:
        return F.concat(ends, F.array(F.element_at(ends, -1) + run["skip"] + run["learn"]))

    # Where each run begins, carried along in one pass.
    starts = F.aggregate(loss_runs, F.array(F.lit(0)), end)
    stretches = F.zip_with(loss_runs, starts, lambda run, start: F.struct((start + run["skip"] + 1).alias("place"), run["learn"].alias("learn")))
    # The last start is the end of the text and has no run.
    return F.transform(F.slice(stretches, F.lit(1), F.size(loss_runs)), lambda s: unescape(F.substring(formatted, s["place"], s["learn"])))
