"""Format conversations for training, with a loss flag for each piece of text.

A declarative template says how a turn of each role is marked, whether its text is trained
on and which roles may follow. The role of the turn before is the state of the machine that
checks the order. Marks inside texts are escaped, so the output can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """How turns of a role are treated; ``follows`` lists the states it may follow."""

    loss: bool
    follows: tuple[str, ...]


START = ""
TEMPLATE = {
    "system": Role(loss=False, follows=(START,)),
    "user": Role(loss=False, follows=(START, "system", "assistant")),
    "assistant": Role(loss=True, follows=("user",)),
}
# A turn is "<|role|>", a line break, its text, "<|end|>" and a line break.
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash between the two characters of every ``<|`` and ``|>``, also where
    backslashes already stand between them."""
    return F.regexp_replace(text, r"([<|]\\*)(?=[|>])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<|]\\*)\\(?=[|>])", "$1")


def format_turns(conversations: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """Three text segments for each turn: opening mark, text, closing mark.

    Returns ``conv_id``, ``turn_no`` (from 0, by ``turn``, ties by role and text), ``part``
    (0 to 2), ``text``, ``loss`` and ``in_order`` (whether the template allows this role
    here). Turns out of order and of unknown roles are formatted too, the latter without
    loss, and flagged. Null texts and roles count as empty, null turns come first, repeated
    rows are turns of their own, other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", "role", "text", (F.row_number().over(order) - 1).alias("turn_no"), F.lag("role", 1, START).over(order).alias("state")
    )
    allowed, loss = F.lit(False), F.lit(False)
    for name, rule in template.items():
        allowed |= (F.col("role") == name) & F.col("state").isin(*rule.follows)
        loss |= (F.col("role") == name) & F.lit(rule.loss)
    # An unknown first role leaves the state empty, which is not the start.
    allowed &= (F.col("turn_no") == 0) == (F.col("state") == START)
    segment = lambda part, text, flag: F.struct(F.lit(part).alias("part"), text.alias("text"), flag.alias("loss"))
    parts = F.array(
        segment(0, F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE)), F.lit(False)),
        segment(1, escape(F.col("text")), loss),
        segment(2, F.lit(END), F.lit(False)),
    )
    return turns.select("conv_id", "turn_no", allowed.alias("in_order"), F.explode(parts).alias("s")).select("conv_id", "turn_no", "s.*", "in_order")


def formatted(segments: DataFrame) -> DataFrame:
    """One row per conversation: ``text`` as trained on, ``trained`` (its segments under the
    loss mask, still escaped) and ``in_order``."""
    ordered = F.sort_array(F.collect_list(F.struct("turn_no", "part", "text", "loss")))
    rows = segments.groupBy("conv_id").agg(ordered.alias("s"), F.min("in_order").alias("in_order"))
    trained = F.transform(F.filter("s", lambda x: x["loss"]), lambda x: x["text"])
    return rows.select("conv_id", F.concat_ws("", "s.text").alias("text"), trained.alias("trained"), "in_order")


def parse(text: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.slice(F.split(text, r"<\|end\|>\n"), 1, F.greatest(F.lit(0), F.size(F.split(text, r"<\|end\|>\n")) - 1))
    mark = lambda t: F.instr(t, CLOSE)
    return F.transform(turns, lambda t: F.struct(unescape(F.substr(t, F.lit(3), mark(t) - 3)).alias("role"), unescape(F.substr(t, mark(t) + len(CLOSE))).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the output back and return a digest of each."""
    lines = F.transform(parse(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.concat_ws("", F.transform("trained", unescape))
    rows = formatted(format_turns(conversations)).select("conv_id", "in_order", F.length("text").cast("long").alias("formatted_chars"), lines.alias("turns"), loss.alias("loss"))
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", "turns"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )
