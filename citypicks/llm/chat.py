"""Training examples from conversations: one per assistant turn, with all turns before it as context.

A formatted turn reads ``<|turn ROLE|>TEXT<|end|>``.  Inside roles and texts a
backslash is doubled and ``<|`` and ``|>`` are written ``<\\|`` and ``|\\>``, so no
text can close a turn or open another one, and ``unescape`` gives it back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"


def escape(text: Column) -> Column:
    out = text
    for plain, written in (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")):
        out = F.replace(out, F.lit(plain), F.lit(written))
    return out


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_replies(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Explode conversations (conv_id, turn, role, text) into examples
    (conv_id, position, text, loss_start, loss_end).

    ``text`` holds every turn up to the one at ``position`` (from 0), formatted.
    Only its code points from loss_start to before loss_end, the escaped reply
    itself, are to be trained on.  A conversation that ends without a reply gets
    one more example, up to its last turn, with an empty span at the end of the
    text.  Null roles and texts read as empty; rows with equal turn numbers (or
    none, which come first) are ordered by role and text, and repeated rows all
    count.  A null conv_id is a conversation of its own; no rows give no examples.

    An example holds its whole context, so one conversation is put together in one
    place, and its examples take room in proportion to its length times its replies.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.transform("turns", lambda t: F.struct(
        (t["role"] == reply_role).alias("reply"),
        F.concat(F.lit("<|turn "), escape(t["role"]), F.lit("|>")).alias("opening"), escape(t["text"]).alias("body")))
    positions = F.filter(F.sequence(F.lit(0), F.size("pieces") - 1),
                         lambda i: F.get("pieces", i)["reply"] | (i == F.size("pieces") - 1))
    each = (whole.select("conv_id", pieces.alias("pieces"))
            .select("conv_id", "pieces", F.explode(positions).alias("position")))
    last = F.get("pieces", F.col("position"))
    written = F.transform(F.slice("pieces", 1, F.col("position") + 1), lambda p: F.concat(p["opening"], p["body"], F.lit(END)))
    text = F.array_join(written, "")
    return (each.select("conv_id", "position", text.alias("text"), last["reply"].alias("reply"), F.length(last["body"]).alias("n"))
            .withColumn("loss_end", F.length("text") - F.when(F.col("reply"), len(END)).otherwise(0))
            .withColumn("loss_start", F.col("loss_end") - F.when(F.col("reply"), F.col("n")).otherwise(0))
            .select("conv_id", "position", "text", "loss_start", "loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(8)), "|>", 1)).alias("role"),
        unescape(F.substr(p, F.locate("|>", p) + 2)).alias("text")))


def digest(examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples say when read back: number and
    hash of the turns, length and hash of all trained text, and total length."""
    trained = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    per = examples.groupBy("conv_id").agg(
        F.max_by("text", "position").alias("longest"),
        F.sort_array(F.collect_list(F.struct("position", trained.alias("said")))).alias("said"),
        F.sum(F.length("text")).alias("formatted_chars"))
    return (per.withColumn("turns", read_turns(F.col("longest"))).withColumn("said", F.array_join("said.said", ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"), "formatted_chars"))
