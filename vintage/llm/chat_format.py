"""Conversations as training text, by Spark expressions alone.

A user's text stands between ``[INST]`` and ``[/INST]``, that of any other role
between ``<s>role`` and ``</s>`` (the role URL-encoded, on a line of its own). Adjacent turns of one role share a block, in
which ``[SEP]`` stands between them. Where a text holds one of these strings
itself, a backslash after its first character marks it as text; one more is
added where there are some already, so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REST = r"/?INST\]|SEP\]|/?s>"      # the control strings without their first character
_BLOCK = r"(?s)\[INST\](.*?)\[/INST\]|<s>(.*?)</s>"


def escaped(text: Column) -> Column:
    """A text in which no control string is left."""
    return F.regexp_replace(text, rf"([\[<])(\\*+)({_REST})", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, rf"([\[<])\\(\\*+)({_REST})", r"$1$2$3")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``. Returns
    ``conv_id``, ``formatted`` and ``loss_mask``, the spans (code points, end
    exclusive) of the texts of the role ``learn_from``, in order.

    Turns are put in order by ``turn``, then role and text where turns tie;
    null turns come first. Null texts and roles count as empty. Repeated rows
    are turns of their own. A null ``conv_id`` is one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    def step(seen: Column, turn: Column) -> Column:
        user = turn["role"] == "user"
        opens = F.when(user, "[INST]").otherwise(F.concat(F.lit("<s>"), F.url_encode(turn["role"]), F.lit("\n")))
        closes = F.when(seen["role"] == "user", "[/INST]").otherwise("</s>")
        mark = (F.when(seen["role"].isNull(), opens).when(seen["role"] == turn["role"], "[SEP]")
                .otherwise(F.concat(closes, opens)))
        body = escaped(turn["text"])
        start = seen["at"] + F.length(mark)
        end = start + F.length(body)
        return F.struct(
            turn["role"].alias("role"), end.alias("at"), F.concat(seen["pieces"], F.array(mark, body)).alias("pieces"),
            F.when(turn["role"] == learn_from, F.concat(seen["mask"], F.array(F.struct(start.alias("start"), end.alias("end")))))
            .otherwise(seen["mask"]).alias("mask"))

    nothing = F.struct(F.lit(None).cast("string").alias("role"), F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    merged = gathered.select("conv_id", F.aggregate("turns", nothing, step).alias("m"))
    closes = F.when(F.col("m.role") == "user", "[/INST]").otherwise("</s>")
    return merged.select("conv_id", F.concat(F.array_join("m.pieces", ""), closes).alias("formatted"),
                         F.col("m.mask").alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, an array of ``role`` and ``text``."""
    def turns_of(block: Column) -> Column:
        user = F.startswith(block, F.lit("[INST]"))
        inner = F.when(user, F.substring(block, F.lit(7), F.length(block) - 13)).otherwise(
            F.substring(block, F.lit(4), F.length(block) - 7))
        role = F.when(user, "user").otherwise(F.url_decode(F.substring_index(inner, "\n", 1)))
        body = F.when(user, inner).otherwise(F.substring(inner, F.locate("\n", inner) + 1, F.length(inner)))
        return F.transform(F.split(body, r"\[SEP\]", -1), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(_BLOCK), F.lit(0)), turns_of))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """The text under the loss mask as it was written, one turn after the other."""
    return F.array_join(F.transform(loss_mask, lambda m: unescaped(
        F.substring(formatted, m["start"] + 1, m["end"] - m["start"]))), "")


def turn_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its training text gives back."""
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(turns)
            .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                    learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
