"""Chat examples by prefix-target expansion: every assistant turn becomes an example of its own.

An example's context is the conversation up to that turn, and only the reply is trained on.  The
template writes a turn as ``<turn role>text</turn>`` and a line end.  Inside roles and texts the
signs ``&``, ``<`` and ``>`` are escaped, so no text can open or close a turn, and reading the
template back returns every text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSE = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    out = F.coalesce(text, F.lit(""))
    for sign, name in ESCAPES:
        out = F.replace(out, F.lit(sign), F.lit(name))
    return out


def unescape(text: Column) -> Column:
    for sign, name in reversed(ESCAPES):
        text = F.replace(text, F.lit(name), F.lit(sign))
    return text


def chat_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Expand conversations into training examples.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, a row per turn, and ignores other columns.
    Returns ``conv_id``, ``example`` (from 0), ``context``, ``target`` (the only trainable text),
    ``rest`` (what follows it in the template) and ``last``.  Turns after the last reply, or a
    conversation without any, make a last example without a target.  Turns are ordered by ``turn``,
    ties by role and text; repeated rows are turns of their own.  NULL roles and texts count as empty.
    """
    opened = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                                            opened.alias("opened"), escape(F.col("text")).alias("body")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")).withColumn("n", F.size("turns"))
    replies = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.element_at("turns", i)["role"] == reply_role)
    ends_open = F.element_at("turns", F.col("n"))["role"] != reply_role
    at = F.when(ends_open, F.concat(replies, F.array(F.col("n") + 1))).otherwise(replies)
    examples = talks.withColumn("at", at).select("conv_id", "turns", "n", F.size("at").alias("examples"), F.posexplode("at").alias("example", "i"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("i") - 1), lambda t: F.concat(t["opened"], t["body"], F.lit(CLOSE))), "")
    reply = F.try_element_at("turns", F.col("i"))
    return examples.select("conv_id", "example", F.concat(before, F.coalesce(reply["opened"], F.lit(""))).alias("context"), reply["body"].alias("target"),
                           F.when(reply.isNotNull(), CLOSE).otherwise("").alias("rest"), (F.col("example") == F.col("examples") - 1).alias("last"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(unescape(F.substring_index(F.substr(p, F.lit(7)), ">", 1)).alias("role"),
                                                 unescape(F.substring_index(p, ">", -1)).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Describe each conversation as its examples hold it, to compare with the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of every turn, a line end
    after each), ``loss_chars`` and ``loss_sha256`` (all trainable text) and ``formatted_chars``.
    """
    whole = F.concat("context", F.coalesce("target", F.lit("")), "rest")
    told = F.array_join(F.transform(F.col("read"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    each = (examples.withColumn("read", F.when(F.col("last"), read_turns(whole)))
            .select("conv_id", F.size("read").cast("long").alias("n"), F.when(F.col("last"), F.sha2(told.cast("binary"), 256)).alias("digest"),
                    F.struct("example", unescape(F.coalesce("target", F.lit(""))).alias("text")).alias("loss"), F.length(whole).cast("long").alias("chars")))
    loss = F.array_join(F.transform(F.sort_array("loss"), lambda x: x["text"]), "")
    return (each.groupBy("conv_id").agg(F.max("n").alias("n_turns"), F.max("digest").alias("turns_sha256"), F.collect_list("loss").alias("loss"),
                                       F.sum("chars").alias("formatted_chars"))
            .withColumn("loss", loss).select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                                             F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
