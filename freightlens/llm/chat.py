"""Chat formatting with one training example per assistant turn.

A conversation becomes one text in which control strings mark its turns. Every assistant
turn is then exploded into an example of its own: all turns before it are its context and
only its reply is trained on. Examples are kept as positions in the conversation's text, so
a long conversation is stored once; the text of an example is cut out when it is read.

Turns are ordered by number, those without one last, and ties by role and text. Null roles
and texts count as empty. ``<|`` inside a text gets a backslash, which keeps texts from
posing as control strings and is taken out again when reading. Without turns the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>\n"
_ROLE_NEWLINE = "<|newline|>"


def escape(text) -> F.Column:
    """Puts one more backslash between every ``<`` and ``|``, so that ``<|`` no longer occurs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text) -> F.Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``text``, and where its ``examples`` lie.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. An example is the start and end
    of its reply in the text, in code points; everything before the start is its context.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(_ROLE_NEWLINE)), F.lit("\n"))
    body = escape(F.coalesce(F.col("text"), F.lit("")))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        turns.select("conv_id", "turn", "role", "text", head.alias("head"), body.alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head"))
    )
    reply = F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "piece"))).getField("piece"), "").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", reply))).alias("examples"),
    )


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and ``loss_end``.

    The text holds all turns before the reply and the reply; the loss covers the reply alone.
    """
    return formatted.select("conv_id", "text", F.posexplode("examples").alias("example", "reply")).select(
        "conv_id",
        "example",
        F.substring("text", F.lit(1), F.col("reply.end").cast("int") + len(END)).alias("text"),
        F.col("reply.start").cast("int").alias("loss_start"),
        F.col("reply.end").cast("int").alias("loss_end"),
    )


def read_turns(text) -> F.Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, as they were before formatting."""

    def turn(piece):
        role = F.substring_index(piece, "\n", 1)
        length = F.length(piece) - F.length(role) - 1 - len(END)
        return F.struct(
            unescape(F.replace(role, F.lit(_ROLE_NEWLINE), F.lit("\n"))).alias("role"),
            unescape(F.substring(piece, F.length(role) + 2, length)).alias("text"),
        )

    pieces = F.split(text, START.replace("|", r"\|"), -1)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading the formatted conversations and their examples gives back, as sizes and digests.

    Per conversation: ``n_turns`` and ``turns_sha256`` of its turns, ``loss_chars`` and
    ``loss_sha256`` of all replies that are trained on, and ``formatted_chars``.
    """
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    conversations = formatted.select("conv_id", "text", read_turns(F.col("text")).alias("turns")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    replies = (
        training_examples(formatted)
        .select(F.col("conv_id").alias("of"), "example", reply.alias("reply"))
        .groupBy("of")
        .agg(F.array_join(F.sort_array(F.collect_list(F.struct("example", "reply"))).getField("reply"), "").alias("loss"))
    )
    loss = F.coalesce(F.col("loss"), F.lit(""))
    return conversations.join(replies, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
