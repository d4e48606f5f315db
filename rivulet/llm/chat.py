"""Chat conversations as training text: one example per assistant turn.

A turn is written as ``### role: text</turn>`` and a line break. Inside roles
and texts the control strings are broken up with a backslash, which undoing
removes again, so a text that imitates the template neither opens nor closes
a turn.

The example of an assistant turn has all earlier turns as context, and only
that reply is trained on. Such examples grow with the square of a
conversation's length, so they are made from a compact form, the replies and
what stands before each (``segments``), which can also be stored itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def _escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    # Two in a row at most are left, however many there were.
    return F.replace(text, F.lit("##"), F.lit("#\\#"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit("### "), F.replace(_escape(role), F.lit(": "), F.lit(":\\ ")), F.lit(": "))


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as one row per conversation:
    ``conv_id, segments array<struct<context, reply>>, tail``.

    Turns are ordered by ``turn`` (null first), equal ones by role and text;
    repeated rows stay repeated turns, null roles and texts are empty, and a
    null ``conv_id`` is a conversation of its own. Concatenating all contexts
    and replies and the tail gives the formatted conversation, which has to
    fit in memory once. Other columns are ignored.
    """
    conversations = (
        turns.select(
            "conv_id",
            F.struct(
                F.col("turn").alias("turn"),
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
            ).alias("t"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .withColumn(
            "marked", F.transform("turns", lambda t: F.concat(_header(t.role), _escape(t.text), F.lit(TURN_END)))
        )
        .withColumn(
            "replies",
            F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.col("turns")[i - 1].role == "assistant"),
        )
    )
    last = F.coalesce(F.try_element_at("replies", F.lit(-1)), F.lit(0))

    def segment(at: Column, k: Column) -> Column:
        before = F.when(k > 0, F.col("replies")[k - 1]).otherwise(0)
        between = F.slice("marked", before + 1, at - before - 1)
        return F.struct(
            F.concat(
                F.when(k > 0, F.lit(TURN_END)).otherwise(""), _joined(between), _header(F.lit("assistant"))
            ).alias("context"),
            _escape(F.col("turns")[at - 1].text).alias("reply"),
        )

    return conversations.select(
        "conv_id",
        F.transform("replies", segment).alias("segments"),
        F.concat(
            F.when(last > 0, F.lit(TURN_END)).otherwise(""),
            _joined(F.slice("marked", last + 1, F.size("turns") - last)),
        ).alias("tail"),
    )


def training_examples(formatted: DataFrame) -> DataFrame:
    """Every assistant turn as its own example: ``conv_id, example`` (from 1),
    ``context`` (all turns before it, formatted) and ``reply``, the only part
    to train on. Both are template text, still escaped.

    One more row of each conversation has no reply and the whole conversation
    as context, with the turns after the last reply.
    """
    whole = F.transform("segments", lambda s: F.concat(s.context, s.reply))
    rest = F.struct(F.col("tail").alias("context"), F.lit(None).cast("string").alias("reply"))
    return formatted.select(
        "conv_id", whole.alias("whole"), F.posexplode(F.concat("segments", F.array(rest))).alias("k", "s")
    ).select(
        "conv_id",
        (F.col("k") + 1).alias("example"),
        F.concat(_joined(F.slice("whole", F.lit(1), F.col("k"))), F.col("s.context")).alias("context"),
        F.col("s.reply").alias("reply"),
    )


def read_turns(examples: DataFrame) -> DataFrame:
    """Parse :func:`training_examples` back into conversations: ``conv_id``,
    ``turns`` (role, text), ``loss_text`` (the trainable replies, unescaped, in
    order) and ``formatted`` (the whole template text)."""
    replies = (
        examples.where("reply IS NOT NULL")
        .groupBy(F.col("conv_id").alias("id"))
        .agg(F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"))
    )
    whole = examples.where("reply IS NULL").select("conv_id", F.col("context").alias("formatted"))
    joined = whole.join(replies, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")

    # Header and text are cut at the first ": ", which no escaped role contains.
    def parse(marked: Column) -> Column:
        colon = F.instr(marked, ": ")
        return F.struct(
            _unescape(marked.substr(F.lit(5), colon - 5)).alias("role"),
            _unescape(marked.substr(colon + 2, F.length(marked))).alias("text"),
        )

    parts = F.split(F.col("formatted"), TURN_END, -1)
    return (
        joined.withColumn("parts", parts)
        .select(
            "conv_id",
            F.transform(F.slice("parts", F.lit(1), F.size("parts") - 1), parse).alias("turns"),
            F.coalesce(_joined(F.transform("replies", lambda r: _unescape(r.reply))), F.lit("")).alias("loss_text"),
            "formatted",
        )
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Counts and checksums of conversations read from their
    :func:`training_examples`, to compare them with their source: turns, trainable text and length of the template text."""
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read_turns(examples).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(_joined(lines), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
