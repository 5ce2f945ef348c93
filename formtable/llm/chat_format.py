"""Turn conversations of typed parts into training text with a loss mask.

A message is a list of parts: text, image, audio or document. A visitor goes
over the parts in order. Text is escaped, so that nothing in it can pass for a
mark of the template; any other part leaves a placeholder, its reference, and
the number of tokens that the placeholder stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# What a placeholder expands to, for each tile of an image, second of audio or page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

PARTS = "array<struct<kind:string,text:string,ref:string,units:bigint>>"


def escaped(text: Column) -> Column:
    """Text without ``<|``, the start of every mark, whatever text follows it."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(<)\\|\\(\\)", "$1$2")


def text_parts(text: Column) -> Column:
    """A message that is only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("units"))).cast(PARTS)


def _visit(parts: Column) -> dict[str, Column]:
    """Content, attachments in order and their expanded tokens for the parts of one message."""
    def is_attachment(part: Column) -> Column:
        return F.coalesce(part["kind"].isin(list(TOKENS_PER_UNIT)), F.lit(False))

    def content(part: Column) -> Column:
        return F.when(is_attachment(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
            escaped(part["text"]))

    def tokens(part: Column) -> Column:
        rate = F.element_at(F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair]), part["kind"])
        return (F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1)) * rate).cast("bigint")

    parts = F.coalesce(parts, F.array().cast(PARTS))
    return {"content": F.array_join(F.transform(parts, content), ""),
            "attachments": F.transform(F.filter(parts, is_attachment), lambda p: F.struct(
                p["kind"].alias("kind"), p["ref"].alias("ref"), tokens(p).alias("tokens")))}


def format_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """One row per conversation: ``segments(text, learned)``, ``attachments``, ``attachment_tokens``.

    The segments joined are the training text; the loss counts the learned ones,
    which are what assistants say. Turns follow ``turn_col``, those without a
    number first; turns that share a number follow role and text. Repeated rows are
    repeated turns. A null role or text is empty. Messages without a conversation
    form one of their own.
    """
    seen = _visit(F.col(parts_col))
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    seen["content"].alias("content"), seen["attachments"].alias("attachments"))
    turns = messages.groupBy(conv_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    never = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS)), never),
        segment(t["content"], t["role"] == "assistant"),
        segment(F.lit(END), never))))
    attachments = F.flatten(F.col("turns.attachments"))
    return turns.select(conv_col, segments.alias("segments"), attachments.alias("attachments"),
                        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"])
                        .alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` that a training text holds; placeholders stay as they are."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring_index(t, SAYS, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(t, SAYS, -1), END, 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations and read them back: counts and digests of turns and learned text."""
    made = format_conversations(conversations.withColumn("parts", text_parts(F.col("text"))))
    made = made.select("conv_id", F.array_join("segments.text", "").alias("formatted"), unescaped(F.array_join(
        F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: s["text"]), "")).alias("learned"))
    made = made.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
