"""Chat formatting of conversations whose messages hold typed parts.

A message is a list of parts: text, image, audio or document. A visitor turns each part into text or a
placeholder, in order, and records what the placeholder refers to and how many tokens it stands for.
Messages are put between markers. Control strings that occur inside a text or role are escaped by a
backslash after their first character, which :func:`unescape` takes out again, so no text can end a
turn or start one. Everything is built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
# What can follow the first character (and backslashes) of a control string: this template's markers and the
# sentence and instruction marks of common vocabularies.
_REST = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def _whole(count: Column) -> Column:
    return F.greatest(F.coalesce(F.ceil(count), F.lit(1)), F.lit(1)).cast("bigint")


# Tokens that each kind of attachment expands to: image patches of 28 pixels, 25 tokens a second, 512 a page.
ATTACHMENT_TOKENS: dict[str, Callable[[Column], Column]] = {
    "image": lambda p: _whole(p.width / 28) * _whole(p.height / 28),
    "audio": lambda p: _whole(p.seconds * 25),
    "document": lambda p: _whole(p.pages) * 512,
}


def visit(part: Column) -> Column:
    """A part as formatted text: its escaped text, or the placeholder of its kind. A part of an unknown
    kind counts as text."""
    plain = escape(F.coalesce(part.text, F.lit("")))
    return reduce(lambda rest, kind: F.when(part.type == kind, F.lit(f"<|{kind}|>")).otherwise(rest), ATTACHMENT_TOKENS, plain)


def _tokens(part: Column) -> Column:
    return F.coalesce(*(F.when(part.type == kind, count(part)) for kind, count in ATTACHMENT_TOKENS.items()))


def text_parts(text: Column) -> Column:
    """A plain text message as parts; null counts as empty."""
    return F.array(F.struct(
        F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("uri"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages")))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``messages(conv_id, turn, role, parts)``: ``conv_id, n_turns,
    formatted, loss_spans, attachments, attachment_tokens``.

    ``loss_spans`` gives the start (from 0) and length, in characters of ``formatted``, of each message
    text of the trained role. ``attachments`` lists turn, kind, reference and tokens in order. Parts of
    one message are joined by line breaks. Null parts, texts and roles count as empty; messages with
    equal or null turns come in a fixed order, repeated rows as turns of their own; a null ``conv_id`` is a
    conversation too. Other columns are not read."""
    parts = F.coalesce("parts", F.from_json(F.lit("[]"), f"array<{PART}>"))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    body = F.array_join(F.transform(parts, visit), "\n")
    rows = messages.select("conv_id", "turn", "role", parts.alias("parts"), head.alias("head"), body.alias("body"))
    size = F.length("head") + F.length("body") + F.lit(len(END))
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "body").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)))
    kinds = F.filter("parts", lambda p: p.type.isin(*ATTACHMENT_TOKENS))
    attached = F.transform(kinds, lambda p: F.struct(
        F.col("turn").alias("turn"), p.type.alias("type"), p.uri.alias("uri"), _tokens(p).alias("tokens")))
    span = F.struct((F.col("start") + F.length("head")).alias("start"), F.length("body").cast("bigint").alias("length"))
    turns = placed.select("conv_id", F.struct(
        "start", F.concat("head", "body", F.lit(END)).alias("text"), attached.alias("attachments"),
        F.when(F.col("role") == trained_role, span).alias("span")).alias("turn"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.text", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a.tokens).alias("attachment_tokens"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``, unescaped."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.size(F.split(formatted, r"<\|turn\|>")))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def digests(chats: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read from ``formatted`` and ``loss_spans`` alone: hashes of
    its turns and of the text under the loss mask, for comparison with the source."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    spans = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s.start + 1).cast("int"), s.length.cast("int"))))
    read = chats.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), F.array_join(spans, "").alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
