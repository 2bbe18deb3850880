"""Chat formatting of typed content parts, in DataFrame functions only.

A turn's content is a list of parts: text, image, audio or document.  Each part becomes text in
place: text is escaped so that no control string can occur in it, also none that begins in one part
and ends in the next; an attachment becomes a placeholder of its kind and is recorded with its
reference and token count.  The formatted text can be read back without loss, and a loss mask says
which parts of it a model learns to produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icurisk.llm.frames import places

START, END, ROLE_BREAK = "<|im_start|>", "<|im_end|>", "<|line|>"
PARTS = "array<struct<type: string, text: string, reference: string, tokens: int>>"
SPANS = "array<struct<start: int, end: int>>"
ATTACHMENTS = ("image", "audio", "document")
PLACEHOLDER = rf"<\|(?:{'|'.join(ATTACHMENTS)}):-?[0-9]+\|>"


def escape(text: Column) -> Column:
    """Break every ``<|``: a backslash goes between, and one more where there are backslashes already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A turn that is plain text, as a list of one part; null text counts as empty."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                    F.lit(None).cast("string").alias("reference"), F.lit(0).alias("tokens"))
    return F.array(part).cast(PARTS)


def _visit(parts: Column) -> Column:
    """All parts as text: an attachment is a placeholder with its kind and token count."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def add(held: Column, part: Column) -> Column:
        mark = F.concat(F.lit("<|"), part["type"], F.lit(":"), F.coalesce(part["tokens"], F.lit(0)).cast("string"), F.lit("|>"))
        attached = F.struct(F.concat(held["done"], escape(held["text"]), mark).alias("done"), F.lit("").alias("text"))
        # Neighbouring texts are escaped as one.
        more = F.struct(held["done"].alias("done"), F.concat(held["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))
        return F.when(part["type"].isin(*ATTACHMENTS), attached).otherwise(more)

    return F.aggregate(parts, start, add, lambda held: F.concat(held["done"], escape(held["text"])))


def _texts(content: Column) -> Column:
    """What stands between the placeholders of formatted content, still escaped."""
    return F.split(content, PLACEHOLDER)


def _text_spans(content: Column, before: Column) -> Column:
    """``array<struct<start, end>>`` of the texts in ``content``, which ``before`` characters precede."""
    texts, marks = _texts(content), F.regexp_extract_all(content, F.lit(PLACEHOLDER), 0)
    starts = places(F.zip_with(texts, marks, lambda text, mark: F.length(text) + F.coalesce(F.length(mark), F.lit(0))))
    spans = F.zip_with(starts, texts, lambda at, text: F.struct((before + at).alias("start"), (before + at + F.length(text)).alias("end")))
    return F.filter(spans, lambda s: s["start"] < s["end"])


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts",
                 trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``(conv_id, formatted, attachments, attachment_tokens, loss_mask)``.

    Turns follow their number, then role and content; nulls come first.  A null role is empty, a
    null list of parts has no content, and a part of unknown type counts as text.
    ``attachments`` lists ``(type, reference, tokens)`` in the order of the placeholders.
    ``loss_mask`` lists start and end, in characters of ``formatted``, of each text that a model
    learns: all that ``trained_role`` says, without placeholders and control strings.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast(PARTS))
    role = F.replace(escape(F.coalesce(F.col(role_col), F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    attached = F.transform(F.filter(parts, lambda p: p["type"].isin(*ATTACHMENTS)),
                           lambda p: F.struct(p["type"].alias("type"), p["reference"].alias("reference"), p["tokens"].alias("tokens")))
    visited = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                           _visit(parts).alias("content"), attached.alias("attached"), F.coalesce(F.col(role_col) == trained_role, F.lit(False)).alias("trained"))
    spans = F.when(F.col("trained"), _text_spans(F.col("content"), F.length("head"))).otherwise(F.array().cast(SPANS))
    rows = visited.select("conv", F.struct(
        "turn", F.concat("head", "content", F.lit(END + "\n")).alias("body"), "attached", spans.alias("spans")).alias("t"))
    joined = rows.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t")).withColumn("at", places(F.transform("t", lambda t: F.length(t["body"]))))
    mask = F.flatten(F.zip_with("t", "at", lambda t, at: F.transform(t["spans"], lambda s: F.struct((s["start"] + at).alias("start"), (s["end"] + at).alias("end")))))
    return joined.select(
        F.col("conv").alias(conv_col), F.array_join(F.col("t.body"), "").alias("formatted"), F.flatten("t.attached").alias("attachments"), mask.alias("loss_mask"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text, texts, placeholders>>``.

    ``texts`` are what stands before, between and after the ``placeholders``, unescaped, and ``text`` is
    all of them joined.  So a placeholder that someone typed is text, and a real one is not.
    """
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        content = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - F.lit(len(END) + 2))
        texts = F.transform(_texts(content), unescape)
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), F.array_join(texts, "").alias("text"),
                        texts.alias("texts"), F.regexp_extract_all(content, F.lit(PLACEHOLDER), 0).alias("placeholders"))

    return F.transform(blocks, turn)


def loss_text(formatted: str, loss_mask: str) -> Column:
    """All text under the loss mask, unescaped, in order, nothing between."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substr(F.col(formatted), s["start"] + 1, s["end"] - s["start"]))), "")
