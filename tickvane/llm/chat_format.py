"""Conversations as training text: typed parts, turn marks and a loss mask.

A turn is a list of typed parts. Text parts are written out; image, audio and document parts
become numbered placeholders, while what they refer to and how many tokens they stand for is
listed beside the text. Control strings inside texts are escaped so that they can't pass for
marks of the template, and the escape can be undone.

A turn is written as ``### role: content</turn>`` and a line end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that one attachment stands for, where the part doesn't say.
TOKENS = {"image": 576, "audio": 750, "document": 1024}

_OPEN, _CLOSE = "### ", "</turn>\n"

PARTS = "array<struct<type: string, text: string, ref: string, tokens: int>>"


def text_part(text: Column) -> Column:
    """A turn of a single text part; a null text is empty."""
    nothing = F.lit(None)
    part = F.struct(
        F.lit("text").alias("type"),
        F.coalesce(text, F.lit("")).alias("text"),
        nothing.cast("string").alias("ref"),
        nothing.cast("int").alias("tokens"),
    )
    return F.array(part)


def escape(text: Column) -> Column:
    """Breaks up control strings with backslashes: afterwards none of them is left.

    A backslash is doubled, so ``unescape`` gives back the very text.
    """
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    text = F.replace(text, F.lit("<|"), F.lit("<\\|"))
    return F.replace(text, F.lit("##"), F.lit("#\\#"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _visit(part: Column, place: Column) -> Column:
    """What a part becomes in the text. Unknown types count as text."""
    written = F.coalesce(F.when(~_attached(part), escape(part["text"])), F.lit(""))
    mark = F.concat(F.lit("<|"), part["type"], F.lit(":"), place.cast("string"), F.lit("|>"))
    return F.when(_attached(part), mark).otherwise(written)


def _attached(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*TOKENS), F.lit(False))


def _attachment(part: Column) -> Column:
    usual = F.element_at(F.create_map(*(F.lit(x) for kv in TOKENS.items() for x in kv)), part["type"])
    return F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"), F.coalesce(part["tokens"], usual).alias("tokens")
    )


def format_chat(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    parts_column: str = "parts",
    learned_role: str = "assistant",
) -> DataFrame:
    """One training text for each conversation.

    ``parts`` is an array of ``struct<type, text, ref, tokens>``; null parts and null texts
    are empty, and a null role is an empty one. Turns go by their number; those with equal
    numbers by role and content, and repeated rows are turns of their own. Placeholders are
    numbered within their turn.

    Returns the conversation id (null ids form one conversation), ``formatted``,
    ``n_turns``, ``loss_spans`` (ranges of ``formatted``, in code points, that hold the
    content of the ``learned_role``), ``attachments`` (in order: type, ref, tokens) and
    ``attachment_tokens``. Other columns are ignored. An empty table gives an empty result.
    """
    parts = F.coalesce(F.filter(F.col(parts_column), lambda p: p.isNotNull()), F.array().cast(PARTS))
    role = F.replace(escape(F.coalesce(F.col("role"), F.lit(""))), F.lit(":"), F.lit("\\:"))
    own = turns.select(
        F.col(conversation_column).alias("id"),
        F.col(turn_column).alias("turn"),
        F.col(role_column).alias("role"),
        parts.alias("parts"),
    )
    own = own.select(
        "id",
        "turn",
        F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"),
        F.concat(F.lit(_OPEN), role, F.lit(": ")).alias("head"),
        F.array_join(F.transform("parts", _visit), "").alias("content"),
        F.transform(F.filter("parts", _attached), _attachment).alias("attachments"),
    ).withColumn("size", F.length("head") + F.length("content") + len(_CLOSE))
    before = Window.partitionBy("id").orderBy("turn", "head", "content")
    placed = own.withColumn("place", F.row_number().over(before)).withColumn(
        "end", F.sum("size").over(before.rowsBetween(Window.unboundedPreceding, 0))
    )
    start = F.col("end") - F.lit(len(_CLOSE)) - F.length("content")
    piece = F.struct(
        "place",
        F.concat("head", "content", F.lit(_CLOSE)).alias("piece"),
        "learned",
        start.alias("start"),
        (F.col("end") - len(_CLOSE)).alias("stop"),
        "attachments",
    )
    whole = placed.groupBy("id").agg(F.array_sort(F.collect_list(piece)).alias("turns"))
    spans = F.transform(
        F.filter("turns", lambda t: t["learned"]),
        lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("end")),
    )
    return whole.select(
        F.col("id").alias(conversation_column),
        F.array_join("turns.piece", "").alias("formatted"),
        F.size("turns").cast("long").alias("n_turns"),
        spans.alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    ).withColumn(
        "attachment_tokens",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]),
    )


def read_chat(formatted: Column) -> Column:
    """Turns of a formatted text: ``array<struct<role, text>>`` with escapes undone."""
    written = F.slice(F.split(formatted, _CLOSE), 1, F.size(F.split(formatted, _CLOSE)) - 1)
    head = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)$"
    return F.transform(
        written,
        lambda t: F.struct(
            unescape(F.regexp_extract(t, head, 1)).alias("role"),
            unescape(F.regexp_extract(t, head, 2)).alias("text"),
        ),
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text of ``formatted`` inside the spans, with escapes undone and nothing between."""
    cut = F.transform(
        spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    )
    return F.array_join(cut, "")
