"""Chat transcripts with typed content parts, as training text with a loss mask.

A turn is a list of parts: text, image, audio or document. Text is written with
``&`` and ``<`` escaped, so no text can end a turn or look like a placeholder,
and reading it back restores it exactly. Every other part becomes a placeholder
in its place, and is recorded as an attachment with its reference and the
number of tokens it expands to. The loss mask covers the content of assistant
turns.

All of it is DataFrame expressions. Null roles and texts count as empty, turns
with equal numbers are ordered by role and content, and repeated rows are turns
of their own. The formatted conversation is one value, so a task must be able to
hold the longest one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

OPEN, BODY, CLOSE = "<turn ", ">\n", "</turn>\n"
#: Tokens of one image tile, second of audio and page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def escape_name(name: Column) -> Column:
    """Text that stands inside a mark, which it may not close."""
    return F.replace(escape(name), F.lit(">"), F.lit("&gt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """A turn's parts when it has only a text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.cast("string").alias("ref"), none.cast("int").alias("units"))).cast(PARTS)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
                         learn_from: str = "assistant", tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans`` (begin and end in code points) and ``attachments`` in order."""
    rates = F.create_map([F.lit(x) for pair in tokens_per_unit.items() for x in pair])
    placeholder = lambda p: F.concat(F.lit("<"), escape_name(p["kind"]), F.lit("/>"))
    is_text = lambda p: F.coalesce(p["kind"], F.lit("text")) == "text"
    content = F.array_join(F.transform(F.coalesce(F.col(parts), F.array().cast(PARTS)), lambda p: F.when(is_text(p), escape(p["text"])).otherwise(placeholder(p))), "")
    files = F.transform(F.filter(F.coalesce(F.col(parts), F.array().cast(PARTS)), lambda p: ~is_text(p)),
                        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), (F.coalesce(rates[p["kind"]], F.lit(0)) * F.coalesce(p["units"], F.lit(1))).alias("tokens")))
    name = escape_name(F.col(role))
    rows = (turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), name.alias("role"), content.alias("content"), files.alias("files"))
            .withColumn("piece", F.concat(F.lit(OPEN), "role", F.lit(BODY), "content", F.lit(CLOSE))))
    so_far = Window.partitionBy("conversation").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, 0)
    begin = F.sum(F.length("piece").cast("long")).over(so_far) - len(CLOSE) - F.length("content")
    rows = rows.withColumn("begin", begin)
    span = F.when(F.col("role") == learn_from, F.struct(F.col("begin").alias("begin"), (F.col("begin") + F.length("content")).alias("end")))
    ordered = F.array_sort(F.collect_list(F.struct("begin", "piece", span.alias("span"), "files")))
    return rows.groupBy("conversation").agg(ordered.alias("turns")).select(
        F.col("conversation").alias(conversation), F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"), F.flatten("turns.files").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The role and text of each turn of a formatted conversation, placeholders left in place."""
    pieces = F.split(formatted, CLOSE)
    body = lambda p: F.instr(p, BODY)
    role = lambda p: F.replace(unescape(F.substr(p, F.lit(len(OPEN) + 1), body(p) - len(OPEN) - 1)), F.lit("&gt;"), F.lit(">"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1),
                       lambda p: F.struct(role(p).alias("role"), unescape(F.substr(p, body(p) + len(BODY))).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, (s["begin"] + 1).cast("int"), (s["end"] - s["begin"]).cast("int")))), "")


def digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what reads back from formatted conversations."""
    turns = read_turns(F.col("formatted"))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    back = formatted.select(conversation, "formatted", turns.alias("turns"), read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    return back.select(conversation, F.size("turns").cast("long").alias("n_turns"),
                       sha(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), sha(F.col("loss")).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
