r"""Chat formatting that can be read back without loss.

A conversation is rendered by a small grammar and parsed again:

    conversation = { "<s>" role "\n" text "</s>" }

If the parser doesn't recover the very same turns, some text holds control strings; these are
escaped (``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``) and the result is parsed
again. All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
LEARNED = "assistant"
"""The role whose texts the loss mask covers."""


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, escaped ones included."""
    return F.regexp_replace(text, r"<(\\*/?s>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*/?s>)", "<$1")


def render(turns: Column, escaped: bool) -> Column:
    """Turns (``role``, ``text``) as an array of formatted turns."""
    body = escape if escaped else lambda text: text
    return F.transform(turns, lambda t: F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n"), body(t["text"]), F.lit(CLOSE)))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation; a piece outside the grammar becomes null."""
    pieces = F.split(formatted, CLOSE, -1)

    def turn(piece: Column) -> Column:
        parts = F.split(piece, OPEN, -1)
        role = F.try_url_decode(F.substring_index(parts[1], "\n", 1))
        text = unescape(F.regexp_replace(parts[1], r"\A[^\n]*\n", ""))
        return F.when((F.size(parts) == 2) & (parts[0] == ""), F.struct(role.alias("role"), text.alias("text")))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format each conversation (``conv_id``) of ``turns`` (``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (first character from 1, and length, of
    each assistant text in ``formatted``) and ``intact``, whether the text parses back to its
    turns. Turns come in order of ``turn``, ties by role and text; a null role or text counts
    as empty; repeated rows are repeated turns; rows without ``conv_id`` form one conversation.
    One conversation is one training text and must fit into memory, as any row does.
    """
    row = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    convs = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    convs = convs.withColumn("source", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))))
    plain = F.col("plain")
    convs = convs.withColumn("plain", render(F.col("source"), False))
    clean = F.coalesce(parse(F.array_join(plain, "")) == F.col("source"), F.lit(False))
    convs = convs.withColumn("pieces", F.when(clean, plain).otherwise(render(F.col("source"), True)))
    head = len(OPEN) + 1

    def add(state: Column, i: Column) -> Column:
        piece, role = F.col("pieces")[i], F.col("source")[i]["role"]
        before = head + F.length(F.url_encode(role))
        span = F.struct((state["at"] + before + 1).alias("start"), (F.length(piece) - before - len(CLOSE)).alias("length"))
        spans = F.when(role == LEARNED, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(piece)).alias("at"), spans.alias("spans"))

    none = F.expr("struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans)")
    places = F.sequence(F.lit(0), F.size("pieces") - 1)
    spans = F.aggregate(places, none, add, lambda state: state["spans"])
    convs = convs.select("conv_id", "source", F.array_join("pieces", "").alias("formatted"), spans.alias("loss_spans"))
    intact = F.coalesce(parse(F.col("formatted")) == F.col("source"), F.lit(False))
    return convs.select("conv_id", "formatted", "loss_spans", intact.alias("intact"))
