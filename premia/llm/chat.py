"""Chat transcripts as training text, checked by parsing them back.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Each conversation is rendered as it is, parsed by the
grammar, and compared with its turns.  Where they differ, because a text holds control strings, the contents
are escaped, which always restores them: ``<``, any backslashes and ``|`` get one backslash more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, STOP = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Anything that reads like a control string ends a field, so an unescaped one can't pass for text.
CONTROL = r"<\|[^<|>]*\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit(MIDDLE), t["text"], F.lit(STOP))), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for the row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def parse(formatted: Column) -> Column:
    """The turns, array<struct<role, text>>, that a rendered conversation stands for."""

    def turns(fields: Column) -> Column:
        turn = lambda i: F.struct(unescape(F.get(fields, i * 3 + 1)).alias("role"), unescape(F.get(fields, i * 3 + 2)).alias("text"))
        count = F.floor((F.size(fields) - 1) / 3).cast("int")
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), turn)).otherwise(F.array())

    return _once(F.split(formatted, CONTROL), turns)


def _loss_spans(turns: Column, learn: str) -> Column:
    """Character ranges of the texts to learn from, counted from 0."""
    before = lambda t: F.lit(len(START) + len(MIDDLE)) + F.char_length(t["role"])
    empty = F.expr("struct(0 AS at, cast(array() AS array<struct<start: int, length: int>>) AS spans)")

    def step(state: Column, t: Column) -> Column:
        start, size = state["at"] + before(t), F.char_length(t["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(STOP)).alias("at"),
                        F.when(t["role"] == learn, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, step, lambda state: state["spans"])


def format_chats(chats: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row for each conversation: its id, ``formatted``, ``loss_spans`` and ``escaped``.

    Turns go by number, rows of equal or no number by role and text, null numbers first.  A null role or text is
    empty; repeated rows are kept.  ``loss_spans`` are the texts of the role ``learn``.  Other columns play no part.
    """
    rows = chats.select(F.col(conversation), F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                                                      F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"))
    grouped = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("t")).alias("t"))
    plain = grouped.select(conversation, F.transform("t", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    tried = plain.withColumn("escaped", parse(_render(F.col("turns"))) != F.col("turns"))
    safe = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    final = tried.withColumn("turns", F.when(F.col("escaped"), safe).otherwise(F.col("turns")))
    return final.select(conversation, _render(F.col("turns")).alias("formatted"), _loss_spans(F.col("turns"), learn).alias("loss_spans"), "escaped")


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
