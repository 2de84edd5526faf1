"""Chat formatting: conversations as marked-up training texts with a loss mask.

Turns of one role that follow each other share one block::

    <|user|>first text<|+|>second text<|end|><|assistant|>answer<|end|>

Control strings of this and other common templates are escaped inside texts: ``~`` goes
between their first character and the rest (``<~|``, ``[~/INST]``), one more for each that
is there already. Removing one restores the text, whatever it holds.

Turns are ordered by turn number, role and text, null numbers first; repeated rows are turns
of their own. Null texts and roles count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, JOIN, END = "<|", "|>", "<|+|>", "<|end|>"
CONTROL = r"(\||/?s>|/?INST\])"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)" + CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~(~*)" + CONTROL, "$1$2$3")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), r"\|(~*)>", "|~$1>")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|~(~*)>", "|$1>"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: its id, ``formatted`` and ``loss_spans``.

    A span has the ``start`` (from 0) and ``length`` of an assistant text in ``formatted``, in code points.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = turns.select(F.col(id_col).alias("id"), turn.alias("turn")).groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def marked(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        opening = F.concat(F.lit(OPEN), _escape_role(turn["role"]), F.lit(CLOSE))
        mark = F.when(i == 0, opening).when(before == turn["role"], F.lit(JOIN)).otherwise(F.concat(F.lit(END), opening))
        return F.struct(mark.alias("mark"), escape(turn["text"]).alias("text"), (turn["role"] == TRAINED_ROLE).alias("trained"))

    def advance(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["mark"])
        span = F.struct(start.alias("start"), F.length(part["text"]).cast("bigint").alias("length"))
        spans = F.when(part["trained"], F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + F.length(part["text"])).alias("at"), spans.alias("spans"))

    parts = ordered.select("id", F.transform("turns", marked).alias("parts"))
    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr("cast(array() as array<struct<start: bigint, length: bigint>>)").alias("spans"))
    return parts.select(
        F.col("id").alias(id_col),
        F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END)).alias("formatted"),
        F.aggregate("parts", nothing, advance)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""

    def texts_of(block: Column) -> Column:
        opening = F.substring_index(block, CLOSE, 1)
        role = _unescape_role(F.substring(opening, F.lit(len(OPEN) + 1), F.length(opening)))
        texts = F.split(F.substring(block, F.length(opening) + len(CLOSE) + 1, F.length(block)), r"<\|\+\|>", -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), texts_of))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
