"""Tolerant parsers for payload text: instants, decimal numbers and JSON fields.

Every parser returns null for unreadable input instead of failing the job, so
malformed records flow on to dead-letter routing.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 UTC instant: date, 'T', time, 0 to 9 fraction digits, 'Z'.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"

# A decimal number with an optional exponent and at most one trailing d or D,
# or NaN, or an infinity.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dD]?\z"
SPECIAL_DOUBLE = r"^(?i)[+-]?(nan|inf|infinity)\z"


def iso_instant(text: Column) -> Column:
    """Timestamp of an ISO-8601 UTC instant, truncated to microseconds; null otherwise."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def decimal_number(text: Column) -> Column:
    """A double read from text, ignoring surrounding spaces and tabs; null when unreadable."""
    s = F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")
    plain = F.regexp_replace(s, "[dD]$", "")
    return (F.when(s.rlike(DECIMAL_TEXT), plain.try_cast("double"))
            .when(s.rlike(SPECIAL_DOUBLE), s.try_cast("double")))


_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


# Closes the array in which a text is parsed. No payload holds this string.
_END = "end of text \u0001"
_OPENS = r"^[ \t\n\r]*\{"


def _parsed(text: Column) -> Column:
    """The text and the end mark as the items of a JSON array.

    Spark's parser stops at the end of the first document and ignores what follows. The mark is
    the second item only if the text is exactly one document.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',{{{json.dumps(_END)}:0}}]')))


def _is_alone(parsed: Column) -> Column:
    # Looking the mark up is much cheaper than reading it as a string.
    return F.try_variant_get(parsed, f"$[1]['{_END}']", "variant").isNotNull()


def json_value(text: Column) -> Column:
    """The text parsed as JSON into a VARIANT, null when unreadable. ``is_json_object`` tells whether anything follows."""
    return F.try_variant_get(_parsed(text), "$[0]", "variant")


def json_node(v: Column, path: str) -> Column:
    """The JSON node at ``path`` (for example ``$.header.type``) as a VARIANT; null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_kind(node: Column) -> Column:
    """JSON type name of a node: 'OBJECT<...>', 'ARRAY<...>', 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'VOID'."""
    return F.schema_of_variant(node)


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, with nothing but JSON white space around it."""
    return document_is_object(json_document(text))


def json_document(text: Column) -> Column:
    """A text parsed for ``document_node`` and ``document_is_object``."""
    return F.struct(_parsed(text).alias("items"), text.rlike(_OPENS).alias("opened"))


def document_node(document: Column, path: str, spark_type: str = "variant") -> Column:
    """The JSON node at ``path`` (for example ``header.type``) of a ``json_document``; null when absent."""
    return F.try_variant_get(document["items"], f"$[0].{path}", spark_type)


def document_is_object(document: Column) -> Column:
    """True when the text of a ``json_document`` is exactly one JSON object, with nothing but JSON white space around it."""
    return F.coalesce(document["opened"] & _is_alone(document["items"]), F.lit(False))


def from_json_text(text: Column, fields: str, result: Callable[[Column, Column], Column]) -> Column:
    """``result`` of a text's JSON ``fields`` and of whether the text is exactly one JSON object.

    ``fields`` is a struct type with a VARIANT for each JSON node, null when absent. As items of arrays the text is
    parsed once and its nodes are looked up once for each record, however often ``result`` reads them.
    """
    opened = text.rlike(_OPENS)

    def document(parsed: Column) -> Column:
        return F.struct(F.try_variant_get(parsed, "$[0]", fields).alias("fields"), F.coalesce(opened & _is_alone(parsed), F.lit(False)).alias("is_object"))

    documents = F.transform(F.array(_parsed(text)), document)
    return F.transform(documents, lambda d: result(d["fields"], d["is_object"]))[0]


def node_string(node: Column) -> Column:
    """The text of a JSON string; null for any other node."""
    return F.when(json_kind(node) == "STRING", F.try_variant_get(node, "$", "string"))


def node_number(node: Column) -> Column:
    """A JSON number as a double; null for any other node."""
    return F.when(json_kind(node).rlike(_NUMERIC), F.try_variant_get(node, "$", "double"))


def node_whole(node: Column, spark_type: str = "int") -> Column:
    """A whole JSON number as ``spark_type``; null when fractional, out of range or not a number."""
    kind = json_kind(node)
    as_double = F.try_variant_get(node, "$", "double")
    return (F.when(kind.rlike(_INTEGRAL), F.try_variant_get(node, "$", spark_type))
            .when(kind.rlike(_NUMERIC) & (as_double == F.floor(as_double)),
                  F.try_variant_get(node, "$", spark_type)))


def json_string(v: Column, path: str) -> Column:
    """The string at ``path``; null when absent or not a JSON string."""
    return node_string(json_node(v, path))


def json_number(v: Column, path: str) -> Column:
    """The number at ``path`` as a double; null when absent, null or not a JSON number."""
    return node_number(json_node(v, path))


def json_whole(v: Column, path: str, spark_type: str = "int") -> Column:
    """The whole number at ``path`` as ``spark_type``; null when absent, fractional, out of range or not a number."""
    return node_whole(json_node(v, path), spark_type)
