"""Strict JSON parsing and the envelope shape check, as column expressions.

Spark's JSON-to-variant parser rejects single quotes, bare words, leading
zeros and raw control characters, but it stops after the first complete value
and ignores any text after it. A text is therefore accepted as exactly one
JSON value only when it parses as the single element of ``[text]`` and also
fits as the value of ``{"d": text}``: trailing text can hide behind the
closing bracket of one wrapper but not of both.

The first wrapper is parsed strictly into a variant (it yields the document).
The second only has to reject text after the value, so a streaming scan that
builds nothing (``json_object_keys``) is enough there; its leniency about
quotes does not matter because the value itself passed the strict parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values of an envelope record, in the order they are tested.
STATUSES = ("null_value", "malformed", "root_array", "bad_header", "bad_body", "null_element", "ok")


def json_wrappers(text: Column) -> tuple[Column, Column]:
    """The two wrapper parses: the bracketed array (a variant) and a validity flag."""
    arr = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    obj_ok = F.json_object_keys(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull()
    return arr, obj_ok


def single_json(arr: Column, obj_ok: Column) -> Column:
    """True when the wrappers show the text is exactly one JSON value."""
    return (
        arr.isNotNull()
        & F.try_variant_get(arr, "$[1]", "variant").isNull()
        & obj_ok
    )


def first_char(text: Column) -> Column:
    """The first character after JSON white space (space, tab, CR, LF)."""
    return F.regexp_extract(text, r"^[ \t\r\n]*([\s\S])", 1)


def envelope_status(value: Column, text: Column, arr: Column, obj_ok: Column) -> Column:
    """One status per envelope record; the first matching rule wins."""
    doc = F.variant_get(arr, "$[0]", "variant")
    header = F.try_variant_get(doc, "$.header", "variant")
    header_ok = header.isNotNull() & (
        F.is_variant_null(header)
        | F.try_variant_get(header, "$", "map<string,variant>").isNotNull()
    )
    body = F.try_variant_get(doc, "$.Body", "array<variant>")
    lead = first_char(text)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~single_json(arr, obj_ok) | ~lead.isin("{", "["), F.lit("malformed"))
        .when(lead == "[", F.lit("root_array"))
        .when(~header_ok, F.lit("bad_header"))
        .when(body.isNull(), F.lit("bad_body"))
        .when(F.exists(body, lambda e: F.is_variant_null(e)), F.lit("null_element"))
        .otherwise(F.lit("ok"))
    )


# Variants keep integers of up to 38 digits and round what is longer or beyond a
# double. Such numbers pass through a variant as strings behind this character,
# which valid JSON only holds as an escape.
_MARK = "\x01"
_LONG_NUMBER = r"(?<![\w.+-])-?(?:[1-9]\d{38,}|(?:0|[1-9]\d*)(?:\.\d+)?[eE]\+?\d{3,})(?![\w.+-])"


def has_long_numbers(text: Column) -> Column:
    """True when a JSON text may hold numbers that a variant would round."""
    return F.coalesce(text.rlike(r"(?:^|[:,\[\s])-?(?:\d{39}|\d[\d.]*[eE]\+?\d{3})") & ~text.rlike(r"[\x01\x02]|\\u0001"), F.lit(False))


def mark_long_numbers(text: Column) -> Column:
    """The JSON text with each number that a variant would round as a marked string.

    Quotation marks part the text into strings and what is between them, once
    escaped backslashes and quotation marks are out of the way.
    """
    hidden = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x02")), F.lit('\\"'), F.lit(_MARK))
    parts = F.transform(F.split(hidden, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, f"({_LONG_NUMBER})", r'"\\u0001$1"')).otherwise(part))
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit(_MARK), F.lit('\\"')), F.lit("\x02"), F.lit("\\\\"))


def unmark_long_numbers(rendered: Column) -> Column:
    """Marked numbers of a rendered text as they were."""
    return F.regexp_replace(rendered, r'"\\u0001([^"]*)"|\x01', "$1")


def render(entry: Column) -> Column:
    """A JSON value as text: strings unquoted, everything else compact JSON.

    Variant objects keep their keys sorted and numbers normalised (1.50 is 1.5;
    integers stay exact at any size that fits 38 digits; for longer ones see
    :func:`mark_long_numbers`).
    """
    return entry.cast("string")


def json_kind(entry: Column) -> Column:
    """object, array, string, number, boolean or null, from the JSON text."""
    j = F.to_json(entry)
    c = F.substring(j, 1, 1)
    return (
        F.when(j.startswith('"\\u0001'), "number")
        .when(c == "{", "object")
        .when(c == "[", "array")
        .when(c == '"', "string")
        .when(c.isin("t", "f"), "boolean")
        .when(c == "n", "null")
        .otherwise("number")
    )
