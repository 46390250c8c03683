"""JSON helpers over Spark's variant type.

Attribute and argument columns hold JSON text. Parsing with
``try_parse_json`` keeps value types (string, integer, decimal, boolean,
object), which the rules need: a text port is not a port, and ``1.0`` is not
an integer. Keys with dots are addressed with bracket paths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Variant of a JSON text, NULL when the text is NULL or not JSON.

    The parser stops after the first complete value. A text counts only if it is
    also one whole element of a list and one whole member of an object.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_parse_json(text))


def object_text(text: Column) -> Column:
    """The text where it is one JSON object, else NULL."""
    return F.when(is_object(parse(text)), text)


def path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def field(variant: Column, key: str) -> Column:
    """The value under ``key`` as a variant (NULL when absent)."""
    return F.try_variant_get(variant, path(key), "variant")


def field_text(variant: Column, key: str) -> Column:
    """The value under ``key`` as text: strings unquoted, other values as JSON."""
    return F.try_variant_get(variant, path(key), "string")


def kind(variant: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), ARRAY<...>, OBJECT<...>; NULL when absent."""
    return F.schema_of_variant(variant)


def is_object(variant: Column) -> Column:
    return F.coalesce(kind(variant).startswith("OBJECT"), F.lit(False))


def is_integer_value(variant: Column) -> Column:
    """True for a JSON number written without fraction or exponent.

    Integers that fit 64 bits parse as BIGINT; longer ones as DECIMAL(p,0)
    with p of 19 or more, while ``5.0`` parses as a short DECIMAL.
    """
    k = kind(variant)
    long_decimal = k.rlike(r"^DECIMAL\((19|[2-9][0-9]|[1-9][0-9]{2,}),0\)$")
    return F.coalesce((k == "BIGINT") | long_decimal, F.lit(False))


def is_number_value(variant: Column) -> Column:
    k = kind(variant)
    return F.coalesce(
        (k == "BIGINT") | k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT"), F.lit(False)
    )


def object_or_empty(text: Column) -> Column:
    """A JSON object as ``map<string,variant>``; NULL, invalid or non-object JSON gives an empty map."""
    v = parse(text)
    parsed = F.from_json(F.when(is_object(v), text), "map<string,variant>")
    return F.coalesce(parsed, F.create_map().cast("map<string,variant>"))


def merge_objects(older: Column, newer: Column) -> Column:
    """Union of two ``map<string,variant>``; on a shared key the newer value wins."""
    return F.map_zip_with(older, newer, lambda _k, a, b: F.coalesce(b, a))
