"""Column functions for JSON payloads: strict typed decoding and rendering.

Decoding parses a payload once into a VARIANT and checks each known field's
JSON type, so the whole check stays inside the JVM. A field may be missing or
JSON ``null`` (it then takes its default); any other type makes the record
corrupt. Unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_payload(value: Column) -> Column:
    """VARIANT of the payload text, or null when it is not one JSON object and nothing else."""
    return F.when(_is_whole(value), F.try_parse_json(value))


def _is_whole(value: Column) -> Column:
    """Whether no text follows the object that ``value`` begins with: the parser would ignore it.

    An object whose first closing brace is the last character ends there. The
    few others must also parse inside an array and inside an object, which
    no text can close early at the same time."""
    text = F.rtrim(value, F.lit(" \t\r\n"))
    nested = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    single = nested.isNotNull() & F.try_variant_get(nested, "$[1]", "variant").isNull()
    named = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    return text.endswith("}") & ((F.locate("}", text) == F.length(text)) | (single & named))


def _kind(variant: Column, field: str) -> Column:
    """Variant type name of ``field`` (null when missing, VOID for JSON null)."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def field_ok(variant: Column, field: str, kind: str) -> Column:
    """True when ``field`` is missing, JSON null, or of the JSON type ``kind``.

    ``kind`` is ``string``, ``int`` (32-bit integer), ``long`` or ``number``.
    """
    t = _kind(variant, field)
    absent = t.isNull() | (t == "VOID")
    if kind == "string":
        ok = t == "STRING"
    elif kind == "long":
        ok = t.isin(*INT_TYPES)
    elif kind == "int":
        ok = t.isin(*INT_TYPES) & F.try_variant_get(variant, f"$.{field}", "bigint").between(INT_MIN, INT_MAX)
    elif kind == "number":
        ok = t.isin(*INT_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    else:
        raise ValueError(kind)
    return absent | F.coalesce(ok, F.lit(False))


def payload_ok(variant: Column, fields: dict[str, str]) -> Column:
    """True when the payload is a JSON object whose known fields are well typed."""
    cond = is_object(variant)
    for field, kind in fields.items():
        cond = cond & field_ok(variant, field, kind)
    return cond


_SQL_TYPES = {"string": "string", "int": "int", "long": "bigint", "number": "double"}
_DEFAULTS = {"string": None, "int": 0, "long": 0, "number": 0.0}


def field_value(variant: Column, field: str, kind: str) -> Column:
    """Typed value of ``field``; a missing or null number gives 0, a string null."""
    value = F.try_variant_get(variant, f"$.{field}", _SQL_TYPES[kind])
    default = _DEFAULTS[kind]
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(_SQL_TYPES[kind]))


def json_string_literal(text: Column) -> Column:
    """``text`` as a JSON string literal, quotes included (null stays null)."""
    return F.when(text.isNotNull(), F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", ""))


def item_sum_struct(item_name: Column, category: Column, price: Column, count: Column,
                    amount: Column, rank: Column | None, transaction_ms: Column) -> Column:
    """The per-item payload object: itemName, category, price, count, ammount, rank,
    transactionDate. The misspelt ``ammount`` is the published field name."""
    fields = [item_name.alias("itemName"), category.alias("category"), price.alias("price"),
              count.alias("count"), amount.alias("ammount")]
    if rank is not None:
        fields.append(rank.alias("rank"))
    fields.append(transaction_ms.alias("transactionDate"))
    return F.struct(*fields)


JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json_keep_nulls(col: Column) -> Column:
    """``to_json`` that writes null fields as JSON null instead of dropping them."""
    return F.to_json(col, JSON_OPTIONS)
