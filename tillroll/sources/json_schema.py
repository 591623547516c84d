"""Schemas of JSON text found in the text itself, as Spark names them for variant values."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted name, a plain name or type (a decimal's digits don't matter), or a sign of the structure.
_TOKEN = re.compile(r"`(?P<quoted>(?:[^`]|``)*)`|(?P<word>[^\s`<>:,()]+)(?:\([0-9,]+\))?|(?P<sign>[<>:,])")

_SIMPLE = {
    "BIGINT": T.LongType(),
    "DECIMAL": T.DoubleType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "VOID": T.NullType(),
    "VARIANT": T.VariantType(),
}


def parse_schema(text: str) -> T.DataType:
    """The type that ``schema_of_variant`` and ``schema_of_variant_agg`` write as ``text``.

    Objects become structs and all numbers with a fraction doubles. Values of several types are
    variants, values that are always null have the null type.
    """
    tokens = list(_TOKEN.finditer(text))[::-1]

    def after(sign: str) -> bool:
        found = bool(tokens) and tokens[-1]["sign"] == sign
        if found:
            tokens.pop()
        return found

    def read() -> T.DataType:
        kind = tokens.pop()["word"]
        if kind not in ("OBJECT", "ARRAY"):
            return _SIMPLE[kind]
        after("<")
        if kind == "ARRAY":
            held = T.ArrayType(read())
            after(">")
            return held
        fields = []
        while not after(">"):
            name = tokens.pop()
            after(":")
            fields.append(T.StructField(name["word"] or name["quoted"].replace("``", "`"), read()))
            after(",")
        return T.StructType(fields)

    return read()


def storable(kind: T.DataType) -> T.DataType:
    """``kind`` as a table can hold it: always-null values, mixed types and objects without fields as text."""
    if isinstance(kind, T.StructType) and kind.fields:
        return T.StructType([T.StructField(f.name, storable(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(storable(kind.elementType))
    return T.StringType() if isinstance(kind, (T.StructType, T.NullType, T.VariantType)) else kind


def quoted_ddl(kind: T.DataType) -> str:
    """``kind`` as SQL text in which any field name stands."""
    if isinstance(kind, T.StructType):
        return "struct<" + ", ".join("`{}`: {}".format(f.name.replace("`", "``"), quoted_ddl(f.dataType)) for f in kind.fields) + ">"
    if isinstance(kind, T.ArrayType):
        return f"array<{quoted_ddl(kind.elementType)}>"
    return kind.simpleString()


def infer_schema(records: DataFrame, column: str) -> T.StructType:
    """The fields of all JSON objects in the variant ``column``, their types merged in one distributed pass.

    Whole numbers and fractions merge to doubles; other mixed types merge to text.
    """
    text = records.select(F.schema_of_variant_agg(column)).first()[0]
    found = storable(parse_schema(text or "VOID"))
    return found if isinstance(found, T.StructType) else T.StructType([])


def field_kinds(text: str) -> list[tuple[str, str]]:
    """(path, JSON type) of every field of one object's schema, nested fields behind their objects' names."""
    names = {
        T.LongType: "number",
        T.DoubleType: "number",
        T.StringType: "string",
        T.BooleanType: "boolean",
        T.NullType: "null",
        T.ArrayType: "array",
        T.StructType: "object",
    }
    found, waiting = {}, [("", parse_schema(text))]
    while waiting:
        before, record = waiting.pop()
        for field in record.fields:
            found[before + field.name, names[type(field.dataType)]] = None
            if isinstance(field.dataType, T.StructType):
                waiting.append((f"{before}{field.name}.", field.dataType))
    return list(found)
