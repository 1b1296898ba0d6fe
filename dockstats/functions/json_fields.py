"""Typed extraction of declared fields from JSON text.

The text is parsed once into a VARIANT (``parse_json``); each declared
field is then taken only when its JSON type matches the declared type, so a
quoted ``"7"`` for an int, a number for a string or an object where a number is
expected all read as null for that field alone, while the other fields survive.
Text that is not one JSON object gives null in every field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructType

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse_json(text: Column) -> Column:
    """The text's JSON value as a VARIANT; null unless the text is exactly one value.

    ``try_parse_json`` stops after the first value. The text is therefore parsed as
    the first of two array elements, and whatever follows it moves or hides the
    second.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"<end>"]')))
    return F.transform(
        F.array(pair),
        lambda v: F.when(
            (F.try_variant_get(v, "$[1]", "string") == "<end>") & F.variant_get(v, "$[2]", "variant").isNull(),
            F.variant_get(v, "$[0]", "variant"),
        ),
    )[0]


def _json_type(v: Column, path: str) -> Column:
    """The JSON type name of the value at ``path``; null when the key is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def is_array(v: Column) -> Column:
    """True when the variant is a JSON array."""
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY<"), F.lit(False))


def _is_number(t: Column) -> Column:
    return t.isin(_INTEGER_TYPES) | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL(")


def type_matches(v: Column, path: str, dtype: DataType) -> Column:
    """True when the value at ``path`` has the JSON type ``dtype`` needs
    (integers within range for ints, strings for strings, numbers for doubles,
    objects for structs)."""
    t = _json_type(v, path)
    if isinstance(dtype, (IntegerType, LongType)):
        return t.isin(_INTEGER_TYPES) & F.try_variant_get(v, path, dtype.simpleString()).isNotNull()
    if isinstance(dtype, StringType):
        return t == F.lit("STRING")
    if isinstance(dtype, DoubleType):
        return _is_number(t)
    if isinstance(dtype, StructType):
        return t.startswith("OBJECT<")
    raise TypeError(f"unsupported declared type {dtype}")


def typed_field(v: Column, path: str, dtype: DataType) -> Column:
    """The value at ``path`` as ``dtype``, or null when absent, JSON null or of
    the wrong JSON type."""
    if isinstance(dtype, StructType):
        inner = [typed_field(v, f"{path}.{f.name}", f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(type_matches(v, path, dtype), F.struct(*inner))
    return F.when(type_matches(v, path, dtype), F.try_variant_get(v, path, dtype.simpleString()))


def typed_fields(v: Column, schema: StructType) -> list[Column]:
    """One typed column per declared top-level field, null unless ``v`` is an object."""
    obj = is_object(v)
    return [F.when(obj, typed_field(v, f"$.{f.name}", f.dataType)).alias(f.name) for f in schema.fields]
