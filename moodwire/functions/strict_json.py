"""Strict JSON parsing built on Spark's variant type.

``from_json`` ignores content after the first value and coerces any field declared as a string. Detecting malformed
payloads requires stricter rules: the entire text must be a single object, and fields must keep their JSON types.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    map_values,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

_SENTINEL = "_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_object(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON object.

    Spark's parser stops after one value. To detect trailing content, the text is wrapped in an array with its own
    hash appended as a sentinel. The sentinel is the second element only if nothing else follows the object.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == sentinel,
    )
    return when(
        text.rlike(r"\A[ \t\r\n]*+\{"),
        try_variant_get(get(validated, 0), "$[0]", "variant"),
    )


def parse_fields(text: Column, schema: StructType) -> Column:
    """Parse the fields in ``schema`` from the text, returning null unless it is exactly one JSON object.

    Variants are limited to 128 MiB, so the text is not parsed into a single variant. A map field must be a JSON
    object and is parsed into one variant per entry; any other field becomes one variant. Trailing content is detected
    as in ``parse_object``.
    """
    variant_schema = StructType().add(_SENTINEL, "long")
    for field in schema:
        is_map = isinstance(field.dataType, MapType)
        variant_schema.add(
            field.name,
            MapType(StringType(), VariantType()) if is_map else VariantType(),
        )
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"values":['),
        text,
        lit(f',{{"{_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    parsed = from_json(
        wrapped,
        StructType().add("values", ArrayType(variant_schema)).add("damaged", "string"),
        _STRICT_JSON_OPTIONS,
    )

    def is_well_formed(record: Column) -> Column:
        return record["damaged"].isNull() & (
            get(record["values"], 1)[_SENTINEL] == sentinel
        )

    return get(get(F.filter(array(parsed), is_well_formed), 0)["values"], 0)


def cast_fields(parsed: Column, schema: StructType) -> Column:
    """Cast the result of ``parse_fields`` to ``schema``, returning null if any value fails ``matches_type``."""
    checks, values = [parsed.isNotNull()], []
    for field in schema:
        value = parsed[field.name]
        data_type = field.dataType
        if isinstance(data_type, MapType):
            checks.append(
                coalesce(
                    _all_match_type(map_values(value), data_type.valueType), lit(True)
                )
            )
        else:
            checks.append(matches_type(value, data_type))
        values.append(value.try_cast(data_type).alias(field.name))
    return when(reduce(operator.and_, checks), struct(*values))


def _all_match_type(values: Column, data_type: DataType) -> Column:
    return forall(values, lambda value: matches_type(value, data_type))


def member(value: Column, path: str) -> Column:
    """Return the field at a dotted path as a variant, or null if it is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def is_absent(value: Column) -> Column:
    """Check whether a field is missing or JSON ``null``."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


_SCALAR_TYPE_PATTERNS = {
    StringType(): "^(VOID|STRING)",
    LongType(): "^(VOID|BIGINT)",
    DoubleType(): "^(VOID|BIGINT|DECIMAL|DOUBLE)",
}


def matches_type(value: Column, data_type: DataType) -> Column:
    """Recursively check a variant against ``data_type``. Missing or null fields pass; unknown fields are ignored."""
    if isinstance(data_type, StructType):
        is_object = try_variant_get(value, "$", "struct<>").isNotNull()
        field_checks = (
            matches_type(member(value, field.name), field.dataType)
            for field in data_type.fields
        )
        return reduce(operator.and_, field_checks, is_object) | is_absent(value)
    return coalesce(
        schema_of_variant(value).rlike(_SCALAR_TYPE_PATTERNS[data_type]), lit(True)
    )
