"""Typed access to JSON documents in which any field may be missing or of the wrong type."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    sha2,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tablewright.expressions import Expression, as_column

# The variant types that a JSON field may have in order to be read as each Spark type.
_ACCEPTED_VARIANT_TYPES = (
    (BooleanType, "BOOLEAN"),
    (IntegralType, "BIGINT"),
    (FractionalType, "BIGINT|DECIMAL|DOUBLE"),
    (ArrayType, "ARRAY"),
    (StructType | MapType, "OBJECT"),
    (DataType, "STRING"),
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PATH_SEGMENT_PATTERN = re.compile(r"""\.([^.\[]+)|\[['"]([^'"]*)['"]]|\[([0-9]+)]""")


def parse_document(text: Expression) -> Column:
    """Parse a JSON string into the struct that :func:`typed_member` reads.

    The document is empty unless the entire string is one valid JSON value. Spark ignores trailing
    content, so the input is wrapped in an array and followed by a sentinel: its own hash, which it
    cannot contain. Variants do not support duplicate keys, so such documents are kept as strings.
    """
    raw_json = as_column(text)
    sentinel = sha2(raw_json, 256)
    wrapped_json = concat(lit("["), raw_json, lit(',{"_end_":"'), sentinel, lit('"}]'))
    parsed = from_json(
        concat(lit('{"list":'), wrapped_json, lit("}")),
        StructType()
        .add("list", ArrayType(StructType().add("_end_", StringType())))
        .add("error", StringType()),
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )
    is_valid = parsed["error"].isNull() & (get(parsed["list"], 1)["_end_"] == sentinel)

    def build_document(values: Column) -> Column:
        is_fully_parsed = try_variant_get(values, "$[1]._end_", "string") == sentinel
        return struct(
            when(is_fully_parsed, try_variant_get(values, "$[0]", "variant")).alias(
                "variant"
            ),
            when(values.isNull() & is_valid, raw_json).alias("text"),
        )

    return transform(array(try_parse_json(wrapped_json)), build_document)[0]


def typed_member(document: Column, path: str, data_type: DataType) -> Column:
    """Extract the field at a JSON path, or null if it is missing or has a different JSON type.

    Unlike ``from_json``, this never coerces between numbers and strings. For duplicate keys, the
    last value is used.
    """
    accepted_types = next(
        pattern
        for base_type, pattern in _ACCEPTED_VARIANT_TYPES
        if isinstance(data_type, base_type)
    )
    variant_field = try_variant_get(document["variant"], path, "variant")
    field = coalesce(variant_field, _extract_json_field(document["text"], path))
    return when(
        schema_of_variant(field).rlike(f"^({accepted_types})"),
        field.try_cast(data_type),
    )


def _extract_json_field(text: Column, path: str) -> Column:
    """Extract one field as a variant, using a schema that skips all other fields."""
    segments = [
        int(index) if index else dot_key or bracket_key
        for dot_key, bracket_key, index in _PATH_SEGMENT_PATTERN.findall(path)
    ]
    schema: DataType = VariantType()
    for segment in reversed(segments):
        schema = (
            ArrayType(schema)
            if isinstance(segment, int)
            else StructType().add(segment, schema)
        )
    field = from_json(text, schema, _STRICT_JSON_OPTIONS)
    for segment in segments:
        field = get(field, segment) if isinstance(segment, int) else field[segment]
    return field
