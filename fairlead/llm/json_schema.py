"""Validate and normalise JSON text with Spark's variant functions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    concat,
    flatten,
    get,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    schema_of_variant,
    size,
    sort_array,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
)

from fairlead.llm.documents import bind

Schema = Mapping[str, Any]

# Maps each min/max keyword to its JSON type and the comparison that detects a violation.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

# Maps each JSON type to a regex matching the start of its variant schema.
_VARIANT_TYPES = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
}


def parse_json_variant(text: Column) -> Column:
    """Parse JSON text into a variant, returning null if it is malformed or has duplicate keys.

    ``to_json`` serialises the result with sorted keys, no whitespace and consistent escaping, and
    formats ``100``, ``100.0`` and ``1e2`` identically. Outside the range 0.001 to ten million, a
    number written in scientific notation stays in that notation.
    """
    # Spark ignores trailing content. Append a sentinel that is only parsed if there is none.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    value = bind(
        wrapped.try_cast("array<variant>"),
        lambda pair: when(to_json(get(pair, 1)) == sentinel, pair[0]),
    )
    return try_parse_json(to_json(value))


def find_schema_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's JSON Schema violations as sorted entries like ``$.limit: maximum``.

    SQL null, unlike JSON null, is treated as an absent value and has no violations.

    Raises:
        ValueError: If the schema contains an unsupported keyword, such as ``$ref``.
    """
    if (
        unsupported := set(schema)
        - _VALIDATION_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - set(_BOUND_KEYWORDS)
    ):
        raise ValueError(
            f"the schema of {path} has unsupported keywords: {sorted(unsupported)}"
        )

    def validate(variant: Column) -> Column:
        keyword_violations = [
            when(is_violated, f"{path}: {keyword}")
            for keyword, is_violated in _build_keyword_checks(variant, schema)
        ]
        violations = [
            array(*keyword_violations).cast("array<string>"),
            *_find_child_violations(variant, schema, path),
        ]
        return array_compact(flatten(array_compact(array(*violations))))

    return sort_array(array_distinct(bind(value, validate)))


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return schema_of_variant(value).rlike(_VARIANT_TYPES[json_type])


def _build_keyword_checks(
    value: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield (keyword, violation condition) pairs for constraints on the value itself."""
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~array_max(
            array(*(_has_type(value, json_type) for json_type in json_types))
        )
    if "enum" in schema:
        allowed_values = [
            to_json(parse_json_variant(lit(json.dumps(enum_value))))
            for enum_value in schema["enum"]
        ]
        yield "enum", ~to_json(value).isin(allowed_values)
    if "pattern" in schema:
        yield "pattern", _has_type(value, "string") & ~value.try_cast("string").rlike(
            schema["pattern"]
        )
    measures = {
        "number": value.try_cast("double"),
        "string": length(value.try_cast("string")),
        "array": array_size(value.try_cast("array<variant>")),
    }
    for keyword, (json_type, violates_bound) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            yield keyword, _has_type(value, json_type) & violates_bound(
                measures[json_type], schema[keyword]
            )


def _find_child_violations(
    value: Column, schema: Schema, path: str
) -> Iterator[Column]:
    """Yield violation arrays for object fields and array items; each is null for other types."""
    properties = schema.get("properties", {})
    additional_properties = schema.get("additionalProperties", True)

    def validate_fields(fields: Column) -> Column:
        required_violations = [
            when(~map_contains_key(fields, name), f"{path}.{name}: required")
            for name in schema.get("required", ())
        ]
        violations = [array(*required_violations).cast("array<string>")]
        for name, subschema in properties.items():
            violations.append(
                find_schema_violations(
                    try_element_at(fields, lit(name)), subschema, f"{path}.{name}"
                )
            )
        additional_values = map_values(
            map_filter(fields, lambda name, _: ~name.isin(list(properties)))
        )
        if additional_properties is False:
            violations.append(
                array(
                    when(size(additional_values) > 0, f"{path}: additionalProperties")
                )
            )
        elif additional_properties is not True:
            violations.append(
                _find_element_violations(
                    additional_values, additional_properties, f"{path}.*"
                )
            )
        return concat(*violations)

    if {"properties", "required", "additionalProperties"} & set(schema):
        yield bind(value.try_cast("map<string, variant>"), validate_fields)
    if "items" in schema:
        yield _find_element_violations(
            value.try_cast("array<variant>"), schema["items"], f"{path}[]"
        )


def _find_element_violations(values: Column, schema: Schema, path: str) -> Column:
    return flatten(
        transform(values, lambda value: find_schema_violations(value, schema, path))
    )
