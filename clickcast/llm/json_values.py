"""Strict JSON parsing and JSON Schema validation for Spark variants, using only built-in expressions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    exists,
    flatten,
    length,
    lit,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    regexp_extract,
    rint,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Maps each JSON Schema type to its variant type prefixes. Integers are checked as numbers with no fractional part.
_VARIANT_TYPES = {
    "object": ["OBJECT"],
    "array": ["ARRAY"],
    "string": ["STRING"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "null": ["VOID"],
}
# Maps each bound keyword to (the type it applies to, whether it is a lower bound).
_BOUNDS = {
    "minimum": ("number", True),
    "maximum": ("number", False),
    "minLength": ("string", True),
    "maxLength": ("string", False),
    "minItems": ("array", True),
    "maxItems": ("array", False),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_BOUNDS,
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its hash appended as a sentinel. The sentinel is the second element only if the text was a single complete value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return when(
        try_variant_get(wrapped, "$[1]", "bigint") == sentinel,
        try_variant_get(wrapped, "$[0]", "variant"),
    )


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's JSON Schema violations as an array of ``<path>: <keyword>``. A missing value has none.

    Raises ``ValueError`` if the schema uses an unsupported keyword, so that no constraint is silently skipped.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"cannot check {', '.join(sorted(unsupported))} at {path}")
    keyword_violations = [
        when(failed, lit(message))
        for message, failed in _keyword_checks(value, schema, path)
    ]
    violations = [array_compact(array(*keyword_violations)).cast("array<string>")]
    members = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    violations += [
        find_schema_violations(members[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        additional_values = map_values(
            map_filter(members, lambda name, _: ~name.isin(*properties))
        )
        violations.append(
            _find_element_violations(additional_values, additional_schema, f"{path}.*")
        )
    if "items" in schema:
        violations.append(
            _find_element_violations(
                value.try_cast("array<variant>"), schema["items"], f"{path}[]"
            )
        )
    return concat(*violations)


def _find_element_violations(values: Column, schema: Mapping, path: str) -> Column:
    violations = flatten(
        transform(values, lambda value: find_schema_violations(value, schema, path))
    )
    return coalesce(array_distinct(violations), array().cast("array<string>"))


def _keyword_checks(
    value: Column, schema: Mapping, path: str
) -> Iterator[tuple[str, Column]]:
    variant_type = regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    number = value.try_cast("double")
    text = value.try_cast("string")
    keys = map_keys(value.try_cast("map<string, variant>"))
    measures = {
        "number": number,
        "string": length(text),
        "array": size(value.try_cast("array<variant>")),
    }

    def has_type(name: str) -> Column:
        return (
            has_type("number") & (number == rint(number))
            if name == "integer"
            else variant_type.isin(_VARIANT_TYPES[name])
        )

    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield f"{path}: type", value.isNotNull() & ~array_contains(
            array(*map(has_type, allowed_types)), True
        )
    if "enum" in schema:
        options = [
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        ]
        yield f"{path}: enum", ~to_json(value).isin(*options)
    if "pattern" in schema:
        yield f"{path}: pattern", has_type("string") & ~text.rlike(schema["pattern"])
    for keyword, (json_type, is_lower_bound) in _BOUNDS.items():
        if keyword in schema:
            measure = measures[json_type]
            bound = schema[keyword]
            yield f"{path}: {keyword}", has_type(json_type) & (
                measure < bound if is_lower_bound else measure > bound
            )
    for name in schema.get("required", ()):
        yield f"{path}.{name}: required", ~array_contains(keys, name)
    if schema.get("additionalProperties") is False:
        yield f"{path}: additionalProperties", exists(
            keys, lambda name: ~name.isin(*schema.get("properties", {}))
        )
