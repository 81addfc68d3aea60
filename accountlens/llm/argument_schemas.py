"""Validate Spark variant values against a JSON Schema using column expressions."""

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each limit keyword to the JSON type it applies to and the comparison a valid value must satisfy.
LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
KEYWORDS = {
    *LIMIT_KEYWORDS,
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
# Regex for the first character of a serialized value of each JSON type.
TYPE_PREFIX_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "[tf]",
    "null": "n",
    "number": "[-0-9]",
}


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate the variant ``value`` against ``schema`` and return an array of ``<path>: <keyword>`` violations.

    A missing value (SQL null) has no violations. Keywords outside ``KEYWORDS`` and ``ANNOTATIONS`` raise ``ValueError``.
    """
    if unsupported := schema.keys() - KEYWORDS - ANNOTATIONS:
        raise ValueError(
            f"the schema of {path} uses {', '.join(sorted(unsupported))}, which cannot be checked"
        )
    direct_violations = [
        F.when(~is_valid, f"{path}: {keyword}")
        for keyword, is_valid in _keyword_conditions(value, schema)
    ]
    violation_arrays = F.array(
        F.array(*direct_violations).cast("array<string>"),
        *_nested_violations(value, schema, path),
    )
    return F.array_distinct(
        F.array_compact(F.flatten(F.array_compact(violation_arrays)))
    )


def has_type(value: Column, type_name: str) -> Column:
    """Check whether the variant ``value`` has the JSON Schema type ``type_name``."""
    if type_name == "integer":
        return has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.to_json(value).rlike(f"^{TYPE_PREFIX_PATTERNS[type_name]}")


def _keyword_conditions(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, is_valid)`` for each constraint on the value itself; ``is_valid`` is null if not applicable."""
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", F.array_contains(
            F.array(*(has_type(value, type_name) for type_name in type_names)), True
        )
    if "enum" in schema:
        yield "enum", F.to_json(value).isin(
            *(F.to_json(F.parse_json(F.lit(json.dumps(x)))) for x in schema["enum"])
        )
    if "pattern" in schema:
        yield "pattern", F.when(
            has_type(value, "string"), value.try_cast("string").rlike(schema["pattern"])
        )
    operand_by_type = {
        "number": value.try_cast("double"),
        "string": F.length(value.try_cast("string")),
        "array": F.array_size(value.try_cast("array<variant>")),
    }
    for keyword, (type_name, compare) in LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield keyword, F.when(
                has_type(value, type_name),
                compare(operand_by_type[type_name], schema[keyword]),
            )


def _nested_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    """Yield violation arrays for an object's properties or an array's items; null for other types."""
    members = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield F.array(
            F.when(~F.map_contains_key(members, name), f"{path}.{name}: required")
        )
    for name, member_schema in properties.items():
        yield find_schema_violations(
            F.try_element_at(members, F.lit(name)), member_schema, f"{path}.{name}"
        )

    extra_members = F.map_filter(members, lambda name, _: ~name.isin(*properties))
    extra_schema = schema.get("additionalProperties", True)
    if extra_schema is False:
        yield F.array(
            F.when(F.size(extra_members) > 0, f"{path}: additionalProperties")
        )
    elif extra_schema is not True:
        yield F.flatten(
            F.transform(
                F.map_values(extra_members),
                lambda x: find_schema_violations(x, extra_schema, f"{path}.*"),
            )
        )
    if "items" in schema:
        items = value.try_cast("array<variant>")
        yield F.flatten(
            F.transform(
                items,
                lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
            )
        )
