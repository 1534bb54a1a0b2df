"""JSON Schema validation of variant values using column expressions."""

import json
import operator
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.llm.expressions import evaluate_once

# Possible first characters of each JSON type when serialised.
_FIRST_CHARACTERS = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}

# Maps each limit keyword to the JSON type it applies to and the comparison that detects a violation.
_LIMITS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
    *_LIMITS,
}


def find_violations(
    value: Column, schema: Mapping[str, Any], path: str = "$"
) -> Column:
    """Validate a variant against `schema`, returning each violation as a path and keyword, e.g. `$.limit maximum`.

    A missing value has no violations. Unsupported keywords raise `ValueError`, so no constraint is silently ignored.
    """
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"Unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    failures = _check_keywords(value, schema)
    errors = [
        F.array_compact(
            F.array(
                *(
                    F.when(failed, f"{path} {keyword}")
                    for keyword, failed in failures.items()
                )
            )
        )
    ]
    if "items" in schema:
        items = _cast_if_type(value, "array", "array<variant>")
        errors.append(
            F.flatten(
                F.transform(
                    items,
                    lambda item: find_violations(item, schema["items"], f"{path}[]"),
                )
            )
        )
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        as_map = _cast_if_type(value, "object", "map<string, variant>")
        errors.append(
            evaluate_once(
                as_map, lambda obj: _find_property_violations(obj, schema, path)
            )
        )
    return F.array_distinct(F.flatten(F.array_compact(F.array(*errors)))).cast(
        "array<string>"
    )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return F.coalesce(
            _cast_if_type(value, "number", "double") % 1 == 0,
            F.when(value.isNotNull(), False),
        )
    return F.substring(F.to_json(value), 1, 1).isin(*_FIRST_CHARACTERS[json_type])


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast values of `json_type` to `spark_type`, otherwise return null. A plain cast would coerce "5" to a number."""
    return F.when(
        _has_type(value, json_type), F.try_variant_get(value, "$", spark_type)
    )


def _check_keywords(value: Column, schema: Mapping[str, Any]) -> dict[str, Column]:
    """Return a violation flag per keyword for the value itself. A flag is null where its keyword does not apply."""
    measures = {
        "number": lambda: _cast_if_type(value, "number", "double"),
        "string": lambda: F.length(_cast_if_type(value, "string", "string")),
        "array": lambda: F.array_size(_cast_if_type(value, "array", "array<variant>")),
    }
    failures = {
        keyword: violates(measures[json_type](), schema[keyword])
        for keyword, (json_type, violates) in _LIMITS.items()
        if keyword in schema
    }
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        failures["type"] = ~F.array_contains(
            F.array(*(_has_type(value, name) for name in type_names)), True
        )
    if "enum" in schema:
        choices = (
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        )
        failures["enum"] = ~F.to_json(value).isin(*choices)
    if "pattern" in schema:
        failures["pattern"] = ~_cast_if_type(value, "string", "string").rlike(
            schema["pattern"]
        )
    if "anyOf" in schema:
        error_counts = (
            F.size(find_violations(value, subschema)) for subschema in schema["anyOf"]
        )
        failures["anyOf"] = F.array_min(F.array(*error_counts)) > 0
    return failures


def _find_property_violations(
    obj: Column, schema: Mapping[str, Any], path: str
) -> Column:
    """Return the property violations of a JSON object, or null for non-object values."""

    def format_errors(names: Column, keyword: str) -> Column:
        return F.transform(
            names, lambda name: F.concat(F.lit(f"{path}."), name, F.lit(f" {keyword}"))
        )

    properties = schema.get("properties", {})
    missing_keys = F.array_except(
        F.lit(list(schema.get("required", []))).cast("array<string>"), F.map_keys(obj)
    )
    errors = [format_errors(missing_keys, "required")]
    errors += [
        find_violations(obj[key], subschema, f"{path}.{key}")
        for key, subschema in properties.items()
    ]

    extra_keys = F.array_except(
        F.map_keys(obj), F.lit(list(properties)).cast("array<string>")
    )
    subschema = schema.get("additionalProperties", True)
    if subschema is False:
        errors.append(format_errors(extra_keys, "additionalProperties"))
    elif subschema is not True:
        errors.append(
            F.flatten(
                F.transform(
                    extra_keys,
                    lambda key: find_violations(obj[key], subschema, f"{path}.*"),
                )
            )
        )
    return F.concat(*errors)
