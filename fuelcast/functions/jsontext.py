"""Validation and type inspection of raw JSON lines, for checks that a schema-based read cannot perform."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parser is lenient by default; these options enforce standard JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a complete JSON string, including the preceding colon if it is a field value.
_JSON_STRING_PATTERN = r'(?:(:)[ \t\r\n]*)?"([^"\\]*+(?:\\.[^"\\]*+)*+")'


def is_blank(line: str) -> Column:
    """Return whether a line is empty or contains only whitespace."""
    return ~F.col(line).rlike(r"\S")


def is_json_object(line: str) -> Column:
    """Return whether a line is exactly one valid JSON object."""
    return _fields(F.col(line), "string").isNotNull()


def field_kinds(line: str) -> Column:
    """Map each top-level key to 'null', 'string', 'number' or 'other'. Return null unless the line is one JSON object."""
    types_from_variant = F.transform_values(
        F.transform_values(
            _fields(F.col(line), "variant"), lambda _, value: F.schema_of_variant(value)
        ),
        lambda _, type_name: F.when(type_name.isNull() | (type_name == "VOID"), "null")
        .when(type_name == "STRING", "string")
        .when(type_name.contains("<") | (type_name == "BOOLEAN"), "other")
        .otherwise("number"),
    )
    # Variant parsing rejects some valid JSON, such as duplicate keys in a nested object. The much slower
    # fallback parses values as strings, first prefixing string values with a colon to distinguish "5" from 5.
    types_from_text = F.transform_values(
        _fields(F.regexp_replace(line, _JSON_STRING_PATTERN, '$1"$1$2'), "string"),
        lambda _, text: F.when(text.isNull(), "null")
        .when(text.startswith(":"), "string")
        .when(text.rlike(r"^[\[{tf]"), "other")
        .otherwise("number"),
    )
    return F.coalesce(types_from_variant, types_from_text)


def _fields(line: Column, value_type: str) -> Column:
    """Parse a line into a map of its fields, or return null unless it is exactly one valid JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the line is parsed as the
    first element of a two-element array that must end with a sentinel derived from the line.
    """
    sentinel = F.octet_length(line).cast("string")
    wrapped = F.concat(F.lit("["), line, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    parsed = F.array(
        F.from_json(wrapped, f"array<map<string, {value_type}>>", STRICT_JSON_OPTIONS)
    )
    validated = F.filter(
        parsed,
        lambda items: (F.size(items) == 2)
        & (F.get(items, 1)["end"].cast("string") == sentinel),
    )
    return F.get(validated, 0)[0]
