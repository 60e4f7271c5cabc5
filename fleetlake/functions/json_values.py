"""Type checks and type-safe accessors for JSON values stored as variants.

`from_json` and the JSON file reader coerce types, turning the number 7 into the id "7". Variants preserve the type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import is_variant_null, schema_of_variant, substring, when

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string, or null if it is missing."""
    return schema_of_variant(value) == "STRING"


def is_numeric(value: Column) -> Column:
    """Return whether the value is a JSON number (parsed as BIGINT, DECIMAL or DOUBLE), or null if it is missing."""
    return substring(schema_of_variant(value), 1, 3).isin("BIG", "DEC", "DOU")


def is_null_or_missing(value: Column) -> Column:
    """Return whether the value is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object', or null if the value is missing."""
    type_name = schema_of_variant(value)
    return (
        when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.startswith("OBJECT"), "object")
        .when(type_name.isNotNull(), "number")
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(is_numeric(value), value.try_cast("double"))
