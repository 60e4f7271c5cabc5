"""Fallback parsing for valid JSON that Spark's variant parser rejects: deep nesting, long tokens or duplicate keys.

`parse_selected_fields` extracts a known set of fields using built-in expressions. `prune_json` does not need a schema
and keeps every key, but requires a Python UDF.
"""

import json
import re
from collections.abc import Collection
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    format_string,
    from_json,
    get,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from fleetlake.functions.json_values import JSON_NUMBER_PATTERN

# The parser's limit on nesting depth and number length, and a length below its limits on field names and strings.
MIN_PARSER_LIMIT = 1000
MAX_FIELD_NAME_LENGTH = 40_000

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN_PATTERN = re.compile(
    rf"[ \t\r\n]*+(?:(?P<string>{_STRING_PATTERN})|(?P<scalar>{JSON_NUMBER_PATTERN}|true|false|null)|(?P<mark>.))",
    re.ASCII | re.DOTALL,
)

_STRICT_UNLIMITED_OPTIONS = {
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "corrupt",
}


def may_be_json(text: Column) -> Column:
    """Return whether `text` is strict JSON when wrapped in an array. Values are skipped, so their size is unlimited."""
    sentinel = xxhash64(text).cast("string")
    wrapped = format_string(
        '{"items":[%s],"seal":%s}', _blank_long_field_names(text), sentinel
    )
    return (
        from_json(wrapped, "seal string", _STRICT_UNLIMITED_OPTIONS)["seal"] == sentinel
    )


def parse_selected_fields(text: Column, schema: StructType) -> Column:
    """Parse the fields in `schema`, or return null unless `text` is one strict JSON object with matching containers.

    `from_json` skips other fields regardless of size. Values are read as variants and then cast, so the parser does
    not coerce them. As in `with_json_views`, a hash of the text is appended as a sentinel to mark where it ends. For
    duplicate keys, every occurrence must match the schema and the last one is used.
    """
    sentinel = xxhash64(text).cast("string")
    nested_fields = [
        field.name
        for field in schema
        if isinstance(field.dataType, ArrayType | StructType)
    ]
    masked = _mask_nested_containers(_blank_long_field_names(text), nested_fields)
    wrapped = format_string('{"items":[%s,{"seal":%s}]}', masked, sentinel)
    wrapper_schema = (
        StructType()
        .add("items", ArrayType(_to_variant_schema(schema).add("seal", "string")))
        .add("corrupt", "string")
    )
    parsed = from_json(wrapped, wrapper_schema, _STRICT_UNLIMITED_OPTIONS)
    is_fully_parsed = parsed["corrupt"].isNull() & (
        get(parsed["items"], 1)["seal"] == sentinel
    )
    # The parser continues out of sync after an error inside a selected field, so first validate without reading any.
    return when(
        may_be_json(text),
        when(
            is_fully_parsed, get(parsed["items"], 0).dropFields("seal").try_cast(schema)
        ),
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_to_variant_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else VariantType()
    )


def _blank_long_field_names(text: Column) -> Column:
    """Replace long field names with empty strings, since no parser option raises the name length limit."""
    short_string_pattern = rf'"(?:[^"\\]|\\.){{0,{MIN_PARSER_LIMIT}}}+"'
    return regexp_replace(
        text,
        rf'\G((?:[^"]++|{short_string_pattern}|{_STRING_PATTERN}(?!\s*+:))*+){_STRING_PATTERN}',
        '$1""',
    )


def _mask_nested_containers(text: Column, excluded_fields: Collection[str]) -> Column:
    """Replace array and object field values with `[]`, except in `excluded_fields`, moving each to the key ""."""
    name_patterns = (
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in excluded_fields
    )
    skip_pattern = "|".join(
        [
            r'[^":]++',
            *(rf'"{pattern}"\s*+:' for pattern in name_patterns),
            _STRING_PATTERN,
            r":(?!\s*+[\[{])",
        ]
    )
    return regexp_replace(text, rf"\G((?:{skip_pattern})*+):", '$1:[],"":')


def prune_json(
    text: Column, max_depth: int, preserved_fields: Collection[str]
) -> Column:
    """Prune oversized content from `text`, or return null if it is not exactly one strict JSON document.

    Containers nested deeper than `max_depth` are emptied, as are long strings unless they are the value of one of
    `preserved_fields`. Long numbers are rounded to doubles. Every value keeps its JSON type, and the last occurrence
    of a duplicate key is kept. This runs as a Python UDF, so pass null for rows that don't need it. The helpers are
    nested so that they are serialised with the UDF.
    """
    value_token_types = {"string", "scalar", "{", "["}

    def shorten_token(token: str, token_type: str, field_name: str) -> str:
        if token_type == "name":
            return (
                token
                if len(token) <= MAX_FIELD_NAME_LENGTH
                else f'"{sha256(token.encode()).hexdigest()}"'
            )
        if token_type == "string":
            return token if field_name in preserved_fields else '""'
        return repr(float(token)).replace("inf", "1e999")

    def serialise(value: object) -> str:
        if isinstance(value, dict):
            return "{%s}" % ",".join(
                f"{json.dumps(key)}:{serialise(item)}" for key, item in value.items()
            )
        if isinstance(value, list):
            return "[%s]" % ",".join(map(serialise, value))
        return value.decode() if isinstance(value, bytes) else json.dumps(value)

    def prune_document(document: str) -> str | None:
        output_tokens = []
        bracket_stack = []
        expected_types = value_token_types
        field_name = ""
        for match in _TOKEN_PATTERN.finditer(document.rstrip(" \t\r\n")):
            token = match[match.lastgroup]
            token_type = token if match.lastgroup == "mark" else match.lastgroup
            if token_type == "string" and "name" in expected_types:
                token_type, field_name = "name", json.loads(token)
            if token_type not in expected_types:
                return None
            if token_type in ("}", "]"):
                bracket_stack.pop()
            if len(bracket_stack) <= max_depth:
                output_tokens.append(
                    token
                    if len(token) < MIN_PARSER_LIMIT
                    else shorten_token(token, token_type, field_name)
                )
            if token_type in ("{", "["):
                bracket_stack.append("}" if token_type == "{" else "]")
                expected_types = (
                    {"name", "}"} if token_type == "{" else value_token_types | {"]"}
                )
            elif token_type in (",", ":"):
                expected_types = (
                    {"name"}
                    if (token_type, bracket_stack[-1]) == (",", "}")
                    else value_token_types
                )
            elif token_type == "name":
                expected_types = {":"}
            else:
                expected_types = {",", bracket_stack[-1]} if bracket_stack else set()
        # Parse numbers as bytes to preserve their original formatting.
        return (
            None
            if expected_types
            else serialise(
                json.loads(
                    "".join(output_tokens), parse_int=str.encode, parse_float=str.encode
                )
            )
        )

    @arrow_udf("string")
    def prune_documents(batch: pa.Array) -> pa.Array:
        documents = (
            None if raw is None else raw.decode(errors="replace")
            for raw in batch.to_pylist()
        )
        return pa.array(
            [
                None if document is None else prune_document(document)
                for document in documents
            ],
            pa.string(),
        )

    return prune_documents(text.cast("binary"))
