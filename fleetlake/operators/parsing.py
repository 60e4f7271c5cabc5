"""Strict parsing of string columns, evaluated only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetlake.functions.oversized_json import may_be_json, parse_selected_fields


def with_pushdown_barrier(
    df: DataFrame, output_col: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream operations.

    Catalyst pushes a filter through a projection by inlining the projected expression wherever the filter
    references it. Filters on a generator's output are not pushed down, so the value is passed through `explode`.
    """
    return df.withColumn(output_col, expression).withColumn(
        output_col, explode(array(output_col))
    )


def with_json_views(
    df: DataFrame,
    text: str,
    prune: Callable[[Column], Column] | None = None,
    **view_schemas: str,
) -> DataFrame:
    """Parse column `text` as exactly one strict JSON document, and add a typed column (view) per `view_schemas` entry.

    A view is null if the text isn't such a document, and any nested value is null if it doesn't match
    the requested type. Unused views cost nothing.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped in
    an array with its own hash as a sentinel: the hash is the second element only if the text was one complete value.

    The parser also rejects deeply nested or very long values and duplicate keys. If `prune` is given, it is applied
    to the few texts that failed to parse but may still be JSON, and parsing is retried on the result.
    """
    parsed_df = _parse_json_with_sentinel(df, col(text), "_json", "_seal")
    if prune:
        needs_retry = (
            col("_json").isNull() & col(text).isNotNull() & may_be_json(col(text))
        )
        pruned_df = parsed_df.withColumn(
            "_reduced", prune(when(needs_retry, col(text)))
        )
        parsed_df = _parse_json_with_sentinel(
            pruned_df, col("_reduced"), "_second_json", "_second_seal"
        ).withColumns(
            {
                "_json": coalesce("_second_json", "_json"),
                "_seal": coalesce("_second_seal", "_seal"),
            }
        )
    is_single_value = try_variant_get("_json", "$[1]", "bigint") == col("_seal")
    columns = {
        name: when(is_single_value, try_variant_get("_json", "$[0]", ddl))
        for name, ddl in view_schemas.items()
    }
    return parsed_df.withColumns(columns).drop(
        "_json", "_seal", "_reduced", "_second_json", "_second_seal"
    )


def with_json_fields(
    df: DataFrame, text: str, output_col: str, fields_ddl: str
) -> DataFrame:
    """Parse the fields in `fields_ddl` into the struct `output_col`, however deep or long the other fields are.

    Runs entirely in the JVM. Every text that the primary parser rejects is retried with a fallback parser,
    so document size never affects the result.
    """
    parsed_df = with_json_views(df, text, **{output_col: f"struct<{fields_ddl}>"})
    fallback = when(
        col(text).isNotNull(),
        parse_selected_fields(col(text), StructType.fromDDL(fields_ddl)),
    )
    return parsed_df.withColumn(output_col, coalesce(output_col, fallback))


def _parse_json_with_sentinel(
    df: DataFrame, text: Column, json_col: str, sentinel_col: str
) -> DataFrame:
    sentinel = when(text.isNotNull(), xxhash64(text))
    wrapped_json = concat(
        lit("["), text, lit(","), col(sentinel_col).cast("string"), lit("]")
    )
    return df.withColumn(sentinel_col, sentinel).withColumn(
        json_col, try_parse_json(wrapped_json)
    )
