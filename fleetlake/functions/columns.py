"""Helpers for DataFrames with arbitrary column names and types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns that Spark's hash functions accept: those that contain no maps or variants."""
    names = (field.name for field in df.schema if _is_hashable(field.dataType))
    return [col("`" + name.replace("`", "``") + "`") for name in names]


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
