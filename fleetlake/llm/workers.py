"""Helpers for running this package's code on Arrow batches in the executors' Python workers."""

import io
import uuid
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from fleetlake import storage

# Each task holds several off-heap copies of a batch, and full documents fill Spark's default batch size of 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, and cap the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(storage.__file__).parent
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{storage.create_scratch_folder(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, zip_path))
    _prepared_contexts.add(spark.sparkContext)


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType, *columns: Column
) -> Column:
    """Apply `func` to `columns` as a vectorized Arrow UDF."""
    prepare_workers(SparkSession.active())
    udf = arrow_udf(lambda *arrays: func(*arrays), from_arrow_type(return_type))
    # Mark as nondeterministic, or the optimizer inlines the UDF into every filter on its result and reevaluates it.
    return udf.asNondeterministic()(*columns)


def apply_text_udf(
    func: Callable[[bytes], object], return_type: pa.DataType, text_column: str
) -> Column:
    """Apply `func` to the UTF-8 bytes of each full text in `text_column`. Nulls are treated as empty text."""
    return apply_batch_udf(
        lambda texts: pa.array([func(text.as_py()) for text in texts], return_type),
        return_type,
        to_utf8_bytes(text_column),
    )


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(text_column).cast("binary"), lit(b""))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of numeric lists of length `dim` to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)
