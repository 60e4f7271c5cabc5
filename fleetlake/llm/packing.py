"""Pack documents into training sequences with best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024): only documents longer than the context
window are split, and each chunk, longest first, goes into the bin with the least remaining capacity that fits it.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, substring, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.llm.frames import estimate_task_count, with_hot_id_salt
from fleetlake.llm.tokens import TOKEN_ID_BYTES, token_ids_to_bytes, worker_encoder
from fleetlake.llm.workers import prepare_workers, to_utf8_bytes

# Each task leaves about one sequence partly filled, so don't go below this much text per task just for parallelism.
MIN_TASK_BYTES = 2 * 2**20

SEQUENCES_PER_BATCH = 512


class DocumentChunk(NamedTuple):
    """A contiguous span of a document's token ids."""

    doc_id: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    pad_id: int = 0,
    window: int = 2048,
    pool_tokens: int = 2**23,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize `docs` with the `tokenizers` file at `tokenizer_path`, and return one row per training sequence.

    - `sequence_id`: unique but not consecutive.
    - `input_ids`: `window` little-endian unsigned 32-bit token ids, padded with `pad_id`.
    - `pieces`: in order, each chunk's `doc_id`, its `start` within that document's `doc_tokens` tokens, its `length`
      and its `offset` in the sequence. These are the boundaries for an attention mask.

    Documents are shuffled once, by hash, and each task packs pools of about `pool_tokens` tokens to bound its
    memory use. A retried task sees the same documents in the same order and writes the same sequences.

    `end_id` is appended to every document, so a null or empty text yields only that token. Texts are never truncated.
    Duplicate rows are packed once per occurrence, null ids are preserved, chunks of equal length are taken in hash
    order, other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        col(id_column).alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    num_partitions = max(
        estimate_task_count(spark, total_bytes),
        min(spark.sparkContext.defaultParallelism, total_bytes // MIN_TASK_BYTES),
    )
    schema = StructType.fromDDL(
        f"sequence_id long, input_ids binary, pieces array<struct<doc_id: {texts_df.dtypes[0][1]}, "
        "start: long, length: long, doc_tokens: long, offset: long>>"
    )
    arrow_schema = to_arrow_schema(schema)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_broadcast.value)
        end_token = token_ids_to_bytes([end_id])
        padding = token_ids_to_bytes([pad_id] * window)
        tokenized_docs = (
            (
                doc_id,
                encoder.encode(content.as_py().decode(errors="replace")) + end_token,
            )
            for batch in batches
            for doc_id, content in zip(batch["doc_id"].to_pylist(), batch["text"])
        )
        packed_bins = (
            [pool[index] for index in indices]
            for pool in _pool_chunks(
                _chunk_documents(tokenized_docs, window), pool_tokens
            )
            for indices in best_fit_decreasing([chunk.length for chunk in pool], window)
        )
        for bin_batch in batched(
            enumerate(packed_bins, TaskContext.get().partitionId() << 32),
            SEQUENCES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    _build_sequence(*id_and_chunks, padding)
                    for id_and_chunks in bin_batch
                ],
                arrow_schema,
            )

    prepare_workers(spark)
    shuffle_key = xxhash64("doc_id", "text", "repeat")
    partitioned_df = with_hot_id_salt(texts_df, "doc_id", "repeat").repartition(
        num_partitions, shuffle_key
    )
    return partitioned_df.sortWithinPartitions(shuffle_key, "doc_id").mapInArrow(
        pack_partition, schema
    )


def unpack_sequences(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its token `ids` sliced from the sequence."""
    byte_offset, byte_length = (
        col(name).cast("int") * TOKEN_ID_BYTES for name in ("offset", "length")
    )
    token_ids = substring("input_ids", byte_offset + 1, byte_length)
    return (
        sequences_df.select("sequence_id", "input_ids", inline("pieces"))
        .withColumn("ids", token_ids)
        .drop("input_ids")
    )


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[list[int]]:
    """Group the indices of `lengths` into bins of capacity `window`. Each length must be between 1 and `window`."""
    bins: list[list[int]] = []
    open_bins = _CapacitySegmentTree(window)
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if capacity := open_bins.tightest_room(lengths[index]):
            target_bin = open_bins.take(capacity)
        else:
            target_bin, capacity = [], window
            bins.append(target_bin)
        target_bin.append(index)
        open_bins.put(capacity - lengths[index], target_bin)
    return bins


class _CapacitySegmentTree:
    """A segment tree with a leaf per remaining capacity. Each node holds the largest bin capacity in its subtree."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[list[int]]] = defaultdict(list)

    def tightest_room(self, length: int) -> int:
        """Return the smallest remaining capacity of any open bin that fits `length`, or 0 if none does."""
        if self._most_room[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def take(self, capacity: int) -> list[int]:
        """Remove and return a bin with exactly this remaining capacity."""
        if len(self._by_room[capacity]) == 1:
            self._update(capacity, 0)
        return self._by_room[capacity].pop()

    def put(self, capacity: int, window: list[int]) -> None:
        """Insert the bin `window` under its remaining capacity, unless it is full."""
        if capacity:
            self._by_room[capacity].append(window)
            self._update(capacity, capacity)

    def _update(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = value
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _chunk_documents(
    documents: Iterable[tuple[object, bytes]], window: int
) -> Iterator[DocumentChunk]:
    for doc_id, token_ids in documents:
        num_tokens = len(token_ids) // TOKEN_ID_BYTES
        for start in range(0, num_tokens, window):
            end = min(start + window, num_tokens)
            yield DocumentChunk(
                doc_id,
                start,
                end - start,
                num_tokens,
                token_ids[start * TOKEN_ID_BYTES : end * TOKEN_ID_BYTES],
            )


def _pool_chunks(
    chunks: Iterable[DocumentChunk], pool_tokens: int
) -> Iterator[list[DocumentChunk]]:
    pool, num_tokens = [], 0
    for chunk in chunks:
        pool.append(chunk)
        num_tokens += chunk.length
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    yield pool


def _build_sequence(
    sequence_id: int, chunks: list[DocumentChunk], padding: bytes
) -> dict:
    spans, offset = [], 0
    for chunk in chunks:
        spans.append(
            (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, offset)
        )
        offset += chunk.length
    token_ids = b"".join(chunk.ids for chunk in chunks)
    return {
        "sequence_id": sequence_id,
        "input_ids": token_ids + padding[len(token_ids) :],
        "pieces": spans,
    }
