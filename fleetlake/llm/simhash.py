"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get fingerprints that differ in few bits."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when, xxhash64
from xxhash import xxh64_intdigest

from fleetlake.llm.frames import join_lookup
from fleetlake.llm.groups import label_components
from fleetlake.llm.text import blocks, word_ngrams
from fleetlake.llm.vantage import find_spanning_links
from fleetlake.llm.workers import apply_text_udf
from fleetlake.operators.lookups import look_up
from fleetlake.storage import materialize

HASH_SEED = 42


def compute_fingerprint(text: bytes, shingle: int = 3) -> int:
    """Return the SimHash of `text` as a signed 64-bit integer, with the bits set in over half of its shingle hashes.

    ASCII letters are lowercased. Shingles are all n-grams of `shingle` words, including duplicates, joined by spaces
    and hashed with XXH64. A shorter text is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(b" ".join, word_ngrams(words, min(shingle, len(words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_matrices = (
        np.unpackbits(block.view(np.uint8)).reshape(-1, 64) for block in blocks(hashes)
    )
    bit_counts = sum(matrix.sum(axis=0, dtype=np.uint32) for matrix in bit_matrices)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return each row's id, the `fingerprint` of its full text, and `component_id`, the smallest id in its group.

    Fingerprints within a Hamming distance of `max_distance` are linked, and each connected component is a group. The
    search is exact, so no link is missed. Null and empty texts have fingerprint 0 and are linked like any other.

    There is one output row per input row, even for duplicate or null ids. A group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input gives empty output.
    """
    components_df = _assign_components(docs_df, shingle, max_distance, id_column, text)
    return components_df.select(
        col("key.id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `find_near_duplicates`.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text. Among rows with the
    same id and text, an arbitrary one is kept. All texts with no words fall into one group.
    """
    duplicates_df = _assign_components(
        docs_df, shingle, max_distance, id_column, text
    ).filter(col("component").isNotNull())
    candidates_df = materialize(
        duplicates_df.groupBy("component", "key").count(), "duplicates"
    )
    canonical_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    canonical_df = materialize(
        candidates_df.groupBy("component").agg(canonical_key.alias("winner")), "winners"
    )
    status = when(col("key") != col("winner"), "dropped").when(
        col("count") > 1, "repeated"
    )
    status_df = materialize(
        look_up(candidates_df, canonical_df, ["component"])
        .select("key", status.alias("fate"))
        .dropna(),
        "fates",
    )

    keyed_df = docs_df.select(
        struct("*").alias("row"), _row_key(id_column, text).alias("key")
    )
    unique_df = (
        join_lookup(keyed_df, col("key"), status_df)
        .filter(col("fate").isNull())
        .select("row.*")
    )
    repeated_keys_df = status_df.filter(col("fate") == "repeated")
    if repeated_keys_df.isEmpty():
        return unique_df
    return unique_df.union(
        look_up(keyed_df, repeated_keys_df, ["key"], "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _row_key(id_column: str, text: str) -> Column:
    """Build a join key from the id and text hash, to distinguish rows that share an id.

    The key is null-safe: unlike a null id, a struct containing one compares equal to itself.
    """
    return struct(col(id_column).alias("id"), xxhash64(text).alias("text_hash"))


def _assign_components(
    docs_df: DataFrame, shingle: int, max_distance: int, id_column: str, text: str
) -> DataFrame:
    """Return each row's `key`, fingerprint (as `node`), `component_id` and `component` (null for singletons)."""
    fingerprint = apply_text_udf(
        lambda content: compute_fingerprint(content, shingle), pa.int64(), text
    )
    fingerprints_df = materialize(
        docs_df.select(
            _row_key(id_column, text).alias("key"), fingerprint.alias("node")
        ),
        "fingerprints",
    )
    # Deduplicate fingerprints so that later steps see one row for any number of copies.
    distinct_df = fingerprints_df.groupBy("node").agg(
        F.min("key.id").alias("first_id"), count("*").alias("copies")
    )
    nodes_df = materialize(distinct_df, "distinct-fingerprints")
    labelled_df = label_components(
        nodes_df, find_spanning_links(nodes_df, max_distance)
    )
    duplicate_nodes_df = labelled_df.filter(
        col("is_linked") | (col("copies") > 1)
    ).select("node", "component", "component_id")
    joined_df = look_up(
        fingerprints_df,
        materialize(duplicate_nodes_df, "shared-fingerprints"),
        ["node"],
        "left",
    )
    return joined_df.withColumn("component_id", coalesce("component_id", "key.id"))
