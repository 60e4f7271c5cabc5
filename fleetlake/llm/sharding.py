"""Range-partition a corpus into a given number of shards, minimizing the size of the largest shard.

Rows form groups that must stay together. Groups are ordered by key, and each shard is a contiguous range of groups.
The minimum shard capacity is found by binary search, with a greedy fill as the feasibility check. Rows are processed
with built-in Spark expressions only.

There can be as many groups as rows, so the search never collects them. It works on aggregated key ranges and
assumes that a multi-group range can be cut anywhere, which gives a lower bound on the capacity. Spark then splits
the ranges around those cuts. Once every cut falls on a group boundary, the bound is achievable and therefore optimal.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from fleetlake.errors import SettingError
from fleetlake.functions.columns import unique_column_name
from fleetlake.llm.frames import estimate_task_count, with_hot_id_salt
from fleetlake.storage import materialize

# Number of bits added to the key prefix each time a range is split.
SPLIT_BITS = 8
# Cuts shift slightly as they are refined, so ranges within this many groups of a cut are split as well.
NEARBY_GROUPS = 256

# Blocks are hash-partitioned across tasks, which only balances the load if each task gets many blocks.
BLOCKS_PER_TASK = 16
MIN_BLOCKS = 256


class KeyRange(NamedTuple):
    """Count and total size of the groups whose keys, shifted right by `shift` bits, equal `prefix`."""

    prefix: int
    shift: int
    groups: int
    size: int

    @property
    def first_key(self) -> int:
        """The inclusive lower bound of the range."""
        return self.prefix << self.shift


class ShardPlan(NamedTuple):
    """The first key of every shard except shard 0, and the size of the largest shard."""

    cuts: list[int]
    largest: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    group: Column,
    size: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add `size`, a zero-based `shard`, and `slot`, the row's consecutive zero-based index within its shard.

    `group` is an integer key, such as a hash of the text. The largest shard is as small as possible without splitting
    a group. A group that exceeds the capacity the other shards need gets its own shard, and the rest are still
    balanced. If there are fewer groups than shards, the trailing shards are empty.

    Slots are ordered by a hash of id and group, so duplicates are spread across their shard. They are numbered in
    blocks of bounded size, so no shard, group or large set of duplicate rows has to go through a single task.

    Null keys form the first group. A size that is null or less than 1 is treated as 1. Duplicate rows and rows with
    null ids each get their own slot, and empty input gives empty output. Other columns are preserved unless their
    names collide with an added column.
    """
    key_col, hash_col, block_col, offset_col = (
        unique_column_name(base, df) for base in ("key", "draw", "block", "offset")
    )
    salt_col = unique_column_name("repeat", df)
    key = coalesce(group.cast("long"), lit(-(2**63)))
    keyed_df = with_hot_id_salt(df, id_column, salt_col).withColumns(
        {
            key_col: key,
            hash_col: xxhash64(id_column, key, salt_col),
            "size": greatest(size.cast("long"), lit(1)),
        }
    )
    group_sizes_df = keyed_df.groupBy(col(key_col).alias("key")).agg(
        F.sum("size").alias("size")
    )
    plan = plan_shards(materialize(group_sizes_df, "group-sizes"), num_shards)

    block_bits = (
        max(
            MIN_BLOCKS,
            BLOCKS_PER_TASK * estimate_task_count(df.sparkSession, plan.largest),
        )
        - 1
    ).bit_length()
    sharded_df = keyed_df.withColumns(
        {
            "shard": _find_shard(col(key_col), plan.cuts),
            block_col: shiftright(hash_col, 64 - block_bits),
        }
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy(block_col)
    ) - col("count")
    offsets_df = (
        sharded_df.groupBy("shard", block_col)
        .count()
        .select("shard", block_col, rows_before.alias(offset_col))
    )
    slot = (
        col(offset_col)
        + row_number().over(
            Window.partitionBy("shard", block_col).orderBy(hash_col, id_column)
        )
        - 1
    )
    numbered_df = sharded_df.join(
        materialize(offsets_df, "block-offsets"), ["shard", block_col]
    ).withColumn("slot", slot)
    return numbered_df.drop(key_col, salt_col, hash_col, block_col, offset_col)


def shard_documents(
    docs_df: DataFrame,
    num_shards: int,
    *,
    record_bytes: int = 16,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Shard documents with `assign_shards`, keeping identical texts in the same shard.

    A row's size is the UTF-8 byte length of its text plus `record_bytes`. Null texts count as zero bytes and form
    their own group.
    """
    size = coalesce(octet_length(text).cast("long"), lit(0)) + record_bytes
    return assign_shards(
        docs_df, num_shards, group=xxhash64(text), size=size, id_column=id_column
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def plan_shards(groups: DataFrame, num_shards: int) -> ShardPlan:
    """Compute the optimal shard boundaries for `groups`.

    `groups` must be materialized, with a unique long `key` and a positive `size`. Each pass collects at most about a
    thousand aggregates per shard, and the number of passes is logarithmic in the number of groups.
    """
    if num_shards < 1:
        raise SettingError(f"there must be at least one shard, not {num_shards}")
    size_index = _CumulativeSizeIndex(_totals(groups, str(64 - SPLIT_BITS)))
    while True:
        capacity = size_index.least_capacity(num_shards)
        cuts = size_index.greedy_cuts(capacity, num_shards)
        if set(cuts) <= set(size_index.edges):
            return size_index.even_plan(capacity, num_shards)
        to_split = size_index.ranges_near(cuts)
        size_index = _CumulativeSizeIndex(
            [
                *(r for r in size_index.ranges if r not in to_split),
                *_split_ranges(groups, to_split),
            ]
        )


class _CumulativeSizeIndex:
    """Sorted key ranges with prefix sums of their sizes. A position is a cumulative size from the start."""

    def __init__(self, ranges: Sequence[KeyRange]) -> None:
        self.ranges = sorted(ranges, key=lambda r: r.first_key)
        self.edges = [0, *accumulate(r.size for r in self.ranges)]

    def least_capacity(self, num_shards: int) -> int:
        """Return the minimum capacity at which greedily filled shards cover all ranges."""
        total_size = self.edges[-1]
        return bisect_left(
            range(total_size),
            True,
            key=lambda capacity: self.greedy_cuts(capacity, num_shards)[-1]
            == total_size,
        )

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return each shard's end position under a greedy fill. An oversized group gets its own shard."""
        cuts, start = [], 0
        for _ in range(num_shards):
            limit = min(start + capacity, self.edges[-1])
            index = bisect_right(self.edges, limit) - 1
            if index == len(self.ranges) or self.ranges[index].groups > 1:
                start = limit
            else:
                start = (
                    self.edges[index]
                    if self.edges[index] > start
                    else self.edges[index + 1]
                )
            cuts.append(start)
        return cuts

    def ranges_near(self, positions: Sequence[int]) -> set[KeyRange]:
        """Return the multi-group ranges that contain or are close to any of `positions`."""
        group_offsets = [0, *accumulate(r.groups for r in self.ranges)]
        nearby_ranges = set()
        for position in positions:
            index = min(bisect_right(self.edges, position), len(self.ranges)) - 1
            key_range = self.ranges[index]
            group_index = (
                group_offsets[index]
                + key_range.groups * (position - self.edges[index]) // key_range.size
            )
            first = max(bisect_right(group_offsets, group_index - NEARBY_GROUPS) - 1, 0)
            nearby_ranges.update(
                self.ranges[
                    first : bisect_right(group_offsets, group_index + NEARBY_GROUPS)
                ]
            )
        return {r for r in nearby_ranges if r.groups > 1}

    def even_plan(self, capacity: int, num_shards: int) -> ShardPlan:
        """Build a balanced plan within a feasible `capacity`.

        Greedy cuts leave all the spare capacity in the last shards, whereas these cuts spread it evenly.
        """
        edges = [0, *accumulate(min(r.size, max(capacity, 1)) for r in self.ranges)]
        num_ranges = len(self.ranges)
        # earliest[n] is the lowest range index from which n shards can still cover all remaining ranges.
        earliest = [num_ranges]
        for _ in range(num_shards - 1):
            earliest.append(bisect_left(edges, edges[earliest[-1]] - max(capacity, 1)))
        starts = [0]
        for remaining in range(num_shards - 1, 0, -1):
            position = edges[starts[-1]]
            target = position + (edges[-1] - position) // (remaining + 1)
            upper = bisect_left(edges, target)
            nearest = upper - (
                upper > 0 and target - edges[upper - 1] < edges[upper] - target
            )
            latest = min(
                bisect_right(edges, position + capacity) - 1, num_ranges - remaining
            )
            starts.append(
                min(
                    max(min(nearest, latest), earliest[remaining], starts[-1] + 1),
                    num_ranges,
                )
            )
        sizes = [
            self.edges[end] - self.edges[start]
            for start, end in zip(starts, [*starts[1:], num_ranges])
        ]
        return ShardPlan(
            [
                self.ranges[start].first_key
                for start in starts[1:]
                if start < num_ranges
            ],
            max(sizes),
        )


def _split_ranges(groups: DataFrame, ranges: set[KeyRange]) -> list[KeyRange]:
    prefixes_by_shift = defaultdict(list)
    for key_range in ranges:
        prefixes_by_shift[key_range.shift].append(f"{key_range.prefix}L")
    when_clauses = (
        f"WHEN shiftright(key, {shift}) IN ({', '.join(prefixes)}) THEN {shift - SPLIT_BITS}"
        for shift, prefixes in prefixes_by_shift.items()
    )
    return _totals(groups, f"CASE {' '.join(when_clauses)} END")


def _totals(groups: DataFrame, shift: str) -> list[KeyRange]:
    """Aggregate groups into key ranges using the SQL expression `shift`, skipping groups for which it is null."""
    by_range = (
        groups.withColumn("shift", expr(shift))
        .dropna()
        .groupBy(expr("shiftright(key, shift)"), "shift")
    )
    return [KeyRange(*row) for row in by_range.agg(count("*"), F.sum("size")).collect()]


def _find_shard(key: Column, cuts: Sequence[int], first: int = 0) -> Column:
    """Build a binary search expression that returns `first` plus the number of sorted `cuts` at or below `key`."""
    if not cuts:
        return lit(first)
    middle = len(cuts) // 2
    below = _find_shard(key, cuts[:middle], first)
    above = _find_shard(key, cuts[middle + 1 :], first + middle + 1)
    return when(key < cuts[middle], below).otherwise(above)
