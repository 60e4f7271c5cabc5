"""Exact window functions over skewed keys that have too many rows for one task.

A window partitioned by device sends all of a device's rows to a single task, and one device can produce a third
of all readings. `Sequences` range-partitions a long sequence into consecutive slices, evaluates the window on each
slice in parallel, and then corrects the few rows or totals that depend on a neighbouring slice. The cut points
affect only how the work is distributed, never the result. More rows mean more tasks, not larger ones.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rand,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from fleetlake.operators.parsing import with_pushdown_barrier
from fleetlake.settings import SLICE_ROWS, TASK_ROWS
from fleetlake.storage import materialize_small

# Upper bound on the number of cut points; beyond it, slices grow instead. Only the cut points, hot-key hashes and
# per-slice carry-over values are broadcast here, so broadcast sizes stay bounded as the data grows.
MAX_CUTS = 250_000

_MIN_CUTS = 4
_SLICE = "_slice"


@dataclass(frozen=True)
class _SliceLayout:
    """A plan for partitioning rows across tasks.

    `cuts` holds the sorted cut points (slice start positions) of each long sequence. `crowds` holds the hashes of
    hot keys, the (key, order) values with enough duplicates to fill a slice, or is None if there are none.
    """

    cuts: DataFrame
    most_cuts: int
    crowds: DataFrame | None
    tasks: int


def _sample_slice_layout(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> _SliceLayout:
    """Build a slice layout from one random sample, using each sampled row as a cut point.

    This takes one scan and adapts to any distribution of times or values. A key with only a few cut points is short
    and is not split. A (key, order) value that is sampled repeatedly is treated as a hot key.
    """
    spark = df.sparkSession
    sample_rate = min(_MIN_CUTS / SLICE_ROWS.get(spark), 1.0)
    sample_df = materialize_small(
        df.select(*key, *order, rand(seed=0).alias("_lot"))
        .filter(col("_lot") < sample_rate)
        .groupBy(
            *key, struct(*order).alias("_cut"), xxhash64(*key, *order).alias("_hash")
        )
        .agg(F.min("_lot").alias("_lot"), F.count("*").alias("_draws"))
        .orderBy("_lot")
        .limit(MAX_CUTS)
    )
    cuts_df = materialize_small(
        sample_df.groupBy(*key)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        .filter(array_size("_cuts") >= _MIN_CUTS)
    )
    rand_values = [rand_value for (rand_value,) in sample_df.select("_lot").collect()]
    estimated_rows = len(rand_values) / (
        max(rand_values) if len(rand_values) == MAX_CUTS else sample_rate
    )
    hot_keys_df = sample_df.filter(col("_draws") >= _MIN_CUTS).select("_hash")
    return _SliceLayout(
        cuts=cuts_df,
        most_cuts=max(
            (count for (count,) in cuts_df.select(array_size("_cuts")).collect()),
            default=0,
        ),
        crowds=None if hot_keys_df.isEmpty() else hot_keys_df,
        tasks=math.ceil(estimated_rows / TASK_ROWS.get(spark)),
    )


def _with_slice_ids(
    df: DataFrame, key: Sequence[str], order: Sequence[str], layout: _SliceLayout
) -> DataFrame:
    """Add each row's zero-based slice ID, in sequence order. The ID is null for a key that isn't split."""
    if not layout.most_cuts:
        return df.withColumn(_SLICE, lit(None).cast("int"))

    sliced_df = df.join(broadcast(layout.cuts), list(key), "left")
    sliced_df = sliced_df.withColumns({"_position": struct(*order), _SLICE: lit(0)})
    # Binary search for the number of cut points at or before the row, unrolled so that it stays in codegen.
    for bit in reversed(range(layout.most_cuts.bit_length())):
        candidate_id = col(_SLICE) + 2**bit
        is_reached = try_element_at("_cuts", candidate_id) <= col("_position")
        sliced_df = sliced_df.withColumn(
            _SLICE, when(is_reached, candidate_id).otherwise(col(_SLICE))
        )
    slice_id = when(col("_cuts").isNotNull(), col(_SLICE))
    return with_pushdown_barrier(sliced_df, _SLICE, slice_id).drop("_cuts", "_position")


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_or_null(column: str) -> Column:
    """Aggregate to the last value of an ascending column in which only the last value can be null."""
    return when(F.count(column) == F.count("*"), F.max(column))


class Sequences:
    """Rows partitioned by the `key` columns and sorted by the `order` columns, none of which may be null.

    Rows that match on all of these columns must be deduplicated by passing `merge`, the aggregates that produce the
    remaining columns. A `copies` column then holds the number of rows merged. Heavily duplicated rows are aggregated
    before the shuffle to avoid skew. All others are aggregated after it, where each task holds only its own groups.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        merge: Sequence[Column] | None = None,
    ) -> None:
        self._key = list(key)
        self._order = list(order)
        self._slice_key = [*key, _SLICE]
        self._layout = _sample_slice_layout(df, key, order)
        # Slice before merging so that the boundary corrections, which need only the split keys, re-aggregate only those.
        sliced_df = _with_slice_ids(df, key, order, self._layout)
        self._sliced = (
            self._spread(sliced_df)
            if merge is None
            else self._spread_merged(sliced_df, merge)
        )
        self._columns = [name for name in self._sliced.columns if name != _SLICE]
        self._whole_slice = Window.partitionBy(*self._slice_key)
        self._within_slice = self._whole_slice.orderBy(*order)
        self._across_slices = Window.partitionBy(*key).orderBy(_SLICE)

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns whose frames span at most `before` preceding and `after` following rows.

        Rows whose frame crosses a slice boundary are recomputed in a second window, which contains only the rows
        near the start and end of each slice.
        """
        windowed_df = self._sliced.withColumns(
            {
                "_place": row_number().over(self._within_slice),
                "_size": F.count("*").over(self._whole_slice),
                **build_columns(self._within_slice),
            }
        )
        from_start = col("_place")
        from_end = col("_size") - col("_place") + 1
        is_split = col(_SLICE).isNotNull()
        crosses_boundary = is_split & ((from_start <= before) | (from_end <= after))
        boundary_df = windowed_df.filter(
            is_split & (least(from_start, from_end) <= before + after)
        )
        recomputed_df = boundary_df.withColumns(
            build_columns(Window.partitionBy(*self._key).orderBy(*self._order))
        )
        return (
            windowed_df.filter(~crosses_boundary)
            .unionByName(recomputed_df.filter(crosses_boundary))
            .drop(_SLICE, "_place", "_size")
        )

    def with_running_sum(self, weight: Column, name: str, total_name: str) -> DataFrame:
        """Add the running sum of `weight`, including the current row, and its total over the whole sequence."""
        carryover_df = self._per_slice(
            self._sliced, F.sum(weight).alias("_sum")
        ).select(
            *self._slice_key,
            F.sum("_sum")
            .over(_before_current_row(self._across_slices))
            .alias("_earlier"),
            F.sum("_sum").over(Window.partitionBy(*self._key)).alias("_total"),
        )
        return self._carry_into(self._sliced, carryover_df).select(
            *self._columns,
            (
                F.sum(weight).over(_through_current_row(self._within_slice))
                + coalesce("_earlier", lit(0))
            ).alias(name),
            coalesce("_total", F.sum(weight).over(self._whole_slice)).alias(total_name),
        )

    def with_running_max(self, value: Column, name: str) -> DataFrame:
        """Add the running maximum of `value`, including the current row and ignoring nulls."""
        carryover_df = self._per_slice(self._sliced, F.max(value).alias("_max")).select(
            *self._slice_key,
            F.max("_max")
            .over(_before_current_row(self._across_slices))
            .alias("_earlier"),
        )
        running_max = greatest(
            F.max(value).over(_through_current_row(self._within_slice)), col("_earlier")
        )
        return self._carry_into(self._sliced, carryover_df).select(
            *self._columns, running_max.alias(name)
        )

    def runs(
        self, label: str, *, lowest: Sequence[str] = (), min_length: int = 1
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same non-null `label` (gaps and islands).

        Each run has its key, a one-based `run_no`, its label, its `length`, and the minimum of each column in
        `lowest`. `first`, `last` and `next` hold the leading order column of its first row, its last row and
        the row after it.
        """
        partial_runs = self._pieces_of_runs(label, lowest)
        local_run_no = col("_piece")
        slice_window = self._across_slices
        slice_stats = self._per_slice(
            partial_runs,
            F.max(local_run_no).alias("_pieces"),
            min_by(label, local_run_no).alias("_first_label"),
            max_by(label, local_run_no).alias("_last_label"),
            F.min("first").alias("_first"),
        ).withColumn(
            "_joins",
            col("_first_label")
            .eqNullSafe(lag("_last_label").over(slice_window))
            .cast("long"),
        )
        prior_partial_count = coalesce(
            F.sum("_pieces").over(_before_current_row(slice_window)), lit(0)
        )
        carryover_df = slice_stats.select(
            *self._slice_key,
            (
                prior_partial_count
                - F.sum("_joins").over(_through_current_row(slice_window))
            ).alias("_earlier_runs"),
            lead("_first").over(slice_window).alias("_next"),
        )
        touches_boundary = col(_SLICE).isNotNull() & (
            (local_run_no == 1) | col("next").isNull()
        )
        return (
            self._carry_into(
                partial_runs.filter((col("length") >= min_length) | touches_boundary),
                carryover_df,
            )
            .withColumns(
                {
                    "run_no": local_run_no + coalesce("_earlier_runs", lit(0)),
                    "next": coalesce("next", "_next"),
                }
            )
            .groupBy(*self._key, "run_no", label)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                _last_or_null("next").alias("next"),
                F.sum("length").alias("length"),
                *(F.min(name).alias(name) for name in lowest),
            )
            .filter(col("length") >= min_length)
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition the slices into tasks of about `TASK_ROWS` rows. For smaller inputs, Spark picks the count.

        Spark sizes tasks by compressed bytes, and readings take many times that space once they are sorted and grouped.
        """
        partition_cols = self._slice_key if self._layout.most_cuts else self._key
        if self._layout.tasks <= 1:
            return df.repartition(*partition_cols)
        return df.repartition(
            max(self._layout.tasks, df.sparkSession.sparkContext.defaultParallelism),
            *partition_cols,
        )

    def _spread_merged(self, df: DataFrame, merge: Sequence[Column]) -> DataFrame:
        def merge_duplicates(subset_df: DataFrame) -> DataFrame:
            return subset_df.groupBy(*self._slice_key, *self._order).agg(
                F.count("*").alias("copies"), *merge
            )

        if self._layout.crowds is None:
            return merge_duplicates(self._spread(df))
        hot_keys_df = broadcast(self._layout.crowds)
        is_hot = xxhash64(*self._key, *self._order) == col("_hash")
        hot_df, regular_df = (
            df.join(hot_keys_df, is_hot, how) for how in ("left_semi", "left_anti")
        )
        return self._spread(
            merge_duplicates(hot_df).unionByName(
                merge_duplicates(self._spread(regular_df))
            )
        )

    def _pieces_of_runs(self, label: str, lowest: Sequence[str]) -> DataFrame:
        """Return the partial runs within each slice, numbered from 1 in `_piece`."""
        order_col = self._order[0]
        is_run_start = ~col(label).eqNullSafe(lag(label).over(self._within_slice))
        return (
            self._sliced.withColumns(
                {
                    "_starts": is_run_start.cast("long"),
                    "next": lead(order_col).over(self._within_slice),
                }
            )
            .withColumn(
                "_piece",
                F.sum("_starts").over(_through_current_row(self._within_slice)),
            )
            .groupBy(*self._slice_key, "_piece", label)
            .agg(
                F.min(order_col).alias("first"),
                F.max(order_col).alias("last"),
                _last_or_null("next").alias("next"),
                F.count("*").alias("length"),
                *(F.min(name).alias(name) for name in lowest),
            )
        )

    def _per_slice(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per slice of each split key, giving at most `2 * MAX_CUTS` rows."""
        return (
            df.filter(col(_SLICE).isNotNull())
            .groupBy(*self._slice_key)
            .agg(*aggregates)
        )

    def _carry_into(self, df: DataFrame, carryover_df: DataFrame) -> DataFrame:
        return df.join(broadcast(carryover_df), self._slice_key, "left")


def values_at_ranks(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    ranks: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Compute exact order statistics per key: the row count `size` and the values at the named ranks.

    `ranks` maps the size to one-based positions in ascending order. Equal values are aggregated into counts before
    sorting and, unlike with Spark's `percentile`, no task ever holds all the values of a key.
    """
    ranked_df = Sequences(df, key, [value], merge=[]).with_running_sum(
        col("copies"), "_last_rank", "size"
    )
    rank_aggregates = (
        F.min(when(col("_last_rank") >= rank, col(value))).alias(name)
        for name, rank in ranks(col("size")).items()
    )
    return ranked_df.groupBy(*key, "size").agg(*rank_aggregates)


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    *,
    probe_id: str,
    key: str,
    moment: str,
    payload: str,
    within: int,
) -> DataFrame:
    """As-of join each probe to its `match`, the latest strictly earlier event with the same key.

    `moment` and the unique `probe_id` are integer columns. `match` is a struct of the event's `moment` and
    `payload`, with ties broken by the greatest payload; it is null if no event falls in the `within` tolerance. The
    two sides are unioned into one sequence instead of being joined, so the work is linear however dense they are.
    """
    probe_rows = probes.select(
        key, moment, lit(False).alias("_is_event"), col(probe_id)
    )
    event_rows = events.select(
        key, moment, lit(True).alias("_is_event"), lit(0).alias(probe_id), payload
    )
    combined_df = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    sequences = Sequences(
        combined_df,
        [key],
        [moment, "_is_event", probe_id],
        merge=[F.max(payload).alias(payload)],
    )
    matched_df = sequences.with_running_max(
        when(col("_is_event"), struct(moment, payload)), "match"
    )
    in_tolerance = col(moment) - col("match")[moment] <= within
    return matched_df.filter(~col("_is_event")).select(
        probe_id, key, moment, when(in_tolerance, col("match")).alias("match")
    )
