"""Window functions over skewed groups that may be too large for one task.

A regular window sends each group to a single task. Here a hot group is split into contiguous chunks
at sampled range boundaries, the window runs within each chunk, and a one-row summary per chunk
carries values across the boundaries. Without hot keys the plan is just the regular window.

    groups = OrderedGroups.of(steps, ["complaint_id"], ["created_at", "id"])
    groups.with_columns(previous=previous_row("status"), step_no=running_count()).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    from_json,
    get,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from casemart.operators.skew import SAMPLE_SEED, HotKeys, find_hot_keys
from casemart.runtime import materialize

CHUNK_COLUMN = "_piece"
SAMPLED_ROWS_PER_CHUNK = 16
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class OrderedFunction:
    """A window function that can be computed chunk by chunk.

    `within` computes a row's value within its chunk. `summary` aggregates a chunk to one value.
    `carry` derives a carry-over value from the other chunks' summaries, and `combine` merges it
    with each chunk-local value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce
    direction: Callable[[str], Column] = asc


def previous_row(*columns: str) -> OrderedFunction:
    """Return the previous row's `columns` as a struct, or null for a group's first row."""
    return _adjacent_row(struct(*columns), lag, max_by)


def next_row(*columns: str) -> OrderedFunction:
    """Return the next row's `columns` as a struct, or null for a group's last row."""
    return _adjacent_row(struct(*columns), lead, min_by)


def last_known(value: Column) -> OrderedFunction:
    """Forward-fill with the nearest non-null `value` at or before each row."""
    return _nearest_non_null(value, asc, max_by)


def next_known(value: Column) -> OrderedFunction:
    """Backward-fill with the nearest non-null `value` at or after each row."""
    return _nearest_non_null(value, desc, min_by)


def running_count(condition: Column | None = None) -> OrderedFunction:
    """Count rows matching `condition` (all by default), up to and including the current row."""
    count = count_if(lit(True) if condition is None else condition)
    return OrderedFunction(
        within=lambda window: count.over(_running_frame(window)),
        summary=count,
        carry=lambda summary_col, window: F.sum(summary_col).over(
            _preceding_frame(window)
        ),
        combine=lambda local_count, offset: local_count + zeroifnull(offset),
    )


def _adjacent_row(
    row: Column, offset_fn: Callable, boundary_agg: Callable
) -> OrderedFunction:
    return OrderedFunction(
        within=lambda window: offset_fn(row).over(window),
        summary=boundary_agg(row, "_order"),
        carry=lambda summary_col, window: offset_fn(summary_col).over(window),
    )


def _nearest_non_null(
    value: Column, direction: Callable, boundary_agg: Callable
) -> OrderedFunction:
    return OrderedFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=boundary_agg(value, when(value.isNotNull(), col("_order"))),
        carry=lambda summary_col, window: last(summary_col, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        direction=direction,
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group.

    `pieces` holds the rows plus `CHUNK_COLUMN`, which is non-decreasing in each group's sort order.
    """

    pieces: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> "OrderedGroups":
        """Group `df`. Pass `hot` if the hot keys are known or cheaper to sample elsewhere."""
        hot = find_hot_keys(df, *keys) if hot is None else hot
        chunked_df = (
            _split_hot_groups(df, keys, order, hot)
            if hot
            else df.withColumn(CHUNK_COLUMN, lit(0))
        )
        return cls(chunked_df, tuple(keys), tuple(order), hot)

    @property
    def rows(self) -> DataFrame:
        return self.pieces.drop(CHUNK_COLUMN)

    def with_columns(self, **functions: OrderedFunction) -> "OrderedGroups":
        """Add window columns. Chained calls can reference them without reshuffling the rows."""
        chunk_window = Window.partitionBy(
            *self.keys, *([CHUNK_COLUMN] if self.hot else [])
        )
        local_columns = {
            name: function.within(
                chunk_window.orderBy(*map(function.direction, self.order))
            )
            for name, function in functions.items()
        }
        chunked_df = self.pieces.withColumns(local_columns)
        return replace(
            self, pieces=self._stitch(chunked_df, functions) if self.hot else chunked_df
        )

    def _stitch(
        self, chunked_df: DataFrame, functions: dict[str, OrderedFunction]
    ) -> DataFrame:
        summary_df = (
            self.pieces.filter(self.hot.contains(*self.keys))
            .withColumn("_order", struct(*self.order))
            .groupBy(CHUNK_COLUMN, *self.keys)
            .agg(
                *(function.summary.alias(name) for name, function in functions.items())
            )
        )
        group_window = Window.partitionBy(*self.keys)
        carry_columns = (
            function.carry(
                name, group_window.orderBy(function.direction(CHUNK_COLUMN))
            ).alias(name)
            for name, function in functions.items()
        )
        # A struct join key compares its fields null-safely, so groups with a null key match too.
        join_key = struct(*self.keys, CHUNK_COLUMN)
        carry_df = summary_df.select(
            join_key.alias("_into"), struct(*carry_columns).alias("_carried")
        )
        combined_columns = {
            name: function.combine(col(name), col("_carried")[name])
            for name, function in functions.items()
        }
        # Materialize the summaries so the input appears only once in the plan and Spark broadcasts
        # them only if their measured size allows. A shuffle join on the chunk key is also balanced.
        joined_df = chunked_df.join(
            materialize(carry_df), join_key == col("_into"), "left"
        )
        return joined_df.withColumns(combined_columns).drop("_into", "_carried")


def _split_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Add `CHUNK_COLUMN`: the number of boundaries at or before the row, or 0 for non-hot keys.

    The boundaries are sampled once and embedded in the plan as a literal, so every branch of the
    plan and every retried task splits the rows in the same way.
    """
    sort_key = struct(xxhash64(*keys).alias("_key_hash"), *order)
    hot_sort_keys = df.filter(hot.contains(*keys)).select(sort_key.alias("at"))
    sample_df = hot_sort_keys.sample(
        min(1.0, SAMPLED_ROWS_PER_CHUNK / hot.piece_rows), SAMPLE_SEED
    )
    spacing = min(SAMPLED_ROWS_PER_CHUNK, hot.piece_rows)
    sampled_bounds = F.filter(
        sort_array(collect_list("at")), lambda _, index: index % spacing == 0
    )
    bounds_json, num_bounds = sample_df.agg(
        to_json(sampled_bounds, _MICROSECOND_TIMESTAMP_OPTIONS), size(sampled_bounds)
    ).first()
    bounds = from_json(
        lit(bounds_json),
        ArrayType(sample_df.schema["at"].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )

    # The binary search is one lambda, because the optimizer expands unrolled steps exponentially.
    def advance_search(offset: Column, stride: Column) -> Column:
        is_bound_reached = get(bounds, offset + stride - 1) <= col("_position")
        return when(is_bound_reached, offset + stride).otherwise(offset)

    strides = lit([2**bit for bit in reversed(range(max(num_bounds, 1).bit_length()))])
    chunk_id = when(isnull("_position"), 0).otherwise(
        aggregate(strides, lit(0), advance_search)
    )
    positioned_df = df.withColumn("_position", when(hot.contains(*keys), sort_key))
    return positioned_df.withColumn(CHUNK_COLUMN, chunk_id).drop("_position")
