"""Row numbers, running aggregates and lag/lead over groups that are too large for one task.

A window function processes each group in a single task, and a ledger is always skewed by a walk-in
account that holds a large share of its rows. These operators range-partition on both the group and
sort keys, which splits a skewed group into consecutive partitions of normal size. Each partition is
processed independently, then combined with a carry value from the others. Carries are derived from
the first and last row of every partition, so the carry table is bounded by the number of partitions
rather than by the data volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ledgerflow.operators.keyed import Keys, Order, names
from ledgerflow.sources.scratch import materialize

_PARTITION_ID = "_slice"
_POSITION = "_position"
# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def numbered(
    df: DataFrame, output_col: str, order: Order = (), after: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from `after + 1` as `output_col`. Return the DataFrame and the last number.

    Without an `order`, rows are numbered in arbitrary order and no shuffle is needed.
    """
    partitioned_df = materialize(_range_partition(df, order))
    offsets = list(accumulate(_get_partition_sizes(partitioned_df), initial=after))
    return (
        partitioned_df.withColumn(
            output_col, _value_for_partition(offsets) + col(_POSITION) + 1
        ).drop(_PARTITION_ID, _POSITION),
        offsets[-1],
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into steps that can be computed per partition and then merged."""

    # Computes the local value from the rows of a single partition.
    within: Callable[[WindowSpec], Column]
    # Computes a partition's outgoing carry from the local value at its final row.
    hand_on: Callable[[Column], Column]
    # Aggregates the carries of the preceding partitions; must ignore nulls.
    gather: Callable[[Column], Column]
    # Merges the incoming carry (null for a group's first partition) and the local value into the result.
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def running_count() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(lit(1))


def running_sum(column: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum up to and including the current row."""
    return _running_measure(
        F.sum, column, lambda carry, local: coalesce(carry + local, local, carry)
    )


def running_min(column: Column | str) -> WindowMeasure:
    """Return a measure for the minimum non-null value up to and including the current row."""
    return _running_measure(F.min, column, least)


def lag_values(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's `columns` as a struct; null for a group's first row."""
    row_struct = struct(*columns)
    return WindowMeasure(
        within=lambda window: lag(row_struct).over(window),
        hand_on=lambda _: row_struct,
        gather=lambda carry: last(carry, ignorenulls=True),
        combine=lambda carry, local: coalesce(local, carry),
    )


def lead_values(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the next row's `columns` as a struct; null for a group's last row."""
    return replace(lag_values(*columns), backwards=True)


def with_window_measures(
    df: DataFrame, group_keys: Keys, order: Order, **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over each group in the given order.

    `order` should be unique within a group, since tied rows cannot be split across tasks.
    """
    group_keys = names(group_keys)
    local_exprs = {
        name: measure.within(
            Window.partitionBy(_PARTITION_ID, *group_keys).orderBy(
                _sort_order(_POSITION, measure)
            )
        )
        for name, measure in measures.items()
    }
    # The windows require a shuffle by partition ID. Hash partitioning would put several ranges in one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = materialize(
        _range_partition(df, [*group_keys, *order])
        .repartitionById(num_partitions, _PARTITION_ID)
        .withColumns(local_exprs)
    )
    partition_sizes = _get_partition_sizes(partitioned_df)
    if len(partition_sizes) == 1:
        return partitioned_df.drop(_PARTITION_ID, _POSITION)
    carries_df = broadcast(
        _compute_partition_carries(
            partitioned_df, partition_sizes, group_keys, measures
        )
    )
    combined_exprs = {
        name: measure.combine(col(f"_gathered.{name}"), col(name)).cast(
            partitioned_df.schema[name].dataType
        )
        for name, measure in measures.items()
    }
    return (
        partitioned_df.join(
            carries_df, struct(_PARTITION_ID, *group_keys) == col("_part"), "left"
        )
        .withColumns(combined_exprs)
        .drop(_PARTITION_ID, _POSITION, "_part", "_gathered")
    )


def _running_measure(
    agg_func: Callable,
    column: Column | str,
    combine: Callable[[Column, Column], Column],
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: agg_func(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        hand_on=lambda local: local,
        gather=agg_func,
        combine=combine,
    )


def _sort_order(col_name: str, measure: WindowMeasure) -> Column:
    return desc(col_name) if measure.backwards else asc(col_name)


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by `order`, if any, and add each row's partition ID and position in the partition.

    Range bounds are sampled, so callers must materialise the result.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return df.withColumns({_PARTITION_ID: spark_partition_id(), _POSITION: position})


def _get_partition_sizes(partitioned_df: DataFrame) -> list[int]:
    sizes = dict(partitioned_df.groupBy(_PARTITION_ID).count().collect())
    return [
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0) + 1)
    ]


def _value_for_partition(values: Sequence[int]) -> Column:
    """Return an expression that indexes `values` by the row's partition ID."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})[{_PARTITION_ID}]")


def _compute_partition_carries(
    partitioned_df: DataFrame,
    partition_sizes: list[int],
    group_keys: list[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute the incoming carries for each partition's first and last group: at most two rows per partition."""
    is_first = col(_POSITION) == 0
    is_last = col(_POSITION) == _value_for_partition(partition_sizes) - 1
    boundary_df = partitioned_df.filter(is_first | is_last)

    def build_carry_expr(name: str, measure: WindowMeasure) -> Column:
        window = Window.partitionBy(*group_keys).orderBy(
            _sort_order(_PARTITION_ID, measure)
        )
        outgoing_carry = when(
            is_first if measure.backwards else is_last, measure.hand_on(col(name))
        )
        return (
            measure.gather(outgoing_carry)
            .over(window.rangeBetween(Window.unboundedPreceding, -1))
            .alias(name)
        )

    return (
        boundary_df.select(
            _PARTITION_ID,
            *group_keys,
            *(build_carry_expr(name, measure) for name, measure in measures.items()),
        )
        .dropDuplicates([_PARTITION_ID, *group_keys])
        .select(
            struct(_PARTITION_ID, *group_keys).alias("_part"),
            struct(*measures).alias("_gathered"),
        )
    )
