"""Window functions for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from route_adherence.sizing import (
    PIECES_PER_TASK,
    fits_broadcast,
    shuffle_partitions,
    target_rows_per_task,
)
from route_adherence.sources.scratch import materialize, materialize_with_count

Order = Sequence[Column | str]


class OrderedGroups:
    """Builder for row numbers, running sums and lag/lead values within ordered groups.

    A standard window sends each group to one task, so it is used only when no group exceeds the
    target rows per task. Otherwise the rows are range-partitioned into slices, the window runs
    within each slice, and offsets and boundary values are carried across slices through a summary
    with one row per group and slice.

    ``order`` is ascending, with nulls first; negate a numeric column to sort descending. Calls can
    be chained, and ``rows`` returns the result.

    The input is materialized for the skew check, unless ``no_larger_than`` provides a DataFrame that
    is cheap to scan and has at least as many rows in every group. ``distinct`` deduplicates first,
    reusing the window's shuffle unless a group is hot. If the groups are known to be few and large,
    set ``slices`` to skip the check and use that many range partitions.
    """

    def __init__(
        self,
        df: DataFrame,
        group: Sequence[str],
        order: Order,
        *,
        no_larger_than: DataFrame | None = None,
        distinct: bool = False,
        slices: int | None = None,
    ) -> None:
        spark = df.sparkSession
        if slices:
            df, self._sliced = materialize(df), True
        elif no_larger_than is None:
            df, row_count = materialize_with_count(df)
            self._sliced = row_count > target_rows_per_task(
                spark, row_count
            ) and _has_hot_group(df, group)
        else:
            self._sliced = _has_hot_group(no_larger_than, group)
        if distinct:
            df = (
                df if self._sliced or not group else df.repartition(*group)
            ).distinct()
        if self._sliced:
            # Range boundaries are resampled for each job, so materialize to keep the slices stable.
            partitioned = df.repartitionByRange(
                slices or shuffle_partitions(spark) * PIECES_PER_TASK, *group, *order
            )
            df = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        self._frame = df
        self._group = list(group)
        self._order = list(order)
        self._within = Window.partitionBy(
            *group, *(["_slice"] if self._sliced else [])
        ).orderBy(*order)
        self._columns: dict[str, Column] = {}
        self._summaries: list[Column] = []
        self._carries: dict[str, Column] = {}

    def position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within the group, as a long."""
        offset = self._carry(
            count("*"),
            lambda sizes, slices: F.sum(sizes).over(_preceding_rows_window(slices)),
        )
        return self._add(
            name,
            F.row_number().over(self._within).cast("long") + coalesce(offset, lit(0)),
        )

    def running_sum(self, name: str, value: Column | str) -> OrderedGroups:
        """Add the cumulative sum of a non-null value, including the current row."""
        offset = self._carry(
            F.sum(value),
            lambda sums, slices: F.sum(sums).over(_preceding_rows_window(slices)),
        )
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._add(
            name, F.sum(value).over(running_window) + coalesce(offset, lit(0))
        )

    def total(self, name: str, value: Column | str) -> OrderedGroups:
        """Add the sum of a value over the whole group."""
        group_total = self._carry(
            F.sum(value),
            lambda sums, slices: F.sum(sums).over(_unbounded_window(slices)),
        )
        return self._add(
            name,
            coalesce(group_total, F.sum(value).over(_unbounded_window(self._within))),
        )

    def previous(self, name: str, *values: str) -> OrderedGroups:
        """Add a struct of the previous row's values; null on a group's first row."""
        return self._neighbour(name, struct(*values), lag, max_by)

    def following(self, name: str, *values: str) -> OrderedGroups:
        """Add a struct of the next row's values; null on a group's last row."""
        return self._neighbour(name, struct(*values), lead, min_by)

    def rows(self) -> DataFrame:
        """Return the DataFrame with the requested columns added."""
        if not self._sliced:
            return self._frame.withColumns(self._columns)
        join_key = struct(*self._group, "_slice").alias("_part")
        slice_count = count("*").over(Window.partitionBy(*self._group))
        summary = self._frame.groupBy(*self._group, "_slice").agg(*self._summaries)
        # Only the first and last groups in a slice can span multiple slices, so at most two
        # rows per slice are broadcast.
        carry_values = (
            summary.withColumns({**self._carries, "_slices": slice_count})
            .filter("_slices > 1")
            .select(join_key, *self._carries)
        )
        joined = self._frame.select("*", join_key).join(
            broadcast(carry_values), "_part", "left"
        )
        return joined.withColumns(self._columns).drop("_part", "_slice", *self._carries)

    def _neighbour(
        self, name: str, row: Column, shift_fn: Callable, boundary_fn: Callable
    ) -> OrderedGroups:
        boundary_row = boundary_fn(row, struct(*self._order))
        adjacent_row = self._carry(
            boundary_row, lambda boundaries, slices: shift_fn(boundaries).over(slices)
        )
        return self._add(name, coalesce(shift_fn(row).over(self._within), adjacent_row))

    def _carry(
        self, summary: Column, combine_fn: Callable[[str, WindowSpec], Column]
    ) -> Column:
        """Apply ``combine_fn`` across a group's per-slice summaries; the result is null for an unsliced group."""
        if not self._sliced:
            return lit(None)
        name = f"_carry_{len(self._carries)}"
        self._summaries.append(summary.alias(name))
        self._carries[name] = combine_fn(
            name, Window.partitionBy(*self._group).orderBy("_slice")
        )
        return col(name)

    def _add(self, name: str, column: Column) -> OrderedGroups:
        self._columns[name] = column
        return self


def with_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    name: str = "position",
    *,
    listed_in: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based int row number within each group, regardless of group size.

    ``listed_in`` is a table of all possible group members. If it is small enough to
    broadcast, every group fits in one task and the skew check is skipped.
    """
    if listed_in is not None and fits_broadcast(listed_in):
        return df.withColumn(
            name, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
    numbered = OrderedGroups(df, group, order).position(name).rows()
    return numbered.withColumn(name, col(name).cast("int"))


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Order, limit: int, name: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies limits of up to 1,000 in each input task before the shuffle, so even
    a hot group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= limit)


def first_per_group(df: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group; see ``top_per_group``."""
    return top_per_group(df, group, order, 1, "_place").drop("_place")


def _has_hot_group(df: DataFrame, group: Sequence[str]) -> bool:
    group_sizes = df.groupBy(*group).agg(count("*").alias("_size"))
    max_size, total_rows = group_sizes.agg(F.max("_size"), F.sum("_size")).first()
    return bool(total_rows) and max_size > target_rows_per_task(
        df.sparkSession, total_rows
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
