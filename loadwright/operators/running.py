"""Running aggregates over ordered groups of any size.

A window partitioned by a key sorts each group in one task. To handle skew, large groups are
range-partitioned on (group, order) into ranges of roughly equal size. The window is evaluated
within each range, then combined with the totals carried over from the group's other ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from loadwright.functions.rows import any_of, quoted_col, columns
from loadwright.operators.joins import lookup_join
from loadwright.scratch import materialize
from loadwright.session import LARGE_GROUP_ROWS, get_size_limit

_RANGE_COLUMN = "_range"
_UNSPLIT_RANGE = -1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding or following rows in each row's group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    after: bool
    default: int | None = None


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, after=False, default=0)


def sum_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, after=True, default=0)


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, after=False)


def max_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, after=True)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, after=True)


def _window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], after: bool
) -> WindowSpec:
    # Reverse the sort to aggregate following rows; Spark's unbounded following frames are quadratic.
    sort_keys = [key.desc() if after else key.asc() for key in columns(order_by)]
    window = Window.partitionBy(*columns(partition_by)).orderBy(*sort_keys)
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Ordered:
    """A DataFrame split into ranges for computing running aggregates."""

    ranged: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    n_ranges: int

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "Ordered":
        """Group `df` on `group_by` and order each group on `order_by`, which should have no ties.

        Groups are counted first, and only the large ones are split. `df` is read several times.
        """
        max_group_rows = get_size_limit(df.sparkSession, LARGE_GROUP_ROWS)
        group_sizes_df = df.groupBy(*columns(group_by)).agg(count("*").alias("_size"))
        large_groups = materialize(
            group_sizes_df.where(col("_size") > max_group_rows).drop("_size")
        )
        unsplit_df = df.withColumn(_RANGE_COLUMN, lit(_UNSPLIT_RANGE))
        if not large_groups.count:
            return cls(unsplit_df, tuple(group_by), tuple(order_by), n_ranges=0)
        split = cls.of_large_groups(
            lookup_join(df, large_groups.rows, group_by, "left_semi"),
            group_by,
            order_by,
        )
        return replace(
            split,
            ranged=split.ranged.union(
                lookup_join(unsplit_df, large_groups.rows, group_by, "left_anti")
            ),
        )

    @classmethod
    def of_large_groups(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "Ordered":
        """Like `of`, but range-partition every group without counting. Use when there are few groups.

        Range boundaries are sampled, so the result is materialized to keep them stable across reads.
        """
        partitioned_df = df.repartitionByRange(*columns([*group_by, *order_by]))
        materialized = materialize(
            partitioned_df.withColumn(_RANGE_COLUMN, spark_partition_id()),
            last=F.max(_RANGE_COLUMN),
        )
        return cls(
            materialized.rows,
            tuple(group_by),
            tuple(order_by),
            (materialized.metrics["last"] or 0) + 1,
        )

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE_COLUMN)

    def where(self, condition: Column) -> "Ordered":
        """Filter rows, preserving the ordering for further aggregates."""
        return replace(self, ranged=self.ranged.where(condition))

    def running(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add a column for each running aggregate, excluding the current row from its window."""
        partition_keys = [*self.by, _RANGE_COLUMN]
        df = self.ranged
        window_exprs = {
            name: spec.aggregate(spec.value).over(
                _window_spec(partition_keys, self.order, spec.after)
            )
            for name, spec in aggregates.items()
        }
        df = df.withColumns(window_exprs)
        if self.n_ranges > 1:
            carry_columns = {name: f"_carried_{name}" for name in aggregates}
            # Safe to broadcast: only groups spanning ranges carry over, at most two rows per boundary.
            df = lookup_join(
                df, broadcast(self._carry(aggregates, carry_columns)), partition_keys
            )
            combined_exprs = {
                name: spec.combine(quoted_col(name), quoted_col(carry_columns[name]))
                for name, spec in aggregates.items()
            }
            df = df.withColumns(combined_exprs).drop(*carry_columns.values())
        default_exprs = {
            name: coalesce(quoted_col(name), lit(spec.default))
            for name, spec in aggregates.items()
            if spec.default is not None
        }
        return replace(self, ranged=df.withColumns(default_exprs))

    def _carry(
        self, aggregates: dict[str, RunningAggregate], carry_columns: dict[str, str]
    ) -> DataFrame:
        """Compute the totals carried into each range of a group from its other ranges."""
        split_df = self.ranged.where(col(_RANGE_COLUMN) != _UNSPLIT_RANGE)
        range_totals_df = split_df.groupBy(*columns([*self.by, _RANGE_COLUMN])).agg(
            *[
                spec.aggregate(spec.value).alias(carry_columns[name])
                for name, spec in aggregates.items()
            ]
        )
        carry_exprs = {
            carry_columns[name]: spec.aggregate(quoted_col(carry_columns[name])).over(
                _window_spec(self.by, [_RANGE_COLUMN], spec.after)
            )
            for name, spec in aggregates.items()
        }
        has_carry = any_of(value.isNotNull() for value in columns(carry_exprs))
        return range_totals_df.withColumns(carry_exprs).where(has_carry)
