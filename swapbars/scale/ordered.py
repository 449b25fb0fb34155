"""Skew-resistant running sums, lags and ranks over groups of any size.

A window function sorts each group in one task. Here an oversized group is split into consecutive slices,
the window runs within each slice, and a second window over one summary row per slice supplies the aggregate of
the preceding slices. When no group is oversized, the plan is a plain window. The number of partitions scales
with the row count, so the amount of data that a task sorts does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapbars.functions import aliased_exprs, columns
from swapbars.functions.wide_ints import Limbs
from swapbars.scale.crowding import find_skewed_groups
from swapbars.scale.scratch import stage, stage_and_measure
from swapbars.scale.spreading import repartition_by_hash
from swapbars.session import MAX_TASK_ROWS, MAX_WINDOW_ROWS

_SLICE_COLUMN = "_slice"


class WindowFrame(Enum):
    """Window frame bounds, relative to the current row."""

    BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    SO_FAR = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class AssociativeAggregate:
    """An associative aggregate of the SQL expression ``value``, which can be computed per slice and merged."""

    value: str
    frame: WindowFrame = WindowFrame.SO_FAR

    def over(self, window: str) -> str:
        """Return SQL for the aggregate over ``window``, given as an ``OVER`` clause."""
        raise NotImplementedError

    def merge(self, left: str, right: str) -> str:
        """Return SQL that merges two partial aggregates. ``left`` covers the earlier rows; either may be null."""
        raise NotImplementedError

    def of_slice(self, order: str) -> str:
        """Return SQL for the aggregate in a ``groupBy``, where row order is not guaranteed."""
        return self.over("")


class Sum(AssociativeAggregate):
    """The sum, or 0 for an empty frame."""

    def over(self, window: str) -> str:
        return f"coalesce(sum({self.value}) {window}, 0)"

    def merge(self, left: str, right: str) -> str:
        return f"coalesce({left}, 0) + {right}"


class WideSum(AssociativeAggregate):
    """The exact sum of packed ``Limbs``, or 0 for an empty frame."""

    def over(self, window: str) -> str:
        return Limbs.of(self.value).each(lambda limb: Sum(limb).over(window)).packed()

    def merge(self, left: str, right: str) -> str:
        return (
            Limbs.of(left).each(lambda limb: f"coalesce({limb}, 0)") + Limbs.of(right)
        ).packed()


class Max(AssociativeAggregate):
    """The maximum value."""

    def over(self, window: str) -> str:
        return f"max({self.value}) {window}"

    def merge(self, left: str, right: str) -> str:
        return f"greatest({left}, {right})"


class Min(AssociativeAggregate):
    """The minimum value."""

    def over(self, window: str) -> str:
        return f"min({self.value}) {window}"

    def merge(self, left: str, right: str) -> str:
        return f"least({left}, {right})"


class Last(AssociativeAggregate):
    """The last non-null value. Over ``WindowFrame.BEFORE`` this acts as ``lag``."""

    def over(self, window: str) -> str:
        return f"last({self.value}, true) {window}"

    def merge(self, left: str, right: str) -> str:
        return f"coalesce({right}, {left})"

    def of_slice(self, order: str) -> str:
        return f"max_by({self.value}, if({self.value} IS NULL, NULL, struct({order})))"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by the ``order`` columns within each group.

    Attributes:
        n_to_deal: Approximate number of rows the next ``fold`` must repartition; 0 if unknown or already partitioned.
    """

    data: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool
    n_to_deal: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Stage ``df``, detect skewed groups, and range-partition those into slices by ``order``."""
        max_rows = MAX_WINDOW_ROWS.of(df.sparkSession)
        df, row_count = stage_and_measure(df, "count(*)")
        skew = find_skewed_groups(df, keys, max_rows) if row_count > max_rows else None
        if skew is None:
            return cls(df, keys, order, is_sliced=False, n_to_deal=row_count)
        # Range bounds are sampled, so stage the slices to keep them stable across both reads.
        skewed_df = df.filter(skew.condition).repartitionByRange(
            skew.partitions, *keys, *order
        )
        sliced_df = stage(skewed_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
        unsliced_df = df.filter(f"NOT {skew.condition}")
        return cls(
            sliced_df.unionByName(unsliced_df, allowMissingColumns=True),
            keys,
            order,
            is_sliced=True,
            n_to_deal=row_count,
        )

    @classmethod
    def sliced_by(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], slices: str
    ) -> OrderedGroups:
        """Slice by a SQL expression that increases with ``order`` and bounds slice size, such as a timestamp's day."""
        return cls(
            df.withColumn(_SLICE_COLUMN, F.expr(slices)), keys, order, is_sliced=True
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, without the internal slice column."""
        return self.data.drop(_SLICE_COLUMN)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Filter rows or add columns between two ``fold`` calls, preserving the slices."""
        return replace(self, data=func(self.data))

    def subgroups(
        self, df: DataFrame, extra_keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df``, derived from these rows, by additional keys. Skips skew detection if no group was sliced."""
        keys = [*self.keys, *extra_keys]
        return (
            self.of(df, keys, order)
            if self.is_sliced
            else OrderedGroups(df, keys, order, is_sliced=False)
        )

    def fold(self, **aggregates: AssociativeAggregate) -> OrderedGroups:
        """Add one column per window aggregate."""
        partition_keys = [*self.keys, _SLICE_COLUMN] if self.is_sliced else self.keys
        window_exprs = {
            name: agg.over(_window_sql(partition_keys, self.order, agg.frame))
            for name, agg in aggregates.items()
        }
        windowed_df = self._dealt_by(partition_keys).withColumns(
            columns(**window_exprs)
        )
        if not self.is_sliced:
            return replace(self, data=windowed_df, n_to_deal=0)
        merge_exprs = {
            name: (
                f"coalesce(_{name}, {name})"
                if agg.frame is WindowFrame.WHOLE
                else agg.merge(f"_{name}", name)
            )
            for name, agg in aggregates.items()
        }
        joined_df = windowed_df.join(
            self._carries(aggregates), partition_keys, "left"
        ).withColumns(columns(**merge_exprs))
        return replace(
            self, data=joined_df.drop(*(f"_{name}" for name in aggregates)), n_to_deal=0
        )

    def _dealt_by(self, partition_keys: Sequence[str]) -> DataFrame:
        """Repartition the data if it exceeds the per-task row limit. This replaces the window's own shuffle."""
        needs_repartition = self.n_to_deal > MAX_TASK_ROWS.of(self.data.sparkSession)
        return (
            repartition_by_hash(self.data, self.n_to_deal, *partition_keys)
            if needs_repartition
            else self.data
        )

    def _carries(self, aggregates: dict[str, AssociativeAggregate]) -> DataFrame:
        """Per slice, compute each aggregate as ``_name`` over the preceding slices, or all of them for ``WHOLE``."""
        slice_exprs, cross_slice_exprs = {}, {}
        for name, agg in aggregates.items():
            frame = (
                WindowFrame.WHOLE
                if agg.frame is WindowFrame.WHOLE
                else WindowFrame.BEFORE
            )
            slice_exprs[f"_{name}"] = agg.of_slice(", ".join(self.order))
            cross_slice_exprs[f"_{name}"] = replace(agg, value=f"_{name}").over(
                _window_sql(self.keys, [_SLICE_COLUMN], frame)
            )
        summary_df = (
            self.data.filter(f"{_SLICE_COLUMN} IS NOT NULL")
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*aliased_exprs(**slice_exprs))
        )
        return summary_df.withColumns(columns(**cross_slice_exprs))


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *fields: str
) -> DataFrame:
    """Add ``previous``, a struct of ``fields`` from the preceding row in the group; null for the first row."""
    previous = Last(f"struct({', '.join(fields)})", WindowFrame.BEFORE)
    return OrderedGroups.of(df, keys, order).fold(previous=previous).rows


def with_order_statistics(
    groups: OrderedGroups, value: str, weight: str = "1", **ranks: str
) -> DataFrame:
    """Add exact order statistics to every row of groups that are sorted by ``value``.

    Adds the group size ``n`` and, for each of ``ranks`` (a 1-based SQL expression over ``n``), the value at
    that rank. Each row counts ``weight`` times, so the input may be a histogram.
    """
    ranked = groups.fold(_rank=Sum(weight), n=Sum(weight, WindowFrame.WHOLE))
    rank_aggregates = {
        name: Min(f"if(_rank >= {rank}, {value}, NULL)", WindowFrame.WHOLE)
        for name, rank in ranks.items()
    }
    return ranked.fold(**rank_aggregates).rows.drop("_rank")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``limit`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(f"{rank_column} <= {limit}").withColumn(
        rank_column, F.expr(f"bigint({rank_column})")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``. ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def _window_sql(keys: Sequence[str], order: Sequence[str], frame: WindowFrame) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(order)} {frame.value})"
