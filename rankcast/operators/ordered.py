"""Skew-resistant window operations that stay distributed regardless of group size.

A standard window processes each group in one task. Here, a lightweight count first detects hot
(oversized) groups. Only those groups are range-partitioned into slices of consecutive rows. The
window runs within each slice, and a summary table with one row per slice carries state across
slice boundaries. Results are identical to those of a standard window.

An ``order`` lists column names or SQL expressions, sorted ascending with nulls last. Null is a
valid group key. The input is read more than once, so materialize it first if it is expensive.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rankcast.operators.joins import join_null_safe, stack
from rankcast.sources.workspace import materialize

HOT_GROUP_ROWS = "spark.rankcast.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 25_000
# Above this many hot groups, slice the whole table instead of filtering for them.
MAX_LISTED_GROUPS = 1_000

_HASH = "_hash"
_SLICE = "_slice"
_CARRY = "_carry"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing

# Maps grouping keys to a predicate matching rows in hot groups, or None if there are none.
HotGroups = Mapping[tuple[str, ...], Column | None]


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 0
) -> NumberedRows:
    """Assign consecutive global row numbers, collecting only one summary row per partition."""
    id_cols = {_SLICE: F.spark_partition_id(), name: F.monotonically_increasing_id()}
    indexed = materialize(rows.orderBy(*_ascending(order)).withColumns(id_cols))
    slice_stats = sorted(
        indexed.groupBy(_SLICE).agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][_SLICE] + 1 if slice_stats else 1)
    total = 0
    for slice_id, first_id, size in slice_stats:
        offsets[slice_id] = start + total - first_id
        total += size
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), _SLICE)
    return NumberedRows(
        indexed.withColumn(name, F.col(name) + offset).drop(_SLICE), total
    )


def with_run_offsets(
    runs: DataFrame, order: Sequence[str], length: str, name: str, start: int = 0
) -> DataFrame:
    """Add each run's starting offset: ``start`` plus the sum of ``length`` over preceding rows."""
    indexed = number_rows(runs, order, "_index").rows
    indexed = indexed.withColumn(
        _SLICE, F.expr(f"int(_index div {_get_hot_group_threshold(runs)})")
    )
    totals = sorted(indexed.groupBy(_SLICE).agg(F.sum(length)).collect())
    offsets = list(accumulate((total for _, total in totals), initial=start))
    slice_offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), _SLICE)
    running_window = Window.partitionBy(_SLICE).orderBy("_index").rowsBetween(_START, 0)
    run_offset = slice_offset + F.sum(length).over(running_window) - F.col(length)
    return indexed.withColumn(name, run_offset).drop("_index", _SLICE)


def last_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_col: str = "age",
) -> DataFrame:
    """Return the last ``n`` rows of each group, with ``rank_col`` 1 for the final row.

    Spark limits each group to ``n`` rows before the shuffle, so hot groups need no slicing.
    """
    newest_first = Window.partitionBy(*keys).orderBy(
        *(F.expr(e).desc_nulls_first() for e in order)
    )
    return rows.withColumn(rank_col, F.row_number().over(newest_first)).filter(
        f"{rank_col} <= {n}"
    )


def find_hot_groups(rows: DataFrame, *groupings: Sequence[str]) -> HotGroups:
    """Detect hot groups for several groupings in one pass, for reuse as ``hot_groups``."""
    group_hashes = [F.xxhash64(*keys) for keys in groupings]
    counts = (
        rows.select(F.posexplode(F.array(*group_hashes))).groupBy("pos", "col").count()
    )
    hot_counts = counts.filter(f"count > {_get_hot_group_threshold(rows)}").take(
        MAX_LISTED_GROUPS * len(group_hashes) + 1
    )
    if len(hot_counts) > MAX_LISTED_GROUPS * len(group_hashes):
        return {tuple(keys): F.lit(True) for keys in groupings}
    predicates = {}
    for i, keys in enumerate(groupings):
        hot_hashes = [row.col for row in hot_counts if row.pos == i]
        predicates[tuple(keys)] = (
            group_hashes[i].isin(hot_hashes) if hot_hashes else None
        )
    return predicates


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    orders: Mapping[str, Sequence[str]],
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group for every named ordering."""
    is_hot = hot_groups[tuple(keys)] if hot_groups else _hot_group_predicate(rows, keys)
    for name, order in orders.items():
        groups = _SlicedGroups(rows, keys, order, is_hot)
        row_number = F.row_number().over(groups.window).cast("long")
        rows = groups.with_total(name, row_number, F.count("*"))
    return rows


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add a per-group running total of the non-null ``value_col``, including the current row."""
    groups = _SlicedGroups(rows, keys, order, _hot_group_predicate(rows, keys))
    total = F.sum(value_col)
    return groups.with_total(
        name, total.over(groups.window.rowsBetween(_START, 0)), total
    )


def with_preceding_min_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregations: Mapping[str, tuple[Callable[[str], Column], str]],
) -> DataFrame:
    """For each name, add the ``F.min`` or ``F.max`` of a column over the group's preceding rows."""
    groups = _SlicedGroups(rows, keys, order, _hot_group_predicate(rows, keys))
    preceding_rows = groups.window.rowsBetween(_START, -1)
    new_cols = {
        name: agg_fn(column).over(preceding_rows)
        for name, (agg_fn, column) in aggregations.items()
    }
    if groups.sliced is not None:
        slice_aggs = []
        carry_cols = []
        preceding_slices = groups.slices.rowsBetween(_START, -1)
        for name, (agg_fn, column) in aggregations.items():
            slice_aggs.append(agg_fn(column).alias(name))
            carry_cols.append(agg_fn(name).over(preceding_slices).alias(name))
            combine_fn = F.least if agg_fn is F.min else F.greatest
            new_cols[name] = combine_fn(new_cols[name], F.col(_CARRY)[name])
        rows = groups.carrying(
            groups.per_slice().agg(*slice_aggs), F.struct(*carry_cols)
        )
    return rows.withColumns(new_cols).drop(_SLICE, _CARRY)


def with_lags(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    n: int,
) -> DataFrame:
    """Add ``previous_1`` to ``previous_n``: structs of ``columns`` lagged within each group.

    The input is materialized, so an expensive input is computed only once.
    """
    # Sorting by a hash first avoids most comparisons between keys with a common prefix.
    rows = materialize(rows).withColumn(_HASH, F.xxhash64(*keys))
    groups = _SlicedGroups(
        rows, [_HASH, *keys], order, _hot_group_predicate(rows, keys)
    )
    values = F.struct(*columns)
    lags = {
        offset: F.lag(values, offset).over(groups.window) for offset in range(1, n + 1)
    }
    if groups.sliced is not None:
        tails = last_n_per_group(groups.sliced, groups.slice_key, order, n, "_age")
        ranked_rows = F.collect_list(F.struct("_age", values.alias("row")))
        newest_first = F.array_sort(ranked_rows, lambda a, b: a["_age"] - b["_age"])[
            "row"
        ]
        tails = tails.groupBy(*groups.slice_key).agg(newest_first.alias("_tail"))
        # Each slice of a group has at least one row, so n preceding slices cover all n lags.
        preceding_tails = F.collect_list("_tail").over(
            groups.slices.rowsBetween(-n, -1)
        )
        rows = groups.carrying(
            tails, F.slice(F.flatten(F.reverse(preceding_tails)), 1, n)
        )
        row_number = F.row_number().over(groups.window)
        lags = {
            offset: F.coalesce(lag, F.get(_CARRY, offset - row_number))
            for offset, lag in lags.items()
        }
    lag_cols = {f"previous_{offset}": lag for offset, lag in lags.items()}
    return rows.withColumns(lag_cols).drop(_HASH, _SLICE, _CARRY)


def with_global_lags(
    rows: DataFrame, order: Sequence[str], columns: Sequence[str], n: int
) -> DataFrame:
    """Add lag columns like ``with_lags``, treating the whole table as one group.

    The sorted rows are split into blocks, and each block's last ``n`` rows are copied to the next.
    """
    block_size = max(_get_hot_group_threshold(rows), n)
    block_id = f"_index div {block_size}"
    window = Window.partitionBy("_block").orderBy("_index")
    values = F.struct(*columns)
    lag_cols = {
        f"previous_{offset}": F.lag(values, offset).over(window)
        for offset in range(1, n + 1)
    }
    return (
        number_rows(rows, order, "_index")
        .rows.selectExpr(
            "*",
            f"explode(sequence({block_id}, (_index + {n}) div {block_size})) AS _block",
        )
        .withColumns(lag_cols)
        .filter(f"_block = {block_id}")
        .drop("_block", "_index")
    )


def fill_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Add each named value, forward-filling and then backward-filling nulls within each group."""
    groups = _SlicedGroups(
        rows,
        keys,
        order,
        hot_groups[tuple(keys)] if hot_groups else _hot_group_predicate(rows, keys),
    )
    running_window = groups.window.rowsBetween(_START, 0)
    full_window = groups.window.rowsBetween(_START, _END)
    last = {
        name: F.last(value, True).over(running_window) for name, value in values.items()
    }
    first = {
        name: F.first(value, True).over(full_window) for name, value in values.items()
    }
    if groups.sliced is None:
        return rows.withColumns(
            {name: F.coalesce(last[name], first[name]) for name in values}
        )

    sort_key = F.struct(*(F.expr(f"struct(isnull({term}), {term})") for term in order))
    slice_aggs, carry_cols = [], []
    for name, value in values.items():
        non_null_sort_key = F.when(value.isNotNull(), sort_key)
        slice_aggs.append(F.min_by(value, non_null_sort_key).alias(f"_first_{name}"))
        slice_aggs.append(F.max_by(value, non_null_sort_key).alias(f"_last_{name}"))
        forward_fill = F.last(f"_last_{name}", True).over(
            groups.slices.rowsBetween(_START, -1)
        )
        backward_fill = F.first(f"_first_{name}", True).over(
            groups.slices.rowsBetween(_START, _END)
        )
        carry_cols.append(F.coalesce(forward_fill, backward_fill).alias(name))
    rows = groups.carrying(groups.per_slice().agg(*slice_aggs), F.struct(*carry_cols))
    filled = {
        name: F.coalesce(last[name], F.col(_CARRY)[name], first[name])
        for name in values
    }
    return rows.withColumns(filled).drop(_SLICE, _CARRY)


class _SlicedGroups:
    """A grouped table whose hot groups are range-partitioned into slices."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        is_hot: Column | None,
    ):
        sort_cols = _ascending(order)
        self.whole = rows
        self.sliced = None
        self.slice_key = list(keys)
        if is_hot is not None:
            # Materialize so the sampled range boundaries stay stable across passes and retries.
            partitioned = rows.filter(is_hot).repartitionByRange(*keys, *sort_cols)
            self.sliced = materialize(
                partitioned.withColumn(_SLICE, F.spark_partition_id())
            )
            self.whole = rows.filter(~is_hot)
            self.slice_key.append(_SLICE)
            self.slices = Window.partitionBy(*keys).orderBy(_SLICE)
        self.window = Window.partitionBy(*self.slice_key).orderBy(*sort_cols)

    def per_slice(self) -> GroupedData:
        return self.sliced.groupBy(*self.slice_key)

    def carrying(self, summaries: DataFrame, carry: Column) -> DataFrame:
        """Evaluate ``carry`` over slice summaries, join it to sliced rows and return all rows."""
        carry_values = materialize(
            summaries.select(*self.slice_key, carry.alias(_CARRY))
        )
        return stack(
            [
                self.whole,
                join_null_safe(self.sliced, carry_values, self.slice_key, "left"),
            ]
        )

    def with_total(
        self, name: str, within_slice: Column, slice_total: Column
    ) -> DataFrame:
        """Add a running total: the within-slice value plus the totals of preceding slices."""
        if self.sliced is None:
            return self.whole.withColumn(name, within_slice)
        preceding_total = F.sum("_total").over(self.slices.rowsBetween(_START, -1))
        rows = self.carrying(
            self.per_slice().agg(slice_total.alias("_total")), preceding_total
        )
        total = within_slice + F.coalesce(_CARRY, F.lit(0))
        return rows.withColumn(name, total).drop(_SLICE, _CARRY)


def _hot_group_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for rows in groups too large for one task, or None if there are none."""
    group_hash = F.xxhash64(*keys)
    counts = rows.groupBy(group_hash).count()
    hot_counts = counts.filter(f"count > {_get_hot_group_threshold(rows)}").take(
        MAX_LISTED_GROUPS + 1
    )
    if len(hot_counts) > MAX_LISTED_GROUPS:
        return F.lit(True)
    return group_hash.isin([row[0] for row in hot_counts]) if hot_counts else None


def _get_hot_group_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS)))


def _ascending(order: Sequence[str]) -> list[Column]:
    return [F.expr(term).asc_nulls_last() for term in order]
