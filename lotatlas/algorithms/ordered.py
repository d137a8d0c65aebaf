"""Skew-resistant window functions that spread large groups across tasks.

A standard window sorts each group in a single task, which stalls on a hot key and does not scale to numbering
a whole table. `scan` range-partitions large groups into slices, using boundaries from a small sample. Each slice
is an ordinary window partition. Per-slice aggregates then supply the contribution of the other slices,
as in a parallel prefix sum. Sampling affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lotatlas.functions.columns import ColumnOrName, as_column

# Spark config key for the minimum slice size. Groups with fewer rows are not worth splitting.
SLICE_ROWS_SETTING = "spark.lotatlas.minSliceRows"
DEFAULT_SLICE_ROWS = 25_000
MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged.

    `over` is applied to the values within a slice, and again to the `summarise` aggregates across slices.
    `combine` merges the two results; the cross-slice result is null for a group that was not split.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce
    is_sum: bool = False


def _over_preceding_rows(
    agg_func: Callable[[str], Column],
) -> Callable[[str, WindowSpec], Column]:
    return lambda col_name, window: agg_func(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding(value: ColumnOrName, start: int = 0) -> WindowMeasure:
    """Return a measure for `start` plus the sum of `value` over the preceding rows of the group."""

    def combine_sums(within_slice: Column, across_slices: Column) -> Column:
        return (
            F.coalesce(within_slice, F.lit(0))
            + F.coalesce(across_slices, F.lit(0))
            + start
        )

    return WindowMeasure(
        as_column(value),
        _over_preceding_rows(F.sum),
        lambda col, _: F.sum(col),
        combine_sums,
        is_sum=True,
    )


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return sum_preceding(F.lit(1), start=1)


def min_preceding(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the minimum `value` over the preceding rows of the group."""
    return WindowMeasure(
        as_column(value),
        _over_preceding_rows(F.min),
        lambda col, _: F.min(col),
        F.least,
    )


def max_preceding(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum `value` over the preceding rows of the group."""
    return WindowMeasure(
        as_column(value),
        _over_preceding_rows(F.max),
        lambda col, _: F.max(col),
        F.greatest,
    )


def previous(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the last non-null `value` in the preceding rows of the group."""
    return WindowMeasure(
        as_column(value),
        _over_preceding_rows(lambda col_name: F.last(col_name, ignorenulls=True)),
        lambda col, sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
    )


def following(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the first non-null `value` in the following rows of the group."""
    return WindowMeasure(
        as_column(value),
        lambda col_name, window: F.expr(f"lead(`{col_name}`) IGNORE NULLS").over(
            window
        ),
        lambda col, sort_key: F.min_by(col, F.when(col.isNotNull(), sort_key)),
    )


def group_total(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum of `value` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        as_column(value),
        lambda col_name, window: F.sum(col_name).over(
            window.rowsBetween(*unbounded_frame)
        ),
        lambda col, _: F.sum(col),
        lambda within_slice, across_slices: F.coalesce(across_slices, within_slice),
        is_sum=True,
    )


class RangeSlicer:
    """Compute range boundaries on `order_cols` for large groups by counting and sampling `rows`.

    The sample size and the number of boundaries are bounded by MAX_SLICES, regardless of input size. `min_rows`
    overrides the session's minimum slice size, since wide rows are worth splitting at a lower row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        min_rows: int | None = None,
    ) -> None:
        group_hash = F.xxhash64(F.lit(0), *group_cols)
        self._place = F.struct(group_hash.alias("_group"), *order_cols)
        sample, step = self._sample(rows, min_rows)
        keys_by_group = {
            group: [row[1] for row in group_rows]
            for group, group_rows in groupby(sample, lambda row: row[0])
        }
        self.cuts = [
            sort_key for keys in keys_by_group.values() for sort_key in keys[step::step]
        ]
        self.is_cut = (
            group_hash.isin(
                [group for group, keys in keys_by_group.items() if len(keys) > step]
            )
            if group_cols
            else F.lit(True)
        )
        # Detect heavily duplicated rows, which range boundaries cannot split across slices.
        self.has_hot_copies = any(
            left == right for left, right in zip(sample, sample[step:])
        )

    def _sample(self, rows: DataFrame, min_rows: int | None) -> tuple[list[Row], int]:
        """Return a sorted sample of (group hash, sort key as JSON) and the number of samples per slice."""
        conf = rows.sparkSession.conf
        row_count = rows.count()
        target_slices = 4 * int(conf.get("spark.sql.shuffle.partitions"))
        min_rows = min_rows or int(
            conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        num_slices = min(target_slices, MAX_SLICES, row_count // min_rows)
        if num_slices < 2:
            return [], 1
        step = min(_SAMPLES_PER_SLICE, row_count // num_slices)
        sample_df = rows.sample(num_slices * step / row_count, seed=0).select(
            self._place.alias("place")
        )
        limited_df = sample_df.orderBy("place").limit(2 * num_slices * step)
        return (
            limited_df.select(
                "place._group", F.to_json("place", _JSON_OPTIONS)
            ).collect(),
            step,
        )

    def number(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`: the number of slices starting at or before the row, or 0 if its group is not split."""
        rows = rows.withColumns({"_place": self._place, "_slice": F.lit(0)})
        level_type = ArrayType(rows.schema["_place"].dataType)
        # The first slice starts at an all-null key, which sorts before every row.
        lower_bounds = ["{}", *self.cuts]
        # Binary search that resolves one bit per projection, so that it is included in whole-stage codegen.
        for bit in reversed(range(len(lower_bounds).bit_length())):
            level_json = F.lit(
                f"[{','.join(lower_bounds[2**bit - 1 :: 2 ** (bit + 1)])}]"
            )
            lower_bound = F.get(
                F.from_json(level_json, level_type, _JSON_OPTIONS), F.col("_slice")
            )
            rows = rows.withColumn(
                "_slice",
                F.col("_slice") * 2
                + F.when(lower_bound <= F.col("_place"), 1).otherwise(0),
            )
        return rows.withColumn(
            "_slice", F.when(self.is_cut, F.col("_slice")).otherwise(0)
        ).drop("_place")


def _compute_slice_offsets(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """For each slice, compute what the other slices in its group contribute to each measure."""
    sort_key = F.struct(*order_cols)
    slice_aggs_df = rows.groupBy(*group_cols, "_slice").agg(
        *(
            measure.summarise(F.col(f"_{name}"), sort_key).alias(f"_{name}")
            for name, measure in measures.items()
        )
    )
    cross_slice_window = Window.partitionBy(*group_cols).orderBy("_slice")
    return slice_aggs_df.select(
        F.struct(*group_cols, "_slice").alias("_of_slice"),
        *(
            measure.over(f"_{name}", cross_slice_window).alias(f"_far_{name}")
            for name, measure in measures.items()
        ),
    )


def scan(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    distinct: bool = False,
    sample_from: DataFrame | None = None,
    min_slice_rows: int | None = None,
) -> DataFrame:
    """Add a column for each of `measures`, partitioned by `group_cols` and ordered by `order_cols` ascending.

    If `group_cols` is empty, the whole table is one group. `order_cols` must be unique within a group; with
    `distinct`, ties are treated as duplicates and removed without an extra shuffle. `rows` is read more than once
    and should be cheap to compute or staged, unless boundaries can be sampled from a cheaper superset, `sample_from`.
    `min_slice_rows` overrides the session's minimum slice size.
    """
    slicer = RangeSlicer(
        rows if sample_from is None else sample_from,
        group_cols,
        order_cols,
        min_slice_rows,
    )
    if distinct and slicer.has_hot_copies:
        rows, distinct = rows.distinct(), False
    sliced_df = slicer.number(rows)
    value_cols = {f"_{name}": measure.value for name, measure in measures.items()}

    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    result_df = sliced_df
    if distinct:
        is_duplicate = (
            F.lag(F.struct(*order_cols))
            .over(slice_window)
            .eqNullSafe(F.struct(*order_cols))
        )
        result_df = result_df.withColumn("_is_copy", is_duplicate).filter(
            "NOT _is_copy"
        )
    within_slice_cols = {
        f"_near_{name}": measure.over(f"_{name}", slice_window)
        for name, measure in measures.items()
    }
    result_df = result_df.withColumns(value_cols).withColumns(within_slice_cols)
    if slicer.cuts:
        split_groups_df = sliced_df.filter(slicer.is_cut)
        if distinct and any(measure.is_sum for measure in measures.values()):
            split_groups_df = split_groups_df.distinct()
        # Safe to broadcast: one row per slice of a split group, so the size is bounded by MAX_SLICES.
        offsets_df = F.broadcast(
            _compute_slice_offsets(
                split_groups_df.withColumns(value_cols),
                group_cols,
                order_cols,
                measures,
            )
        )
        result_df = result_df.join(
            offsets_df, F.struct(*group_cols, "_slice") == F.col("_of_slice"), "left"
        )
    measure_cols = (
        measure.combine(
            F.col(f"_near_{name}"),
            F.col(f"_far_{name}") if slicer.cuts else F.lit(None),
        ).alias(name)
        for name, measure in measures.items()
    )
    return result_df.select(*rows.columns, *measure_cols)


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's size `n` and a quantile column per probability p, interpolated at index p * (n - 1).

    Spark's `percentile` collects all values of a group in one task. This counts equal values first and then
    scans the counts, which avoids skew from both hot groups and hot values. `rows` should be cheap to read.
    """
    counts_df = rows.groupBy(*group_cols, value_col).agg(F.count("*").alias("copies"))
    measures = {"below": sum_preceding("copies"), "n": group_total("copies")}
    ranked_df = scan(counts_df, group_cols, [value_col], measures, sample_from=rows)

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                (index - F.col("below")).between(0, F.col("copies") - 1),
                F.col(value_col),
            )
        )

    def quantile(probability: float) -> Column:
        index = (F.col("n") - 1) * probability
        low = value_at(F.floor(index))
        high = value_at(F.ceil(index))
        return low + (high - low) * F.max(index - F.floor(index))

    return ranked_df.groupBy(*group_cols).agg(
        F.max("n").alias("n"),
        *(quantile(p).alias(name) for name, p in probabilities.items()),
    )
