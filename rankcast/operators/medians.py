"""Median computation and imputation for large datasets.

Spark's ``median`` collects every distinct value in one task, and MLlib's ``Imputer`` is approximate
and does not average the two middle values, so neither is suitable for exact imputation at scale.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, groupby
from operator import itemgetter
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rankcast.operators.ordered import with_running_total
from rankcast.sources.workspace import materialize

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Rank up to this many distinct values on the driver to avoid another Spark job.
# Means over a few positions have low cardinality.
MAX_LISTED_VALUES = 20_000


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute exact medians by ranking distinct values, omitting all-null columns."""
    counts = _values(df, columns).dropna().groupBy("feature", "value").count()
    local_counts = counts.take(MAX_LISTED_VALUES + 1)
    if len(local_counts) <= MAX_LISTED_VALUES:
        middle = _middle_values_local(local_counts)
    else:
        middle = _middle_values_distributed(materialize(counts))
    # Each column has one or two middle values; their mean is the median.
    return {
        name: fmean(value for _, value in group)
        for name, group in _group_by_feature(middle)
    }


def impute(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Fill nulls with their column's median, and add the per-row fill count as ``n_imputed``."""
    null_count_sql = " + ".join(f"int({column} IS NULL)" for column in medians) or "0"
    columns = {
        column: F.coalesce(column, F.lit(median)) for column, median in medians.items()
    }
    return df.withColumns({**columns, "n_imputed": F.expr(null_count_sql)})


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count and approximate median in a single pass."""
    return (
        _values(df, columns)
        .groupBy("feature")
        .agg(
            F.expr("count(value) AS n_values"),
            F.expr(
                f"percentile_approx(value, 0.5, {SKETCH_ACCURACY}) AS median_estimate"
            ),
        )
    )


def _middle_values_local(counts: list[Row]) -> list[tuple[str, float]]:
    """Find each feature's middle values on the driver from collected value counts."""
    middle = []
    for feature, group in _group_by_feature(counts):
        _, values, frequencies = zip(*group)
        cumulative_counts = list(accumulate(frequencies))
        ranks = {(cumulative_counts[-1] + 1) // 2, cumulative_counts[-1] // 2 + 1}
        middle += [
            (feature, values[bisect_left(cumulative_counts, rank)]) for rank in ranks
        ]
    return middle


def _middle_values_distributed(counts: DataFrame) -> list[Row]:
    """Find each feature's middle values using a distributed running total of value counts."""
    totals = counts.groupBy("feature").agg(F.expr("sum(count) AS size"))
    ranked = with_running_total(counts, ["feature"], ["value"], "count", "up_to")
    middle = ranked.join(totals, "feature").filter(
        "size BETWEEN 2 * (up_to - count) AND 2 * up_to"
    )
    return middle.select("feature", "value").collect()


def _group_by_feature(rows: Iterable[tuple]) -> Iterator[tuple[str, Iterator[tuple]]]:
    return groupby(sorted(rows), key=itemgetter(0))


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns to long format, adding a null row so each appears even for empty input."""
    null_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["double(NULL)"] * len(columns)
    )
    return (
        df.select(*columns)
        .union(null_row)
        .unpivot([], list(columns), "feature", "value")
    )
