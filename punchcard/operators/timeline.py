"""Time series operators. Inputs are already aggregated by period, so they stay small."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

_GRAIN_INTERVALS = {
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAY",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTH",
    "year": "INTERVAL 1 YEAR",
}


def fill_gaps(
    df: DataFrame, period_col: str, grain: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Add rows for missing periods so that every series spans the overall period range.

    The input must have at most one row per series and period. Added rows are null in other columns.
    Each row is exploded over the gap after it, so the input is computed once and needs no join.
    """
    step = expr(_GRAIN_INTERVALS[grain])
    current_period = col(period_col)
    global_window = Window.partitionBy()
    series_window = Window.partitionBy(*series_cols).orderBy(period_col)
    is_first = lag(period_col).over(series_window).isNull()
    start = when(is_first, F.min(period_col).over(global_window)).otherwise(
        current_period
    )
    end = coalesce(
        lead(period_col).over(series_window) - step,
        F.max(period_col).over(global_window),
    )
    value_cols = [name for name in df.columns if name not in (period_col, *series_cols)]
    return (
        df.withColumn("_periods", sequence(start, end, step))
        .withColumn("_period", explode("_periods"))
        .select(
            *series_cols,
            col("_period").alias(period_col),
            *(
                when(col("_period") == current_period, col(name)).alias(name)
                for name in value_cols
            ),
        )
    )


def rolling_distinct_count(
    daily_df: DataFrame,
    date_col: str,
    sketch_col: str,
    days: int,
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace each day's HyperLogLog sketch with the estimated distinct count of the last ``days`` days.

    ``daily_df`` must have no gaps (see :func:`fill_gaps`). Sketches are merged into short spans and
    then into the full window, which takes 19 merges per day instead of 90 for a quarter.
    """
    span_days = max(n for n in range(1, math.isqrt(days) + 1) if days % n == 0)
    span_window = (
        Window.partitionBy(*series_cols).orderBy(date_col).rowsBetween(1 - span_days, 0)
    )
    rolling_window = (
        Window.partitionBy(*series_cols, pmod(unix_date(date_col), lit(span_days)))
        .orderBy(date_col)
        .rowsBetween(1 - days // span_days, 0)
    )
    merged_df = daily_df.withColumn(
        sketch_col, hll_union_agg(sketch_col).over(span_window)
    )
    # An empty span yields a default-size sketch, which would reduce the precision of the union.
    non_empty_sketch = when(hll_sketch_estimate(sketch_col) > 0, col(sketch_col))
    return merged_df.withColumn(sketch_col, non_empty_sketch).withColumn(
        sketch_col, hll_sketch_estimate(hll_union_agg(sketch_col).over(rolling_window))
    )
