"""Weekly revenue forecasts per region."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    month,
    rint,
    try_divide,
)

from punchcard.functions.arithmetic import only, or_zero, window_sum, ratio, total
from punchcard.functions.codes import is_purchase
from punchcard.functions.dates import days_since, period_start
from punchcard.functions.money import sum_cents, from_cents
from punchcard.operators.relational import with_placeholder_row
from punchcard.operators.timeline import fill_gaps
from punchcard.programme import AS_OF
from punchcard.sources.storage import Target, child, resolve_output_folder, save
from punchcard.sources.tables import Source, open_tables

_YEAR_DAYS = 52 * 7


def revenue_forecast(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = AS_OF,
    weeks: int = 13,
) -> DataFrame:
    """Return forecast and actual revenue per region for the last full ``weeks`` before ``as_of``.

    The model uses only earlier purchases. Pass a later ``as_of`` to forecast future weeks. Writes
    the ``forecast`` and the ``errors`` of both the model and a trailing 52-week mean baseline.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "revenue_forecast")
    end = as_of - timedelta(days=as_of.weekday())
    daily_revenue = (
        tables["member_transactions"]
        .where(is_purchase() & (col("transaction_date") < end))
        .join(tables["stores"].where(isnotnull("region")), "store_id")
        .groupBy("region", col("transaction_date").alias("day"))
        .agg(sum_cents("total").alias("cents"))
    )
    forecast = seasonal_forecast(daily_revenue, end - timedelta(weeks=weeks), end)
    forecast = save(forecast, child(folder, "forecast"))

    actual = col("actual_revenue")
    errors = forecast.agg(
        total(actual).alias("actual_revenue"),
        total(F.abs(col("forecast_revenue") - actual)).alias("model_absolute_error"),
        total(F.abs(col("baseline_revenue") - actual)).alias("baseline_absolute_error"),
    )
    save(errors, child(folder, "errors"))
    return forecast.drop("baseline_revenue")


def seasonal_forecast(daily_revenue: DataFrame, start: date, end: date) -> DataFrame:
    """Forecast weekly revenue over ``[start, end)`` from ``cents`` per ``region`` and ``day``.

    The daily forecast is the region's level times a monthly seasonal index. The index is the mean
    ratio of daily revenue in that month to its year's mean, pooled across regions for stability.
    The level is the region's deseasonalised daily revenue over the last year.
    """
    day = col("day")
    is_past = day < start
    years_back = floor((days_since(day, start) - 1) / _YEAR_DAYS)
    past_cents = only(or_zero("cents"), is_past)

    padded_df = with_placeholder_row(daily_revenue, day=end - timedelta(days=1))
    has_history = count(only("cents", is_past)).over(Window.partitionBy("region")) > 0
    year_mean = avg(past_cents).over(Window.partitionBy(years_back))
    seasonal_index = avg("relative").over(Window.partitionBy(month(day)))
    last_year_cents = window_sum(only(past_cents, years_back == 0), "region")
    level = ratio(last_year_cents, window_sum(only("index", years_back == 0), "region"))
    return (
        fill_gaps(padded_df, "day", "day", ["region"])
        .withColumn("has_history", has_history)
        .where("has_history")
        .withColumn("relative", try_divide(past_cents, year_mean))
        .withColumn("index", coalesce(seasonal_index, lit(1.0)))
        .withColumns(
            {"forecast": level * col("index"), "baseline": last_year_cents / _YEAR_DAYS}
        )
        .where(~is_past)
        .groupBy("region", period_start(day, "week").alias("week_start"))
        .agg(
            from_cents(total("cents")).alias("actual_revenue"),
            from_cents(greatest(rint(F.sum("forecast")), lit(0))).alias(
                "forecast_revenue"
            ),
            from_cents(F.sum("baseline")).alias("baseline_revenue"),
        )
    )
