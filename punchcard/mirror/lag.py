"""Replication lag metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    percentile_approx,
    unix_micros,
)

from punchcard.functions.dates import utc_date
from punchcard.sources.tables import Source, open_tables

_PERCENTILES = (50, 95, 99)


def lag_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 10_000
) -> DataFrame:
    """Report commit-to-arrival lag in seconds per table and UTC day, against a one-minute target.

    Each received change is counted once, valid or not. Percentiles use mergeable sketches with a
    relative rank error of at most ``1 / accuracy``; all other metrics are exact.
    """
    lag_seconds = (unix_micros("received_at") - unix_micros("committed_at")) / 1e6
    percentiles = percentile_approx("lag", [p / 100 for p in _PERCENTILES], accuracy)
    return (
        open_tables(spark, source)["mirror_changes"]
        .where(isnotnull("received_at"))
        .withColumns({"commit_date": utc_date("committed_at"), "lag": lag_seconds})
        .select("change_seq", "table_name", "commit_date", "lag")
        .distinct()
        .groupBy("table_name", "commit_date")
        .agg(
            count("*").alias("change_count"),
            count_if(col("lag") > 60).alias("over_one_minute"),
            *(percentiles[i].alias(f"p{p}_lag") for i, p in enumerate(_PERCENTILES)),
            F.max("lag").alias("max_lag"),
        )
    )
