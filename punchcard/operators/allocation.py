"""Proportional allocation of a budget in integer units."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nullif, when

from punchcard.functions.arithmetic import window_sum, integer_divide


def allocate(
    df: DataFrame, key: str, weight_col: str, budget: int, minimum: int
) -> DataFrame:
    """Allocate a budget in proportion to an integer weight, adding ``base_quota`` and ``quota``.

    The base quota is the exact share rounded half to even, with a lower bound of ``minimum``. The
    row with the lowest key absorbs the difference so that the quotas sum to the budget. All rows
    are processed in a single partition, so the input must be pre-aggregated (e.g. per store).
    """
    total_weight = nullif(window_sum(weight_col), lit(0))
    numerator = col(weight_col).cast("decimal(19,0)") * budget
    quotient = integer_divide(numerator, total_weight)
    twice_remainder = numerator % total_weight * 2
    rounds_up = (twice_remainder > total_weight) | (
        (twice_remainder == total_weight) & (quotient % 2 == 1)
    )
    base_quotas = df.withColumn(
        "base_quota", greatest(quotient + rounds_up.cast("int"), lit(minimum))
    )

    is_first = col(key) == F.min(key).over(Window.partitionBy())
    adjustment = when(is_first, budget - window_sum("base_quota")).otherwise(0)
    return base_quotas.withColumn("quota", col("base_quota") + adjustment)
