"""Member churn prediction."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    log1p,
    struct,
    try_divide,
)

from punchcard.functions.arithmetic import only, or_zero
from punchcard.functions.dates import days_since
from punchcard.models.persistence import save_and_reload_model
from punchcard.operators.relational import semi_join, union_all
from punchcard.programme import AS_OF, CHURN_DAYS
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import Target, child, resolve_output_folder, save, stage
from punchcard.sources.tables import Source, Tables, open_tables

# Lifetime features such as tenure or total visits are excluded. They drift upwards as the programme
# ages, so a model trained on an earlier date underestimates churn at a later one.
FEATURES = ("log_idle", "log_idle_squared", "log_recent_visits")


def churn_prediction(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = AS_OF,
    horizon_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return churn scores and actual outcomes for members with a transaction before the cutoff.

    The cutoff is ``horizon_days`` before ``as_of``; to prevent leakage, the model sees only earlier
    data. It is trained on member snapshots from one horizon earlier and from the same season a year
    earlier. To score current members, set ``as_of`` one horizon ahead. Writes the ``model``, the
    ``scores`` and their ``quality`` metrics.
    """
    folder = resolve_output_folder(spark, target, "churn_prediction")
    horizon = timedelta(days=horizon_days)
    cutoff = as_of - horizon
    training_cutoffs = sorted(
        {cutoff - horizon, cutoff - max(horizon, timedelta(days=365))}
    )
    periods = [(cutoff, date.max), *((day, day + horizon) for day in training_cutoffs)]
    features_df = stage(build_churn_features(open_tables(spark, source), periods))

    model = save_and_reload_model(
        train_churn_model(features_df.where(col("cutoff") < cutoff)), folder
    )
    scores = model.transform(features_df.where(col("cutoff") == cutoff))
    # Round off the last digits, which vary with task completion order.
    probability = F.round("churn_probability", 8).alias("churn_probability")
    scores = scores.select("member_id", "idle_days", "churned", probability)
    scores = save(scores, child(folder, "scores"))
    save(compute_roc_auc(scores), child(folder, "quality"))
    return scores


def build_churn_features(
    tables: Tables, periods: Sequence[tuple[date, date]]
) -> DataFrame:
    """Build member features as of each period's ``cutoff``, along with the ``churned`` label.

    A member churned if they have no transaction in ``[cutoff, end)``. Members with no transaction
    before the cutoff are excluded. All periods are computed in one pass over the transactions.
    """
    day = col("transaction_date")

    def aggregate_period(cutoff: date, end: date) -> Column:
        before_cutoff = day < cutoff
        return struct(
            lit(cutoff).alias("cutoff"),
            days_since(F.max(only(day, before_cutoff)), cutoff).alias("idle_days"),
            count_if(before_cutoff & (day >= cutoff - timedelta(days=365))).alias(
                "recent_visits"
            ),
            (count_if(~before_cutoff & (day < end)) == 0).alias("churned"),
        )

    member_activity = (
        tables["member_transactions"]
        .groupBy("member_id")
        .agg(array(*(aggregate_period(*period) for period in periods)).alias("periods"))
    )
    log_idle = log1p("idle_days")
    return (
        semi_join(member_activity, tables["loyalty_members"], "member_id")
        .select("member_id", inline("periods"))
        .where(isnotnull("idle_days"))
        .withColumns(
            dict(zip(FEATURES, (log_idle, log_idle**2, log1p("recent_visits"))))
        )
    )


def train_churn_model(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression by reweighted least squares, which needs only a few passes."""
    # One all-zero example per class keeps the fit well defined even with minimal training data.
    placeholders = literal_table(
        features_df.sparkSession, [(False,), (True,)], "churned boolean"
    )
    examples = union_all([features_df, placeholders]).fillna(0.0, list(FEATURES))
    regression = GeneralizedLinearRegression(
        family="binomial", predictionCol="churn_probability", regParam=1e-4, tol=1e-2
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training_df = examples.withColumn("label", col("churned").cast("double"))
    return Pipeline(stages=[assembler, regression]).fit(training_df)


def compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve for the 'model' and the 'idle_days' baseline.

    Members are counted per score, with probabilities rounded to four decimals, so only the
    aggregated counts need sorting.
    """
    predictors = scores.withColumn("model", F.round("churn_probability", 4))
    score_window = Window.partitionBy("predictor").orderBy("score")
    churned = col("churned")
    stayed = col("stayed")
    negatives_below = or_zero(F.sum(stayed).over(score_window)) - stayed / 2
    return (
        predictors.unpivot("churned", ["model", "idle_days"], "predictor", "score")
        .groupBy("predictor", "score")
        .agg(count_if(churned).alias("churned"), count_if(~churned).alias("stayed"))
        .withColumn("wins", churned * negatives_below)
        .groupBy("predictor")
        .agg(
            try_divide(try_divide(F.sum("wins"), F.sum(churned)), F.sum(stayed)).alias(
                "auc"
            ),
            (F.sum(col("score") * (churned + stayed)) / F.sum(churned + stayed)).alias(
                "mean"
            ),
            (F.sum(churned) / F.sum(churned + stayed)).alias("churned_fraction"),
        )
    )
