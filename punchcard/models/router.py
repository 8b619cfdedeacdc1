"""Route questions to analyst domains, using the tab each was asked in as its training label."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    size,
    try_divide,
    zip_with,
)

from punchcard.chat.questions import get_user_messages
from punchcard.chat.vocabulary import DOMAINS
from punchcard.functions.arithmetic import only, total
from punchcard.functions.codes import look_up
from punchcard.functions.text import words
from punchcard.models.persistence import save_and_reload_model
from punchcard.operators.relational import union_all
from punchcard.sources.literals import literal_table
from punchcard.sources.storage import Target, child, resolve_output_folder, save
from punchcard.sources.tables import Source, open_tables

# Terms are hashed into this many features, so the model size does not depend on the chat log.
_HASH_BUCKETS = 1 << 16


def question_router_model(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    hold_out_every: int = 5
) -> DataFrame:
    """Predict each question's domain, by default holding every fifth session out of training.

    Whole sessions are held out to avoid leakage between one user's similar questions. Writes the
    ``model``, the ``predictions``, and the held-out ``accuracy`` of both the model and a
    majority-class baseline.
    """
    folder = resolve_output_folder(spark, target, "question_router")
    questions = (
        get_user_messages(open_tables(spark, source))
        .select(
            "message_id",
            only("agent", col("agent").isin(*DOMAINS)).alias("label"),
            (col("session_id") % hold_out_every == 0).alias("held_out"),
            "message_text",
        )
        .distinct()
    )
    is_labelled = isnotnull("label")
    model = save_and_reload_model(
        train_router(questions.where(is_labelled & ~col("held_out"))), folder
    )
    predictions = predict_domains(model, questions).drop("message_text")
    predictions = save(predictions, child(folder, "predictions"))
    save(
        _accuracy(predictions.where(is_labelled & col("held_out"))),
        child(folder, "accuracy"),
    )
    return predictions


def train_router(examples: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier on ``message_text`` and ``label`` in a single pass."""
    # One empty example per domain keeps every class in the model, even with few labelled rows.
    placeholders = literal_table(examples.sparkSession, zip(DOMAINS), "label string")
    label_index = look_up(
        "label", {domain: float(i) for i, domain in enumerate(DOMAINS)}
    )
    training_df = _with_terms(union_all([examples, placeholders])).withColumn(
        "domain_no", label_index
    )
    hashing_tf = HashingTF(
        numFeatures=_HASH_BUCKETS, binary=True, inputCol="terms", outputCol="features"
    )
    classifier = NaiveBayes(labelCol="domain_no", smoothing=0.05)
    return Pipeline(stages=[hashing_tf, classifier]).fit(training_df)


def predict_domains(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """Add the ``predicted_domain`` of each ``message_text`` and the model's ``confidence``."""
    return model.transform(_with_terms(questions)).select(
        *questions.columns,
        lit(list(DOMAINS))[col("prediction").cast("int")].alias("predicted_domain"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _with_terms(questions: DataFrame) -> DataFrame:
    """Add a ``terms`` column with the unigrams and bigrams of ``message_text``."""
    tokens = col("terms")
    next_tokens = F.slice(tokens, 2, size(tokens))
    bigrams = zip_with(
        tokens, next_tokens, lambda left, right: concat_ws(" ", left, right)
    )
    tokenized_df = questions.withColumn("terms", words("message_text"))
    return tokenized_df.withColumn("terms", concat(tokens, bigrams))


def _accuracy(held_out: DataFrame) -> DataFrame:
    is_correct = col("label") == col("predicted_domain")
    return (
        held_out.groupBy("label")
        .agg(count("*").alias("asked"), count_if(is_correct).alias("right"))
        .agg(
            total("asked").alias("held_out_questions"),
            try_divide(F.sum("right"), F.sum("asked")).alias("accuracy"),
            try_divide(F.max("asked"), F.sum("asked")).alias("baseline_accuracy"),
        )
    )
