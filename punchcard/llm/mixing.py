"""Mix sources to target weights by weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, randomly reordered every epoch. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's target.
Queues are merged by finish time and truncated at the budget, so the proportions hold throughout the
mix as well as overall. Both running totals are computed over range partitions, so neither a large
source nor the global ordering ends up in a single task. Texts are read once and never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    substr,
    try_divide,
    when,
    xxhash64,
)

from punchcard.functions.arithmetic import total
from punchcard.functions.codes import look_up
from punchcard.llm.documents import DOC_KEY, text_or_empty
from punchcard.operators.joins import skew_join
from punchcard.operators.ordered import row_number, running_sum, prefix_scan
from punchcard.sources.storage import stage

# Weights keyed by source name, or a sequence assigned to the sorted sources round-robin.
Weights = Mapping[str | None, float] | Sequence[float]


def schedule_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Build a schedule with one row per document and ``epoch``; ``is_taken`` marks sampled rows.

    The mix contains ``budget_share`` times the corpus word count, to the nearest whole document,
    and includes each document at most ``max_epochs`` times. ``position`` is the row's 1-based
    position in the mix, and ``offset`` is the number of preceding words. Rows also include the
    document's ``doc_id``, ``text_hash``, ``size`` and ``row`` ID, and its ``source``,
    ``source_size`` and ``target``.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0, and long
    texts are never truncated. Duplicate rows and null IDs are treated as ordinary documents. The
    order depends only on the seed and row contents, with finish-time ties broken by source. Other
    columns are ignored, and empty input returns no rows.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("the budget must not be negative, and there must be an epoch")
    text = text_or_empty()
    # Encode the source as a non-null key that sorts the null source last.
    queue_key = coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
    doc_sizes = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            col("doc_id").cast("bigint"),
            xxhash64(text).alias("text_hash"),
            regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("size"),
            queue_key.alias("queue"),
        )
    )
    queues = stage(doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")))
    budget = budget_share * queues.agg(total("source_size")).first()[0]
    targets = stage(_with_targets(_with_weights(queues, weights), budget, max_epochs))

    doc_epochs = doc_sizes.withColumn(
        "epoch", explode(sequence(lit(1), lit(max_epochs)))
    )
    sort_keys = ["epoch", xxhash64(lit(seed), "epoch", *DOC_KEY), "row"]
    queued = prefix_scan(
        doc_epochs, ["queue"], sort_keys, sent=running_sum("size"), turn=row_number()
    )
    scheduled = skew_join(queued, targets, "queue", "row")
    scheduled = stage(scheduled.withColumn("finish_time", try_divide("sent", "target")))
    merged = prefix_scan(
        scheduled,
        [],
        ["finish_time", "queue", "turn"],
        end=running_sum("size"),
        position=row_number(),
    )
    in_budget = col("end") - col("size") / 2 <= budget
    return merged.select(
        "row",
        *DOC_KEY,
        "size",
        when(col("queue") != "1", substr("queue", lit(2))).alias("source"),
        "source_size",
        "target",
        "epoch",
        "finish_time",
        "position",
        (col("end") - col("size")).alias("offset"),
        (in_budget & isnotnull("finish_time")).alias("is_taken"),
    )


def count_sampled_words(schedule: DataFrame) -> DataFrame:
    """Return one row per document, with its sampled word count across all epochs as ``taken``."""
    metadata_cols = ["doc_id", "size", "source_size", "target"]
    return (
        schedule.groupBy("row", "source", *metadata_cols)
        .agg(total("size", col("is_taken")).alias("taken"))
        .select(*metadata_cols, "taken", "source")
    )


def _with_weights(queues: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight``. Sources missing from a mapping default to 0."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        queue_weights = {
            "1" if name is None else f"0{name}": float(w) for name, w in weights.items()
        }
        return queues.withColumn("weight", look_up("queue", queue_weights, 0.0))
    round_robin_weight = look_up(
        (col("place") - 1) % len(values), dict(enumerate(map(float, values)))
    )
    return prefix_scan(queues, [], ["queue"], place=row_number()).withColumn(
        "weight", round_robin_weight
    )


def _with_targets(queues: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``: its weighted share of the budget, with shortfalls redistributed.

    This is water-filling: sources are exhausted in order of supply per unit weight. For each source,
    assume all earlier ones are exhausted and divide the remaining budget by the remaining weight.
    No candidate level exceeds the true level and one equals it, so the maximum is exact.
    """
    weight = col("weight")
    supply = col("source_size") * max_epochs
    exhaustion_order = [try_divide(supply, weight), "queue"]
    running_totals = stage(
        prefix_scan(
            queues,
            [],
            exhaustion_order,
            supplied=running_sum(supply),
            spent=running_sum(weight),
        )
    )
    remaining_weight = (
        running_totals.agg(F.max("spent")).scalar() - col("spent") + weight
    )
    candidate_level = try_divide(budget - (col("supplied") - supply), remaining_weight)
    level = (
        running_totals.select(candidate_level.alias("guess"))
        .agg(F.max("guess"))
        .first()[0]
        or 0.0
    )
    return running_totals.select(
        "queue", "source_size", least(supply, weight * level).alias("target")
    )
