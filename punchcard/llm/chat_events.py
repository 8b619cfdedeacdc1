"""Reconstruct conversations from their event logs, using only DataFrame functions.

A log has one row per event, with these columns: ``conv_id``; the ``turn`` and ``message_id`` of the
affected message; the sequence number ``seq``; the event type ``kind``; ``role``; and ``text``.

=============  ================================================================
``message``    creates the message with its initial text
``delta``      appends streamed text
``edit``       replaces the text
``regenerate`` discards the current attempt and starts a new one with the text
``delete``     marks the message deleted until a non-delta event restores it
=============  ================================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from punchcard.llm.documents import text_or_empty

EVENT_TYPES = ("message", "edit", "regenerate", "delta", "delete")

# Conversations are split into parts of this many turn numbers, so no task has to hold a whole one.
TURNS_PER_PART = 64

PART_KEY = ("conv_id", "part")


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay the event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events are applied in ``seq`` order, nulls first, with ties broken by ``EVENT_TYPES`` order and
    then by role and text. Events are deduplicated, and those with a null or unknown type are
    skipped. Null text is treated as empty. A message takes the last non-null role among its events,
    defaulting to the empty string. Null ids and turns are grouped like any other value. Other
    columns are ignored, and an empty log returns no rows.

    The result is partitioned by conversation and part, so rendering it needs no further shuffle.
    """
    type_index = array_position(lit(list(EVENT_TYPES)), col("kind")) - 1
    event = struct(
        "seq", type_index.alias("kind"), "role", text_or_empty().alias("text")
    )
    return (
        assign_parts(events.where(col("kind").isin(*EVENT_TYPES)), turns_per_part)
        .select(*PART_KEY, "turn", "message_id", event.alias("event"))
        .repartition(*PART_KEY)
        .groupBy(*PART_KEY, "turn", "message_id")
        .agg(sort_array(collect_set("event")).alias("log"))
        .withColumn(
            "state", aggregate("log", _make_state(0, 0, "", False), _apply_event)
        )
        .where("NOT state.deleted")
        .selectExpr(
            *PART_KEY,
            "turn",
            "message_id",
            "state.role",
            "array_join(slice(log.text, state.discarded + 1, size(log)), '') AS text",
        )
    )


def assign_parts(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Bucket ``turn`` into consecutive ranges numbered by ``part``. A null turn has a null part."""
    return df.withColumn(
        "part", expr(f"CAST(turn AS bigint) DIV {int(turns_per_part)}")
    )


def _apply_event(state: Column, event: Column) -> Column:
    """Return the message state after applying one event.

    The state counts the events whose text is discarded, so the rest are concatenated only once.
    """
    is_delta = event["kind"] == EVENT_TYPES.index("delta")
    return _make_state(
        seen=state["seen"] + 1,
        discarded=when(is_delta, state["discarded"]).otherwise(state["seen"]),
        role=coalesce(event["role"], state["role"]),
        deleted=when(is_delta, state["deleted"]).otherwise(
            event["kind"] == EVENT_TYPES.index("delete")
        ),
    )


def _make_state(seen, discarded, role, deleted) -> Column:
    fields = {"seen": seen, "discarded": discarded, "role": role, "deleted": deleted}
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
