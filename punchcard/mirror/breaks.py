"""Detect dropped, added and retyped source columns from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count_distinct,
    inline,
    isnull,
    lit,
    map_entries,
    max_by,
    struct,
    transform,
    transform_values,
    xxhash64,
)

from punchcard.functions.arithmetic import only, or_zero
from punchcard.functions.codes import look_up
from punchcard.functions.json_fields import (
    extract_raw_json_fields,
    is_json_object,
    json_skeleton,
    json_type,
)
from punchcard.mirror.feed import MIRRORED_TABLES
from punchcard.operators.change_points import stable_runs
from punchcard.operators.ordered import lead, previous, row_number, prefix_scan
from punchcard.operators.relational import union_all
from punchcard.sources.storage import Target, resolve_output_folder, save_tables, stage
from punchcard.sources.tables import Source, open_tables

_FIELD_KEY = ["table_name", "column_name"]
_EVENT_BY_STATE = {"absent": "dropped", "present": "added"}


def schema_breaks(
    spark: SparkSession, source: Source, target: Target = None, *, min_run: int = 25
) -> DataFrame:
    """Find the points in the feed where a payload field was 'dropped', 'added' or 'retyped'.

    A field is present or absent in each of its table's upserts, and each non-null value has a JSON
    type. A state is stable after ``min_run`` consecutive occurrences, so sparse fields and isolated
    type outliers are not reported as breaks. ``change_seq`` marks the start of the new state.

    The results are written to ``schema_breaks``. ``payload_columns`` lists every field that is not
    currently dropped, with its latest stable type, falling back to its most frequent type.
    """
    segments_df = _field_state_segments(open_tables(spark, source)["mirror_changes"])
    state = col("state")
    presence_df = segments_df.withColumn(
        "state", look_up(state, {"absent": "absent"}, "present")
    )
    types_df = segments_df.where(~state.isin("absent", "null"))
    sequences_df = union_all([presence_df, types_df]).withColumn(
        "is_type", ~state.isin(*_EVENT_BY_STATE)
    )
    runs_df = stage(stable_runs(sequences_df, [*_FIELD_KEY, "is_type"], min_run))
    breaks_df = runs_df.where(state != col("previous_state")).select(
        *_FIELD_KEY,
        look_up(state, _EVENT_BY_STATE, "retyped").alias("event"),
        col("start").alias("change_seq"),
        col("previous_state").alias("old_state"),
        state.alias("new_state"),
    )
    folder = resolve_output_folder(spark, target, "schema_breaks")
    outputs = save_tables(
        folder, schema_breaks=breaks_df, payload_columns=_columns(segments_df, runs_df)
    )
    return outputs["schema_breaks"]


def _field_state_transitions(upserts_df: DataFrame) -> DataFrame:
    """Return field ``state`` changes between consecutive upserts, with the row number as ``place``.

    Only the hashes of the JSON skeletons are sorted. The schema diff is computed once per distinct
    pair of consecutive hashes.
    """
    field_types = transform_values(
        extract_raw_json_fields("outline"), lambda _, value: json_type(value)
    )
    skeletons_df = upserts_df.select("own", "outline").distinct()
    schemas_df = stage(
        skeletons_df.select("own", map_entries(field_types).alias("shape"))
    )
    scan_ops = {"place": row_number(), "earlier": previous("own")}
    ordered_df = prefix_scan(
        upserts_df.drop("outline").distinct(),
        ["table_name"],
        ["change_seq"],
        **scan_ops,
    )
    transitions_df = stage(ordered_df.fillna(0, ["earlier"]).where("own <> earlier"))

    schema = col("shape")
    prev_schema = coalesce("before", array())
    dropped_fields = transform(
        array_except(prev_schema["key"], schema["key"]),
        lambda name: struct(name.alias("key"), lit("absent").alias("value")),
    )
    diffs_df = stage(
        transitions_df.select("own", "earlier")
        .distinct()
        .join(schemas_df, "own")
        .join(schemas_df.toDF("earlier", "before"), "earlier", "left")
        .select(
            "own",
            "earlier",
            concat(array_except(schema, prev_schema), dropped_fields).alias("turns"),
        )
    )
    return (
        transitions_df.join(diffs_df, ["own", "earlier"])
        .select("table_name", "change_seq", "place", inline("turns"))
        .toDF("table_name", "start", "place", "column_name", "state")
    )


def _field_state_segments(feed_df: DataFrame) -> DataFrame:
    """Run-length encode each field's ``state`` ('absent', 'null' or a JSON type) across upserts."""
    is_upsert = col("op").isin("insert", "update") & is_json_object("payload")
    upserts_df = stage(
        feed_df.where(col("table_name").isin(*MIRRORED_TABLES) & is_upsert)
        .select("table_name", "change_seq", json_skeleton("payload").alias("outline"))
        .withColumn("own", xxhash64("outline"))
    )
    transitions_df = stage(_field_state_transitions(upserts_df))
    pos = col("place")
    stat_exprs = F.min("change_seq"), count_distinct("change_seq")
    table_stats = upserts_df.groupBy("table_name").agg(*stat_exprs).collect()
    first_seq = look_up(
        "table_name", {name: min_seq for name, min_seq, _ in table_stats}, 0
    )
    end_pos = look_up(
        "table_name", {name: count + 1 for name, _, count in table_stats}, 0
    )

    transitions_df = prefix_scan(
        transitions_df,
        _FIELD_KEY,
        [pos],
        next_place=lead(pos),
        last_place=previous(pos),
    )
    segment = struct(
        "state", "start", (coalesce("next_place", end_pos) - pos).alias("length")
    )
    prefix_length = or_zero(only(pos - 1, isnull("last_place"))).alias("length")
    absent_prefix = struct(
        lit("absent").alias("state"), first_seq.alias("start"), prefix_length
    )
    return stage(
        transitions_df.select(*_FIELD_KEY, inline(array(absent_prefix, segment))).where(
            "length > 0"
        )
    )


def _columns(segments_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    state, is_type = col("state"), col("is_type")
    is_break = state != col("previous_state")
    latest_stable_df = runs_df.groupBy(*_FIELD_KEY).agg(
        max_by(state, only("start", is_type)).alias("settled_type"),
        max_by(state, only("start", ~is_type & is_break)).alias("presence"),
    )
    by_frequency = only(struct(-col("length"), state), ~state.isin("absent", "null"))
    return (
        segments_df.groupBy(*_FIELD_KEY, state)
        .agg(F.sum("length").alias("length"))
        .groupBy(*_FIELD_KEY)
        .agg(F.min(by_frequency)["state"].alias("commonest_type"))
        .join(latest_stable_df, _FIELD_KEY, "left")
        .where(~col("presence").eqNullSafe("absent"))
        .select(
            *_FIELD_KEY, coalesce("settled_type", "commonest_type").alias("json_type")
        )
    )
