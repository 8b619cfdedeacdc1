"""Change point detection for long state sequences, ignoring transient changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from punchcard.functions.arithmetic import or_zero
from punchcard.operators.ordered import lead, previous, running_sum, prefix_scan
from punchcard.sources.storage import stage


def stable_runs(
    segments: DataFrame, group_cols: Sequence[str], min_length: int
) -> DataFrame:
    """Return each group's maximal runs of at least ``min_length`` consecutive equal states.

    A segment represents ``length`` elements in one ``state``, beginning at ``start``. A run has the
    same columns plus ``previous_state``, the state of the preceding stable run, if any. A run is a
    change point if the two states differ. No task has to hold an entire sequence.
    """
    state = col("state")
    length = col("length")
    end = col("end")
    scans = {
        "before": previous(state),
        "after": lead(state),
        "end": running_sum(length),
    }
    is_run_start = ~state.eqNullSafe(col("before"))
    is_run_end = ~state.eqNullSafe(col("after"))
    boundaries = stage(
        prefix_scan(segments, group_cols, ["start"], **scans).where(
            is_run_start | is_run_end
        )
    )
    # Only the first and last segments of a multi-segment run remain, so the next row has its end.
    run_end = when(is_run_end, end).otherwise(col("next_end"))
    runs = (
        prefix_scan(boundaries, group_cols, ["start"], next_end=lead(end))
        .where(is_run_start)
        .select(*group_cols, "state", "start", (run_end - end + length).alias("length"))
        .where(length >= min_length)
    )
    return prefix_scan(
        stage(runs), group_cols, ["start"], previous_state=previous(state)
    )
