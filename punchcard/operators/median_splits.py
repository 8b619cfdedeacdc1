"""Mondrian partitioning (LeFevre et al., 2006) into boxes of at least k rows.

Each box is split on the splittable attribute for which it has the largest fraction of all distinct
values, as close to the median as possible while leaving k rows on each side. Identical rows are
first aggregated into one cell. Large boxes are split in distributed rounds, and boxes that are
small enough are finished within one task. Both paths use the same rule and give the same boxes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
)

from punchcard.functions.arithmetic import only
from punchcard.functions.codes import look_up
from punchcard.operators.ordered import running_sum, prefix_scan
from punchcard.operators.relational import semi_join
from punchcard.sources.storage import stage

CELLS_PER_TASK = 100_000


def split_at_medians(
    df: DataFrame,
    attributes: Sequence[str],
    k: int,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Return each distinct combination of attribute values with its ``row_count`` and ``box`` ID.

    Nulls sort first. No final box can be split into two of at least ``k`` rows, and an input with
    fewer than ``k`` rows forms one box. A box ID encodes the side taken at each split.
    """
    if k < 1:
        raise ValueError("a box must hold at least one row")
    cell_counts = df.groupBy(*attributes).agg(F.count("*").alias("row_count"))
    cells = stage(cell_counts.withColumn("box", lit("")))
    distinct_counts = cells.agg(
        *(count_distinct(struct(name)) for name in attributes)
    ).first()
    domain_widths = {
        name: max(count - 1, 1) for name, count in zip(attributes, distinct_counts)
    }

    while not (oversized := _oversized_boxes(cells, cells_per_task)).isEmpty():
        splits = stage(
            _find_best_splits(semi_join(cells, oversized, "box"), domain_widths, k)
        )
        if splits.isEmpty():
            break
        above_split = {
            i: array(name) > array(col("cut")[name])
            for i, name in enumerate(domain_widths)
        }
        side = look_up("cut.attribute", above_split).cast("int").cast("string")
        split_cells = cells.join(splits, "box", "left").withColumn(
            "box", concat_ws("", "box", side)
        )
        cells = stage(split_cells.select(*cells.columns))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boxes = cells.repartition(num_partitions, "box").groupBy("box")
    return boxes.applyInArrow(_make_local_splitter(domain_widths, k), cells.schema)


def _oversized_boxes(cells: DataFrame, max_cells: int) -> DataFrame:
    return cells.groupBy("box").count().where(col("count") > max_cells)


def _find_best_splits(
    cells: DataFrame, domain_widths: dict[str, int], k: int
) -> DataFrame:
    """Return each splittable box's ``cut``: an ``attribute`` and the lower side's maximum value."""
    attribute = col("attribute")
    lower_count = col("lower")
    size = col("size")
    # One row per value of each attribute, with the other attribute columns set to null.
    value_counts = stage(
        cells.withColumn("attribute", explode(lit(list(range(len(domain_widths))))))
        .groupBy(
            "box",
            attribute,
            *(only(a, attribute == i).alias(a) for i, a in enumerate(domain_widths)),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )
    group_cols = ["box", "attribute"]
    width = (F.count("*") - 1) / look_up(
        attribute, dict(enumerate(domain_widths.values()))
    )
    attribute_stats = value_counts.groupBy(*group_cols).agg(
        F.sum("row_count").alias("size"), width.alias("width")
    )
    is_not_null = greatest(lit(False), *map(isnotnull, domain_widths))
    sort_key = struct(
        -col("width"),
        attribute,
        F.abs(2 * lower_count - size),
        lower_count,
        *domain_widths,
    )
    return (
        prefix_scan(
            value_counts,
            group_cols,
            [is_not_null, *domain_widths],
            lower=running_sum("row_count"),
        )
        .join(attribute_stats, group_cols)
        .where((lower_count >= k) & (size - lower_count >= k))
        .groupBy("box")
        .agg(F.min(sort_key).alias("cut"))
    )


def _make_local_splitter(domain_widths: dict[str, int], k: int):
    """Build the ``applyInArrow`` function that splits one box until no valid split remains."""

    def find_upper_mask(ranks: np.ndarray, counts: np.ndarray) -> np.ndarray | None:
        size, splits = counts.sum(), []
        for attribute, domain_width in enumerate(
            domain_widths.values() if size >= 2 * k else ()
        ):
            values, inverse = np.unique(ranks[attribute], return_inverse=True)
            lower_counts = np.bincount(inverse, counts).cumsum()
            median_index = np.abs(2 * lower_counts - size).argmin()
            if k <= lower_counts[median_index] <= size - k:
                splits.append(
                    (-(len(values) - 1) / domain_width, attribute, values[median_index])
                )
        if not splits:
            return None
        _, attribute, threshold = min(splits)
        return ranks[attribute] > threshold

    def split_box(cells: pa.Table) -> pa.Table:
        rank_options = {"null_placement": "at_start", "tiebreaker": "dense"}
        ranks = np.array(
            [
                pc.rank(cells[name].combine_chunks(), **rank_options)
                for name in domain_widths
            ]
        )
        counts = cells["row_count"].to_numpy()
        box_ids = np.empty(len(cells), object)
        stack = [(cells["box"][0].as_py(), np.arange(len(cells)))]
        while stack:
            box_id, indices = stack.pop()
            if (
                upper_mask := find_upper_mask(ranks[:, indices], counts[indices])
            ) is None:
                box_ids[indices] = box_id
            else:
                stack += [
                    (f"{box_id}0", indices[~upper_mask]),
                    (f"{box_id}1", indices[upper_mask]),
                ]
        return cells.drop_columns("box").append_column(
            "box", pa.array(box_ids, pa.string())
        )

    return split_box
