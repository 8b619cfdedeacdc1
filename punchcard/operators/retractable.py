"""Incrementally maintained per-group aggregates that support retractions.

A sum is retracted by subtracting, but a distinct count, minimum or maximum depends on the remaining
rows. Each such column is therefore also stored as a multiset, which counts the occurrences of each
value in each group. A batch reads and writes only the state affected by its own rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from punchcard.functions.arithmetic import or_zero, sum_columns
from punchcard.operators.relational import union_all
from punchcard.sources.keyed_table import KeyedTable, RangePartitioning
from punchcard.sources.schemas import BIGINT, columns
from punchcard.sources.storage import child, run_concurrently

_GROUPS_PER_RANGE = 1 << 20
_MULTISETS_PER_RANGE = 1 << 16


class RetractableTotals:
    """Maintain ``row_count`` and other aggregates, grouped by the integer column ``group_col``.

    Each of ``sums`` is summed under its own name, each of ``extremes`` produces ``min_<name>`` and
    ``max_<name>``, and each integer column in ``distinct`` produces ``distinct_<name>``. Null group
    keys and values are ignored. ``schema`` is the schema of the input rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: StructType,
        group_col: str,
        *,
        sums: Sequence[str] = (),
        extremes: Sequence[str] = (),
        distinct: Sequence[str] = (),
    ):
        def make_multiset(kind: str, name: str, partition_col: str) -> KeyedTable:
            types = {
                group_col: BIGINT,
                name: schema[name].dataType,
                "copies": BIGINT,
                "added": BIGINT,
            }
            path = child(base_path, f"{kind}_{name}")
            partitioning = RangePartitioning(partition_col, _MULTISETS_PER_RANGE)
            return KeyedTable(
                spark, path, columns(**types), [group_col, name], ranges=partitioning
            )

        self.spark = spark
        self.group = group_col
        self.sums = sums
        # Recomputing a min or max needs all values of a group, but a distinct count needs only the
        # changed values. Partitioning those by value avoids scanning all of a large group.
        self.extremes = {
            name: make_multiset("extremes", name, group_col) for name in extremes
        }
        self.distinct = {
            name: make_multiset("distinct", name, name) for name in distinct
        }
        self._additive = [
            "row_count",
            *sums,
            *(f"distinct_{name}" for name in distinct),
        ]
        min_max_types = {
            f"{agg}_{n}": schema[n].dataType for n in extremes for agg in ("min", "max")
        }
        totals_schema = columns(
            **dict.fromkeys([group_col, *self._additive], BIGINT), **min_max_types
        )
        partitioning = RangePartitioning(group_col, _GROUPS_PER_RANGE)
        self.totals = KeyedTable(
            spark,
            child(base_path, "totals"),
            totals_schema,
            [group_col],
            ranges=partitioning,
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Add the rows whose ``sign`` is 1 and retract those whose ``sign`` is -1.

        Batch IDs are consecutive from 1. Each table is written once per batch, so an interrupted
        batch can be retried with the same rows and resumes where it stopped.
        """
        if self.totals.version() >= batch_id:
            return
        if self.totals.version() < batch_id - 1:
            raise ValueError(
                f"step {batch_id} cannot follow step {self.totals.version()}"
            )
        changes = changes.where(isnotnull(self.group))
        multisets = [*self.extremes.values(), *self.distinct.values()]
        stale_tables = [table for table in multisets if table.version() < batch_id]
        run_concurrently(
            self.spark,
            lambda table: _update_multiset_counts(table, changes),
            stale_tables,
        )
        self.totals.upsert(self._new_totals(changes))

    def _new_totals(self, changes: DataFrame) -> DataFrame:
        occurrences, sign = col("copies"), col("sign")
        signed_values = ((sign * col(name)).alias(name) for name in self.sums)
        dfs = [
            self.totals.look_up(changes).select(self.group, *self._additive),
            changes.select(self.group, sign.alias("row_count"), *signed_values),
        ]
        agg_exprs = sum_columns(*self._additive)
        for name, table in self.distinct.items():
            delta = (occurrences > 0).cast("int") - (occurrences > col("added")).cast(
                "int"
            )
            dfs.append(
                table.last_upserted().select(
                    self.group, delta.alias(f"distinct_{name}")
                )
            )
        for name, table in self.extremes.items():
            active_values = table.look_up(changes).where(occurrences > 0)
            dfs.append(active_values.select(self.group, col(name).alias(f"min_{name}")))
            agg_exprs.append(F.min(f"min_{name}").alias(f"min_{name}"))
            agg_exprs.append(F.max(f"min_{name}").alias(f"max_{name}"))
        return union_all(dfs).groupBy(self.group).agg(*agg_exprs)


def _update_multiset_counts(multiset: KeyedTable, changes: DataFrame) -> None:
    deltas = (
        changes.dropna(subset=multiset.key)
        .groupBy(*multiset.key)
        .agg(F.sum("sign").alias("added"))
        .where("added <> 0")
    )
    joined = deltas.join(multiset.look_up(changes).drop("added"), multiset.key, "left")
    multiset.upsert(joined.withColumn("copies", or_zero("copies") + col("added")))
