"""Define measures and evaluate them with shared group-by fields and filters.

A measure is a formula over single-table aggregates. Each table is aggregated independently, using
the group-by fields and filters that propagate to it through foreign keys, and only the small
aggregated results are combined. Two fact tables are never joined at row level.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, try_divide

from punchcard.functions.arithmetic import only, or_zero, sum_columns
from punchcard.functions.money import from_cents, to_cents
from punchcard.operators.joins import filter_to_key_range
from punchcard.operators.relational import (
    Levels,
    expand_grouping_levels,
    null_safe_left_join,
    merge_on_groups,
    union_all,
    with_placeholder_row,
)
from punchcard.sources.schemas import (
    SCHEMAS,
    ForeignKey,
    foreign_keys,
    primary_key,
    upstream_tables,
)
from punchcard.sources.tables import Filters, Tables

# A Column or a SQL expression string.
Expression = Column | str


class Field(NamedTuple):
    """A table-qualified column reference."""

    table: str
    column: str

    @classmethod
    def named(cls, name: str) -> "Field":
        """The field written as ``table.column``."""
        table, _, column = name.partition(".")
        if table not in SCHEMAS or not column:
            raise ValueError(f"{name!r} is not of the form table.column")
        return cls(table, column)

    @property
    def label(self) -> str:
        """A column alias that stays unique when tables are joined."""
        return f"{self.table}__{self.column}"


@dataclass(frozen=True, eq=False)
class Aggregate:
    """An aggregation that applies ``reduce`` to ``value`` over a table's rows.

    ``reduce`` must also be able to merge its own partial results, as sum, min and max can. If
    ``per`` is set, rows are reduced for each non-null value of that field and ``across`` aggregates
    the results. ``only_if`` is a boolean field of a related table that must be true to include a row.
    """

    table: str
    value: Callable[[], Column]
    reduce: Callable[[Column], Column] = F.sum
    per: Field | None = None
    across: Callable[[Column], Column] = F.sum
    only_if: Field | None = None


@dataclass(frozen=True)
class Measure:
    """A formula that takes one column per aggregate in ``parts``."""

    parts: tuple[Aggregate, ...]
    formula: Callable[..., Column] = or_zero


def count_of(table: str, where: Expression | None = None) -> Measure:
    """Build a measure that counts the rows matching ``where``."""
    return sum_of(table, "1", where)


def sum_of(table: str, value: Expression, where: Expression | None = None) -> Measure:
    """Build a measure that sums ``value`` over the rows matching ``where`` (0 if none)."""
    return Measure(
        (Aggregate(table, lambda: only(_to_column(value), _to_column(where))),)
    )


def money_sum_of(
    table: str, amount: str, where: Expression | None = None, only_if: str | None = None
) -> Measure:
    """Build a measure that sums a monetary amount exactly over the matching rows (0 if none)."""
    cents = Aggregate(
        table,
        lambda: only(to_cents(amount), _to_column(where)),
        only_if=Field.named(only_if) if only_if else None,
    )
    return Measure((cents,), lambda total_cents: from_cents(or_zero(total_cents)))


def mean_of(table: str, column: str, *, money: bool = False) -> Measure:
    """Build a measure that averages a column's non-null values (null if none)."""
    total = money_sum_of(table, column) if money else sum_of(table, column)
    return derive_measure(try_divide, total, count_of(table, f"{column} IS NOT NULL"))


def distinct_count(table: str, column: str) -> Measure:
    """Build a measure for the exact count of a column's distinct non-null values."""
    return Measure(
        (Aggregate(table, lambda: lit(1), F.max, Field(table, column), count),)
    )


def derive_measure(formula: Callable[..., Column], *inputs: Measure) -> Measure:
    """Build a measure, such as a ratio, that is computed from other measures after aggregation."""

    def apply_formula(*agg_cols: Column) -> Column:
        col_iter = iter(agg_cols)
        return formula(*(m.formula(*(next(col_iter) for _ in m.parts)) for m in inputs))

    return Measure(
        tuple(agg for measure in inputs for agg in measure.parts), apply_formula
    )


def evaluate(
    tables: Tables,
    measures: Mapping[str, Measure],
    by: Sequence[str] | Mapping[str, str] = (),
    where: Filters | None = None,
    levels: Levels | None = None,
) -> DataFrame:
    """Evaluate measures, returning one row per group and one column per measure.

    ``by`` lists ``table.column`` fields, or maps output names to them. A group-by field or filter
    applies to its own table and to tables that reference it; unrelated measures repeat across its
    values. Rows with an unmatched foreign key fall in the null group. If ``levels`` is given, the
    result has one row per subtotal, identified by the ``level`` column.
    """
    groups, where = _parse_group_by(by), where or {}
    if unknown := where.keys() - SCHEMAS.keys():
        raise ValueError(f"cannot filter unknown tables: {sorted(unknown)}")
    grouping_levels = levels or {"only": list(groups)}
    aggregates = dict.fromkeys(
        agg for measure in measures.values() for agg in measure.parts
    )
    aliases = {agg: f"_part{i}" for i, agg in enumerate(aggregates)}

    full_grain_dfs, coarse_grain_dfs = [], []
    for batch in _batch_aggregates(aggregates):
        agg_df = _aggregate(
            tables, {a: aliases[a] for a in batch}, groups, where, grouping_levels
        )
        (
            full_grain_dfs if groups.keys() <= set(agg_df.columns) else coarse_grain_dfs
        ).append(agg_df)
    if not full_grain_dfs:
        raise ValueError(
            f"none of the measures can be grouped by all of {list(groups)}"
        )

    df = _merge_grouped_results(full_grain_dfs, list(groups), grouping_levels)
    for agg_df in coarse_grain_dfs:
        df = null_safe_left_join(
            df, agg_df, [c for c in agg_df.columns if c in df.columns]
        )
    return df.select(
        *(["level"] if levels else []),
        *groups,
        *(
            m.formula(*(col(aliases[a]) for a in m.parts)).alias(n)
            for n, m in measures.items()
        ),
    )


def _to_column(expression: Expression | None) -> Column | None:
    return expr(expression) if isinstance(expression, str) else expression


def _parse_group_by(by: Sequence[str] | Mapping[str, str]) -> dict[str, Field]:
    if isinstance(by, Mapping):
        return {alias: Field.named(name) for alias, name in by.items()}
    groups = {field.column: field for field in map(Field.named, by)}
    if len(groups) < len(by):
        raise ValueError(
            "two groups have the same column name; map output names to them"
        )
    return groups


def _primary_key_field(table: str) -> Field:
    return Field(table, primary_key(table))


def _batch_aggregates(aggregates: Collection[Aggregate]) -> list[list[Aggregate]]:
    """Group aggregates into batches that can share a single table scan."""
    local_per_fields = {
        a.table: a.per for a in aggregates if a.per and a.per.table == a.table
    }
    batches = defaultdict(list)
    for agg in aggregates:
        local_per = local_per_fields.get(agg.table)
        # Grouping by a foreign key is equivalent to grouping by the primary key it references.
        parent_keys = {
            _primary_key_field(fk.parent)
            for fk in foreign_keys(agg.table)
            if fk[:2] == local_per
        }
        batches[
            agg.table, local_per if agg.per in {None, *parent_keys} else agg.per
        ].append(agg)
    return list(batches.values())


def _aggregate(
    tables: Tables,
    aggregates: Mapping[Aggregate, str],
    groups: Mapping[str, Field],
    where: Filters,
    levels: Levels,
) -> DataFrame:
    """Compute one table's aggregates at each level, using the group-by fields that apply to it."""
    table = next(iter(aggregates)).table
    per_fields = sorted({agg.per for agg in aggregates} - {None})
    table_groups = {
        alias: field
        for alias, field in groups.items()
        if field.table in upstream_tables(table)
    }
    fields = {
        *table_groups.values(),
        *per_fields,
        *(agg.only_if for agg in aggregates),
    } - {None}

    keys = {fk.column for fk in _required_links(table, fields, where)}
    keys |= {field.column for field in fields if field.table == table}
    df = _filter_table(tables, table, where)
    if table == "transaction_items" and "member_transactions" in where:
        transactions_df = _filter_table(tables, "member_transactions", where)
        df = filter_to_key_range(df, transactions_df, "transaction_id")
    df = _pre_aggregate(df, keys, aggregates)
    df = _join_parent_fields(tables, table, df, fields, where).select(
        *(col(field.label).alias(alias) for alias, field in table_groups.items()),
        *(field.label for field in per_fields),
        *(
            only(n, a.only_if and col(a.only_if.label)).alias(n)
            for a, n in aggregates.items()
        ),
    )

    if len(levels) > 2 and (member_field := Field(table, "member_id")) in per_fields:
        # There is now one row per member and hierarchy node, so all levels can share one shuffle.
        df = df.repartition(member_field.label)
    df = expand_grouping_levels(df, levels)
    agg_exprs = {
        agg: agg.reduce(col(name)).alias(name) for agg, name in aggregates.items()
    }
    if per_fields:
        if all(field.table != table for field in per_fields):
            df = df.dropna(subset=[field.label for field in per_fields])
        df = df.groupBy(
            "level", *table_groups, *(field.label for field in per_fields)
        ).agg(*agg_exprs.values())
        for agg, name in aggregates.items():
            if agg.per:
                agg_exprs[agg] = agg.across(only(name, isnotnull(agg.per.label))).alias(
                    name
                )
    return df.groupBy("level", *table_groups).agg(*agg_exprs.values())


def _pre_aggregate(
    df: DataFrame, keys: set[str], aggregates: Mapping[Aggregate, str]
) -> DataFrame:
    """Pre-aggregate by ``keys`` so that joins process each member, store or product once."""
    if {"transaction_id", "sku"} <= keys:
        # This key pair is nearly unique, so aggregating would add a shuffle for no benefit.
        return df.select(
            *sorted(keys), *(a.value().alias(name) for a, name in aggregates.items())
        )
    partial_aggs = (
        agg.reduce(agg.value()).alias(name) for agg, name in aggregates.items()
    )
    return df.groupBy(*sorted(keys)).agg(*partial_aggs)


def _filter_table(tables: Tables, table: str, where: Filters) -> DataFrame:
    return tables[table].where(where[table]) if table in where else tables[table]


def _required_links(table: str, fields: set[Field], where: Filters) -> list[ForeignKey]:
    required_tables = {field.table for field in fields} | where.keys()
    return [
        fk for fk in foreign_keys(table) if upstream_tables(fk.parent) & required_tables
    ]


def _join_parent_fields(
    tables: Tables, table: str, df: DataFrame, fields: set[Field], where: Filters
) -> DataFrame:
    """Recursively join fields from parent tables, dropping rows whose parents are filtered out."""
    df = df.withColumns(
        {f.label: col(f.column) for f in sorted(fields) if f.table == table}
    )
    for fk in _required_links(table, fields, where):
        upstream = upstream_tables(fk.parent)
        parent_df = _filter_table(tables, fk.parent, where)
        parent_df = _join_parent_fields(
            tables, fk.parent, parent_df, fields, where
        ).select(
            col(primary_key(fk.parent)).alias(fk.column),
            *(field.label for field in sorted(fields) if field.table in upstream),
        )
        df = df.join(
            parent_df, fk.column, "inner" if upstream & where.keys() else "left"
        )
    return df


def _merge_grouped_results(
    results: list[DataFrame], groups: list[str], levels: Levels
) -> DataFrame:
    """Merge results into one row per group, including grand total rows even for empty input."""
    df = union_all(results)
    total_levels = [level for level, columns in levels.items() if not columns]
    for level in total_levels:
        df = with_placeholder_row(df, level=level)
    return (
        merge_on_groups([df], ["level", *groups])
        if total_levels or len(results) > 1
        else df
    )
