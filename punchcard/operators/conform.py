"""Schema enforcement, validation and column mapping."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DataType, DateType, StructType

from punchcard.functions.dates import utc_date

# Maps each target column to its source column ("from") and a "default" for nulls. Both are
# optional, and the mapping can be stored as JSON.
ColumnMapping = Mapping[str, Mapping[str, object]]

# Each type can be widened losslessly to any later type in its chain.
_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class SchemaError(ValueError):
    """Raised when a table's columns, types or values do not match its declared schema."""


def can_widen(source_type: DataType, target_type: DataType) -> bool:
    """Return whether ``source_type`` matches or widens losslessly to ``target_type``."""
    source = source_type.simpleString()
    target = target_type.simpleString()
    return source == target or any(
        source in chain and target in chain[chain.index(source) :]
        for chain in _WIDENING_CHAINS
    )


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the declared columns and cast them to their types, allowing only lossless widening."""
    actual_types = {field.name: field.dataType for field in df.schema}
    for field in schema:
        if field.name not in actual_types:
            raise SchemaError(f"{table_name} lacks column {field.name}")
        if not can_widen(actual_types[field.name], field.dataType):
            raise SchemaError(
                f"{table_name}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"which does not fit {field.dataType.simpleString()}"
            )
    return df.to(schema)


def verify_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` unless the column names, types and order match the schema exactly."""
    actual, expected = (
        [f.simpleString() for f in fields] for fields in (df.schema, schema)
    )
    if actual != expected:
        missing = [column for column in expected if column not in actual]
        extra = [column for column in actual if column not in expected]
        problem = (
            f"lacks {missing} and has {extra}"
            if missing or extra
            else "is out of order"
        )
        raise SchemaError(f"{table_name} {problem}")


def conform_to_schema(
    df: DataFrame, mapping: ColumnMapping, schema: StructType
) -> DataFrame:
    """Map an external table to a schema by renaming columns, casting and applying defaults.

    Values that cannot be cast are treated as null, and timestamps are converted to dates in UTC.
    Unmapped columns are filled with typed nulls.
    """
    for target, rule in mapping.items():
        if target not in schema.names:
            raise SchemaError(f"the mapping fills unknown column {target}")
        if unknown := rule.keys() - {"from", "default"}:
            raise SchemaError(
                f"the mapping of {target} has unknown entries {sorted(unknown)}"
            )
        if "from" in rule and rule["from"] not in df.columns:
            raise SchemaError(
                f"the mapping of {target} names missing column {rule['from']}"
            )

    source_types, columns = dict(df.dtypes), []
    for field in schema:
        rule = mapping.get(field.name, {})
        value = df[f"`{rule['from']}`"] if "from" in rule else lit(None)
        if "from" in rule and (source_types[rule["from"]], field.dataType) == (
            "timestamp",
            DateType(),
        ):
            value = utc_date(value)
        default = lit(rule.get("default")).cast(field.dataType)
        columns.append(
            coalesce(value.try_cast(field.dataType), default).alias(field.name)
        )
    return df.select(*columns)
