"""Strict parsing of JSON objects whose fields may be missing, new or of the wrong type."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    map_from_entries,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from punchcard.functions import ColumnOrName

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# This control character never appears unescaped in valid JSON, so it is a safe delimiter.
_FIELD_DELIMITER = "\x01"

# ISO 8601 dates, and timestamps with an optional time of day and zone.
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_json_fields(text: ColumnOrName, names: Iterable[str]) -> Column:
    """Parse the named top-level fields into a struct of variants; null if not a JSON object."""
    return _parse_json_value(
        text, StructType([StructField(n, VariantType()) for n in names])
    )


def extract_raw_json_fields(text: ColumnOrName) -> Column:
    """Map each top-level field name to its raw JSON. The input must pass :func:`is_json_object`.

    Values are extracted without decoding, so numbers keep full precision. Only whitespace outside
    strings is removed. For duplicate keys, the last value is kept.
    """

    def delimit_fields(acc: Column, chunk: Column) -> Column:
        depth_delta = (
            when(chunk.isin("{", "["), 1).when(chunk.isin("}", "]"), -1).otherwise(0)
        )
        delimited = regexp_replace(
            chunk, rf'\G((?:{_STRING}|[^",]++)*+),', f"$1{_FIELD_DELIMITER}"
        )
        appended = concat(
            acc["text"], when(acc["depth"] == 0, delimited).otherwise(chunk)
        )
        return struct(
            appended.alias("text"), (acc["depth"] + depth_delta).alias("depth")
        )

    def parse_entry(field: Column) -> Column:
        def split_field(name: Column) -> Column:
            value = substr(field, length(name) + 2)
            return struct(unquote_json_value(name).alias("name"), value.alias("value"))

        return _evaluate_once(regexp_extract(field, _STRING, 0), split_field)

    def deduplicate_keys(entries: Column) -> Column:
        def keep_last(reversed_names: Column) -> Column:
            return F.filter(
                entries,
                lambda e, i: array_position(reversed_names, e["name"]) + i == count,
            )

        count = size(entries)
        return _evaluate_once(reverse(entries["name"]), keep_last)

    body = regexp_extract(
        regexp_replace(text, rf"({_STRING})|\s++", "$1"), "(?s).(.*).", 1
    )
    chunks = regexp_extract_all(body, lit(rf'(?:{_STRING}|[^"\[\]{{}}]++)++|.'), 0)
    initial = struct(lit("").alias("text"), lit(0).alias("depth"))
    fields = array_remove(
        split(aggregate(chunks, initial, delimit_fields)["text"], _FIELD_DELIMITER), ""
    )
    return map_from_entries(
        _evaluate_once(transform(fields, parse_entry), deduplicate_keys)
    )


def json_skeleton(text: ColumnOrName) -> Column:
    """Reduce each value in a JSON object to the minimum that :func:`json_type` needs.

    A feed has few distinct skeletons, so parsing those is cheaper than parsing every payload.
    """
    token_pattern = rf'({_STRING})(?=\s*+:)|(?=(")){_STRING}|-?\d[\d.eE+-]*+'
    return regexp_replace(text, token_pattern, "$1$2$2")


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is a single well-formed JSON object, without decoding its values."""
    return parse_json_fields(text, ["_"]).isNotNull()


def json_type(value: Column) -> Column:
    """Classify a raw JSON value as 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    first_char = left(value, lit(1))
    return (
        when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char != "n", "number")
        .otherwise("null")
    )


def unquote_json_value(value: Column) -> Column:
    """Decode a JSON string, convert JSON null to SQL null, and return other values unchanged."""
    decoded = from_json(concat(lit("["), value, lit("]")), ArrayType(StringType()))
    return (
        when(~value.startswith('"'), when(value != "null", value))
        .when(value.contains("\\"), decoded[0])
        .otherwise(substr(value, lit(2), length(value) - 2))
    )


def strict_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to a SQL type, returning null if its JSON type does not match.

    A plain cast would coerce ``"12"`` to a number, ``1`` to true and ``1.5`` to 1.
    """
    variant_type = schema_of_variant(value)
    if isinstance(data_type, BooleanType):
        return when(variant_type == "BOOLEAN", value.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return when(
            variant_type.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))"), value.try_cast(data_type)
        )
    if isinstance(data_type, NumericType):
        return when(
            variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast(data_type)
        )

    text = when(variant_type == "STRING", value.try_cast("string"))
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return when(text.rlike(rf"^{_DATE}\z"), text.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return _with_default_timezone(text).try_cast(data_type)
    raise TypeError(f"cannot read {data_type.simpleString()} from JSON")


def _parse_json_value(text: ColumnOrName, schema: StructType) -> Column:
    # Spark ignores content after the first value, so wrap the input in an array ending in a sentinel
    # object. The sentinel is the input's own hash, so the input cannot forge it and close the array.
    field = schema.names[0]
    sentinel = md5(text)
    wrapped = concat(
        lit("["), text, lit(f',{{{json.dumps(field)}:"'), sentinel, lit('"}]')
    )

    def unwrap(parsed: Column) -> Column:
        return when(get(parsed, 1)[field].try_cast("string") == sentinel, parsed[0])

    return _evaluate_once(from_json(wrapped, ArrayType(schema), _STANDARD_JSON), unwrap)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding the value to a lambda variable so it is evaluated once."""
    return transform(array(value), func)[0]


def _with_default_timezone(text: Column) -> Column:
    """Return an ISO 8601 timestamp with an explicit zone (default UTC); null for other formats."""
    return (
        when(text.rlike(rf"^{_DATE}{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_DATE}{_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
