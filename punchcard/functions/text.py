"""String expressions for formatting, normalisation, masking and tokenisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    trim,
)

from punchcard.functions import ColumnOrName

WHITE_SPACE = r"\p{IsWhite_Space}"

# Placeholder for the redacted part of an email address.
EMAIL_MASK = "***@***.com"


def full_name() -> Column:
    """Concatenate a member's first and last name as stored; null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and lowercase the text for matching."""
    return lower(trim(text))


def mask_email(email: ColumnOrName, prefix_length: int = 3) -> Column:
    """Keep the first ``prefix_length`` characters of an email address and append a fixed mask."""
    return concat(substring(email, 1, prefix_length), lit(EMAIL_MASK))


def strip_trailing_whitespace(text: ColumnOrName) -> Column:
    """Remove trailing Unicode whitespace."""
    # The lookbehind tries each whitespace run only once, keeping matching linear on long runs.
    return regexp_replace(text, rf"(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", "")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return strip_trailing_whitespace(regexp_replace(text, rf"\A{WHITE_SPACE}+", ""))


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens. Null input yields an empty array."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return array_remove(split(lower(concat_ws(" ", tokens)), " "), "")
