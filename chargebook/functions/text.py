"""Column expressions for enforcing field widths and for parsing and formatting typed values."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    rtrim,
    substring,
    substring_index,
)
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from chargebook.schemas import AMOUNT_TYPE, Field, Padding

# Accepted input formats. A cast alone would also accept whitespace, exponents and partial dates.
_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_PATTERNS_BY_TYPE = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    AMOUNT_TYPE: r"-?[0-9]{1,15}(\.[0-9]{1,4})?",
    TimestampNTZType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def exceeds_width(text: Column, field: Field) -> Column:
    effective_text = text if field.padding is Padding.COUNTED else rtrim(text)
    return length(effective_text) > field.width


def to_stored_text(text: Column, field: Field) -> Column:
    """Apply the field's trailing-space policy to a string that fits its width."""
    if field.padding is Padding.TRIMMED:
        return rtrim(text)
    return (
        text if field.padding is Padding.VERBATIM else substring(text, 1, field.width)
    )


def any_exceeds_width(fields: Iterable[Field]) -> Column:
    """Return whether any column exceeds its field's width. The result is never null."""
    checks = [exceeds_width(col(field.name), field) for field in fields if field.width]
    return coalesce(reduce(or_, checks), lit(False))


def stored_text_columns(fields: Iterable[Field]) -> dict[str, Column]:
    """Return a `withColumns` mapping that converts text columns to their stored form."""
    return {
        field.name: to_stored_text(col(field.name), field)
        for field in fields
        if field.width
    }


def is_invalid_value(text: Column, field: Field) -> Column:
    """Return whether a string is invalid for the field, or null if the string is null."""
    if field.width:
        return exceeds_width(text, field)
    is_parseable = text.isNull() | parse_field(text, field).isNotNull()
    return ~(text.rlike(rf"\A{_PATTERNS_BY_TYPE[field.data_type]}\z") & is_parseable)


def parse_field(text: Column, field: Field) -> Column:
    """Parse a valid string into the field's data type."""
    return (
        to_stored_text(text, field)
        if field.width
        else text.try_cast(field.data_type.simpleString())
    )


def format_field(field: Field) -> Column:
    """Format a column as a string `parse_field` can read. Timestamps lose fractional seconds."""
    text = col(field.name).cast("string")
    return (
        substring_index(text, ".", 1) if field.data_type == TimestampNTZType() else text
    )
