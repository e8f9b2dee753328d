"""Strict parsing of individual CSV lines.

``from_csv`` repairs stray quotes and pads short lines, which hides the errors that must be
reported for quarantined records. These expressions accept only well-formed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from orderflow.functions.text import whole

INTEGER_PATTERN = r"[+-]?\d++"
BOOLEAN_PATTERN = r"(?i:true|false)"

# Matches a quoted or unquoted field. Possessive quantifiers keep matching time linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.rlike(whole(f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")), fields)


def is_field_missing(line: Column, place: int) -> Column:
    """Check whether the field at zero-based index ``place`` of a well-formed line is empty and unquoted."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},){{{place}}}(?:,|\z)")


def split_unquoted_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Return null if the quoting is malformed."""
    return when(~line.contains('"'), split(line, ",")).otherwise(
        transform(split_raw_fields(line), _unquote)
    )


def split_fields(line: Column) -> Column:
    """Split a line with :func:`split_unquoted_fields`, converting empty fields to null."""
    return transform(
        split_unquoted_fields(line), lambda field: when(field != "", field)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def try_cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``. Return null unless it has the expected format and fits without rounding."""
    match data_type:
        case StringType():
            return field
        case LongType():
            pattern = INTEGER_PATTERN
        case DecimalType(scale=scale):
            pattern = rf"{INTEGER_PATTERN}(?:\.\d{{1,{scale}}})?"
        case BooleanType():
            pattern = BOOLEAN_PATTERN
        case TimestampNTZType():
            pattern = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
        case _:
            raise TypeError(f"CSV files cannot hold {data_type.simpleString()} columns")
    return when(field.rlike(whole(pattern)), field.try_cast(data_type))
