"""Validation of delivered lines against their feed's schema, and type inference for schemaless loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from orderflow.functions.csv_fields import (
    BOOLEAN_PATTERN,
    INTEGER_PATTERN,
    try_cast_field,
    split_unquoted_fields,
)
from orderflow.functions.text import whole
from orderflow.functions.timestamps import STANDARD_FORMAT, try_parse_timestamp
from orderflow.operators.relational import any_true
from orderflow.sources.deliveries import Deliveries
from orderflow.sources.schemas import FEEDS


def validate_lines(
    deliveries: Deliveries, feeds: Sequence[str] = tuple(FEEDS)
) -> DataFrame:
    """Validate the data lines of ``feeds``, adding their ``fields`` and a rejection ``reason`` (null if valid).

    The reason is the first failed check: ``header`` (unexpected columns), ``shape`` (malformed quoting
    or wrong field count), ``missing`` (empty required field), ``type`` (invalid number or boolean).
    """
    lines = with_fields(deliveries.lines.filter(col("feed").isin(*feeds)))
    reason = when(~col("header_matches"), "header").when(
        ~_matches_header_width(), "shape"
    )
    for feed in feeds:
        reason = reason.when(col("feed") == feed, _value_error_reason(FEEDS[feed]))
    return lines.withColumn("reason", reason)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text, for the quarantine table."""
    return validated.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "feed", "reason", "raw_line"
    )


def accepted_rows(validated: DataFrame, feed: str) -> DataFrame:
    """Return one feed's valid lines as typed rows with their ingestion time, file name and line number."""
    accepted = validated.filter((col("feed") == feed) & col("reason").isNull())
    ingested_at = col("received_at").alias("ingested_at")
    return accepted.select(
        *typed_columns(FEEDS[feed]), ingested_at, "file_name", "line_no"
    )


def infer_types(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type for each column of each file, using the file's own header.

    This shows how a schemaless load would read the file: a single ``$`` turns a price column into text.
    """
    value = col("value")
    checks = {
        "boolean": value.rlike(whole(BOOLEAN_PATTERN)),
        "integer": value.rlike(whole(INTEGER_PATTERN)),
        "decimal": value.rlike(whole(rf"{INTEGER_PATTERN}(?:\.\d++)?")),
        "timestamp": try_parse_timestamp(value, STANDARD_FORMAT).isNotNull(),
    }
    narrowest_type = coalesce(
        *(when(bool_and(check), name) for name, check in checks.items()), lit("text")
    )
    types = (
        with_fields(deliveries.lines)
        .filter(_matches_header_width())
        .select("file_name", "feed", posexplode("fields").alias("offset", "value"))
        .filter(value != "")
        .groupBy("file_name", "feed", "offset")
        .agg(narrowest_type.alias("inferred_type"))
    )
    columns = deliveries.files.select(
        "file_name", "feed", posexplode("header").alias("offset", "column_name")
    )
    return columns.join(types, ["file_name", "feed", "offset"], "left").select(
        "file_name",
        (col("offset").cast("bigint") + 1).alias("position"),
        "feed",
        "column_name",
        coalesce("inferred_type", lit("empty")).alias("inferred_type"),
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each ``raw_line`` into a ``fields`` array, which is null if the quoting is malformed."""
    # The generator blocks predicate pushdown. With a plain column, each reference in a filter would re-split the line.
    return lines.withColumn(
        "fields", explode(array(split_unquoted_fields(col("raw_line"))))
    )


def field_at(index: int) -> Column:
    """Return the element of ``fields`` at ``index``, or null if it is empty."""
    return nullif(get("fields", index), lit(""))


def typed_columns(schema: StructType) -> list[Column]:
    """Cast ``fields`` to the columns of ``schema``."""
    return [
        try_cast_field(value, field.dataType).alias(field.name)
        for value, field in _fields_of(schema)
    ]


def _value_error_reason(schema: StructType) -> Column:
    fields = _fields_of(schema)
    has_missing_value = any_true(
        value.isNull() for value, field in fields if not field.nullable
    )
    has_type_error = any_true(
        value.isNotNull() & try_cast_field(value, field.dataType).isNull()
        for value, field in fields
        if field.dataType != StringType()
    )
    return when(has_missing_value, "missing").when(has_type_error, "type")


def _matches_header_width() -> Column:
    return (array_size("fields") == col("header_width")).eqNullSafe(True)


def _fields_of(schema: StructType) -> list[tuple[Column, StructField]]:
    return [(field_at(index), field) for index, field in enumerate(schema)]
