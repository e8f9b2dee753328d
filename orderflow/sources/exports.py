"""Strict reader for CSV exports that supports multiline values and reads each file in parallel.

A line ends a record if the cumulative quote count at its end is even. Each task reads one block of a
file and flags the lines with an odd quote count. The counts from preceding blocks then determine which
lines belong to multiline records, and only those lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    is_valid_utf8,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode_outer,
    raise_error,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from orderflow.functions.csv_fields import (
    is_field_missing,
    split_fields,
    try_cast_field,
)
from orderflow.operators.relational import any_true, union_all
from orderflow.operators.skew import ROWS_PER_TASK
from orderflow.session import materialize
from orderflow.sources.validation import field_at, typed_columns, with_fields

# Longer records are rejected: they can only come from two stray quotes, and would be assembled in a single task.
MAX_RECORD_LINES = 100_000

_INFERRED_TYPES = (
    BooleanType(),
    LongType(),
    DecimalType(12, 2),
    DecimalType(38, 18),
    TimestampNTZType(),
)


class ExportError(ValueError):
    """Raised when a CSV export is malformed or does not match the expected schema."""


@dataclass(frozen=True)
class Export:
    """The CSV files under ``path``, with their ``header``, unparsed ``records`` (``raw_line``) and record count.

    ``n_records`` is derived from line and quote counts, independently of the assembled records.
    """

    path: str
    header: list[str] | None
    records: DataFrame
    n_records: int

    def rows(self, schema: StructType) -> DataFrame:
        """Parse the records using ``schema``. Empty strings become null, and other strings are unchanged.

        A header mismatch raises immediately. Malformed quoting, a wrong field count, invalid UTF-8, a
        missing required field, or a value that cannot be cast losslessly fails the job that reads the
        rows. A quoted empty string counts as empty but not missing.
        """
        if self.header not in (None, schema.names):
            raise ExportError(
                f"{self.path} has the columns {self.header}, not {schema.names}"
            )
        # The explode blocks predicate pushdown, which would cast each value a second time in the filter.
        typed = with_fields(self.records).withColumn(
            "row", explode(array(struct(*typed_columns(schema))))
        )
        positions = {name: index for index, name in enumerate(schema.names)}
        is_null = {name: col("row")[name].isNull() for name in positions}
        cast_cols = [
            column.name for column in schema if column.dataType != StringType()
        ]
        required_cols = [column.name for column in schema if not column.nullable]
        checks = {
            "encoding": ~is_valid_utf8("raw_line"),
            "shape": ~array_size("fields").eqNullSafe(len(schema)),
            "type": any_true(
                is_null[name] & (get("fields", positions[name]) != "")
                for name in cast_cols
            ),
            "missing": any_true(
                is_null[name]
                & (
                    name in cast_cols
                    or is_field_missing(col("raw_line"), positions[name])
                )
                for name in required_cols
            ),
        }
        # Each check appears once, which keeps the generated method small enough for the JVM to compile.
        error_exprs = (
            when(
                is_invalid,
                raise_error(
                    concat("path", lit(f": bad record: {reason}: "), "raw_line")
                ),
            )
            for reason, is_invalid in checks.items()
        )
        return typed.filter(coalesce(*error_exprs, lit(True))).select("row.*")

    def inferred_schema(self) -> StructType:
        """Infer the schema, giving each header column the narrowest type that fits all its values."""

        def check_castable_types(field: Column) -> Column:
            n_values = nullif(count(field), lit(0))
            return array(
                *(
                    count(try_cast_field(field, dtype)) == n_values
                    for dtype in _INFERRED_TYPES
                )
            )

        schema, names = StructType(), self.header or []
        type_checks = array(
            *(check_castable_types(field_at(index)) for index in range(len(names)))
        )
        for name, results in zip(
            names, with_fields(self.records).agg(type_checks).first()[0]
        ):
            schema.add(
                name,
                next(
                    (
                        dtype
                        for dtype, can_cast in zip(_INFERRED_TYPES, results)
                        if can_cast
                    ),
                    StringType(),
                ),
            )
        return schema


def open_exports(spark: SparkSession, paths: Sequence[str]) -> list[Export]:
    """Open each file or folder as an :class:`Export`. Lines end in LF or CRLF; blank ones between records are skipped."""
    export_lines = (
        _read_lines(spark, path).withColumn("export", lit(export_id))
        for export_id, path in enumerate(paths)
    )
    lines = materialize(union_all(export_lines), "export-lines")
    blocks = materialize(_summarize_blocks(lines), "export-blocks")
    summaries = {row.export: row for row in _summarize_exports(blocks).collect()}

    multiline_ids = (
        blocks.select("export", inline("runs"))
        .withColumn("row_id", explode("row_ids"))
        .drop("row_ids")
    )
    headers = blocks.filter("block = 0").select(
        "export", col("first_id").alias("row_id")
    )
    single_line_df = lines.filter("NOT is_blank").join(
        headers.union(multiline_ids.drop("record")), ["export", "row_id"], "left_anti"
    )
    sorted_lines = sort_array(collect_list(struct("block", "row_id", "value")))["value"]
    multiline_df = lines.join(multiline_ids, ["export", "row_id"]).groupBy(
        "export", "path", "record"
    )
    multiline_df = multiline_df.agg(array_join(sorted_lines, "\n").alias("value"))
    single_line_df, multiline_df = (
        df.select("export", "path", _strip_line_ending().alias("raw_line"))
        for df in (single_line_df, multiline_df)
    )

    exports = []
    for export_id, path in enumerate(paths):
        _, header, other_header, n_records, n_runs, malformed_path = summaries.get(
            export_id, (export_id, None, None, 0, 0, None)
        )
        if malformed_path:
            raise ExportError(f"{malformed_path} has a quote that is not closed")
        if header != other_header:
            raise ExportError(
                f"the files of {path} have different headers: {header} and {other_header}"
            )
        records = (
            single_line_df.union(multiline_df) if n_runs else single_line_df
        ).filter(col("export") == export_id)
        exports.append(Export(path, header, records.drop("export"), n_records))
    return exports


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header via :meth:`Export.rows`, inferring the schema if none is given."""
    export = open_exports(spark, [path])[0]
    return export.rows(schema or export.inferred_schema())


def write_csv(df: DataFrame, path: str, compress: bool = False) -> None:
    """Write ``df`` to a new folder of RFC 4180 files that round-trip through :func:`read_csv`.

    With ``compress``, files are gzipped. Gzip is not splittable, so each file is capped at ``ROWS_PER_TASK`` rows.
    """
    writer = (
        df.write.options(compression="gzip", maxRecordsPerFile=ROWS_PER_TASK)
        if compress
        else df.write
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path,
        header=True,
        escape='"',
        # If unset, this defaults to NUL, which drops NUL characters from quoted values.
        charToEscapeQuoteEscaping='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines and assign row IDs that are consecutive within each block."""
    value = col("value")
    n_quotes = octet_length(value) - octet_length(replace(value, lit('"')))
    return spark.read.text(path, lineSep="\n").select(
        value,
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row_id"),
        (n_quotes % 2 == 1).alias("is_odd"),
        value.isin("", "\r").alias("is_blank"),
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's first line, ``runs`` of lines in multiline records, and count of records ending in it."""
    row_id = col("row_id")
    blocks = lines.groupBy("export", "path", "block").agg(
        F.min(row_id).alias("first_id"),
        F.max(row_id).alias("last_id"),
        min_by("value", row_id).alias("value"),
        sort_array(collect_list(when(col("is_odd"), row_id))).alias("odd"),
        collect_list(when(col("is_blank"), row_id)).alias("blank"),
    )
    file_window = Window.partitionBy("export", "path")
    n_odd = size("odd")
    blocks = blocks.withColumns(
        {
            "after": F.sum(n_odd).over(file_window.orderBy("block")),
            "is_unclosed": F.sum(n_odd).over(file_window) % 2 == 1,
        }
    )
    n_odd_before = col("after") - n_odd
    ends_in_quotes = (col("after") % 2).cast("int")
    starts_in_quotes = (n_odd_before % 2).cast("int")
    boundaries = concat(
        array_repeat("first_id", starts_in_quotes),
        "odd",
        array_repeat("last_id", ends_in_quotes),
    )

    def build_run(start_id: Column, index: Column) -> Column:
        row_ids = sequence(start_id, col("edges")[index + 1]).alias("row_ids")
        return when(
            index % 2 == 0,
            struct(shiftright(n_odd_before + index, 1).alias("record"), row_ids),
        )

    blocks = blocks.withColumn("edges", boundaries).withColumn(
        "runs", array_compact(transform("edges", build_run))
    )
    n_single_line = (
        col("last_id")
        - col("first_id")
        + 1
        - size(array_union("blank", flatten("runs.row_ids")))
    )
    n_records = (
        n_single_line + size("runs") - ends_in_quotes - (col("block") == 0).cast("int")
    )
    return blocks.withColumn("n_records", n_records).drop("odd", "blank", "edges")


def _summarize_exports(blocks: DataFrame) -> DataFrame:
    """Return each export's min and max header, record and run counts, and a file with an unclosed quote, if any."""
    header = when(
        col("block") == 0, coalesce(split_fields(_strip_line_ending()), array())
    )
    runs = blocks.select("*", posexplode_outer("runs").alias("place", "run")).drop(
        "runs"
    )
    n_lines = F.sum(array_size("run.row_ids")).over(
        Window.partitionBy("export", "path", "run.record")
    )
    runs = runs.withColumn(
        "is_runaway", col("is_unclosed") | (n_lines > MAX_RECORD_LINES)
    )
    return runs.groupBy("export").agg(
        F.min(header),
        F.max(header),
        F.sum(when(zeroifnull("place") == 0, col("n_records"))),
        count("place"),
        F.min(when(col("is_runaway"), col("path"))),
    )


def _strip_line_ending() -> Column:
    line = col("value")
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
