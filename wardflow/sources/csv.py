"""CSV readers and writers that preserve record order."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
)
from pyspark.sql.types import StructType

from wardflow.errors import DataQualityError
from wardflow.functions.columns import quoted
from wardflow.functions.delimited import split_fields
from wardflow.operators import landing
from wardflow.operators.cleaning import apply_inferred_types
from wardflow.operators.joins import join_lookup
from wardflow.operators.ranking import with_running_totals
from wardflow.schema import MISSING_VALUE_MARKERS, ROW_ID
from wardflow.session import materialize
from wardflow.sources.records import assemble_records
from wardflow.sources.storage import Storage, escape_glob

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If this is unset, the reader treats a NUL character next to a quote as an escape character.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_URI_PREFIX_PATTERN = r"^\w+:(//[^/]*)?"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header. Nulls are written as empty fields."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read :func:`write_csv` output, including multiline values. Without a schema, all columns are strings."""
    return spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST"
    ).csv(path, schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at or under ``path`` as rows of ``file_path``, ``line_no`` (1-based) and ``line_text``."""
    return with_line_numbers(with_file_position(scan_files(spark, path)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at or under ``path`` as CSV records; see :func:`wardflow.sources.records.assemble_records`."""
    return assemble_records(scan_files(spark, path, line_end="\n"))


def scan_files(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Recursively scan every file at ``path`` as text, regardless of name, decompressing by file extension.

    Large files are split unless their codec is not splittable. As usual in Spark, files whose names start with a dot
    or an underscore are treated as metadata and skipped.
    """
    return spark.read.text(
        escape_glob(str(path)), lineSep=line_end, recursiveFileLookup=True
    )


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return ``file_path`` relative to ``root``. Spark paths are URIs, so ``+`` must not be decoded as a space."""
    encoded_path = replace(
        regexp_replace("file_path", _URI_PREFIX_PATTERN, ""), lit("+"), lit("%2B")
    )
    root_length = len(
        re.sub(_URI_PREFIX_PATTERN, "", Storage(spark).qualified(str(root)))
    )
    return substr(url_decode(encoded_path), lit(root_length + 2))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, mapping fields by position to the bigint and string columns of ``schema``."""
    return parse_typed_records(read_records(spark, path), schema).select(
        *map(quoted, schema.names)
    )


def parse_typed_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the data records from :func:`read_records` into the columns of ``schema``, keeping lineage columns.

    Every field of every record is validated first, and any invalid record raises an error. (Spark's ``FAILFAST`` only
    validates the columns that a query references.)
    """
    invalid_row = (
        landing.find_invalid_lines(records_df, schema)
        .orderBy("file_path", "line_no")
        .first()
    )
    if invalid_row:
        detail = invalid_row.column_name or invalid_row.field_count
        raise DataQualityError(
            f"{invalid_row.file_path}, line {invalid_row.line_no}: {invalid_row.reason} ({detail})"
        )
    return landing.map_fields_to_columns(landing.split_lines(records_df), schema)


def read_csv_text(
    spark: SparkSession,
    path: str,
    *,
    numbered: bool = False,
    null_marks: Sequence[str] = ("",),
) -> DataFrame:
    """Read CSV files with all columns as strings. ``numbered`` adds ``row_id``, the row number in file order.

    Raises an error if the files' headers differ. Empty lines are skipped, and missing fields are null.
    """
    records_df = read_records(spark, path)
    column_names = _get_common_header(records_df, path)
    row_id_columns = []
    if numbered and ROW_ID not in column_names:
        counts_df = records_df.groupBy("file_path").agg(
            (F.max("record_no") - 1).alias("size")
        )
        offsets_df = with_running_totals(counts_df, [], ["file_path"], ["size"]).select(
            "file_path", "size_before"
        )
        records_df = join_lookup(records_df, offsets_df, "file_path")
        row_id_columns = [(col("size_before") + col("record_no") - 1).alias(ROW_ID)]
    fields_df = landing.split_lines(
        landing.data_lines(records_df, skip_empty=True), null_marks, trim=False
    )
    return fields_df.select(
        *row_id_columns,
        *(get("fields", i).alias(name) for i, name in enumerate(column_names)),
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    null_marks: Sequence[str] = MISSING_VALUE_MARKERS,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Read CSV files with schema inference. Null markers are applied first, so ``N/A`` keeps a column numeric."""
    return apply_inferred_types(
        read_csv_text(spark, path, numbered=numbered, null_marks=null_marks)
    )


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add each row's source file path and split offset to a batch or streaming file scan."""
    return scan_df.select(
        "*",
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("_split_start"),
    )


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add line numbers to a text scan from :func:`with_file_position`. The scan must not have been shuffled.

    A line number is the position within the split plus the line count of earlier splits, which avoids sorting lines.
    """
    lines_df = materialize(
        scan_df.withColumns(
            {
                "_split": struct("file_path", "_split_start"),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    splits_df = lines_df.groupBy("file_path", "_split").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    offsets_df = with_running_totals(
        splits_df, ["file_path"], ["_split"], ["size"]
    ).select("_split", (col("size_before") - col("first") + 1).alias("_offset"))
    joined_df = join_lookup(lines_df, offsets_df, "_split")
    return joined_df.selectExpr(
        "file_path", "_serial + _offset AS line_no", "value AS line_text"
    )


def _get_common_header(records_df: DataFrame, path: str) -> list[str]:
    by_header = records_df.filter("line_no = 1").groupBy(
        split_fields("line_text", trim=False).alias("names")
    )
    headers = (
        by_header.agg(F.min("file_path").alias("example")).orderBy("example").take(2)
    )
    if len(headers) != 1:
        details = (
            "; ".join(f"{header.example} has {header.names}" for header in headers)
            or "there is none"
        )
        raise DataQualityError(
            f"The files at {path} need one common header, but {details}"
        )
    return [name or f"_c{i}" for i, name in enumerate(headers[0].names)]
