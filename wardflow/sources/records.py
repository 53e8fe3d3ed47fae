"""Parallel parsing of CSV files into records, with support for newlines inside quoted fields.

A task that starts in the middle of a file cannot know whether it starts inside quotes, which is why Spark's multiline
reader uses a single task per file. Here each task parses its split speculatively under both start states. A sequential
pass over one summary row per split then resolves the actual state, and only lines of multiline records are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lower,
    make_valid_utf8,
    sort_array,
    struct,
    substring_index,
    when,
)

from wardflow.errors import DataQualityError
from wardflow.operators.frames import union_all
from wardflow.operators.joins import join_lookup
from wardflow.session import materialize, scratch_table

# File extensions that Spark decompresses, mapped to their codecs.
CODECS = {
    "gz": "gzip",
    "bz2": "bzip2",
    "deflate": "deflate",
    "lz4": "lz4",
    "snappy": "snappy",
    "zst": "zstd",
}

# A field is quoted if its first non-space character is a quote. Other quotes are literal.
_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'
_QUOTED_FIELD_END_PATTERN = rf'{_QUOTED_TEXT_PATTERN}"(?:[^,"][^,]*)?'
_COMPLETE_FIELD_PATTERN = rf' *(?:"{_QUOTED_FIELD_END_PATTERN}|[^ ,"][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_COMPLETE_FIELD_PATTERN},)* *"{_QUOTED_TEXT_PATTERN}'

# Match a line that ends inside quotes, given that it starts outside (first pattern) or inside (second pattern).
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_UNCLOSED_QUOTE_PATTERN}\z",
    rf"\A(?:{_QUOTED_TEXT_PATTERN}|{_QUOTED_FIELD_END_PATTERN},{_UNCLOSED_QUOTE_PATTERN})\z",
)

_SPLIT_COLUMN_DDL = "split struct<file_path: string, file_size: bigint, start: bigint>"
_PARSE_STATE_COLUMNS = ("if_outside", "if_inside")
_PARSE_STATE_TYPE = (
    "struct<records_begun: bigint, continues: boolean, is_open: boolean>"
)
_PARSE_STATE_FIELDS = ["records_begun", "continues", "is_open"]
_SPLIT_START_DDL = "starts_inside boolean, records_before bigint, first_line bigint, never_closed boolean"


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble CSV records from a text scan delimited by line feeds.

    The result has ``file_path``, ``file_size``, ``record_no`` and ``line_no`` (the record's first line), both 1-based,
    and ``line_text``, the record without its line terminator. Empty lines between records are kept but do not increment
    ``record_no``. Raises an error if a file ends inside quotes.
    """
    split = struct(
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("start"),
    )
    schema = f"{_SPLIT_COLUMN_DDL}, line string, lines_before bigint, " + ", ".join(
        f"{name} {_PARSE_STATE_TYPE}" for name in _PARSE_STATE_COLUMNS
    )
    columns = [split.alias("split"), make_valid_utf8("value").alias("line")]
    scan_df = union_all(df.select(*columns) for df in _scans_by_compression(lines_df))
    # Use columnar storage so that passes which only count or number lines do not read the line text.
    parsed_df = scratch_table(
        scan_df.mapInArrow(_parse_speculatively, f"{schema}, may_be_last boolean")
    )

    candidates_df = parsed_df.filter("may_be_last")
    last_lines_df = candidates_df.groupBy("split").agg(
        F.max(struct("lines_before", *_PARSE_STATE_COLUMNS)).alias("last")
    )
    start_states_df = materialize(
        last_lines_df.groupBy("split.file_path").applyInArrow(
            _resolve_split_start_states, f"{_SPLIT_COLUMN_DDL}, {_SPLIT_START_DDL}"
        )
    )
    if unterminated := start_states_df.filter("never_closed").first():
        raise DataQualityError(
            f"{unterminated.split.file_path} ends inside a quoted value"
        )

    parse_state = when(col("starts_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    line_without_cr = expr(
        "if(endswith(line, '\\r'), left(line, length(line) - 1), line)"
    )
    resolved_df = join_lookup(parsed_df, start_states_df, "split").select(
        "split.file_path",
        "split.file_size",
        (col("records_before") + parse_state["records_begun"]).alias("record_no"),
        (col("first_line") + col("lines_before")).alias("line_no"),
        when(parse_state["is_open"], col("line"))
        .otherwise(line_without_cr)
        .alias("line_text"),
        (parse_state["continues"] | parse_state["is_open"]).alias("is_part"),
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    multiline_df = (
        resolved_df.filter("is_part")
        .groupBy("file_path", "file_size", "record_no")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line_text"], "\n").alias("line_text"),
        )
    )
    return (
        resolved_df.filter("NOT is_part")
        .drop("is_part")
        .unionByName(materialize(multiline_df))
    )


def _scans_by_compression(lines_df: DataFrame) -> list[DataFrame]:
    """Return separate scans for bzip2, other compressed and uncompressed files, slowest to read first.

    Spark packs files into tasks by on-disk size. Mixed with uncompressed files, the compressed ones would all fit in
    one or two tasks that start last and become stragglers. A separate scan distributes them across all cores.
    """
    extension = lower(substring_index("_metadata.file_name", ".", -1))
    predicates = [
        extension == "bz2",
        extension.isin(*CODECS) & (extension != "bz2"),
        ~extension.isin(*CODECS),
    ]
    return [lines_df.filter(predicate) for predicate in predicates]


def _parse_speculatively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's index within its split, and its parse state for a split starting outside or inside quotes.

    ``may_be_last`` flags a split's last line in each batch, so only those rows are compared to find the split's end.
    """
    current_split, lines_before, states = None, 0, []
    for lines in (
        chunk
        for batch in filter(len, batches)
        for chunk in _slice_batch_by_split(batch)
    ):
        if lines["split"][0] != current_split:
            current_split = lines["split"][0]
            lines_before = 0
            states = [(False, 0), (True, 0)]
        open_if_outside, open_if_inside = (
            pc.match_substring_regex(lines["line"], pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in _ENDS_IN_QUOTES_PATTERNS
        )
        has_text = ~pc.is_in(lines["line"], pa.array(["", "\r"])).to_numpy(
            zero_copy_only=False
        )
        lines = lines.append_column(
            "lines_before", pa.array(lines_before + np.arange(len(lines)))
        )
        for i, (in_quotes, record_count) in enumerate(states):
            is_open = _track_quote_state(in_quotes, open_if_outside, open_if_inside)
            records_begun = record_count + np.cumsum(has_text & ~is_open[:-1])
            parse_state = pc.make_struct(
                records_begun,
                is_open[:-1],
                is_open[1:],
                field_names=_PARSE_STATE_FIELDS,
            )
            lines, states[i] = lines.append_column(
                _PARSE_STATE_COLUMNS[i], parse_state
            ), (is_open[-1], records_begun[-1])
        lines_before += len(lines)
        yield lines.append_column(
            "may_be_last", pa.array(np.arange(len(lines)) == len(lines) - 1)
        )


def _slice_batch_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    paths, _, offsets = batch["split"].flatten()
    split_changed = pc.or_(
        pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
    )
    boundaries = np.flatnonzero(split_changed.to_numpy(zero_copy_only=False)) + 1
    return (
        batch[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
    )


def _track_quote_state(
    in_quotes: bool, open_if_outside: np.ndarray, open_if_inside: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open before the first line and after each line.

    Each line either resets the state to a fixed value regardless of the previous state, preserves it, or toggles it.
    """
    end_state = np.r_[in_quotes, open_if_outside]
    is_reset = np.r_[True, open_if_outside == open_if_inside]
    toggle_count = np.cumsum(end_state & ~is_reset)
    last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    return end_state[last_reset] ^ ((toggle_count - toggle_count[last_reset]) % 2 == 1)


def _resolve_split_start_states(file: pa.Table) -> pa.Table:
    """Resolve the start state of every split in a file, given the last line of each split."""
    splits = sorted(file.to_pylist(), key=lambda row: row["split"]["start"])
    in_quotes, record_count, line_no = False, 0, 1
    for row in splits:
        last_line = row.pop("last")
        row.update(
            starts_inside=in_quotes,
            records_before=record_count,
            first_line=line_no,
            never_closed=False,
        )
        parse_state = last_line[_PARSE_STATE_COLUMNS[in_quotes]]
        in_quotes = parse_state["is_open"]
        record_count += parse_state["records_begun"]
        line_no += last_line["lines_before"] + 1
    splits[-1]["never_closed"] = in_quotes
    return pa.Table.from_pylist(splits)
