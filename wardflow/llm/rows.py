"""Row keys for a corpus, selection by row key, and row numbering within arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from wardflow.functions.columns import column
from wardflow.operators.dedup import keep_first

ROW_KEY = "row_key"

# Each group is numbered in 2**10 slices, so even ten billion rows give only ten million per slice.
SLICE_BITS = 10


def sanitize_text(col_name: str = "text") -> Column:
    """Prepare a text column for tasks: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def row_key() -> Column:
    """Return a non-null key that is equal only for rows with the same id and text. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias(ROW_KEY)


def select_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each :func:`row_key` in ``keys_df``, breaking ties by the other columns."""
    tiebreaker = struct(
        *(column(name) for name in docs.columns if name != "text")
    ).cast("string")
    keyed_df = docs.select(
        row_key(), tiebreaker.alias("others"), struct("*").alias("row")
    )
    deduplicated_df = keep_first(keyed_df, [ROW_KEY], ["others"])
    return deduplicated_df.join(keys_df.select(ROW_KEY), ROW_KEY, "left_semi").select(
        "row.*"
    )


def with_shuffled_index(
    df: DataFrame, group_col: str, row_id: Column, output_col: str
) -> DataFrame:
    """Add a contiguous zero-based index within each non-null ``group_col`` value, ordered by a hash of ``row_id``.

    The leading bits of the hash split each group into slices. Each slice is numbered independently and offset by the
    sizes of the preceding slices, so no single task processes a whole group. ``df`` is read twice and should be cheap
    to compute.
    """
    row_hash = xxhash64(row_id, lit(output_col))
    sliced_df = df.select(
        column(group_col).alias("group"),
        shiftright(row_hash, 64 - SLICE_BITS).alias("slice"),
        struct(row_hash, row_id).alias("order"),
        struct(*map(column, df.drop(output_col).columns)).alias("row"),
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("slice")
    ) - col("count")
    offsets_df = (
        sliced_df.groupBy("group", "slice")
        .count()
        .select("group", "slice", slice_offset.alias("offset"))
    )
    index_in_slice = (
        row_number().over(Window.partitionBy("group", "slice").orderBy("order")) - 1
    )
    return sliced_df.join(offsets_df, ["group", "slice"]).select(
        "row.*", (col("offset") + index_in_slice).alias(output_col)
    )
