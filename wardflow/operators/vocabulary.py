"""Ordinal encoding of string columns.

Spark ML's ``StringIndexer`` collects every distinct value regardless of cardinality and sorts by UTF-16 code unit.
This module indexes values in code point order in a distributed table, and only collects columns within a size limit.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, expr, try_element_at, zip_with

from wardflow.functions.columns import array_of, constant, quoted
from wardflow.operators.joins import join_lookup
from wardflow.operators.profiling import most_frequent, value_counts
from wardflow.operators.ranking import with_running_totals

# Columns within both limits are encoded with a map literal; larger ones use a join.
MAX_INLINE_VALUES = 1024
MAX_INLINE_BYTES = 48_000

TABLE_SCHEMA = (
    "column_name string, value string, row_count bigint, code int, is_small boolean"
)


@dataclass(frozen=True)
class Vocabulary:
    """A per-column mapping from distinct non-null string values to zero-based integer codes."""

    table: DataFrame
    sizes: dict[str, int]
    modes: dict[str, str]
    inline_codes: dict[str, dict[str, int]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        preprocess: Callable[[Column], Column] | None = None,
    ) -> "Vocabulary":
        """Fit a vocabulary on all ``columns`` in a single scan, applying ``preprocess`` to the values if given."""
        if not columns:
            return cls(df.sparkSession.createDataFrame([], TABLE_SCHEMA), {}, {}, {})
        counts = value_counts(df, columns, preprocess).filter("value IS NOT NULL")
        counts_with_sizes = counts.selectExpr(
            "*", "1 AS entries", "octet_length(value) AS bytes"
        )
        table = with_running_totals(
            counts_with_sizes, ["column_name"], ["value"], ["entries", "bytes"]
        ).selectExpr(
            "column_name",
            "value",
            "row_count",
            "int(entries_before) AS code",
            f"entries_total <= {MAX_INLINE_VALUES} AND bytes_total <= {MAX_INLINE_BYTES} AS is_small",
        )
        return cls.from_table(table, columns)

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Rebuild a vocabulary from its stored ``table``."""
        # Map literal lookups are linear scans, so put the most frequent values first.
        entry_expr = "struct(-row_count AS rarity, value, code)"
        summaries = table.groupBy("column_name").agg(
            expr("count(*) AS size"),
            most_frequent().alias("mode"),
            expr(
                f"sort_array(collect_list(if(is_small, {entry_expr}, NULL))) AS entries"
            ),
        )
        sizes = dict.fromkeys(columns, 0)
        modes = {}
        inline_codes = {name: {} for name in columns}
        for name, size, mode, entries in summaries.collect():
            sizes[name], modes[name] = size, mode
            if entries:
                inline_codes[name] = {entry.value: entry.code for entry in entries}
            else:
                del inline_codes[name]
        return cls(table, sizes, modes, inline_codes)

    @property
    def columns(self) -> list[str]:
        return list(self.sizes)

    @property
    def width(self) -> int:
        """The total vocabulary size across all columns."""
        return sum(self.sizes.values())

    def offsets(self, start: int = 0) -> dict[str, int]:
        """Return each column's offset when all values are indexed consecutively from ``start``."""
        return dict(zip(self.columns, accumulate(self.sizes.values(), initial=start)))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each value with its integer code. Null and unseen values are encoded as null."""
        # Use one expression for all lookups: dozens of separate ones generate a method too large to JIT-compile.
        lookup_maps = constant(
            list(self.inline_codes.values()), "array<map<string, int>>"
        )
        with_codes = df.withColumn(
            "_codes",
            zip_with(
                lookup_maps, array_of(self.inline_codes, "string"), try_element_at
            ),
        )
        code_columns = {
            name: expr(f"_codes[{index}]")
            for index, name in enumerate(self.inline_codes)
        }
        return self.encode_large(with_codes.withColumns(code_columns).drop("_codes"))

    def encode_large(self, df: DataFrame) -> DataFrame:
        """Encode only the columns that are too large for ``inline_codes``, using a lookup join for each."""
        encoded = df
        for name in self.columns:
            if name not in self.inline_codes:
                lookup = self.table.filter(col("column_name") == name).selectExpr(
                    "value AS _value", "code AS _code"
                )
                joined = join_lookup(
                    encoded.withColumnRenamed(name, "_value"), lookup, "_value", "left"
                )
                encoded = joined.withColumnRenamed("_code", name).selectExpr(
                    *map(quoted, df.columns)
                )
        return encoded

    def indicator_positions(self, start: int = 0) -> Column:
        """Return the active one-hot indices of an encoded row in ascending order, at most one per column."""
        codes = array_of(self.columns, "int")
        offsets = constant(list(self.offsets(start).values()), "array<int>")
        return array_compact(
            zip_with(codes, offsets, lambda code, offset: code + offset)
        )
