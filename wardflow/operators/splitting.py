"""Exact-size stratified splits and folds, and class weights for imbalanced data.

Rows within each label are ordered pseudo-randomly by a seeded hash of their key and split at exact ranks. Only the
cutoff hashes need to be computed. Each row is then assigned by comparing its hash to the cutoffs, which needs no sort
or shuffle and is deterministic regardless of row order, partitioning or recomputation.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from wardflow.operators.ranking import with_running_totals
from wardflow.schema import ROW_ID
from wardflow.session import materialize

SEED = 42
TEST_SHARE = Fraction(1, 5)
TRAIN = "train"
TEST = "test"

# Hashes are counted in 2**15 buckets per label. Only buckets containing a cutoff are sorted: about 30 million rows
# each for a 10**12-row input.
BUCKET_BITS = 15

# Each iteration of the balanced range search shrinks the search interval by this factor.
_SEARCH_STEPS = 1000


def stratified_split(
    df: DataFrame,
    keys: Sequence[str] = (ROW_ID,),
    test_share: Fraction | float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that assigns ``test_share`` of each ``label`` to ``test`` and the rest to ``train``.

    Test sizes are rounded to the nearest row. ``keys`` must uniquely identify a row. ``df`` is scanned for its keys
    and labels, so materialize it first if it is expensive to compute.
    """
    fraction = Fraction(test_share).limit_denominator(10_000)
    if not 0 <= fraction <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    position = _hash_sort_key(keys, "split", seed)
    is_test = _is_within_cutoff(
        position, _find_cutoffs(df, position, [fraction])[fraction]
    )
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def grouped_split(
    df: DataFrame,
    group_key: Column,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split like :func:`stratified_split` on a 0/1 label, keeping rows with the same ``group_key`` in the same split.

    Groups are ordered pseudo-randomly, and the test set is a contiguous range holding a fifth of all rows (by
    default). Five such ranges cover the data, so one has at least a fifth of the positives, one has at most a fifth,
    and some range between them has exactly a fifth. Only the two boundary groups are rounded, so the error in each
    label's count is at most the size of the largest group.
    """
    position = _hash_sort_key([group_key], "group", seed)
    group_counts = df.groupBy(position.alias("position")).agg(
        F.count("*").alias("rows"), F.sum("label").alias("positives")
    )
    cumulative_df = materialize(
        with_running_totals(group_counts, [], ["position"], ["rows", "positives"])
    )
    start, end = _find_balanced_range(cumulative_df, float(test_share))
    test_groups = cumulative_df.filter(
        expr("rows_before + rows / 2").between(start, math.nextafter(end, 0))
    )
    min_hash, max_hash = test_groups.agg(F.min("position"), F.max("position")).first()
    return df.withColumn(
        "split",
        when(position.between(lit(min_hash), lit(max_hash)), TEST).otherwise(TRAIN),
    )


def stratified_folds(
    df: DataFrame,
    fold_counts: Mapping[str, int],
    keys: Sequence[str] = (ROW_ID,),
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based fold index column for each entry in ``fold_counts``, e.g. ``{"fold": 5}``.

    Within each ``label``, fold sizes differ by at most one row.
    """
    if min(fold_counts.values()) < 2:
        raise ValueError("Cross-validation needs at least two folds")
    fold_boundaries = {
        name: [Fraction(i, count) for i in range(1, count)]
        for name, count in fold_counts.items()
    }
    position = _hash_sort_key(keys, "fold", seed)
    cutoffs = _find_cutoffs(
        df,
        position,
        {fraction for fractions in fold_boundaries.values() for fraction in fractions},
    )
    return df.withColumns(
        {
            name: reduce(
                add,
                (
                    _is_within_cutoff(position, cutoffs[fraction]).cast("int")
                    for fraction in fractions
                ),
            )
            for name, fractions in fold_boundaries.items()
        }
    )


def stratified_sample(
    df: DataFrame, max_rows: int, keys: Sequence[str] = (ROW_ID,), seed: int = SEED
) -> DataFrame:
    """Sample at most ``max_rows`` rows, preserving the class proportions of a binary label."""
    # Subtract half a row so the sample stays within max_rows even if both classes round up.
    fraction = min(Fraction(2 * max_rows - 1, 2 * max(df.count(), 1)), Fraction(1))
    position = _hash_sort_key(keys, "sample", seed)
    return df.filter(
        _is_within_cutoff(position, _find_cutoffs(df, position, [fraction])[fraction])
    )


def _find_balanced_range(
    cumulative_df: DataFrame, fraction: float
) -> tuple[float, float]:
    """Return the start and end row offsets of a range holding ``fraction`` of both the rows and the positives."""
    total_rows, total_positives = cumulative_df.select(
        "rows_total", "positives_total"
    ).first() or (0, 0)
    length = total_rows * fraction
    start, low, high = 0.0, 0.0, total_rows - length
    while high - low > 0.1:
        starts = np.linspace(low, high, _SEARCH_STEPS + 1)
        residuals = (
            _interpolate_cumulative_positives(cumulative_df, starts + length)
            - _interpolate_cumulative_positives(cumulative_df, starts)
            - total_positives * fraction
        )
        start = float(starts[np.abs(residuals).argmin()])
        zero_crossings = np.flatnonzero(residuals[:-1] * residuals[1:] <= 0)
        low, high = (
            starts[zero_crossings[0] : zero_crossings[0] + 2]
            if len(zero_crossings)
            else (start, start)
        )
    return start, start + length


def _interpolate_cumulative_positives(
    cumulative_df: DataFrame, offsets: np.ndarray
) -> np.ndarray:
    """Return the cumulative positive count at evenly spaced row ``offsets``, interpolating linearly within groups."""
    origin = float(offsets[0])
    step = float(offsets[-1] - offsets[0]) / (len(offsets) - 1)
    first_index = greatest(ceil((col("rows_before") - 1 - origin) / step), lit(0))
    last_index = least(
        floor((col("rows_before") + col("rows") + 1 - origin) / step),
        lit(len(offsets) - 1),
    )
    endpoints_expr = "stack(2, rows_before, positives_before, rows_before + rows, positives_before + positives)"
    return np.interp(
        offsets,
        *zip(
            *sorted(
                cumulative_df.filter(first_index <= last_index)
                .selectExpr(endpoints_expr)
                .collect()
            )
        ),
    )


def _hash_sort_key(keys: Sequence[Column | str], salt: str, seed: int) -> Column:
    """Return a seeded pseudo-random sort key. The hash is collision-free for a single bigint key, so it has no ties."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def _find_cutoffs(
    df: DataFrame, position: Column, fractions: Iterable[Fraction]
) -> dict[Fraction, dict[int, int]]:
    """Return the inclusive ``position`` cutoff per fraction and label, omitting labels where no rows are selected."""
    fractions = list(fractions)
    denominator = math.lcm(*(fraction.denominator for fraction in fractions))
    hashed_df = df.select(
        "label",
        position.alias("position"),
        shiftright(position, 64 - BUCKET_BITS).alias("bucket"),
    )

    running_window = Window.partitionBy("label").orderBy("bucket")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_counts = (
        hashed_df.groupBy("label", "bucket")
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(running_window) - col("size"),
                "total": F.sum("size").over(total_window),
            }
        )
    )
    # At most one row per label and fraction remains, so this is always small enough to broadcast.
    target_ranks = (
        bucket_counts.withColumn(
            "part",
            explode(lit([int(fraction * denominator) for fraction in fractions])),
        )
        .withColumn(
            "place",
            expr(f"(2 * total * part + {denominator}) DIV {2 * denominator} - before"),
        )
        .filter("place BETWEEN 1 AND size")
        .select("label", "bucket", "part", "place")
    )
    cutoff_rows = (
        hashed_df.join(broadcast(target_ranks), ["label", "bucket"])
        .withColumn(
            "row_place",
            row_number().over(Window.partitionBy("label", "part").orderBy("position")),
        )
        .filter("row_place = place")
    )
    cutoffs = defaultdict(dict)
    for numerator, label, cutoff in cutoff_rows.select(
        "part", "label", "position"
    ).collect():
        cutoffs[Fraction(numerator, denominator)][label] = cutoff
    return cutoffs


def _is_within_cutoff(position: Column, cutoff_by_label: Mapping[int, int]) -> Column:
    conditions = [
        when(col("label") == label, position <= cutoff)
        for label, cutoff in cutoff_by_label.items()
    ]
    return coalesce(*conditions, lit(False))


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for a binary label, and the class weights derived from them."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, labeled_df: DataFrame) -> "ClassCounts":
        return cls(
            *compute_class_balance(labeled_df).select("negatives", "positives").first()
        )

    @property
    def rows(self) -> int:
        return self.negatives + self.positives

    @property
    def ratio(self) -> float | None:
        """The ratio of negatives to positives, or None if there are no positives."""
        return self.negatives / self.positives if self.positives else None

    def balanced_weight(self) -> Column:
        """Return row weights that sum to half the total row count within each class."""
        class_count = when(col("label") == 1, self.positives).otherwise(self.negatives)
        return try_divide(lit(self.rows / 2), class_count)

    def positive_weight(self, factor: float = 1.0) -> Column:
        """Return a weight of 1 for negatives and ``factor`` times the class ratio for positives."""
        return when(col("label") == 1, factor * (self.ratio or 0.0)).otherwise(1.0)


def compute_class_balance(labeled_df: DataFrame) -> DataFrame:
    """Return a single row with both class counts, the positive rate and the ratio of negatives to positives."""
    counts = labeled_df.agg(
        expr("count_if(label = 0) AS negatives"),
        expr("count_if(label = 1) AS positives"),
    )
    return counts.withColumns(
        {
            "positive_rate": try_divide(
                "positives", col("negatives") + col("positives")
            ),
            "class_ratio": try_divide("negatives", "positives"),
        }
    )
