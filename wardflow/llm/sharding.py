"""Assigning rows to shards by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only.

A key's shard follows from the key and the number of shards alone. There is no ring or lookup table, and when a shard
is appended, it takes an equal share of the rows from each of the others and nothing else moves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wardflow.functions.columns import column

# The multiplier of the published algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

# A key jumps about ln(shards) times, so 22 times at most on average. Fewer than one key in 10**50 would need more.
MAX_JUMPS = 128

_LOW_32_MASK = 2**32 - 1


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a well-mixed 64-bit ``key``."""
    if not 0 < shards < 2**31:
        raise ValueError(
            f"The number of shards must be from 1 to 2**31 - 1, not {shards}"
        )

    def state(seed: Column, shard: Column, target: Column) -> Column:
        return struct(
            seed.alias("seed"),
            shard.cast("bigint").alias("shard"),
            target.cast("bigint").alias("target"),
        )

    def jump(now: Column, _: Column) -> Column:
        seed = _next_seed(now["seed"])
        target = floor(
            (now["target"] + 1) * (lit(2.0**31) / (shiftrightunsigned(seed, 33) + 1))
        )
        return when(
            now["target"] < shards, state(seed, now["target"], target)
        ).otherwise(now)

    jumps = sequence(lit(1), lit(min(shards, MAX_JUMPS)))
    return aggregate(jumps, state(key, lit(0), lit(0)), jump)["shard"].cast("int")


def shard_for_key(key: str, shards: int) -> Column:
    """The shard of each value of the column ``key``. Equal keys share a shard, and so do null keys.

    A key is hashed as text, so its shard stays the same when its column is widened.
    """
    return jump_hash(xxhash64(column(key).cast("string")), shards)


def assign_shards(
    df: DataFrame, shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Every row with its shard in the column ``name``, which replaces any column of that name.

    Only ``key`` is read, so null, empty and long texts and all other columns pass through. Repeated rows share a shard,
    as do rows with a null key, and no rows give no rows.
    """
    return df.withColumn(name, shard_for_key(key, shards))


def find_moved_rows(
    df: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that move, with their ``shard`` and ``new_shard``, when the number of shards changes."""
    placed = df.withColumns(
        {
            "shard": shard_for_key(key, shards),
            "new_shard": shard_for_key(key, new_shards),
        }
    )
    return placed.filter(col("shard") != col("new_shard"))


def write_shards(df: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write a new folder of Parquet files with a subfolder per shard. Many tasks share the work on a large shard."""
    assign_shards(df, shards, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _next_seed(seed: Column) -> Column:
    """``seed * MULTIPLIER + 1`` modulo 2**64, in 32-bit halves because ANSI arithmetic does not wrap around.

    The multiplier's low half is taken as a negative number, which keeps every product within 63 bits.
    """
    factor_high = (LCG_MULTIPLIER >> 32) + 1
    factor_low = (LCG_MULTIPLIER & _LOW_32_MASK) - 2**32
    high = shiftrightunsigned(seed, 32)
    low = seed.bitwiseAND(_LOW_32_MASK)
    bottom = low * factor_low + 1
    crossed = (high * factor_low).bitwiseAND(_LOW_32_MASK) + (
        low * factor_high
    ).bitwiseAND(_LOW_32_MASK)
    return shiftleft(crossed + shiftright(bottom, 32), 32).bitwiseOR(
        bottom.bitwiseAND(_LOW_32_MASK)
    )
