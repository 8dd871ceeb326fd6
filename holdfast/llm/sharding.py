"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only.

A key and a shard count decide the shard; there is no ring to store. Going from ``n`` to ``n + 1`` shards moves
one key in ``n + 1``, and every moved key goes to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from holdfast.operators.ordering import running_totals

# The multiplier of the published algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

# A key jumps about ln(shards) times. Even with 2 ** 31 shards, the odds of this many jumps are below 1e-50.
MAX_JUMPS = 128

_LOW_32_MASK = (1 << 32) - 1


def _next_state(state: Column) -> Column:
    """``state * MULTIPLIER + 1`` modulo 2 ** 64, in 32-bit halves, because ANSI mode lets no product wrap."""
    factor_low = (LCG_MULTIPLIER & _LOW_32_MASK) - (1 << 32)
    factor_high = (LCG_MULTIPLIER - factor_low) >> 32
    high = F.shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_MASK)
    lower = low * factor_low + 1
    upper = (
        F.shiftright(lower, 32)
        + (high * factor_low).bitwiseAND(_LOW_32_MASK)
        + low * factor_high
    )
    return F.shiftleft(upper, 32).bitwiseOR(lower.bitwiseAND(_LOW_32_MASK))


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key. It equals the published function, so other tools can find a key too."""
    if not 0 < shards < 1 << 31:
        raise ValueError(
            f"The number of shards must be from 1 to 2 ** 31 - 1, not {shards}"
        )

    def position(state: Column, shard: Column) -> Column:
        return F.struct(_next_state(state).alias("state"), shard.alias("shard"))

    def target(at: Column) -> Column:
        return F.floor(
            (at["shard"] + 1)
            * (float(1 << 31) / (F.shiftrightunsigned(at["state"], 33) + 1))
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))),
        position(key.cast("long"), F.lit(0).cast("long")),
        lambda at, _: F.when(
            target(at) < shards, position(at["state"], target(at))
        ).otherwise(at),
        lambda at: at["shard"].cast("int"),
    )


def compute_shard_id(rows: DataFrame, key: str, shards: int) -> Column:
    """The shard of each row. Integer keys are used as they are and others are hashed; a null key is in shard 0."""
    number = (
        F.col(key)
        if isinstance(rows.schema[key].dataType, IntegralType)
        else F.xxhash64(key)
    )
    return jump_hash(F.when(F.col(key).isNotNull(), number).otherwise(0), shards)


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` without a shuffle, replacing a column of that name. Rows with equal keys share their shard."""
    return rows.withColumn("shard", compute_shard_id(rows, key, shards))


def assign_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add or replace ``slot``, which numbers the rows of each shard from 0 by ascending key, nulls first.

    Rows with equal keys take consecutive slots. No shard is sorted in a single task.
    """
    rows = sharded.drop("slot")
    ranked = rows.select(
        "shard",
        F.col(key).alias("key"),
        F.lit(1).alias("rows"),
        F.struct("*").alias("row"),
    )
    counted = running_totals(ranked, ["shard"], ["key"], ["rows"])
    return counted.select("row.*", (F.col("rows_so_far") - 1).alias("slot"))


def find_rows_to_move(
    rows: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that change shard when the count goes from ``shards`` to ``new_shards``, with both of their shards."""
    both = {
        "shard": compute_shard_id(rows, key, shards),
        "new_shard": compute_shard_id(rows, key, new_shards),
    }
    return rows.withColumns(both).filter(F.col("shard") != F.col("new_shard"))


def write_shards(
    rows: DataFrame, folder: str, shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet to ``<folder>/shard=<n>``; the folder must be new. A large shard is written by many tasks."""
    assign_shards(rows, shards, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(folder)
