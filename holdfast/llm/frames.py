"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.skew import salted_join
from holdfast.sources.inputs import table_path
from holdfast.sources.scratch import checkpoint_df

BROADCAST_BYTES = 16 << 20
BITMAP_WORDS = 1 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def sample_bottom_k(rows: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` rows with the lowest ``draw``, a column of :func:`uniform` values."""
    # The lowest k draws fall well below this bound. Without the filter, every task would send k rows to a single task.
    return (
        rows.filter(F.col("draw") * rows.count() < 2 * k + 100).orderBy("draw").limit(k)
    )


def skew_safe_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner join on skewed keys: broadcast ``lookup_df`` if it is under ``broadcast_bytes``, else use a salted join."""
    lookup_df = checkpoint_df(lookup_df)
    estimated_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if estimated_bytes < broadcast_bytes:
        return facts_df.join(F.broadcast(lookup_df), list(keys))
    return salted_join(facts_df, lookup_df, keys, salt_by, "inner")


def join_results(
    rows: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df``, which must be unique on its ``key`` column, back to the source rows.

    Result columns replace columns of ``rows`` with the same name. A struct join key also matches on null fields.
    The results are checkpointed so that both sides are plain shuffles, the plan shape that AQE needs to split
    the skewed partition of a heavily duplicated row.
    """
    key_col = unique_column_name(rows, "key")
    result_cols = [column for column in results_df.columns if column != "key"]
    keyed_df = rows.withColumn(key_col, key).drop(*result_cols)
    return keyed_df.join(
        checkpoint_df(results_df.withColumnRenamed("key", key_col)), key_col, how
    ).drop(key_col)


def split_by_bitmap(
    rows: DataFrame, id_col: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose integer id may be in the single-column ``ids`` and those whose id cannot be.

    A subsequent join only needs to shuffle the first group. The ids are hashed into a bitmap of at most
    ``BITMAP_WORDS`` rows, which bounds the broadcast size. The false positive rate grows with the number of ids.
    """

    def hash_to_bit(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value.cast("long"))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(hashed, 6), F.lit(BITMAP_WORDS)), bit_mask

    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    word_index, bit_mask = hash_to_bit(F.col(ids.columns[0]))
    bitmap_df = ids.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    word_index, bit_mask = hash_to_bit(F.col(id_col))
    joined_df = rows.join(F.broadcast(bitmap_df), word_index == F.col(word_col), "left")
    is_set = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_set).drop(word_col, bits_col), joined_df.filter(
        ~is_set
    ).drop(word_col, bits_col)
