"""Salted join for skewed fact tables that cannot be pre-aggregated and may have billions of rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS_PER_PARTITION = 4


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str,
) -> DataFrame:
    """Inner or left join ``fact_df`` to ``lookup_df`` (one row per key), salting keys to spread them across tasks.

    The salt is a hash of ``salt_by``, so it is deterministic across task retries.
    Each lookup row is replicated only for the salts that occur for its key; most keys have just one.
    """
    n_salts = SALTS_PER_PARTITION * int(
        fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = fact_df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")
