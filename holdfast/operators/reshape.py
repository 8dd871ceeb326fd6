"""Helpers for reshaping DataFrames into fixed report layouts."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Unlike ``createDataFrame``, reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    union_df = union_by_name(summaries)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def fill_missing_rows(
    report_df: DataFrame, grid_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Left join ``grid_df`` to ``report_df``. Unmatched rows get 0 in ``count_cols`` and null in other columns."""
    join_keys = [name for name in grid_df.columns if name in report_df.columns]
    filled_df = grid_df.join(report_df, join_keys, "left").fillna(0, list(count_cols))
    return filled_df.select(
        *grid_df.columns, *(name for name in report_df.columns if name not in join_keys)
    )


def posexplode_columns(
    columns: Sequence[str], position_col: str = "position", value_col: str = "value"
) -> Column:
    """Build a generator expression that unpivots ``columns`` into (position, value) rows, with values cast to double.

    Aggregating these rows by position stays within whole-stage codegen, unlike hundreds of separate
    aggregate columns, and the rows are partially aggregated before the shuffle.
    """
    return F.posexplode(F.array(*columns).cast("array<double>")).alias(
        position_col, value_col
    )


def build_position_lookup(
    spark: SparkSession, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Build a lookup table that maps :func:`posexplode_columns` positions back to column names."""
    return create_literal_df(
        spark, enumerate(columns), f"position int, {name_col} string"
    )
