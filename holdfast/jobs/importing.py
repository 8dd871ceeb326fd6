"""Ingest source system extracts and conform them to the input table schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import nan_to_null
from holdfast.sources.inputs import table_path
from holdfast.sources.schemas import INPUT_TABLES, SchemaError


def conform_to_schema(
    extract: DataFrame, table: str, expressions: Mapping[str, str]
) -> DataFrame:
    """Select and cast the columns of ``extract`` to match the schema of ``table``.

    ``expressions`` maps each renamed or missing column to a SQL expression, such as
    ``{"account_id": "customer_no", "loaded_at": "'2025-02-01'"}``. NaN is converted to null, because tools
    without nullable integers write missing counts as NaN. Values that cannot be cast raise an error.
    """
    target_schema = INPUT_TABLES[table]
    if unknown_columns := set(expressions) - set(target_schema.names):
        raise SchemaError(f"{table} has no columns {sorted(unknown_columns)}")
    if (
        missing_columns := set(target_schema.names)
        - set(expressions)
        - set(extract.columns)
    ):
        raise SchemaError(
            f"The extract lacks the columns {sorted(missing_columns)} of {table}; give an expression for each"
        )
    mapped_df = extract.select(
        *(
            F.expr(expressions.get(name, name)).alias(name)
            for name in target_schema.names
        )
    )
    cleaned_df = mapped_df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in mapped_df.dtypes
            if dtype in ("double", "float")
        }
    )
    return cleaned_df.select(
        *(F.col(field.name).cast(field.dataType) for field in target_schema)
    )


def import_extract(
    extract: DataFrame, table: str, data_dir: str, expressions: Mapping[str, str]
) -> None:
    """Write an extract as an input table.

    Batches are appended, and re-importing one is safe because rows are deduplicated downstream. The
    account dimension must have one row per account, so the write fails if that table already exists.
    """
    mode = "errorifexists" if table == "accounts" else "append"
    conform_to_schema(extract, table, expressions).write.parquet(
        table_path(data_dir, table), mode=mode
    )
