"""Helpers for building small input tables. All accounts, requests and values in the tests are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.columns import MEASURES
from holdfast.sources.inputs import RawTables
from holdfast.sources.schemas import INPUT_TABLES

_request_ids = count(1)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def make_account(account_id: int, **values: object) -> dict:
    return {"account_id": account_id, **values}


def make_snapshot(account_id: int, period: int, **values: object) -> dict:
    """Build a monthly snapshot with an active contract and all measures set to 1, unless overridden by ``values``."""
    defaults = {
        "has_active_contract": True,
        **dict.fromkeys(MEASURES, 1),
        "loaded_at": datetime(2025, 1, 1),
    }
    return {"account_id": account_id, "period_int": period, **defaults, **values}


def history(account_id: int, periods: Iterable[int]) -> list[dict]:
    return [make_snapshot(account_id, period) for period in periods]


def request(
    account_id: int,
    created_at: str | None,
    kind="TOTAL",
    status="Aceptada",
    reason="Cierre",
) -> dict:
    """Build a withdrawal request with a unique ID. With the default arguments, it counts as churn."""
    return {
        "withdrawal_id": next(_request_ids),
        "account_id": account_id,
        "withdrawal_creation_date": created_at and datetime.fromisoformat(created_at),
        "withdrawal_type": kind,
        "withdrawal_status": status,
        "withdrawal_reason": reason,
    }


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))


def create_table_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), INPUT_TABLES[table])


def create_raw_tables(spark: SparkSession, **rows: Sequence[dict]) -> RawTables:
    return RawTables(
        *(
            create_table_df(spark, table, rows.get(table, []))
            for table in RawTables._fields
        )
    )


def append_table_file(
    data_dir: Path, table: str, rows: Sequence[dict], without: str | None = None
) -> Path:
    """Add a Parquet file to a table's directory, optionally dropping the column named by ``without``."""
    file_path = data_dir / f"{table}.parquet" / f"{uuid.uuid4().hex}.parquet"
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows).drop_columns(without or []), file_path)
    return file_path


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write each input table as three Parquet files. Tables missing from ``rows`` are written empty."""
    for table in INPUT_TABLES:
        for part in range(3):
            append_table_file(data_dir, table, rows.get(table, [])[part::3])
    return str(data_dir)
