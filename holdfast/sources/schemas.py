"""Declared schemas of the input tables and persisted pipeline stages."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from holdfast import columns


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def validate_schema(actual: StructType, declared: StructType, table_name: str) -> None:
    """Raise :class:`SchemaError` listing every missing column and type mismatch. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in declared:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(
            f"{table_name} does not match its declared schema: {'; '.join(errors)}"
        )


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_MEASURE_TYPES = {
    name: DoubleType() if name in columns.MONEY_MEASURES else LongType()
    for name in columns.MEASURES
}

ACCOUNTS = _build_schema(
    account_id=LongType(),
    province_id=LongType(),
    province=StringType(),
    group_id=LongType(),
    updated_at=TimestampNTZType(),
    **dict.fromkeys(columns.CONTRACT_DATES, StringType()),
)
SNAPSHOTS = _build_schema(
    account_id=LongType(),
    period_int=IntegerType(),
    has_active_contract=BooleanType(),
    **_MEASURE_TYPES,
    loaded_at=TimestampNTZType(),
)
WITHDRAWALS = _build_schema(
    withdrawal_id=LongType(),
    account_id=LongType(),
    withdrawal_creation_date=TimestampNTZType(),
    withdrawal_type=StringType(),
    withdrawal_status=StringType(),
    withdrawal_reason=StringType(),
)
PANEL = _build_schema(
    account_id=LongType(),
    period_int=IntegerType(),
    has_active_contract=BooleanType(),
    **_MEASURE_TYPES,
    month_period=DateType(),
    churn=IntegerType(),
)
FEATURES = _build_schema(
    account_id=LongType(),
    period_int=IntegerType(),
    month_period=DateType(),
    churn=IntegerType(),
    **dict.fromkeys(columns.TIME_FEATURES, IntegerType()),
    monthly_total_premium_ads=LongType(),
    **_MEASURE_TYPES,
    **dict.fromkeys(
        (
            *columns.RATIOS,
            *columns.ROLLING_MEAN_COLUMNS,
            *columns.ROLLING_DELTA_COLUMNS,
        ),
        DoubleType(),
    ),
)
PREDICTIONS = _build_schema(
    account_id=LongType(),
    month_period=DateType(),
    model_name=StringType(),
    run_at=TimestampNTZType(),
    y=IntegerType(),
    y_pred=DoubleType(),
)
PREDICTIONS_CSV = _build_schema(
    account_id=LongType(),
    month_period=StringType(),
    model_name=StringType(),
    date=StringType(),
    y=IntegerType(),
    y_pred=DoubleType(),
)
FOLD_SCORES = _build_schema(
    account_id=LongType(),
    period_int=IntegerType(),
    fold=DateType(),
    split=StringType(),
    churn=IntegerType(),
    prob=DoubleType(),
)
LOSSES = _build_schema(
    backtest_id=LongType(),
    fold=DateType(),
    split=StringType(),
    n_trees=IntegerType(),
    logloss=DoubleType(),
)
GAINS = _build_schema(
    backtest_id=LongType(),
    fold=DateType(),
    feature=StringType(),
    importance=DoubleType(),
)

INPUT_TABLES = {
    "accounts": ACCOUNTS,
    "account_updates": ACCOUNTS,
    "snapshots": SNAPSHOTS,
    "withdrawals": WITHDRAWALS,
    "past_predictions": PREDICTIONS,
    "past_fold_scores": FOLD_SCORES,
    "past_losses": LOSSES,
    "past_gains": GAINS,
}
