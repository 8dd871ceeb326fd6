"""Track the latest version of each streamed snapshot in Spark's state store.

Custom state is needed because a streaming aggregation can keep the latest version but not emit the one it replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from holdfast.functions.dates import timestamp_ntz_literal

# Bucket up to 2 ** 10 consecutive account IDs into one state entry to amortize the Python call overhead.
BLOCK_BITS = 10

_NUMPY_TYPES = {"int": "<i4", "bigint": "<i8", "double": "<f8"}


def version_changes(
    snapshots_df: DataFrame, measures: Sequence[str], max_months: int | None = None
) -> DataFrame:
    """Emit before and after images of the snapshots affected by each micro-batch. ``is_current`` marks after images.

    Without ``max_months``, an input row affects only its own account-month. With it, state retains only that many of
    an account's latest months, and an input row affects all of them. Only double-typed ``measures`` may be null, and
    NaN is returned as null. ``loaded_at`` is returned in microseconds since the Unix epoch.
    """
    seconds = (F.col("loaded_at") - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(19, 6)"
    )
    df = snapshots_df.select(
        "account_id",
        "period_int",
        (seconds * 10**6).cast("long").alias("loaded_at"),
        *measures,
    )
    record_dtype = np.dtype(
        [(name, _NUMPY_TYPES[spark_type]) for name, spark_type in df.dtypes]
    )
    schema = ", ".join(f"{name} {spark_type}" for name, spark_type in df.dtypes)

    def get_latest_versions(versions: np.ndarray) -> np.ndarray:
        ordered = versions[
            np.lexsort(
                (
                    -versions["loaded_at"],
                    -versions["period_int"],
                    versions["account_id"],
                )
            )
        ]
        keys = ordered[["account_id", "period_int"]]
        latest = ordered[np.append(True, keys[1:] != keys[:-1])]
        recency_rank = np.arange(len(latest)) - np.searchsorted(
            latest["account_id"], latest["account_id"]
        )
        return latest[recency_rank < max_months] if max_months else latest

    def deduplicate(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(get_latest_versions(pdf.to_records(index=False)))
            for pdf in pdf_iter
        )

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = after = np.frombuffer(
            state.get[0] if state.exists else b"", record_dtype
        )
        affected_ids = np.zeros(0, np.int64)
        for pdf in pdf_iter:
            after = get_latest_versions(
                np.concatenate(
                    [after, pdf.drop(columns="block").to_records(index=False)]
                )
            )
            affected_ids = np.union1d(affected_ids, pdf["account_id"])
        state.update((after.tobytes(),))
        old, new = (
            versions[np.isin(versions["account_id"], affected_ids)]
            for versions in (before, after)
        )
        yield pd.DataFrame(np.concatenate([old, new])).assign(
            is_current=np.repeat([False, True], [len(old), len(new)])
        )

    # Deduplicate map-side before the shuffle, so that a heavily restated account does not skew one task.
    deduped_df = df.mapInPandas(deduplicate, schema).withColumn(
        "block", F.shiftright("account_id", BLOCK_BITS)
    )
    return deduped_df.groupBy(
        ["block"] if max_months else ["block", "period_int"]
    ).applyInPandasWithState(
        update_state,
        f"{schema}, is_current boolean",
        "versions binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
