from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from holdfast.llm.tasks import BATCH_BYTES, BATCH_BYTES_CONF_KEY, map_batches

TEXT_BYTES = 100_000


def get_batch_sizes(spark) -> list[int]:
    texts_df = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("x"), TEXT_BYTES))
    row_counts_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    return [n_rows * TEXT_BYTES for (n_rows,) in row_counts_df.collect()]


def test_batch_bytes_are_capped_unless_overridden_by_session_conf(spark):
    session = spark.newSession()
    sizes = get_batch_sizes(session)
    assert sum(sizes) == 100 * TEXT_BYTES and max(sizes) <= BATCH_BYTES + TEXT_BYTES
    session.conf.set(BATCH_BYTES_CONF_KEY, "1g")
    assert get_batch_sizes(session) == [100 * TEXT_BYTES]
