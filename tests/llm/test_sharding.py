from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from holdfast.llm import queries, queries_sql
from holdfast.llm.frames import read_corpus
from holdfast.llm.sharding import (
    assign_shards,
    assign_slots,
    find_rows_to_move,
    write_shards,
)
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    uses_python_udf,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_assign_shards_matches_reference_jump_hash(spark, shards):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    actual = dict(
        assign_shards(spark.createDataFrame(zip(keys), "doc_id long"), shards).collect()
    )
    assert actual == {key: reference_jump_hash(key, shards) for key in keys}


def test_adding_shard_moves_proportional_rows_only_to_new_shard(spark):
    moved_rows = find_rows_to_move(spark.range(20_500), 40, 41, "id").collect()
    assert {row.new_shard for row in moved_rows} == {40}
    assert len(moved_rows) == pytest.approx(500, abs=80)


def test_handles_null_duplicate_and_string_keys_with_column_name_collisions(
    spark, as_if_large
):
    keys = [None, None, *["hot"] * 50, *map(str, range(100))]
    df = spark.createDataFrame(
        [(key, "x", "y", 1, 2) for key in keys], ["key", "shard", "slot", "rows", "row"]
    )
    assigned_rows = assign_slots(assign_shards(df, 4, "key"), "key").collect()
    assert Counter(row.key for row in assigned_rows) == Counter(keys)
    assert {(row.rows, row.row) for row in assigned_rows} == {(1, 2)}
    assert {(row.shard, row.slot) for row in assigned_rows if row.key is None} == {
        (0, 0),
        (0, 1),
    }
    assert len({row.shard for row in assigned_rows if row.key == "hot"}) == 1
    for shard, size in Counter(row.shard for row in assigned_rows).items():
        assert sorted(row.slot for row in assigned_rows if row.shard == shard) == list(
            range(size)
        )


def test_accepts_empty_input_and_rejects_invalid_shard_count(spark):
    assert (
        assign_slots(assign_shards(create_documents_df(spark, []), 3)).collect() == []
    )
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(create_documents_df(spark, []), 0)


def test_write_shards_round_trip(spark, tmp_path):
    write_shards(
        create_documents_df(spark, EDGE_CASE_TEXTS), str(tmp_path / "shards"), 3
    )
    actual = sorted(map(tuple, spark.read.parquet(str(tmp_path / "shards")).collect()))
    assert actual == [
        (doc_id, text, reference_jump_hash(doc_id, 3))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_assign_shards_avoids_shuffle_and_python_udfs(spark):
    sharded_df = assign_shards(spark.range(10), 40, "id")
    assert "Exchange" not in get_physical_plan(sharded_df) and not uses_python_udf(
        sharded_df
    )


def test_shard_assignments_query_matches_sql(spark, medium_dir):
    actual_df = queries.shard_assignments(spark, medium_dir).drop("text_crc32")
    assert_matches_sql(
        actual_df, medium_dir, queries_sql.SHARD_ASSIGNMENTS_WITHOUT_CHECKSUM
    )


def test_shard_assignments_query_uses_utf8_bytes_for_size_and_checksum(spark, tmp_path):
    create_documents_df(spark, EDGE_CASE_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_texts = {
        row.doc_id: (row.text or "").encode()
        for row in read_corpus(spark, str(tmp_path)).collect()
    }
    rows = queries.shard_assignments(spark, str(tmp_path)).collect()
    actual = {row.doc_id: (row.size, row.text_crc32) for row in rows}
    assert actual == {
        doc_id: (len(text) + 16, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
