"""Test that every built-in corpus query returns complete results for dirty tables and no rows for empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

CONFLICTING_COLUMNS = "id key row size score shard slot part count label weight length start text_crc32 pii_spans".split()
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 300_000),
    generate_text(2, 50),
    generate_text(2, 50),
]
IDS = list(range(len(TEXTS)))
ALL_ROW_IDS = [*IDS, 0, 11, None]


def write_corpus(spark, output_dir, n_rows: int) -> str:
    documents = [
        (doc_id, TEXTS[doc_id or 0], None, "hot" if doc_id else None, None)
        for doc_id in ALL_ROW_IDS
    ]
    vectors = [
        (vec_id, [[1.0, 2.0], None, [0.0, 0.0], [None, 1.0], [3.0]][(vec_id or 0) % 5])
        for vec_id in ALL_ROW_IDS
    ]
    tables = {
        "documents": (
            documents,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (
            [(doc_id, [0, 1, None][(doc_id or 0) % 3]) for doc_id in ALL_ROW_IDS],
            "doc_id long, quality int",
        ),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows[:n_rows], schema).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
        )
        df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def dirty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("dirty"), len(ALL_ROW_IDS))


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), 0)


@pytest.mark.parametrize(
    ("query", "ids"),
    [
        (queries.length_bucket_batches, ALL_ROW_IDS),
        (queries.token_file_round_trip, ALL_ROW_IDS),
        (queries.source_mix, ALL_ROW_IDS),
        (queries.shard_assignments, ALL_ROW_IDS),
        (queries.quality_scores, ALL_ROW_IDS),
        (queries.pseudonymised_documents, ALL_ROW_IDS),
        (queries.near_duplicate_components, IDS),
        (queries.embedding_neighbours, [0] * 4),
    ],
)
@pytest.mark.filterwarnings("ignore:.*anyone can turn")
def test_query_handles_dirty_and_empty_tables(
    spark, dirty_corpus, empty_corpus, query, ids
):
    result_df, empty_result_df = query(spark, dirty_corpus), query(spark, empty_corpus)
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )
    if query is queries.length_bucket_batches:
        result_df = result_df.filter("start = 0")
    assert sorted((row[0] for row in result_df.collect()), key=str) == sorted(
        ids, key=str
    )
