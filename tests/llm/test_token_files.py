from __future__ import annotations

import os
import zlib
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm import queries, simple8b, tokens
from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.frames import read_corpus
from holdfast.llm.id_ranges import compute_range_bounds
from holdfast.llm.token_files import (
    TokenFile,
    read_token_ids,
    write_texts,
    write_token_ids,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

FRAGMENTS = [
    *"aZé中😀7.!'s<|  \n\n\t\r\x1c\x7f\u0085  　",
    "'ll",
    "word",
    "<|endoftext|>",
]

same_bit_width_lists = st.integers(0, 63).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=130)
)
block_strategy = st.lists(
    same_bit_width_lists | st.lists(st.integers(-(2**63), 2**63 - 1), max_size=3),
    max_size=4,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(tokens.read_tokenizer_json())


@pytest.fixture(scope="module")
def encoder() -> tokens.TextEncoder:
    return tokens.TextEncoder(tokens.read_tokenizer_json())


def encode_texts(
    encoder: tokens.TextEncoder, texts: list[str | None]
) -> list[list[int]]:
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:stop].tolist()
        for ids, offsets in batches
        for start, stop in pairwise(offsets)
    ]


def build_expected_rows(
    tokenizer: Tokenizer, texts: dict[int, str | None]
) -> list[tuple]:
    rows, start = [], 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        rows.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    return rows


@settings(deadline=None)
@given(st.lists(block_strategy.map(lambda runs: list(chain(*runs))), max_size=5))
def test_simple8b_blocks_decode_independently(blocks):
    words, offsets = simple8b.encode(
        np.array(list(chain(*blocks)), np.int64),
        lengths_to_offsets(list(map(len, blocks))),
    )
    assert [
        simple8b.decode(words[start:stop]).tolist() for start, stop in pairwise(offsets)
    ] == blocks
    assert simple8b.decode(words).tolist() == list(chain(*blocks))


@pytest.mark.parametrize(
    ("values", "selectors"),
    [
        ([0] * 121, [1, 15]),
        ([1] * 60, [2]),
        ([4095] * 5, [11]),
        ([4096] * 5, [12, 15]),
        ([1, 2, -100], [14, 0, 15]),
    ],
)
def test_simple8b_packs_words_greedily(values, selectors):
    words, _ = simple8b.encode(np.array(values), np.array([0, len(values)]))
    assert [word >> 60 for word in words.tolist()] == selectors


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.none()
        | st.text(max_size=12)
        | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
    )
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 100)
    for text in (generate_text(1, 200), generate_text(2, 200), generate_text(1, 200)):
        assert encode_texts(encoder, [text]) == [tokenizer.encode(text).ids]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    tokenizer_json = tokens.read_tokenizer_json(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(tokens.TextEncoder(tokenizer_json), EDGE_CASE_TEXTS) == expected


def test_texts_round_trip_in_doc_id_order_across_files(
    spark, tokenizer, tmp_path, as_if_large
):
    texts = dict(
        zip(
            range(500, -500, -7),
            [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(100))],
        )
    )
    documents_df = spark.createDataFrame(
        texts.items(), "doc_id long, text string"
    ).withColumn("part", F.lit("mine"))
    manifest = write_texts(
        documents_df, str(tmp_path / "a folder"), block_ids=32
    ).collect()
    assert len(manifest) >= 6
    actual_df = read_token_ids(spark, str(tmp_path / "a folder")).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
    assert_same_rows(actual_df, build_expected_rows(tokenizer, texts))

    with pa.memory_map(str(tmp_path / "a folder" / manifest[2].file)) as stream:
        token_file = TokenFile(stream)
        assert (
            tokenizer.decode(token_file.ids(5, 6)[:-1].tolist())
            == texts[token_file.doc_ids[5].as_py()]
        )


def test_skewed_ids_are_split_into_balanced_ranges(spark):
    ids_df = spark.range(100_000).select(F.pow("id", 3).cast("long").alias("doc_id"))
    range_sizes = np.diff(np.cbrt([0, *compute_range_bounds(ids_df, 10), 100_000**3]))
    assert len(range_sizes) == 10 and range_sizes.max() < 15_000


def test_oversized_range_rolls_over_to_next_file(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    sequences_df = spark.range(800).selectExpr(
        "id AS doc_id", f"array_repeat(id + {2**40}, 50) AS ids"
    )
    manifest = write_token_ids(sequences_df, str(tmp_path), file_bytes=10_000).collect()
    assert max(row.n_bytes for row in manifest) < 15_000
    actual_df = read_token_ids(spark, str(tmp_path)).select("doc_id", "ids", "start")
    assert_same_rows(actual_df, sequences_df.withColumn("start", F.col("doc_id") * 50))


def test_handles_null_duplicate_and_64_bit_ids(spark, tmp_path):
    rows = [
        (None, [1]),
        (3, None),
        (2, [5, None, 6]),
        (2, [5, None, 6]),
        (1, [-100, 2**63 - 1]),
        (4, []),
    ]
    write_token_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), str(tmp_path)
    )
    expected = [
        (None, 0, [1]),
        (1, 1, [-100, 2**63 - 1]),
        (2, 3, [5, 6]),
        (2, 5, [5, 6]),
        (3, 7, []),
        (4, 7, []),
    ]
    assert_same_rows(
        read_token_ids(spark, str(tmp_path)).select("doc_id", "start", "ids"), expected
    )


def test_ignores_uncommitted_files_and_rejects_overwrite(spark, tmp_path):
    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "part-0000000-lost.s8b").write_bytes(b"\x01" * 64)
    write_texts(create_documents_df(spark, []), str(tmp_path))
    assert read_token_ids(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_texts(create_documents_df(spark, ["more"]), str(tmp_path))
    with pytest.raises(ValueError, match="Not a complete"):
        TokenFile(pa.memory_map(str(tmp_path / "part-0000000-lost.s8b")))


def test_round_trip_query_matches_reference_tokenizer(spark, tokenizer, medium_dir):
    texts = dict(read_corpus(spark, medium_dir).select("doc_id", "text").collect())
    assert_same_rows(
        queries.token_file_round_trip(spark, medium_dir).drop("part"),
        build_expected_rows(tokenizer, texts),
    )
