from __future__ import annotations

import base64
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.shingles import shingle_sets
from holdfast.llm.sketches import ScaledSketcher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    get_shingles,
)

SKETCHER = ScaledSketcher()


def get_shingle_hash_sets(texts: list[str | None], width: int = 5) -> list[set[int]]:
    values, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    return [set(values[start:stop].tolist()) for start, stop in pairwise(offsets)]


def create_sketch_pairs_df(spark, text_pairs):
    df = spark.createDataFrame(text_pairs, "a string, b string")
    return df.select(SKETCHER.sketch("a").alias("a"), SKETCHER.sketch("b").alias("b"))


@given(
    st.lists(st.none() | st.text("aAbéÉ\x00 \n ", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    set_pairs = list(
        zip(
            get_shingle_hash_sets(texts, width),
            (get_shingles(text, width) for text in texts),
            strict=True,
        )
    )
    assert all(len(hashes) == len(shingles) for hashes, shingles in set_pairs)
    assert all(
        len(x[0] & y[0]) == len(x[1] & y[1]) for x, y in combinations(set_pairs, 2)
    )


def test_sketch_contains_all_hashes_below_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 40),
        generate_text(2, 40),
    ]
    documents_df = create_documents_df(spark, texts).withColumn("sketch", F.lit("mine"))
    sketch = SKETCHER.sketch("text")
    sketches_df = documents_df.select(sketch, SKETCHER.to_text(sketch))
    assert "Exchange" not in get_physical_plan(sketches_df)
    for (actual, serialized), hashes in zip(
        sketches_df.collect(), get_shingle_hash_sets(texts), strict=True
    ):
        sorted_hashes = sorted(value >> 1 for value in hashes)
        assert actual == (
            [value for value in sorted_hashes if value < 0.1 * 2**63]
            or sorted_hashes[:1]
        )
        assert (
            np.frombuffer(base64.b64decode(serialized, validate=True), ">i8").tolist()
            == actual
        )


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = generate_text(1, 600)
    unrelated = generate_text(4, 600)
    book = f"{generate_text(2, 30_000)} {passage} {generate_text(3, 30_000)}"
    pairs_df = create_sketch_pairs_df(
        spark,
        [
            (passage, book),
            (f"{passage} {unrelated}", book),
            (unrelated, book),
            (book, passage),
        ],
    )
    actual = [
        value
        for (value,) in pairs_df.select(
            SKETCHER.containment(pairs_df.a, pairs_df.b)
        ).collect()
    ]
    assert actual == [
        1.0,
        pytest.approx(0.5, abs=0.12),
        0.0,
        pytest.approx(0.01, abs=0.004),
    ]


def test_similarity_metrics_handle_empty_and_short_texts(spark):
    pairs_df = create_sketch_pairs_df(
        spark, [(None, ""), ("", "one"), ("one", "One"), ("one", "two")]
    )
    actual = pairs_df.select(
        SKETCHER.resemblance(pairs_df.a, pairs_df.b),
        SKETCHER.containment(pairs_df.a, pairs_df.b),
    ).collect()
    assert [row[0] for row in actual] == [1.0, 0.0, 1.0, 0.0]
    assert [row[1] for row in actual[:2]] == [None, None]
    assert (
        create_documents_df(spark, []).select(SKETCHER.sketch("text")).collect() == []
    )


def test_merge_and_rescale_match_recomputed_sketches(spark):
    fine = ScaledSketcher(0.2, width=1)
    coarse = ScaledSketcher(0.02, width=1)
    text_pairs = [
        (generate_text(1, 900), generate_text(2, 50)),
        ("one", "two"),
        ("", "three"),
        (generate_text(3, 500), "four"),
    ]
    comparisons_df = spark.createDataFrame(text_pairs, "a string, b string").select(
        fine.merge(fine.sketch("a"), fine.sketch("b"))
        == fine.sketch(F.concat_ws(" ", "a", "b")),
        coarse.rescale(fine.sketch("a")) == coarse.sketch("a"),
    )
    assert all(map(all, comparisons_df.collect()))


def test_containment_in_merged_collection(spark):
    def create_sketches_df(texts):
        return create_documents_df(spark, texts).select(
            "doc_id", SKETCHER.sketch("text").alias("sketch")
        )

    collection_df = SKETCHER.merge_groups(
        create_sketches_df(
            [generate_text(1, 800), generate_text(2, 800), generate_text(2, 800), None]
        )
    )
    query_df = create_sketches_df(
        [
            f"{generate_text(1, 800)} {generate_text(2, 800)}",
            generate_text(3, 800),
            None,
        ]
    )
    actual = dict(
        SKETCHER.containment_in(query_df.union(query_df), collection_df).collect()
    )
    assert actual == {0: pytest.approx(1, abs=0.02), 1: 0.0, 2: None}
