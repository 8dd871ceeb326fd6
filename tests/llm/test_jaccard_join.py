from __future__ import annotations

import random
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import cells, frames, queries, queries_sql
from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.components import connected_components
from holdfast.llm.divide_skip import InvertedIndex
from holdfast.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    mutate_text,
    generate_text,
    get_shingles,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_clusters(
    texts: dict[int, str | None], threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (x, y)
        for x, y in combinations(shingles, 2)
        if shingles[x]
        and len(shingles[x] & shingles[y])
        >= Fraction(threshold) * len(shingles[x] | shingles[y])
    ]
    components = find_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingles
    ]


@pytest.fixture(scope="module")
def tangle() -> dict[int, str | None]:
    """Map sparse IDs to branching and chained near-duplicates, exact duplicates, shared-prefix texts and edge cases."""
    rng = random.Random(5)
    variants = [generate_text(1, 120)]
    chained = [generate_text(2, 100)]
    for seed in range(120):
        variants.append(mutate_text(rng.choice(variants), rng.randint(1, 4), seed))
    for seed in range(40):
        chained.append(mutate_text(chained[-1], 2, seed))
    padded = [
        f"{generate_text(3, 100)} {generate_text(100 + seed, seed)}"
        for seed in range(40)
    ]
    texts = [
        *variants,
        *chained,
        *padded,
        *[variants[7]] * 60,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(s, 30) for s in range(9, 40)),
    ]
    ids = {-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), len(texts) - 2)}
    return dict(zip(ids, texts, strict=True))


@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=60),
    st.randoms(),
)
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(sets, rng):
    values = np.array(list(chain(*map(sorted, sets))), np.uint64)
    index = InvertedIndex(values, lengths_to_offsets(list(map(len, sets))))
    query = rng.choice(sets)
    min_overlap = rng.randint(1, len(query))
    thresholds = np.array([min_overlap + rng.randint(0, 2) for _ in sets])
    is_candidate = np.array([rng.random() < 0.8 for _ in sets])
    actual = list(
        chain(
            *index.search(np.array(sorted(query), np.uint64), thresholds, is_candidate)
        )
    )
    assert actual == [
        i
        for i, tokens in enumerate(sets)
        if is_candidate[i] and len(tokens & query) >= thresholds[i]
    ]


def test_connected_components_handles_paths_stars_and_loops(spark, as_if_large):
    rng = random.Random(6)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    expected = find_connected_components(set(chain(*edges)), edges)
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize("block_load", [1 << 20, 3000])
@pytest.mark.parametrize("count_links", [False, True])
def test_jaccard_join_matches_brute_force(spark, tangle, block_load, count_links):
    docs_df = spark.createDataFrame(tangle.items(), "doc_id long, text string")
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("n_shingles", "cell", "digest", "word")}
    )
    result_df = jaccard_join(
        docs_df, count_links=count_links, block_load=block_load
    ).drop("copy_of")
    assert_same_rows(
        result_df,
        [row[: 3 + count_links] for row in brute_force_jaccard_clusters(tangle)],
    )


def test_jaccard_join_with_custom_settings_and_few_hot_shingles(
    spark, tangle, monkeypatch, as_if_large
):
    monkeypatch.setattr(cells, "HOT_SHINGLES", 3)
    monkeypatch.setattr(cells, "_CONTENDERS_PER_PLACE", 1000)
    monkeypatch.setattr(frames, "BITMAP_WORDS", 1)
    result_df = jaccard_join(
        spark.createDataFrame(tangle.items(), "doc_id long, text string"),
        0.55,
        2,
        count_links=True,
    )
    assert_same_rows(
        result_df.drop("copy_of"), brute_force_jaccard_clusters(tangle, "0.55", 2)
    )


def test_similarity_threshold_is_inclusive(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    long_text = generate_text(3, 60_000)
    short_texts = map(" ".join, (first, first[:84], second, second[:83]))
    result_df = jaccard_join(
        create_documents_df(
            spark,
            [
                *short_texts,
                long_text,
                mutate_text(long_text, 1200, 1),
                mutate_text(long_text, 1600, 2),
            ],
        )
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_large_near_duplicate_cluster_skips_cross_block_comparisons(
    spark, checkpointed_plans
):
    base_text = generate_text(1, 200)
    docs_df = create_documents_df(
        spark, [*(mutate_text(base_text, 3, seed) for seed in range(1500)), base_text]
    )
    result_df = jaccard_join(docs_df, block_load=40_000)
    assert [
        row.component_id
        for row in result_df.select("component_id").distinct().collect()
    ] == [0]
    assert not any("parties" in plan for plan in checkpointed_plans)


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (7, mutate_text(text, 1, 1)),
        (8, "a"),
        (8, "b"),
        (9, "B"),
    ]
    rows += [(None, text), (1, None), (2, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df = docs_df.select(
        F.lit("x").alias("count"), "*", F.lit("y").alias("component_id")
    )
    expected = [
        ("x", *row, "y")
        for row in [(5, text), (8, "b"), (None, text), (1, None), (2, None)]
    ]
    assert_same_rows(drop_near_duplicates(docs_df), expected)


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_jaccard_join_handles_empty_input_and_blank_texts(spark, texts):
    assert_same_rows(
        jaccard_join(create_documents_df(spark, texts)),
        [(i, 0, i, i) for i in range(len(texts))],
    )


def test_near_duplicate_components_matches_reference_sql(spark, medium_dir):
    result_df = queries.near_duplicate_components(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
