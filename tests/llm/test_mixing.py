from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from holdfast.llm import mixing, queries
from holdfast.llm.frames import read_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, split_words

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_targets(
    sizes: dict, weights: dict, share: float = 1.0, max_repeats: int = 3
) -> dict:
    """Allocate target sizes by weight, repeatedly capping sources over their limit and redistributing the excess."""
    targets = {source: 0.0 for source in sizes if not weights.get(source)}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (share * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: max_repeats * sizes[source]
            for source in remaining
            if scale * weights[source] > max_repeats * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def assert_meets_targets(plan_rows: list, targets: dict) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source, rows in rows_by_source.items():
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in rows
            if row.size
        )


@pytest.mark.parametrize("share", [0.3, 1.0, 2.5, 4.0])
def test_source_targets_match_iterative_redistribution(spark, share):
    sizes = {
        "a": 1000,
        "b": 10,
        "c": 0,
        "d": 120,
        None: 300,
        "unweighted": 50,
        "negative": 9,
    }
    weights = {"a": 1.0, "b": 5.0, "c": 2.0, "d": 3.0, None: 0.5, "absent": 7.0}
    sizes_df = spark.createDataFrame(
        [(0, *entry) for entry in sizes.items()], SIZES_SCHEMA
    )
    weights_df = spark.createDataFrame(
        [*weights.items(), ("negative", -1.0), ("a", None), ("d", float("nan"))],
        WEIGHTS_SCHEMA,
    )
    actual = {
        row.source: row.target
        for row in mixing.compute_source_targets(sizes_df, weights_df, share).collect()
    }
    assert actual == pytest.approx(compute_capped_targets(sizes, weights, share))


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "a", "b", None]), rng.randint(1, 200))
        for doc_id in range(1500)
    ]
    sizes_df = spark.createDataFrame(rows, SIZES_SCHEMA)
    weights = {"hot": 1.0, "a": 2.0, "b": 3.0, None: 1.0}
    weights_df = spark.createDataFrame(weights.items(), WEIGHTS_SCHEMA)
    plan_rows = mixing.plan_mix(sizes_df, weights_df, fan_in=5).collect()
    totals = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in weights
    }
    assert_meets_targets(plan_rows, compute_capped_targets(totals, weights))
    assert_same_rows(
        mixing.plan_mix(sizes_df.repartition(3), weights_df, fan_in=5), plan_rows
    )


def test_pivotal_sample_respects_inclusion_probabilities_for_all_sizes(spark):
    units_df = spark.range(36_000).select(
        F.col("id").alias("key"),
        F.lit("only").alias("source"),
        F.lit(36_000).alias("documents"),
        F.lit([1, 10, 100])[(F.col("id") % 3).cast("int")].alias("size"),
        F.lit([0.1, 0.7])[(F.col("id") % 2).cast("int")].alias("probability"),
    )
    counts = (
        units_df.join(mixing.pivotal_sample(units_df, seed=3), "key")
        .groupBy("size", "probability")
        .count()
        .collect()
    )
    assert len(counts) == 6
    assert all(
        row["count"] / 6000 == pytest.approx(row.probability, abs=0.02)
        for row in counts
    )
    assert sum(row.size * row["count"] for row in counts) == pytest.approx(
        6000 * 111 * 0.8, abs=50
    )


def test_mix_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = (
        [(doc_id, "odd", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
        + [(None, None, "a b")] * 2
        + [(7, "x", "c")] * 3
    )
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("key", "size", "copy", "target")}
    )
    sizes_df = mixing.compute_document_sizes(docs_df, mixing.word_count())
    plan_df = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, [1]), share=3.0
    )
    assert_same_rows(
        plan_df.select("doc_id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, _, text in rows],
    )
    expected = [
        (*row, "mine", "mine", "mine", copy)
        for row in rows
        if split_words(row[2])
        for copy in range(3)
    ]
    assert_same_rows(mixing.apply_mix(docs_df, plan_df), expected)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, None, 0)]])
def test_plan_mix_handles_empty_input_and_zero_sizes(spark, rows):
    sizes_df = spark.createDataFrame(rows, SIZES_SCHEMA)
    plan_df = mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df, [1, 2]))
    assert_same_rows(plan_df, [(*row, 0, 0.0, 0, 0) for row in rows])


def test_source_mix_meets_targets_without_python_udfs(
    spark, medium_dir, checkpointed_plans
):
    totals = Counter()
    for row in read_corpus(spark, medium_dir).collect():
        totals[row.source] += len(split_words(row.text))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(totals))}
    result_df = queries.source_mix(spark, medium_dir)
    plan_rows = result_df.collect()
    assert len(plan_rows) == read_corpus(spark, medium_dir).count()
    assert all(row.source_size == totals[row.source] for row in plan_rows)
    assert_meets_targets(plan_rows, compute_capped_targets(totals, weights))
    assert not re.search(
        "Python|Pandas|Arrow",
        "".join([get_physical_plan(result_df), *checkpointed_plans]),
    )
