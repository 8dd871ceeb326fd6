from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries, word_vectors
from holdfast.llm.frames import read_corpus
from holdfast.llm.network import fit_network, sigmoid
from holdfast.llm.quality import QualityModel, train_quality_model
from holdfast.llm.word_vectors import train_word_vectors, pool_word_vectors, hash_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, medium_dir) -> dict:
    return {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + [
        f"add {spice} now" for spice in ("salt", "sugar")
    ]
    vectors = train_word_vectors(create_documents_df(spark, [*texts, None, ""]))
    cat, dog, salt = vectors[hash_tokens(pa.array(["cat dog salt"]), len(vectors))[0]]
    assert cat @ dog == pytest.approx(1) and cat @ salt < 0.5
    assert np.array_equal(
        vectors, train_word_vectors(create_documents_df(spark, texts).coalesce(1))
    )


def test_chunked_pooling_matches_single_pass(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(512, 8))
    texts = pa.array([generate_text(1, 1000), None, "a"])
    unchunked = pool_word_vectors(vectors, texts)
    assert unchunked[0, :8] == pytest.approx(
        vectors[hash_tokens(texts[:1], 512)[0]].mean(axis=0)
    )
    assert not unchunked[1].any()
    monkeypatch.setattr(word_vectors, "_TOKENS_AT_ONCE", 7)
    assert pool_word_vectors(vectors, texts) == pytest.approx(unchunked)


def test_pooled_features_capture_repetition():
    (features,) = pool_word_vectors(np.eye(512), pa.array(["so so it it goes"]))
    assert features[512:] == pytest.approx([0.4, 0, 0, 0.4, 0, 0, 0.6, np.log(6)])


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_network(features[:2000], labels[:2000])
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(16_000, 3))
    labels = (rng.random(16_000) < sigmoid(2 * features[:, 0])).astype(int)
    baseline = fit_network(features[:8000], labels[:8000])
    overconfident = replace(
        baseline,
        output_weights=4 * baseline.output_weights,
        output_bias=4 * baseline.output_bias,
    )
    calibrated = overconfident.calibrated(features[8000:], labels[8000:])
    assert calibrated.temperature == pytest.approx(4, rel=0.15)
    assert (
        np.mean(
            np.abs(calibrated.probabilities(features) - sigmoid(2 * features[:, 0]))
        )
        < 0.02
    )


def test_quality_scores_are_accurate_on_held_out_documents(spark, medium_dir, scores):
    assert len(scores) == read_corpus(spark, medium_dir).count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    held_out_labels = [
        row
        for row in read_corpus(spark, medium_dir, "labels").collect()
        if scores[row.doc_id].held_out
    ]
    accuracy = np.mean(
        [scores[row.doc_id].predicted == row.quality for row in held_out_labels]
    )
    assert accuracy >= max(
        0.92, np.mean([row.quality for row in held_out_labels]) + 0.04
    )


def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, medium_dir, tmp_path, scores
):
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_corpus(spark, medium_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_corpus(spark, medium_dir).select("doc_id", "text").repartition(3)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_model_handles_edge_cases_invalid_labels_and_conflicting_columns(
    spark, tmp_path
):
    # Synthetic test data: each junk text repeats one word, separated by pipes.
    good_texts = [generate_text(seed, 80) for seed in range(40)]
    junk_texts = [f"{generate_text(seed, 1)} | " * 60 for seed in range(40)]
    docs_df = create_documents_df(spark, [*good_texts, *junk_texts, *EDGE_CASE_TEXTS])
    docs_df = docs_df.union(docs_df.limit(2)).union(
        spark.createDataFrame([(None, good_texts[0])], docs_df.schema)
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("label", "score", "quality", "draw")}
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(80)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 1),
    ]
    model = train_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=70
    )

    scores_by_text = dict(docs_df.select("text", model.score()).collect())
    assert (
        all(0 <= score <= 1 for score in scores_by_text.values())
        and scores_by_text[None] == scores_by_text[""]
    )
    accepted_df = model.accepted(
        docs_df.filter(F.col("text").isin(good_texts + junk_texts))
    )
    assert accepted_df.columns == docs_df.columns
    assert sorted(row.text for row in accepted_df.collect()) == sorted(
        [*good_texts, *good_texts[:2], good_texts[0]]
    )
    assert "Exchange" not in get_physical_plan(
        model.accepted(create_documents_df(spark, good_texts))
    )

    model.save(spark, str(tmp_path / "model"))
    assert (
        dict(
            docs_df.select(
                "text", QualityModel.load(spark, str(tmp_path / "model")).score()
            ).collect()
        )
        == scores_by_text
    )


@pytest.mark.parametrize(
    ("texts", "marks", "score"), [([], [], 0.5), (["a b", "c"], [(0, 1), (1, 1)], 0.75)]
)
def test_score_is_constant_when_trained_on_fewer_than_two_classes(
    spark, texts, marks, score
):
    model = train_quality_model(
        create_documents_df(spark, texts), spark.createDataFrame(marks, LABELS_SCHEMA)
    )
    distinct_scores = (
        create_documents_df(spark, EDGE_CASE_TEXTS)
        .select(model.score())
        .distinct()
        .collect()
    )
    assert [value for (value,) in distinct_scores] == [pytest.approx(score)]
