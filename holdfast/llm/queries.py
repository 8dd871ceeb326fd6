"""Predefined corpus queries. Each runs one operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import mixing, packing, pseudonyms, quality, sharding, token_files
from holdfast.llm.frames import read_corpus
from holdfast.llm.jaccard_join import jaccard_join
from holdfast.llm.neighbours import nearest_neighbours
from holdfast.llm.tokens import token_count
from holdfast.sources.scratch import checkpoint_df, new_scratch_dir

EOS_TOKEN_ID = 0
NUM_SHARDS = 40
WEIGHT_CYCLE = (1, 2, 3)
NUM_NEIGHBOURS = 20
QUERY_STEP = 20


def is_held_out() -> Column:
    """Return true for the 20% of documents whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_corpus_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.QualityModel:
    """Train a quality classifier on the documents in ``data_dir``, excluding held-out labels."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality_model(read_corpus(spark, data_dir), labels)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch and slot to every document chunk, using length buckets that minimise padding."""
    return packing.plan_batches(
        read_corpus(spark, data_dir), token_count(end_id=EOS_TOKEN_ID)
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to new Simple-8b files and read back their position, length and checksum for each document."""
    output_dir = new_scratch_dir(spark)
    token_files.write_texts(
        read_corpus(spark, data_dir), output_dir, end_id=EOS_TOKEN_ID
    )
    return token_files.read_token_ids(spark, output_dir, with_ids=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling 1, 2, 3 and at most three copies."""
    sizes = mixing.compute_document_sizes(
        read_corpus(spark, data_dir), mixing.word_count()
    )
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, WEIGHT_CYCLE))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after resharding to 41."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sizes = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    assignments = sharding.assign_slots(
        checkpoint_df(sharding.assign_shards(sizes, NUM_SHARDS))
    )
    new_shard = sharding.compute_shard_id(assignments, "doc_id", NUM_SHARDS + 1)
    return assignments.select(
        *sizes.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability of being high quality, and whether it meets the threshold."""
    score = train_corpus_quality_model(spark, data_dir).score()
    scored = read_corpus(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STEP == 0), NUM_NEIGHBOURS
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the replacement count and spans."""
    pseudonymised = pseudonyms.pseudonymise(
        read_corpus(spark, data_dir), pseudonyms.get_secret_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("pii_spans").alias("n_replaced"), "pii_spans"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )
