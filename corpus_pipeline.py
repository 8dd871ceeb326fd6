"""Build training batches from raw documents: filter by quality, deduplicate, pseudonymise, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import mixing
from holdfast.llm.frames import read_corpus
from holdfast.llm.jaccard_join import drop_near_duplicates
from holdfast.llm.packing import plan_batches
from holdfast.llm.pseudonyms import pseudonymise, get_secret_key
from holdfast.llm.queries import EOS_TOKEN_ID, WEIGHT_CYCLE, train_corpus_quality_model
from holdfast.llm.tokens import token_count
from holdfast.session import get_session
from holdfast.sources.scratch import new_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier, trained on the documents in ``sf_dir`` because the labels refer to them.

    Only the text is scored, so duplicate rows are kept or dropped together. Null text is treated as empty.
    """
    return train_corpus_quality_model(spark, sf_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of exact and near duplicates.

    A repeated ID is kept once. Texts with no words are not treated as duplicates, and all rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII with the session's secret key and recompute ``n_chars`` for modified texts.

    No rows are dropped. Rows without PII, including those with null or empty text, are unchanged.
    """
    pseudonymised_df = pseudonymise(
        docs.select("text", F.struct("*").alias("row")), get_secret_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
        row = F.when(F.size("pii_spans") > 0, updated_row).otherwise(row)
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share of the word count.

    Null is treated as its own source. Rows with the same ID and source are repeated the same number of times,
    and texts with no words are dropped.
    """
    sizes = mixing.compute_document_sizes(docs, mixing.word_count())
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, WEIGHT_CYCLE))
    return mixing.apply_mix(
        docs.select("doc_id", "source", F.struct("*").alias("row")), plan
    ).select("row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each chunk of each document copy.

    Long texts are split into chunks, null or empty text yields only the EOS token, and all duplicate rows are packed.
    """
    return plan_batches(docs, token_count(end_id=EOS_TOKEN_ID))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is written to ``<output_dir>/<stage>`` and read back. The default output directory is a new
    scratch directory on the cluster's shared storage.
    """
    docs = read_corpus(spark, sf_dir)
    base_dir = output_dir or new_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the result of each stage",
    )
    args = parser.parse_args()
    run(get_session("holdfast corpus pipeline"), args.input, args.output)
