"""Pipeline that turns raw documents into training sequences.

Every stage takes a session, the previous stage's output, and the input table directory.
All stages but the last return documents with the same columns as their input, regardless of
column names. Texts are never truncated, rows with null or duplicate ids are processed like any
other, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.core.scratch import cleanup_scratch, materialize_result, temporary_tables
from linkloom.core.session import get_or_create_session
from linkloom.llm import corpus
from linkloom.llm.mixing import mix_sources, compute_temperature_weights
from linkloom.llm.packing import assemble_sequences
from linkloom.llm.pii import mask_personal_data
from linkloom.llm.simhash import drop_near_duplicate_texts
from linkloom.llm.toxicity.classifier import drop_toxic
from linkloom.storage.stages import run_stage


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null texts are treated as empty.
    """
    return drop_toxic(docs, corpus.toxicity_model(spark, docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicate_texts(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_DIFFERING_BITS
    )


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and secrets, then recompute ``n_chars``. Nulls are preserved."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning rows in training order.

    The total row count is preserved. Sources are weighted by the root of their size, and null is
    treated as its own source.
    """
    source_docs = docs.select("source", F.struct("*").alias("document"))
    weights = compute_temperature_weights(docs, corpus.MIXING_TEMPERATURE)
    mixed_df = mix_sources(
        source_docs, weights, shuffle_by=["document.doc_id", "document.text"]
    )
    return mixed_df.orderBy("position").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequence segments, with ids in training order.

    Each copy of a repeated document is packed separately.
    """
    return corpus.tokenize_and_pack(docs, keep_order=True)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("pii", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next one is written.
    """

    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream, (_, last_stage) = stages
        return last_stage(
            spark,
            materialize_result(apply_stages, docs, upstream) if upstream else docs,
            sf_dir,
        )

    return materialize_result(
        apply_stages, corpus.table(spark, sf_dir, "documents"), STAGES
    )


def run_resumably(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but persist each stage's output in ``folder`` under the stage name.

    A rerun resumes after the last completed stage, and fails if the documents or labels have
    changed. Outputs written before the masking stage still contain PII.
    """

    def write_stage(
        stage: Callable, spark: SparkSession, output: str, docs: str, labels: str
    ) -> None:
        stage(spark, spark.read.parquet(docs), sf_dir).write.parquet(output)

    docs, labels = (
        files.join_path(sf_dir, f"{name}.parquet") for name in ("documents", "labels")
    )
    for name, stage in STAGES:
        output = files.join_path(folder, name)
        with temporary_tables(spark):
            run_stage(
                spark,
                partial(write_stage, stage),
                output,
                {"docs": docs, "labels": labels},
            )
        docs = output
    return spark.read.parquet(docs)


def main() -> None:
    """Run the pipeline from the command line and write the padded sequences."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--stages", help="folder that keeps each stage, so that a rerun resumes"
    )
    args = parser.parse_args()
    pipeline = partial(run_resumably, folder=args.stages) if args.stages else run
    with get_or_create_session("corpus pipeline") as spark:
        files.require_new_outputs(spark, output=args.output)
        try:
            segments = pipeline(spark, args.tables)
            assemble_sequences(segments, corpus.SEQUENCE_LENGTH).write.parquet(
                args.output
            )
        finally:
            cleanup_scratch(spark)


if __name__ == "__main__":
    main()
