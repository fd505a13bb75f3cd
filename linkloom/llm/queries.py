"""Named queries that each apply one corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import corpus
from linkloom.llm.corpus import table
from linkloom.llm.embedding_dedup import find_near_duplicate_vectors
from linkloom.llm.impact_search import (
    build_index,
    quantize_embeddings,
    top_inner_products,
)
from linkloom.llm.mixing import mix_sources, compute_temperature_weights
from linkloom.llm.pii import find_personal_data
from linkloom.llm.repeats.removal import remove_repeated_passages
from linkloom.llm.simhash import find_near_duplicate_texts
from linkloom.llm.toxicity.classifier import THRESHOLD, score_toxicity
from linkloom.llm.url_filter import classify_urls

_AUDITED_KINDS = ("email", "ip", "card", "phone")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    classified = classify_urls(table(spark, data_dir, "pages"), corpus.URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def personal_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the four audited kinds."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_personal_data(documents).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _AUDITED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_AUDITED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a hash of the retained text."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, corpus.MIN_REPEAT_BYTES).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    documents = table(spark, data_dir, "documents")
    groups = find_near_duplicate_texts(
        documents, corpus.SHINGLE_WORDS, corpus.MAX_DIFFERING_BITS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the training sequences."""
    return corpus.tokenize_and_pack(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a corpus-length training order, weighting sources by the square root of their size."""
    documents = table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(
        documents, compute_temperature_weights(documents, corpus.MIXING_TEMPERATURE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(
        documents, corpus.toxicity_model(spark, documents, data_dir)
    ).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag one to keep per group."""
    return find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), corpus.DUPLICATE_COSINE
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each ``vec_id`` divisible by 50."""
    vectors = quantize_embeddings(table(spark, data_dir, "embeddings"))
    return top_inner_products(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )
