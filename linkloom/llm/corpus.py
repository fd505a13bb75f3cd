"""Access to the tables in a corpus directory, and settings shared by its queries and pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.llm.packing import pack_documents
from linkloom.llm.toxicity.classifier import ToxicityModel, train_toxicity_model
from linkloom.llm.url_filter import Rule

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
MIN_REPEAT_BYTES = 50
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
DUPLICATE_COSINE = 0.93
MIXING_TEMPERATURE = 2.0
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SEQUENCE_LENGTH, END_ID = 4096, 2
# Relative to the TOKENIZER_DIR environment variable. This tokenizer discards whitespace.
TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% held-out test split."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out split."""
    return train_toxicity_model(
        documents, table(spark, data_dir, "labels").filter(~is_held_out())
    )


def tokenize_and_pack(documents: DataFrame, keep_order: bool = False) -> DataFrame:
    """Tokenize documents and return their token ids as segments of packed training sequences."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(
        documents,
        tokenizer_file,
        END_ID,
        SEQUENCE_LENGTH,
        by_words=True,
        keep_order=keep_order,
    )
