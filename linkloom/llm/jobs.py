"""One job per corpus operator. Each reads from ``source`` and writes a new ``output`` directory.

Tables are stored as Parquet. A job's remaining parameters are exposed as command-line options.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linkloom.core import files
from linkloom.llm import corpus, impact_search, packing, pii, simhash
from linkloom.llm.chat.formatting import format_conversations
from linkloom.llm.chat.templates import TEMPLATES
from linkloom.llm.embedding_dedup import PROBE_ALL_CELLS, find_near_duplicate_vectors
from linkloom.llm.merkle import manifest as manifests
from linkloom.llm.mixing import mix_sources
from linkloom.llm.negatives import mining
from linkloom.llm.repeats.removal import remove_repeated_passages
from linkloom.llm.toxicity import classifier
from linkloom.llm.url_filter import ALLOW, Rule, classify_urls
from linkloom.llm.warc.archives import MAX_RECORD_BYTES, read_archives, write_archives
from linkloom.llm.warc.derivatives import build_derivatives
from linkloom.llm.warc.payloads import MAX_DECOMPRESSED_BYTES


def filter_urls(
    spark: SparkSession, source: str, output: str, rules: str, default: str = ALLOW
) -> None:
    """Keep the pages whose ``url`` is allowed.

    ``rules`` is a local file of lines such as ``block example.org/ads/``; ``#`` begins a comment.
    """
    lines = (
        line.partition("#")[0] for line in Path(rules).read_text("utf-8").splitlines()
    )
    parsed_rules = [Rule.parse(line) for line in lines if line.strip()]
    classified = classify_urls(spark.read.parquet(source), parsed_rules, default)
    classified.filter(F.col("verdict") == ALLOW).write.parquet(output)


def mask_personal_data(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = pii.DEFAULT_THRESHOLD,
) -> None:
    """Replace PII and secrets in each ``text`` with placeholders such as ``<EMAIL>``."""
    pii.mask_personal_data(spark.read.parquet(source), threshold).write.parquet(output)


def cut_repeats(
    spark: SparkSession,
    source: str,
    output: str,
    min_bytes: int = corpus.MIN_REPEAT_BYTES,
    sort_copies: bool = False,
) -> None:
    """Remove passages from each ``text`` that also occur in a document with a smaller ``doc_id``.

    Partial UTF-8 characters left by a removal become U+FFFD. With ``sort_copies``, exact duplicates
    are also detected by the suffix sort instead of by digests, which is slower.
    """
    deduplicated = remove_repeated_passages(
        spark.read.parquet(source), min_bytes, sort_copies
    )
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    deduplicated.withColumn("text", text).drop("kept").write.parquet(output)


def drop_near_copies(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = corpus.SHINGLE_WORDS,
    max_distance: int = corpus.MAX_DIFFERING_BITS,
) -> None:
    """Keep the document with the smallest ``doc_id`` in each group of near-duplicates."""
    documents = spark.read.parquet(source)
    simhash.drop_near_duplicate_texts(
        documents, shingle_words, max_distance
    ).write.parquet(output)


def drop_toxic(
    spark: SparkSession,
    source: str,
    output: str,
    labels: str,
    threshold: float = classifier.THRESHOLD,
) -> None:
    """Drop toxic documents, using a classifier trained on ``labels`` of ``(doc_id, toxic)``."""
    documents = spark.read.parquet(source)
    model = classifier.train_toxicity_model(documents, spark.read.parquet(labels))
    classifier.drop_toxic(documents, model, threshold).write.parquet(output)


def mix(
    spark: SparkSession, source: str, output: str, weights: str, total: int = 0
) -> None:
    """Write documents in training order, for JSON ``weights`` such as ``{"web": 3, "books": 1}``.

    ``total`` defaults to the number of documents in the weighted sources.
    """
    mixture = mix_sources(
        spark.read.parquet(source), json.loads(weights), total or None
    )
    mixture.orderBy("position").write.parquet(output)


def pack(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: str,
    end_id: int,
    capacity: int = corpus.SEQUENCE_LENGTH,
    by_words: bool = False,
    keep_order: bool = False,
) -> None:
    """Tokenize documents with a local ``tokenizer`` file, and pack them into padded sequences.

    With ``keep_order``, ascending sequence ids preserve the order written by ``mix``.
    """
    documents = spark.read.parquet(source)
    chunks = packing.pack_documents(
        documents, tokenizer, end_id, capacity, by_words=by_words, keep_order=keep_order
    )
    packing.assemble_sequences(chunks, capacity).write.parquet(output)


def derive_archives(
    spark: SparkSession,
    source: str,
    output: str,
    max_record_bytes: float = MAX_RECORD_BYTES,
    max_unpacked_bytes: float = MAX_DECOMPRESSED_BYTES,
) -> None:
    """Derive metadata and text records from WARC files.

    Derived and rejected records are written to the ``records`` table. Derived records are also
    written to ``archives`` as WARC files. Both limits bound task memory and can be ``inf``.
    """
    derived = build_derivatives(
        read_archives(spark, source, max_record_bytes), max_unpacked_bytes
    )
    records_path = files.join_path(output, "records")
    derived.write.parquet(records_path)
    records = spark.read.schema(derived.schema).parquet(records_path)
    write_archives(
        records.filter("warc_type != 'rejected'"), files.join_path(output, "archives")
    )


def group_vectors(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = corpus.DUPLICATE_COSINE,
    exact: bool = False,
) -> None:
    """Cluster near-duplicate ``(vec_id, embedding, label)`` rows and flag one per cluster to keep.

    With ``exact``, no near-duplicate pair is missed, at a much higher cost.
    """
    options = {"probes": PROBE_ALL_CELLS} if exact else {}
    find_near_duplicate_vectors(
        spark.read.parquet(source), threshold, **options
    ).write.parquet(output)


def search_vectors(
    spark: SparkSession, source: str, output: str, queries: str, k: int = 5
) -> None:
    """Find the top-k inner products for ``queries``. Both tables have ``(vec_id, embedding)``."""
    vectors, query_vectors = (
        impact_search.quantize_embeddings(spark.read.parquet(path))
        for path in (source, queries)
    )
    index = impact_search.build_index(vectors)
    impact_search.top_inner_products(index, query_vectors, k).write.parquet(output)


def mine_negatives(
    spark: SparkSession,
    source: str,
    output: str,
    anchors: str,
    positives: int = mining.N_POSITIVES,
    negatives: int = mining.N_NEGATIVES,
    min_percent: int = mining.WINDOW_PERCENT[0],
    max_percent: int = mining.WINDOW_PERCENT[1],
) -> None:
    """Mine positives and hard negatives for ``anchors``.

    Both tables have ``(vec_id, embedding, label)``.
    """
    candidates, anchor_vectors = (
        mining.quantize_labelled_embeddings(spark.read.parquet(path))
        for path in (source, anchors)
    )
    score_window = min_percent, max_percent
    mining.mine_hard_negatives(
        candidates, anchor_vectors, positives, negatives, score_window
    ).write.parquet(output)


def format_chats(
    spark: SparkSession,
    source: str,
    output: str,
    template: str = "instruct",
    learned_roles: str = "assistant",
    learn_footers: bool = False,
) -> None:
    """Render ``(conv_id, turn, role, text)`` as training text, marking the spans to train on.

    ``template`` is ``instruct`` or ``chat-markup``. ``learned_roles`` is a comma-separated list.
    With ``learn_footers``, each span includes its end-of-turn marker.
    """
    if template not in TEMPLATES:
        raise ValueError(f"template must be one of {', '.join(TEMPLATES)}")
    turns = spark.read.parquet(source)
    roles = [role.strip() for role in learned_roles.split(",")]
    formatted = format_conversations(
        turns, TEMPLATES[template], roles, learn_footers=learn_footers
    )
    formatted.write.parquet(output)


def write_manifest(
    spark: SparkSession,
    source: str,
    output: str,
    key: str = "doc_id",
    shard_by: str = "lang",
) -> None:
    """Write a Merkle manifest over all columns of a table. Its ``summary`` holds the root hash."""
    df = spark.read.parquet(source)
    manifests.build_manifest(df, df.columns, key, shard_by).save(output)


def audit_table(
    spark: SparkSession, source: str, output: str, manifest: str, root: str
) -> None:
    """Verify each key's rows against a manifest, given a trusted ``root`` hash."""
    loaded_manifest = manifests.Manifest.load(spark, manifest)
    loaded_manifest.audit(spark.read.parquet(source), root).write.parquet(output)


def compare_manifests(
    spark: SparkSession, source: str, output: str, earlier: str
) -> None:
    """List the keys added, removed or changed between an ``earlier`` manifest and ``source``."""
    before, after = (manifests.Manifest.load(spark, path) for path in (earlier, source))
    after.changes_since(before).write.parquet(output)


JOBS = (
    derive_archives,
    filter_urls,
    drop_toxic,
    drop_near_copies,
    cut_repeats,
    mask_personal_data,
    mix,
    pack,
    group_vectors,
    search_vectors,
    mine_negatives,
    format_chats,
    write_manifest,
    audit_table,
    compare_manifests,
)
