"""Tests for the corpus pipeline stages. All insults and email addresses are synthetic."""

from collections import Counter
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom.core.frames import create_local_df
from linkloom.llm import packing
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import rows, settings

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_IDS = set(range(0, 200, 5))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: random_text(n, 60) + " you idiot" * (n in TOXIC_IDS) for n in range(200)
    }
    texts |= {
        200: random_text(200, 30_000),
        201: random_text(200, 30_000) + " more",
        202: texts[1],
    }
    texts |= {203: "write to ann@example.org", 204: None, 205: "", None: "no id"}
    documents = [
        (n, text, None, "hot" if n is not None and n < 160 else None, None)
        for n, text in texts.items()
    ]
    df = create_local_df(spark, [*documents, documents[2]], DOCUMENT_SCHEMA)
    conflicting_columns = (
        "score",
        "toxic",
        "identity",
        "spans",
        "position",
        "document",
        "worker",
    )
    with_conflicting_columns(df, *conflicting_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC_IDS)) for n in range(150)]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, corpus_dir, tmp_path):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(pq.read_table(tmp_path / name).to_pydict())
    filtered, deduplicated, masked, mixed, packed = results

    assert set(filtered["doc_id"]) == {*range(206), None} - TOXIC_IDS
    assert Counter(deduplicated["doc_id"]) == Counter(
        set(filtered["doc_id"]) - {201, 202, 205}
    )
    before, after = (
        dict(zip(output["doc_id"], output["text"])) for output in (deduplicated, masked)
    )
    assert after == before | {203: "write to <EMAIL>"}
    assert masked["n_chars"] == [text and len(text) for text in masked["text"]]

    assert len(mixed["doc_id"]) == len(after) and set(mixed["position"]) == {"extra"}
    source_counts = Counter(masked["source"])
    target_share = 1 / (1 + (source_counts[None] / source_counts["hot"]) ** 0.5)
    assert all(
        abs(mixed["source"][:n].count("hot") - target_share * n) < 4
        for n in range(len(after))
    )

    first_chunk_counts = Counter(
        doc_id for doc_id, start in zip(packed["doc_id"], packed["start"]) if start == 0
    )
    assert first_chunk_counts == Counter(mixed["doc_id"])
    end_to_end_df = corpus_pipeline.run(spark, corpus_dir).select(
        "doc_id", "start", "ids"
    )
    assert rows(end_to_end_df) == rows(docs.select("doc_id", "start", "ids"))


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, small_dir, tmp_path, monkeypatch
):
    input_counts = []

    def halve_rows(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise RuntimeError("stopped")
        return docs.limit(input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run_resumably(spark, corpus_dir, str(tmp_path))
    assert corpus_pipeline.run_resumably(spark, corpus_dir, str(tmp_path)).count() == 52
    assert input_counts == [208, 104, 104]
    with pytest.raises(FileExistsError, match="other inputs"):
        corpus_pipeline.run_resumably(spark, small_dir, str(tmp_path))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_null_rows(spark, corpus_dir, name, stage):
    assert (
        rows(stage(spark, create_local_df(spark, [], DOCUMENT_SCHEMA), corpus_dir))
        == []
    )
    nulls_df = create_local_df(spark, [(None,) * 5] * 2, DOCUMENT_SCHEMA)
    assert len(rows(stage(spark, nulls_df, corpus_dir))) == (
        1 if name == "simhash_near_dedup" else 2
    )


@pytest.mark.parametrize("sizes", [[300, 100, 900, 50, 700, 400], [700, 1800]])
def test_packing_preserves_mixture_order_across_uneven_files(
    spark, tmp_path, monkeypatch, sizes
):
    monkeypatch.setattr(packing, "_MIN_WORKER_BYTES", 1000)
    positions = iter(range(sum(sizes)))
    for file_index, size in enumerate(sizes):
        mixed = pa.table(
            {"doc_id": list(islice(positions, size)), "text": ["the " * 400] * size}
        )
        pq.write_table(
            mixed, tmp_path / f"part-{file_index:05d}.parquet", row_group_size=100
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        packed_df = corpus_pipeline.packed(spark, spark.read.parquet(str(tmp_path)), "")
        packed_rows = rows(packed_df.select("sequence_id", "offset", "doc_id"))
    assert [doc_id for _, _, doc_id in packed_rows] == list(range(sum(sizes)))
