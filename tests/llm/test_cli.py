"""End-to-end tests for the CLI commands. All texts, insults and addresses are synthetic."""

import os
from pathlib import Path

import pytest

from linkloom.core.frames import create_local_df
from linkloom.llm import cli, corpus, jobs
from linkloom.llm.warc.archives import read_archives
from linkloom.llm.warc.records import RECORD_END, format_record
from tests.llm.support import TEXT_SCHEMA, VECTOR_SCHEMA, random_text
from tests.support import rows, write_lines


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(records, schema, name="source"):
        create_local_df(spark, records, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, source, *options, result="."):
        argv = [
            command,
            "--source",
            source,
            "--output",
            str(tmp_path / "output"),
            *options,
        ]
        cli.run(spark, **vars(cli.build_parser().parse_args(argv)))
        return spark.read.parquet(str(tmp_path / "output" / result))

    return run_command


def test_filter_urls_applies_rules_file(stored, run, tmp_path):
    rules_path = write_lines(
        tmp_path / "rules", ["# adverts", "", "block example.org/ads/ # all"]
    )
    pages_path = stored(
        [("http://example.org/ads/1",), ("http://example.org/",)], "url string"
    )
    allowed_df = run("filter-urls", pages_path, "--rules", rules_path)
    assert rows(allowed_df.select("url")) == [("http://example.org/",)]


def test_job_fails_on_missing_input_or_existing_output(stored, run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("mask-personal-data", str(tmp_path / "missing"))
    docs_path = stored([(1, "ask ann@example.org")], TEXT_SCHEMA)
    assert rows(run("mask-personal-data", docs_path)) == [(1, "ask <EMAIL>")]
    with pytest.raises(FileExistsError):
        run("mask-personal-data", docs_path)


def test_cut_repeats_outputs_valid_utf8_when_splitting_a_character(stored, run):
    docs_path = stored(
        [(1, "the same passage é"), (2, "the same passage è!")], TEXT_SCHEMA
    )
    deduped_df = run("cut-repeats", docs_path, "--min-bytes", "16")
    assert rows(deduped_df.select("doc_id", "text")) == [
        (1, "the same passage é"),
        (2, "�!"),
    ]


def test_drop_near_copies_removes_near_duplicates(stored, run):
    docs_path = stored(
        [
            (1, random_text(1, 50)),
            (2, random_text(1, 50) + " "),
            (3, random_text(3, 50)),
        ],
        TEXT_SCHEMA,
    )
    assert rows(run("drop-near-copies", docs_path).select("doc_id")) == [(1,), (3,)]


def test_drop_toxic_removes_unlabelled_toxic_documents(stored, run):
    docs_path = stored(
        [(n, "you idiot" if n % 2 else "you star") for n in range(60)], TEXT_SCHEMA
    )
    labels_path = stored(
        [(n, n % 2) for n in range(40)], "doc_id long, toxic int", "labels"
    )
    filtered_df = run("drop-toxic", docs_path, "--labels", labels_path)
    assert rows(filtered_df) == [(n, "you star") for n in range(0, 60, 2)]


def test_mix_applies_source_weights(stored, run):
    docs_path = stored(
        [(n, "ab"[n % 2]) for n in range(40)], "doc_id long, source string"
    )
    mixture_df = run("mix", docs_path, "--weights", '{"a": 3, "b": 1}', "--total", "32")
    assert rows(mixture_df.groupBy("source").count()) == [("a", 24), ("b", 8)]


def test_pack_writes_token_sequences(stored, run):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], corpus.TOKENIZER))
    options = (
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "2",
        "--capacity",
        "8",
        "--by-words",
    )
    sequences_df = run("pack", stored([(1, "a " * 10)], TEXT_SCHEMA), *options)
    assert rows(sequences_df.selectExpr("n_tokens", "length(ids)")) == [
        (3, 32),
        (8, 32),
    ]


def test_derive_archives_excludes_only_rejected_records(spark, run, tmp_path):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024-01-01",
    }
    blocks = b"HTTP/1.1 200 OK\r\n\r\n<p>hello", b"no response"
    warc_path = tmp_path / "crawl.warc"
    warc_path.write_bytes(
        b"".join(format_record(headers, block) + RECORD_END for block in blocks)
    )
    records_df = run("derive-archives", str(warc_path), result="records")
    assert rows(records_df.select("warc_type")) == [
        ("conversion",),
        ("metadata",),
        ("rejected",),
    ]
    archived_df = read_archives(spark, str(tmp_path / "output" / "archives"))
    assert rows(archived_df.select("record")) == rows(
        records_df.filter("problem IS NULL").select("record")
    )


def test_group_vectors_clusters_near_duplicates(stored, run):
    vectors_path = stored([(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0)], VECTOR_SCHEMA)
    groups_df = run("group-vectors", vectors_path, "--threshold", "0.7")
    assert rows(groups_df) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_search_vectors_uses_query_table(stored, run):
    vectors_path = stored([(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)], VECTOR_SCHEMA)
    queries_path = stored([(9, [0.0, 0.5], 0)], VECTOR_SCHEMA, "queries")
    results_df = run(
        "search-vectors", vectors_path, "--queries", queries_path, "--k", "1"
    )
    assert rows(results_df) == [(9, 1, 2, 128 * 256)]


def test_mine_negatives_uses_anchor_table(stored, run):
    vectors = [(1, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1), (4, [0.25], 1)]
    anchors_path = stored(vectors[:1], VECTOR_SCHEMA, "anchors")
    triplets_df = run(
        "mine-negatives", stored(vectors, VECTOR_SCHEMA), "--anchors", anchors_path
    )
    assert rows(triplets_df.select("anchor_id", "positive_id", "negative_id")) == [
        (1, 2, 3)
    ]


def test_format_chats_selects_template_by_name(stored, run):
    turns_path = stored(
        [(1, 0, "user", "hi")], "conv_id long, turn int, role string, text string"
    )
    with pytest.raises(ValueError, match="instruct"):
        run("format-chats", turns_path, "--template", "unknown")
    formatted_df = run("format-chats", turns_path, "--template", "chat-markup")
    assert rows(formatted_df.select("text")) == [("<|im_start|>user\nhi<|im_end|>\n",)]


def test_format_chats_loss_mask_roles_and_footers_are_configurable(stored, run):
    chat = [(1, 0, "system", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    turns_path = stored(chat, "conv_id long, turn int, role string, text string")
    row = run(
        "format-chats",
        turns_path,
        "--learned-roles",
        "user,assistant",
        "--learn-footers",
    ).first()
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "b[/INST]",
        "c</s>",
    ]


def test_audit_table_checks_rows_against_manifest(spark, stored, run, tmp_path):
    schema = f"{TEXT_SCHEMA}, lang string"
    manifest_path = str(tmp_path / "manifest")
    jobs.write_manifest(
        spark, stored([(1, "a", "en"), (2, "b", "en")], schema), manifest_path
    )
    root = spark.read.json(f"{manifest_path}/summary").first().root
    modified_path = stored([(1, "a", "en"), (2, "B", "en")], schema, "later")
    audit_df = run(
        "audit-table", modified_path, "--manifest", manifest_path, "--root", root
    )
    assert rows(audit_df) == [(1, "intact"), (2, "changed")]


def test_compare_manifests_reports_changed_rows(spark, stored, run, tmp_path):
    for text in ("old", "new"):
        release_path = stored(
            [(1, text, "en")], f"{TEXT_SCHEMA}, lang string", f"{text}-rows"
        )
        jobs.write_manifest(spark, release_path, str(tmp_path / text))
    changes_df = run(
        "compare-manifests", str(tmp_path / "new"), "--earlier", str(tmp_path / "old")
    )
    assert rows(changes_df) == [("en", 1, "changed")]
