"""Test the manifest against in-memory reference Merkle trees. Modified texts are synthetic."""

import hashlib
from dataclasses import replace
from itertools import batched, groupby

import pytest

from linkloom.core.frames import create_local_df
from linkloom.llm.corpus import DOCUMENT_FIELDS
from linkloom.llm.merkle.manifest import Manifest, build_manifest, row_digest
from linkloom.llm.merkle.trees import compute_root_from_proof
from tests.llm.support import with_conflicting_columns
from tests.support import sort_rows, rows, settings

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(fields):
    return sha256(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields)
    )


def build_reference_tree(nodes, fanout):
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = list(batched(nodes, fanout))
    root, parent_proofs = build_reference_tree(
        [sha256(*siblings) for siblings in sibling_groups], fanout
    )
    return root, [
        [("".join(siblings[:i]), "".join(siblings[i + 1 :])), *proof]
        for siblings, proof in zip(sibling_groups, parent_proofs)
        for i in range(len(siblings))
    ]


def expected_proofs(documents, fanout=8):
    """Return the expected (doc_id, leaf, subroot, root, proof) for each document row."""
    leaves = sort_rows((row[2], row[0], leaf_hash(row)) for row in documents)
    shards = [
        list(shard_leaves) for _, shard_leaves in groupby(leaves, lambda leaf: leaf[0])
    ]
    trees = [
        build_reference_tree([leaf for _, _, leaf in shard], fanout) for shard in shards
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return sort_rows(
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for shard, (subroot, proofs), subroot_proof in zip(
            shards, trees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(shard, proofs)
    )


def make_document(doc_id, lang="en", text="text"):
    return doc_id, "web", lang, text and len(text) or 0, text


def make_manifest(spark, documents, **options):
    df = with_conflicting_columns(
        create_local_df(spark, documents, DOCUMENT_SCHEMA),
        "tree",
        "digest",
        "key",
        "root",
    )
    return build_manifest(df, DOCUMENT_FIELDS, "doc_id", "lang", **options)


def assert_valid_proofs(manifest, documents, fanout=8):
    actual = (
        manifest.proofs()
        .withColumn("folded", compute_root_from_proof("leaf", "proof"))
        .collect()
    )
    assert sort_rows(row[:-1] for row in actual) == expected_proofs(documents, fanout)
    assert {row.folded for row in actual} == {manifest.root()}


def test_proofs_handle_varied_shard_sizes_nulls_ties_and_long_text(spark):
    shard_sizes = {
        None: 9,
        "": 1,
        "Z": 2,
        "a": 8,
        "b": 64,
        "c": 65,
        "é": 3,
        "\uffee": 1,
        "😀": 2,
    }
    documents = [
        make_document(-3 * n, lang)
        for lang, size in shard_sizes.items()
        for n in range(size)
    ]
    documents += [
        (None,) * 5,
        make_document(5, text=None),
        make_document(5, text=""),
        make_document(2**40),
    ]
    documents += [make_document(6, text="é" * 3_000_000), *[make_document(7)] * 3]
    assert_valid_proofs(make_manifest(spark, documents), documents)


def test_proofs_handle_skewed_shard_and_heavily_duplicated_row(spark, as_if_large):
    documents = [make_document(n, "de" if n % 9 == 0 else "en") for n in range(60)] + [
        make_document(4)
    ] * 40
    assert_valid_proofs(make_manifest(spark, documents, fanout=5), documents, fanout=5)


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    single_row_manifest = make_manifest(
        spark, [make_document(1)], keep=["odd.name", "root"]
    )
    leaf = leaf_hash(make_document(1))
    assert rows(single_row_manifest.proofs()) == [(1, "extra", leaf, leaf, leaf, [])]
    empty_manifest = make_manifest(spark, [])
    assert empty_manifest.root() is None and rows(empty_manifest.proofs()) == []
    with pytest.raises(ValueError, match="fanout"):
        make_manifest(spark, [], fanout=1)


def test_saved_manifest_detects_changes_and_forged_manifest_fails_verification(
    spark, tmp_path
):
    original = [
        make_document(1),
        make_document(2),
        make_document(3),
        make_document(4),
        make_document(5, "de", None),
    ]
    manifest = make_manifest(spark, original)
    manifest.save(str(tmp_path))
    modified = [
        make_document(1),
        make_document(2, text="Text"),
        *[make_document(4)] * 2,
        make_document(5, "de", ""),
    ]
    df = create_local_df(spark, [*modified, make_document(6)], DOCUMENT_SCHEMA)
    audit_df = Manifest.load(spark, str(tmp_path)).audit(df, manifest.root())
    statuses = ["intact", "changed", "missing", "changed", "changed", "unlisted"]
    assert rows(audit_df) == list(enumerate(statuses, start=1))

    forged = replace(make_manifest(spark, modified), crown=manifest.crown)
    assert {status for _, status in rows(forged.audit(df, manifest.root()))} == {
        "unlisted"
    }


@pytest.mark.parametrize(
    "values",
    [
        ["array('a, b')", "array('a', 'b')", "array('null')", "array(NULL)"],
        ["array('')", "array()"],
        ["struct('a, b', 'c')", "struct('a', 'b, c')", "struct(NULL, NULL)"],
        [
            "map('a', 'b, c -> d')",
            "map('a', 'b', 'c', 'd')",
            "map('a', NULL)",
            "map('a', 'null')",
        ],
        [
            "array(array('a], [b'))",
            "array(array('a'), array('b'))",
            "array(array('a', 'b'))",
        ],
        # Both instants have the same local time in the session time zone because DST ends that night.
        ["timestamp'2024-04-06T13:30:00Z'", "timestamp'2024-04-06T14:30:00Z'"],
        ["0.1D", "0.10000000000000002D", "double('nan')", "double('inf')"],
    ],
)
def test_values_with_similar_string_forms_have_distinct_digests(spark, values):
    df = spark.sql(f"SELECT explode(array(NULL, {', '.join(values)})) AS `odd.name`")
    assert len(set(rows(df.select(row_digest(df, ["odd.name"]))))) == len(values) + 1


def test_manifest_is_independent_of_time_zone_and_map_order(spark):
    def make_df(map_entries):
        timestamp = "timestamp'1970-01-01T00:00:01Z'"
        return spark.sql(
            f"SELECT 1 AS id, {timestamp} AS time, map({map_entries}) AS tags, 1.5F AS weight"
        )

    original_df = make_df("'b', array(7), 'a', NULL")
    manifest = build_manifest(original_df, original_df.columns, "id", "id")
    assert manifest.root() == leaf_hash([1, 1_000_000, "1:a-1:b3:1:7", "0x1.8p0"])
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        audit_df = manifest.audit(make_df("'a', NULL, 'b', array(7)"), manifest.root())
        assert rows(audit_df) == [(1, "intact")]


def test_manifest_diff_reports_added_removed_and_changed_rows(spark):
    common = [
        make_document(1),
        make_document(2, "de"),
        make_document(3, None),
        make_document(7),
    ]
    earlier = make_manifest(
        spark,
        [*common, make_document(4), make_document(5, "fr"), make_document(None, None)],
    )
    later = make_manifest(
        spark,
        [
            *common,
            make_document(4, text=None),
            make_document(5, "es"),
            make_document(7),
        ],
    )
    assert rows(later.changes_since(earlier)) == [
        (None, None, "removed"),
        ("en", 4, "changed"),
        ("en", 7, "changed"),
        ("es", 5, "added"),
        ("fr", 5, "removed"),
    ]
    assert rows(later.changes_since(later)) == []
    assert (
        rows(later.changes_since(make_manifest(spark, [])).select("change"))
        == [("added",)] * 6
    )
    with pytest.raises(ValueError, match="different fields"):
        later.changes_since(replace(earlier, fields=["doc_id"]))
