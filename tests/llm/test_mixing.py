"""Test Pfair scheduling and source mixing against a sequential reference schedule."""

import math
from collections import Counter
from fractions import Fraction
from itertools import islice

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.core.frames import create_local_df
from linkloom.llm import queries
from linkloom.llm.mixing import mix_sources
from linkloom.llm.pfair import iter_pfair_schedule, pfair_schedule, to_integer_shares
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import physical_plan, rows, settings

DOCUMENT_SCHEMA = "doc_id long, source string"


def reference_schedule(shares, n_slots):
    """Yield ``(source, block, release, deadline)`` for each slot."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    allocated = Counter()
    for slot in range(n_slots):
        deadline, source, release = min(
            (
                math.ceil((allocated[source] + 1) / weight),
                source,
                allocated[source] // weight,
            )
            for source, weight in enumerate(weights)
            if allocated[source] // weight <= slot
        )
        yield source, allocated[source], release, deadline
        allocated[source] += 1


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_every_source_stays_within_one_block_of_target(shares):
    allocated = Counter()
    for slot, source, *_ in islice(iter_pfair_schedule(shares), 2 * sum(shares)):
        allocated[source] += 1
        for i, share in enumerate(shares):
            assert abs(allocated[i] * sum(shares) - (slot + 1) * share) < sum(shares)


def test_converts_weights_to_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    shares = to_integer_shares([math.pi, 1, 1e-12])
    assert shares[2] * 10**12 == shares[1]
    assert shares[0] / shares[1] == math.pi


@given(st.lists(st.integers(1, 12) | st.integers(1, 300), min_size=1, max_size=9))
def test_schedule_from_any_start_slot_matches_full_schedule(shares):
    full_schedule = list(islice(iter_pfair_schedule(shares), 1000))
    for start in range(1, 990, 61):
        assert (
            list(islice(iter_pfair_schedule(shares, start), 10))
            == full_schedule[start : start + 10]
        )


def test_skewed_weights_stay_accurate_after_a_trillion_slots():
    weights = [math.sqrt(n) for n in (2, 3, 500, 7_000_001)]
    exact_weights = [Fraction(str(weight)) for weight in weights]
    for slot, source, block, *_ in islice(
        iter_pfair_schedule(to_integer_shares(weights), 10**12), 5000
    ):
        weight = exact_weights[source] / sum(exact_weights)
        assert (
            abs(block - slot * weight) < 1 and abs(block + 1 - (slot + 1) * weight) < 1
        )


def test_tiny_weights_are_honored_or_rejected_but_never_rounded_up(spark):
    shares = to_integer_shares([0.9999, *[1e-9] * 100_000])
    sources = [source for _, source, *_ in islice(iter_pfair_schedule(shares), 50_000)]
    assert sources.count(0) == 49_995

    shares = to_integer_shares([0.7, 0.3, 1e-9])
    with pytest.raises(ValueError, match="max_lead"):
        pfair_schedule(spark, shares, 10**8)
    assert pfair_schedule(spark, shares, 10**8, max_lead=math.inf).columns
    expected = [
        (slot, *row) for slot, row in enumerate(reference_schedule(shares, 300))
    ]
    assert (
        rows(pfair_schedule(spark, shares, 300, slots_per_task=70, max_lead=300))
        == expected
    )


def test_partitioned_schedule_matches_reference(spark):
    shares = [37, 1, 12, 12, 5]
    schedule_df = pfair_schedule(spark, shares, 700, slots_per_task=93)
    assert schedule_df.rdd.getNumPartitions() == 8
    expected = [
        (slot, *row) for slot, row in enumerate(reference_schedule(shares, 700))
    ]
    assert sorted(map(tuple, schedule_df.collect())) == expected


def test_downsamples_large_source_and_upsamples_small_source(spark, as_if_large):
    source_names = [None, "hot", "small"]
    sources = ["hot"] * 2000 + [None] * 500 + ["small"] * 7 + ["unwanted"] * 5
    df = create_local_df(spark, list(enumerate(sources)), DOCUMENT_SCHEMA)
    weights = {None: 0.3, "hot": 0.5, "small": 0.2, "unwanted": 0, "absent": 1}
    mixture = (
        mix_sources(df, weights, total=1000, block_size=3).orderBy("position").collect()
    )

    assert [row.position for row in mixture] == list(range(1000))
    slots = list(reference_schedule([3, 5, 2], 334))
    doc_counts = Counter()
    for row in mixture:
        assert row.slot == row.position // 3 and row.source == sources[row.doc_id]
        assert (
            source_names.index(row.source),
            row.block,
            row.release,
            row.deadline,
        ) == slots[row.slot]
        assert row.epoch == doc_counts[row.doc_id]
        doc_counts[row.doc_id] += 1
    assert {n for doc_id, n in doc_counts.items() if sources[doc_id] == "small"} == {
        28,
        29,
    }
    assert {n for doc_id, n in doc_counts.items() if sources[doc_id] != "small"} == {1}

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = mix_sources(df.repartition(5), weights, total=1000, block_size=3)
        assert rerun_df.orderBy("position").collect() == mixture


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    documents = [(None, "a"), (1, "a"), (1, "a"), (2, "a")]
    df = with_conflicting_columns(
        create_local_df(spark, documents, DOCUMENT_SCHEMA), "slot", "row", "size"
    )
    mixture_df = mix_sources(df, {"a": 1})
    assert rows(
        mixture_df.select("doc_id", "source", "slot", "row", "size", "`odd.name`")
    ) == [(*document, 0, "extra", "extra", "extra") for document in documents]


def test_preserves_distinct_rows_with_same_id(spark):
    df = spark.sql(
        """SELECT 1L AS doc_id, 'a' AS source, * FROM VALUES ('x', NULL, map(1, 2)),
        (NULL, 'x', map(1, 2)), (NULL, 'x', map(1, 3)), (repeat('x', 1000000), '', NULL)"""
    )
    mixture_df = mix_sources(df, {"a": 1}).select(df.columns)
    assert sorted(map(str, mixture_df.collect())) == sorted(map(str, df.collect()))


def test_large_duplicate_group_is_distributed_evenly(spark):
    df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "'a' AS source"
    )
    mixture_df = mix_sources(df, {"a": 1})
    assert "WindowGroupLimit" in physical_plan(mixture_df)
    ids = mixture_df.toArrow().sort_by("position")["doc_id"].to_numpy()
    assert (len(ids), len(set(ids))) == (120_000, 80_001)
    assert (ids == -1).reshape(20, -1).mean(axis=1) == pytest.approx(1 / 3, abs=0.03)


def test_upsampling_tiny_source_is_distributed_across_partitions(spark, as_if_large):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id = 0, 'tiny', 'rest') AS source"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        mixture_df = mix_sources(df, {"tiny": 1, "rest": 1})
        source_partitions = mixture_df.selectExpr(
            "source", "spark_partition_id()"
        ).collect()
    partition_counts = Counter(
        partition_id for source, partition_id in source_partitions if source == "tiny"
    )
    assert partition_counts.total() == 2000 and max(partition_counts.values()) < 1000


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = create_local_df(spark, [], DOCUMENT_SCHEMA)
    assert rows(mix_sources(empty_df, {"a": 1}, total=10)) == []
    with pytest.raises(ValueError, match="weights"):
        mix_sources(empty_df, {"a": -1})


def test_query_tracks_sqrt_size_weights_at_every_prefix(spark, medium_dir):
    mixture = queries.source_mixture(spark, medium_dir).orderBy("position").collect()
    documents = dict(read_table_rows(medium_dir, "documents", "doc_id", "source"))
    sizes = dict(sorted(Counter(documents.values()).items()))
    weights = [Fraction(str(n**0.5)) for n in sizes.values()]
    slots = reference_schedule(weights, len(documents) // 4)
    assert [row.source for row in mixture] == [
        list(sizes)[n] for n, *_ in slots for _ in range(4)
    ]
    source_counts = Counter()
    shares = [float(weight / sum(weights)) for weight in weights]
    for prefix_length, row in enumerate(mixture, 1):
        source_counts[documents[row.doc_id]] += 1
        assert all(
            abs(source_counts[source] - share * prefix_length) < 4
            for source, share in zip(sizes, shares)
        )
