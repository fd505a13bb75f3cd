"""Test graph algorithms against brute force on graphs with hubs, cycles, tails and long paths."""

import random
from itertools import chain, pairwise

import numpy as np
import pytest

from linkloom import schemas
from linkloom.core.frames import create_local_df
from linkloom.core.partitions import LARGE_INPUT_SETTING
from linkloom.core.scratch import LoopState
from linkloom.operators.graph import components, degrees, distances
from linkloom.operators.graph.distances import link_distances
from linkloom.operators.graph.pagerank import pagerank
from linkloom.plans import graph, projects
from linkloom.plans.dumps_sql import EDGES
from linkloom.plans.graph_sql import VERTEX_DEGREES
from linkloom.plans.links_sql import RESOLVE_LINKS
from linkloom.plans.projects_sql import ARTICLE_PROJECTS
from tests import brute_force
from tests.support import edge_table, physical_plan, rows, run_sql, settings

SMALL_GRAPH_EDGES = [
    (1, 2),
    (1, 2),
    (1, 3),
    (2, 1),
    (3, 1),
    (3, 4),
    (5, 1),
    (5, 6),
    (6, 4),
    (7, 7),
]


@pytest.fixture(scope="module")
def odd_edges(odd_dir):
    return run_sql(odd_dir, EDGES)


@pytest.fixture
def passes(monkeypatch):
    """Spy on ``LoopState.advance`` and return a list that records one entry per iteration."""
    iterations = []
    original_advance = LoopState.advance

    def spy_advance(state, df):
        iterations.append(df)
        original_advance(state, df)

    monkeypatch.setattr(LoopState, "advance", spy_advance)
    return iterations


def test_degrees_count_duplicate_edges_and_self_loops(spark):
    edges_df = edge_table(spark, SMALL_GRAPH_EDGES)
    _, in_degrees, out_degrees, out_rates = zip(*rows(degrees.vertex_degrees(edges_df)))
    assert (in_degrees, out_degrees) == ((3, 2, 1, 2, 0, 1, 1), (3, 1, 2, 0, 2, 1, 1))
    assert out_rates == (1, 0, 2, 0, 0, 1, 1)
    assert rows(degrees.out_rate_histogram(edges_df, top=2)) == [(1, 3), (2, 1)]


def test_empty_graph_has_size_zero(spark):
    assert rows(degrees.graph_size(edge_table(spark, []))) == [(0, 0)]


def test_clean_graph_to_fixpoint(spark, odd_dir, odd_edges):
    expected = brute_force.cleaning_passes(odd_edges)
    assert rows(graph.clean_graph_to_fixpoint(spark, odd_dir)) == expected


def test_connected_components(spark, odd_dir, odd_edges):
    expected = brute_force.components(odd_edges, strong=False)
    assert rows(graph.connected_components(spark, odd_dir)) == expected


def test_strong_components(spark, odd_dir, odd_edges):
    expected = brute_force.components(odd_edges, strong=True)
    assert rows(graph.strong_components(spark, odd_dir)) == expected


@pytest.mark.parametrize("strong", [False, True])
def test_components_of_many_sparse_random_graphs(spark, strong):
    rng = random.Random(9)
    edges = [
        (100 * graph_id + rng.randrange(15), 100 * graph_id + rng.randrange(15))
        for graph_id in range(200)
        for _ in range(10 + graph_id % 20)
    ]
    find_components = (
        components.strong_components if strong else components.connected_components
    )
    assert rows(find_components(edge_table(spark, edges))) == brute_force.components(
        edges, strong
    )


def test_strong_components_of_chained_cycles_with_large_input_plans(spark, as_if_large):
    cycles = [pairwise([*range(start, start + 3), start]) for start in range(0, 12, 3)]
    edges = [
        *chain(*cycles),
        (0, 3),
        (3, 6),
        (6, 9),
        *((0, leaf) for leaf in range(20, 60)),
    ]
    result_df = components.strong_components(edge_table(spark, edges))
    assert rows(result_df) == brute_force.components(edges, strong=True)


def test_connected_components_converge_in_few_iterations_on_long_path(spark, passes):
    result_df = components.connected_components(
        edge_table(spark, list(pairwise(range(3000))))
    )
    assert rows(result_df) == [(vertex, 0, 3000) for vertex in range(3000)]
    assert len(passes) < 15


def test_strong_components_converge_in_few_iterations_on_long_cycle(spark, passes):
    result_df = components.strong_components(
        edge_table(spark, list(pairwise([*range(2000), 0])))
    )
    assert rows(result_df) == [(vertex, 0, 2000) for vertex in range(2000)]
    assert len(passes) < 40


def test_strong_components_do_not_broadcast_labels_per_iteration(spark, monkeypatch):
    plans, original_advance = [], LoopState.advance

    def spy_advance(state, df):
        plans.append(physical_plan(df))
        original_advance(state, df)

    monkeypatch.setattr(LoopState, "advance", spy_advance)
    edges_df = edge_table(spark, [(src, dst) for src in range(4) for dst in range(4)])
    thresholds = {
        LARGE_INPUT_SETTING: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "5000",
    }
    with settings(spark, thresholds):
        assert rows(components.strong_components(edges_df)) == [
            (vertex, 0, 4) for vertex in range(4)
        ]
    assert plans and not any("BroadcastHashJoin [forward" in plan for plan in plans)


def test_pagerank_scores_are_within_tolerance(spark, odd_dir, odd_edges):
    scores = dict(rows(graph.article_pagerank(spark, odd_dir)))
    assert scores == pytest.approx(brute_force.pagerank(odd_edges), rel=0.001)


def test_approx_neighborhood_sizes_are_within_tolerance_and_non_decreasing(
    spark, medium_dir
):
    adjacency = brute_force.neighbors(run_sql(medium_dir, EDGES))
    hop_counts = [
        list(brute_force.distances(adjacency, [vertex]).values())
        for vertex in sorted(adjacency)
    ]
    exact = np.array(
        [np.searchsorted(hops, [1, 2, 3, 4], side="right") for hops in hop_counts]
    )
    sizes = rows(graph.approx_neighborhood_sizes(spark, medium_dir))
    estimates = np.reshape([estimate for _, _, estimate in sizes], (-1, 4))
    assert estimates == pytest.approx(exact, rel=0.2)
    assert (np.diff(estimates) >= 0).all()


def test_approx_degree_quantiles_have_bounded_rank_error(spark, medium_dir):
    _, *columns = zip(*run_sql(medium_dir, VERTEX_DEGREES))
    sorted_values = dict(
        zip(["in_degree", "out_degree", "out_rate"], map(sorted, columns))
    )
    quantiles = rows(graph.approx_degree_quantiles(spark, medium_dir))
    assert len(quantiles) == 18
    for measure, per_mille, value in quantiles:
        ranks = np.flatnonzero(np.array(sorted_values[measure]) == value) + 1
        size = len(sorted_values[measure])
        assert np.abs(ranks - size * per_mille / 1000).min() <= size / 2000 + 1


@pytest.mark.parametrize(
    "hub_degree", [6, 20, 10_000], ids=["over 200 hubs", "64 hubs", "none"]
)
def test_link_distances_with_and_without_hub_masks(spark, hub_degree):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(1200)]
    edges += [(vertex, 0) for vertex in range(0, 400, 9)] + [
        (1, vertex) for vertex in range(0, 400, 7)
    ]
    pages = {user: rng.sample(range(410), 12) for user in range(60)}
    sources = [(user, page) for user in pages for page in pages[user][: user % 4 + 1]]
    targets = sorted((user, page) for user in pages for page in pages[user][4:])
    adjacency = brute_force.successors(edges)
    distances_by_user = {
        user: brute_force.distances(adjacency, pages[user][: user % 4 + 1])
        for user in pages
    }
    result_df = link_distances(
        create_local_df(spark, sources, schemas.INTERACTIONS),
        create_local_df(spark, targets, schemas.INTERACTIONS),
        edge_table(spark, edges),
        hub_degree,
    )
    hops = [distances_by_user[user].get(page, 4) for user, page in targets]
    assert rows(result_df) == [
        (*target, n if n <= 3 else None) for target, n in zip(targets, hops)
    ]


def test_search_shuffles_only_neighborhoods_of_requested_pairs(
    spark, as_if_large, monkeypatch
):
    shuffled_row_counts = []
    original_spread = distances.spread

    def spy_spread(df, *keys):
        shuffled_row_counts.append(df.count())
        return original_spread(df, *keys)

    monkeypatch.setattr(distances, "spread", spy_spread)
    ids_df = spark.range(2000)
    user_frontier, page_frontier = (
        distances._SearchFrontier(
            key,
            ids_df.selectExpr(f"id {key}", "id at"),
            ids_df.selectExpr("id at", next_expr),
        )
        for key, next_expr in (
            ("user_id", "id + 1 AS next"),
            ("page_id", "id - 1 AS next"),
        )
    )
    pairs_df = create_local_df(spark, [(5, 7), (9, 20)], schemas.INTERACTIONS)
    assert rows(user_frontier.meet(page_frontier, pairs_df, 1)) == [(5, 7, 2)]
    assert max(shuffled_row_counts) < 400


def test_label_propagation_matches_brute_force(spark, odd_dir):
    edges = run_sql(odd_dir, f"SELECT src, dst FROM ({RESOLVE_LINKS})")
    expected = brute_force.propagate_labels(edges, run_sql(odd_dir, ARTICLE_PROJECTS))
    assert rows(projects.propagate_project_labels(spark, odd_dir)) == expected
