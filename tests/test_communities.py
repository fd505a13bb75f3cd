"""Tests that community detection recovers planted communities and reports the correct modularity."""

from collections import Counter
from itertools import combinations

import pytest

from linkloom.jobs.graph_tools import group_articles
from linkloom.plans import file_jobs
from linkloom.plans.file_jobs_sql import GRAPH_CLEANING
from linkloom.plans.graph_sql import IS_CLEAN, VERTEX_DEGREES
from tests.support import rows, run_sql, write_lines


def modularity(edges, members):
    community_by_vertex = {vertex: community_id for vertex, community_id, _ in members}
    undirected_edges = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    degree_sums = Counter(
        community_by_vertex[vertex] for edge in undirected_edges for vertex in edge
    )
    n_internal_edges = sum(
        community_by_vertex[u] == community_by_vertex[v] for u, v in undirected_edges
    )
    return n_internal_edges / len(undirected_edges) - sum(
        (n / degree_sums.total()) ** 2 for n in degree_sums.values()
    )


def run_group_articles(spark, tmp_path, edges):
    edges_path = write_lines(tmp_path / "edges", [f"{src} {dst}" for src, dst in edges])
    return group_articles(spark, edges=edges_path, output=str(tmp_path / "communities"))


def test_detects_hub_linked_cliques_disconnected_pair_and_isolated_vertex(
    spark, tmp_path, as_if_large
):
    cliques = [range(start, start + 6) for start in (-(2**63), 10, 2**40)]
    links = [pair for clique in cliques for pair in combinations(clique, 2)]
    links += [(10, member) for clique in cliques[::2] for member in clique[:2]]
    links += [(50, 51), (60, 60)]
    edges = links + [(dst, src) for src, dst in links] + links[:5]
    result = run_group_articles(spark, tmp_path, edges)
    communities = [*cliques, (50, 51), (60,)]
    members = sorted(
        (vertex, community[0], len(community))
        for community in communities
        for vertex in community
    )
    assert rows(result.members) == members
    assert result[1:] == (5, pytest.approx(modularity(edges, members)))


@pytest.mark.parametrize("edges, members", [([], []), ([(1, 2), (2, 3)], [(2, 2, 1)])])
def test_modularity_is_zero_without_edges(spark, tmp_path, edges, members):
    result = run_group_articles(spark, tmp_path, edges)
    assert (rows(result.members), *result[1:]) == (members, len(members), 0)


def test_communities_cover_cleaned_graph_with_high_modularity(spark, medium_dir):
    members = rows(file_jobs.article_communities_job(spark, medium_dir))
    clean_vertices = run_sql(
        medium_dir, f"SELECT vertex_id FROM ({VERTEX_DEGREES}) WHERE {IS_CLEAN}"
    )
    assert [row[:1] for row in members] == clean_vertices
    sizes = Counter(community_id for _, community_id, _ in members)
    min_vertices = {}
    for vertex, community_id, n_members in members:
        assert (min_vertices.setdefault(community_id, vertex), sizes[community_id]) == (
            community_id,
            n_members,
        )
    assert modularity(run_sql(medium_dir, GRAPH_CLEANING), members) > 0.63
