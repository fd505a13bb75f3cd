"""Brute-force, single-machine reference implementations of algorithms not expressible in SQL."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import count
from xml.etree import ElementTree

import numpy as np


def vertices(edges):
    return sorted({vertex for edge in edges for vertex in edge})


def successors(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def neighbors(edges):
    return successors([*edges, *((dst, src) for src, dst in edges)])


def distances(adjacency, sources):
    distance = dict.fromkeys(sources, 0)
    queue = list(distance)
    for vertex in queue:
        for neighbor in adjacency[vertex].difference(distance):
            distance[neighbor] = distance[vertex] + 1
            queue.append(neighbor)
    return distance


def components(edges, strong):
    adjacency = successors(edges) if strong else neighbors(edges)
    reachable = {vertex: distances(adjacency, [vertex]) for vertex in vertices(edges)}
    component_by_vertex = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in reachable
    }
    return [
        (vertex, min(members), len(members))
        for vertex, members in component_by_vertex.items()
    ]


def cleaning_passes(edges, max_out_rate=20):
    removed_in = dict.fromkeys(vertices(edges))
    for pass_no in count(1):
        remaining = [
            (src, dst)
            for src, dst in edges
            if not removed_in[src] and not removed_in[dst]
        ]
        out_deg, in_deg = Counter(src for src, _ in remaining), Counter(
            dst for _, dst in remaining
        )
        to_remove = [
            vertex
            for vertex, removal_pass in removed_in.items()
            if not removal_pass
            and not (
                in_deg[vertex]
                and out_deg[vertex]
                and out_deg[vertex] // in_deg[vertex] <= max_out_rate
            )
        ]
        if not to_remove:
            return list(removed_in.items())
        removed_in.update(dict.fromkeys(to_remove, pass_no))


def edge_matrix(edges):
    index = {vertex: i for i, vertex in enumerate(vertices(edges))}
    matrix = np.zeros((len(index), len(index)))
    for src, dst in edges:
        matrix[index[src], index[dst]] += 1
    return matrix


def pagerank(edges, damping=0.85):
    matrix = edge_matrix(edges)
    matrix[matrix.sum(axis=1) == 0] = 1
    transitions = matrix / matrix.sum(axis=1, keepdims=True)
    n = len(matrix)
    scores = np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(vertices(edges), scores))


def walk_probabilities(edges, hops):
    matrix = edge_matrix(edges)
    weights = matrix + matrix.T + np.eye(len(matrix))
    return np.linalg.matrix_power(weights / weights.sum(axis=1, keepdims=True), hops)


def propagate_labels(edges, labels):
    adjacency = neighbors(edges)
    assigned = dict(successors(labels))
    result = []
    for iteration in count(1):
        newly_labeled = []
        for vertex in adjacency.keys() - assigned.keys():
            votes = Counter(
                label
                for neighbor in adjacency[vertex]
                for label in assigned.get(neighbor, ())
            )
            if votes:
                top_label = min(votes, key=lambda label: (-votes[label], label))
                newly_labeled.append((vertex, top_label, iteration, votes[top_label]))
        if not newly_labeled:
            return sorted(result)
        assigned.update({vertex: {label} for vertex, label, _, _ in newly_labeled})
        result += newly_labeled


def xml_revisions(records):
    result = []
    for record in records:
        try:
            page = ElementTree.fromstring(record)
        except ElementTree.ParseError:
            continue
        page_id = _parse_integer(page.findtext("id"))
        redirect = page.find("redirect")
        if page_id is None or page.findtext("ns") != "0":
            continue
        title = page.findtext("title") if redirect is None else redirect.get("title")
        for edit in page.findall("revision"):
            user_name = edit.findtext("contributor/username") or edit.findtext(
                "contributor/ip"
            )
            size = next((text.get("bytes") for text in edit.findall("text")), None)
            if user_name:
                contributor = _parse_integer(edit.findtext("contributor/id")), user_name
                comment = edit.find("comment[@deleted]") is None and edit.findtext(
                    "comment"
                )
                metadata = edit.find("minor") is not None, comment or None
                ts = _parse_timestamp(edit.findtext("timestamp"))
                result.append(
                    (*contributor, page_id, title, *metadata, _parse_integer(size), ts)
                )
    return result


def histories(revisions, min_date, min_bytes):
    edits = sorted(
        (ts, page_id, user_id)
        for user_id, user_name, page_id, _, minor, _, size, ts in revisions
        if user_id and "bot" not in user_name.lower() and not minor
        if ts and ts > min_date and (size or 0) >= min_bytes
    )
    pages_by_user = defaultdict(dict)
    for _, page_id, user_id in edits:
        pages_by_user[user_id].setdefault(page_id)
    return {
        user_id: list(pages)
        for user_id, pages in pages_by_user.items()
        if len(pages) <= 1000
    }


def _parse_integer(text):
    return int(text) if re.fullmatch(r"-?[0-9]+", text or "") else None


def _parse_timestamp(text):
    try:
        return datetime.fromisoformat(text or "").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def recommend_popular_unseen_pages(pages_by_user, candidates=None, k=100):
    n_editors = Counter(page for pages in pages_by_user.values() for page in pages)
    ranking = sorted(
        n_editors if candidates is None else candidates,
        key=lambda page: (-n_editors[page], page),
    )
    return [
        (user, pos, page)
        for user, seen in sorted(pages_by_user.items())
        for pos, page in enumerate(
            [page for page in ranking if page not in seen][:k], start=1
        )
    ]
