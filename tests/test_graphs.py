"""Test graph traversal and substring matching against brute-force reference implementations."""

import random

import pytest

from opslake.operators import graphs
from opslake.operators.text_match import min_value_by_substring
from tests.helpers import assert_rows, make_df


def reference_bfs(edges):
    paths = []
    for source in {source for source, _ in edges}:
        visited, frontier, depth = set(), {source}, 0
        while frontier:
            depth += 1
            frontier = {
                target for start, target in edges if start in frontier
            } - visited
            visited |= frontier
            paths += [(source, target, depth) for target in frontier]
    return paths


def random_edges(count):
    rng = random.Random(count)
    return [(rng.randrange(25), rng.randrange(25)) for _ in range(count)]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(n, n + 1) for n in range(16)],
        [(1, 1), (1, 2), (2, 3), (3, 2)],
        random_edges(40),
    ],
    ids=["none", "chain", "cycles", "random"],
)
@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 0], ids=["in place", "by shuffles"]
)
def test_shortest_paths(spark, links, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(graphs, "_LEVELS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(graphs, "_BROADCAST_BYTES", broadcast_bytes)
    records = [{"source": a, "target": b} for a, b in [*links, (None, 1), (1, None)]]
    edges_df = make_df(spark, "source int, target int", records)
    assert_rows(
        graphs.shortest_paths(edges_df), "source target depth", reference_bfs(links)
    )


def test_bfs_levels_share_one_shuffle_with_broadcast_edges(spark):
    paths = spark.range(9).selectExpr(
        "id AS source", "id + 1 AS target", "1 depth", "id > 0 new"
    )
    result = graphs._expand_paths_locally(
        paths, spark.range(9).selectExpr("id via", "id + 1 next")
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_branching_graph_expands_from_sources_one_hop_at_a_time(spark, monkeypatch):
    joined_dfs = []
    original_join = type(spark.range(0)).join
    monkeypatch.setattr(graphs, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        type(spark.range(0)),
        "join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    rng = random.Random(1)
    edges = [
        (node, child) for node in range(200) for child in rng.sample(range(200), 3)
    ]
    edges_df = make_df(
        spark, "source int, target int", [{"source": a, "target": b} for a, b in edges]
    )
    expected = [path for path in reference_bfs(edges) if path[0] < 20]
    result = graphs.shortest_paths(edges_df, edges_df.filter("source < 20"))
    assert_rows(result, "source target depth", expected)
    assert sum(df.count() for df in joined_dfs if "via" in df.columns) == 3 * len(
        expected
    )


def reference_hierarchy(parents):
    chains = {}
    for node in parents:
        chain = [node]
        while parents[chain[-1]] is not None and len(chain) <= len(parents):
            chain.append(parents[chain[-1]])
        if parents[chain[-1]] is None:
            chains[node] = chain
    descendants = {
        node: sum(node in chain[1:] for chain in chains.values()) for node in chains
    }
    rooted = [
        (node, chain[-1], len(chain) - 1, descendants[node])
        for node, chain in chains.items()
    ]
    return rooted + [(node, None, None, None) for node in parents if node not in chains]


def make_deep_forest():
    rng = random.Random(1)
    parents = {node: max(0, node - rng.randint(1, 3)) for node in range(1, 70)}
    return {0: None, **parents, 70: None, 80: 81, 81: 82, 82: 80, 83: 80}


@pytest.mark.parametrize(
    "parents",
    [{}, {1: 1, 2: 1}, {0: None, 1: 0, 2: 1, 3: 2, 4: 3, 9: 9}, make_deep_forest()],
    ids=["none", "no root", "depth of a power of two", "deep forest"],
)
def test_find_roots(spark, parents):
    records = [{"node": node, "parent": parent} for node, parent in parents.items()]
    result = graphs.find_roots(make_df(spark, "node int, parent int", records))
    assert_rows(result, "node root depth descendants", reference_hierarchy(parents))


def test_min_value_by_substring_matches_at_any_position(spark):
    rng = random.Random(3)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    words = [random_string("ab%é😀", 5) for _ in range(150)] + ["needle", None]
    texts = [(random_string("ab%é😀 ", 14), f"tag-{i}") for i in range(80)]
    texts += [("x" * 5_000 + "needle", "far"), ("needle", None), (None, "a")]
    expected = [
        (word, min(values))
        for word in set(filter(None, words))
        if (
            values := [value for text, value in texts if value and word in (text or "")]
        )
    ]
    result = min_value_by_substring(
        make_df(spark, "word string", [{"word": word} for word in words]),
        make_df(
            spark,
            "text string, value string",
            [{"text": t, "value": v} for t, v in texts],
        ),
    )
    assert_rows(result, "word value", expected)
