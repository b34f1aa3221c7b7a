import random
from collections import defaultdict

import pytest

from cupel.operators.clusters import connected_components, find_identity_clusters
from cupel.plans.remediation import customer_identity_clusters
from tests.builders import create_df
from tests.comparison import assert_same_rows, connect_duckdb


def find_components_bfs(edges):
    neighbours, visited = defaultdict(set), set()
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in neighbours:
        if start not in visited:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - component
                )
            visited |= component
            yield component


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_customer_clusters_match_bfs(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT c_custkey, c_phone, c_address FROM customer_feed WHERE c_custkey IS NOT NULL"
    edges = [
        (key, (column, value) if value and value.strip(" ") else key)
        for key, *values in connect_duckdb(data_dir).sql(sql).fetchall()
        for column, value in enumerate(values)
    ]
    clusters = (
        [n for n in nodes if isinstance(n, int)] for nodes in find_components_bfs(edges)
    )
    expected = [(key, min(keys), len(keys)) for keys in clusters for key in keys]
    assert_same_rows(customer_identity_clusters(spark, data_dir), expected)


def test_links_records_only_on_matching_non_blank_values_in_same_column(spark):
    rows = [(1, "x", None), (2, None, "x"), (None, "x", "x"), (5, "x", "")]
    rows += [(3, " ", ""), (4, " ", "")]
    df = create_df(spark, rows, "key long, phone string, address string")
    assert_same_rows(
        find_identity_clusters(df, "key", ["phone", "address"]),
        [(1, 1, 2), (2, 2, 1), (3, 3, 1), (4, 4, 1), (5, 1, 2)],
    )


def test_components_that_span_many_tasks(large_spark):
    rng = random.Random(3)
    permuted_nodes = rng.sample(range(1000, 1500), 500)
    edges = [
        *((n, n + 1) for n in range(500)),
        *zip(permuted_nodes, permuted_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2500)),
        *(rng.sample(range(-400, -1), 2) for _ in range(250)),
    ]
    roots = connected_components(
        create_df(large_spark, edges, "a long, b long"), edges_per_task=150
    )
    expected = [
        (node, min(nodes)) for nodes in find_components_bfs(edges) for node in nodes
    ]
    assert_same_rows(roots, expected)
