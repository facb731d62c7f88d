"""Test the graph, chain and text operators against brute-force results."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from dealflow.operators.chains import traverse_chains
from dealflow.operators.components import connected_components
from dealflow.operators.near_matches import find_one_edit_pairs
from dealflow.operators.skew import ROWS_PER_TASK_CONF
from dealflow.session import create_literal_df, settings
from tests.comparing import assert_same_rows

parametrize_salting = pytest.mark.parametrize("task_rows", [10_000, 20])


@parametrize_salting
def test_connected_components_of_path_star_and_cycle(spark, task_rows):
    path = Random(0).sample(range(100), 100)
    star = [500, *range(200, 260)]
    cycle = [-(2**63), 2**63 - 1, 1000]
    edges = [
        *zip(path, path[1:], strict=False),
        *((leaf, star[0]) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        (7000, 7000),
    ]
    with settings(spark, {ROWS_PER_TASK_CONF: task_rows}):
        labels = connected_components(
            create_literal_df(spark, edges * 2, "a bigint, b bigint")
        )
    components = (
        labels.groupBy("component").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == sorted(
        map(sorted, (path, star, cycle))
    )


@parametrize_salting
def test_traverse_chains_handles_terminal_nodes_cycles_and_missing_links(
    spark, task_rows
):
    keys = [str(n) for n in range(33)]
    path_links = list(zip(keys, keys[1:], strict=False))
    chains = {
        1: [*path_links, ("32", None)],
        2: [*path_links, ("32", "5")],
        3: path_links[:16] + path_links[17:],
        4: path_links[1:],
        5: [("0", "0"), *((key, "0") for key in keys[1:])],
        6: [("0", None)],
    }
    links = [
        (chain, *link) for chain, chain_links in chains.items() for link in chain_links
    ]
    with settings(spark, {ROWS_PER_TASK_CONF: task_rows}):
        visits = traverse_chains(
            create_literal_df(
                spark, links, "chain bigint, key string, next_key string"
            ),
            "0",
        )
    lengths = {1: 33, 2: 33, 3: 17, 4: 1, 5: 1, 6: 1}
    assert_same_rows(
        visits,
        [
            (chain, str(n), n)
            for chain, length in lengths.items()
            for n in range(length)
        ],
    )


def test_long_chain_forms_one_component_and_is_fully_traversed(spark):
    links = spark.range(3000).selectExpr(
        "id * 7919 % 3001 AS a", "(id + 1) * 7919 % 3001 AS b"
    )
    assert_same_rows(
        connected_components(links).groupBy("component").count().select("count"),
        [(3001,)],
    )
    visits = traverse_chains(
        links.selectExpr("1L AS chain", "string(a) AS key", "string(b) AS next_key"),
        "0",
    )
    assert_same_rows(
        visits, [(1, str(step * 7919 % 3001), step) for step in range(3001)]
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(
                    previous_costs[j] + (x != y),
                    previous_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def test_finds_all_pairs_at_edit_distance_one(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé🌿\0", repeat=length)
    ]
    texts += [
        "ab" * 150,
        "ab" * 75 + "ba" + "ab" * 74,
        "ab" * 149 + "aé",
        "b" + "ab" * 149,
    ]
    left, right = (
        create_literal_df(spark, [(text,) for text in texts], f"{name} string")
        for name in "lr"
    )
    expected = [(a, b) for a, b in product(texts, texts) if edit_distance(a, b) == 1]
    assert_same_rows(find_one_edit_pairs(left, right), expected)


def test_matches_long_strings_without_truncation(spark):
    half = "a" * 250_000
    text = half + "é" + half
    matches = [half + half, half + "🌿" + half, text + "a", "b" + text, text[:-1]]
    non_matches = [half + "🌿" + half[1:], "b" + text[1:-1] + "b", text]
    queries = create_literal_df(
        spark, [(query,) for query in matches + non_matches], "typed string"
    )
    pairs = find_one_edit_pairs(
        queries, create_literal_df(spark, [(text,)], "meant string")
    )
    assert sorted(pair.typed for pair in pairs.collect()) == sorted(matches)
