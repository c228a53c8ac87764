"""Compare graph jobs with pure Python on a synthetic graph with a hub, a long chain, isolated components and dirty data."""

from collections import Counter, defaultdict
from random import Random

import pytest

from playledger.operators import graph
from playledger.plans import social
from tests.odd_rows import friend_list, library, reply
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    write_inputs,
)


def _make_friend_lists() -> list[dict]:
    rng = Random(1)
    accounts = [f"c{i}" for i in range(60)]
    candidates = [*accounts, *["hub"] * 30, None]
    rows = [
        friend_list(owner, *rng.choices(candidates, k=rng.randrange(4)))
        for owner in accounts
    ]
    rows += [friend_list("hub", *rng.sample(accounts, 2)) for _ in range(20)]
    rows += [friend_list(f"link{i}", f"link{i + 1}") for i in range(12)]
    rows += [friend_list("c1", "link0"), friend_list("self", "self")]
    rows += [friend_list("x", "y"), friend_list("y", "x", "x")]
    return [*rows, *rows[:9], {"steamid": "private", "friends": None}]


FRIEND_LISTS = _make_friend_lists()
EDGES = {
    (row["steamid"], friend["steamid"])
    for row in FRIEND_LISTS
    for friend in row["friends"] or ()
}
EDGES = {(owner, friend) for owner, friend in EDGES if friend not in (None, owner)}
UNDIRECTED_EDGES = EDGES | {(friend, owner) for owner, friend in EDGES}
ACCOUNTS = {row["steamid"] for row in FRIEND_LISTS} | {friend for _, friend in EDGES}
SEED_ACCOUNTS = ["c1", "c7", "c20", "unlisted"]
LIBRARIES = [
    library(f"c{i}", (5, 3), (i % 4, 9), (None, 99), (7, 9)) for i in range(0, 60, 5)
]
LIBRARIES += [
    library("c0", (8, 10)),
    library("c1", (5, 0), (6, None)),
    library("loner", (9, 1)),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    responses = [
        reply(i, account, "summary", 0, {})
        for i, account in enumerate(SEED_ACCOUNTS * 2)
    ]
    data_dir = tmp_path_factory.mktemp("graph")
    return write_inputs(
        data_dir,
        friend_lists=FRIEND_LISTS,
        owned_games=LIBRARIES,
        api_responses=responses,
    )


def compute_expected_labels(edges, seeds, by_majority):
    """Propagate seed labels breadth-first and return (label, support, hops) for each reachable node."""
    visited = {node: (label, 0, 0) for node, label in seeds.items()}
    for hop in range(1, len(edges) + 1):
        votes = defaultdict(Counter)
        for source, target in edges:
            if source in visited and target not in visited:
                votes[target][visited[source][0]] += 1
        if not votes:
            break
        for node, counts in votes.items():
            label, support = min(
                counts.items(), key=lambda vote: (-vote[1] * by_majority, vote[0])
            )
            visited[node] = label, support, hop
    return visited


def test_connected_components(spark, data, both_sizes):
    components = {
        account: compute_expected_labels(UNDIRECTED_EDGES, {account: 0}, False)
        for account in ACCOUNTS
    }
    assert_rows_equal(
        social.friend_components(spark, data),
        [(node, min(ids), len(ids)) for node, ids in components.items()],
    )


def test_chain_split_across_tasks_forms_one_component(spark):
    nodes = Random(2).sample(range(600), 600)
    edges_df = create_df(spark, "src INT, dst INT", zip(nodes, nodes[1:]))
    assert_rows_equal(
        graph.connected_components(edges_df, links_per_task=20),
        [(node, 0, 600) for node in nodes],
    )


def test_crawl_depth(spark, data, both_sizes):
    labels = compute_expected_labels(
        EDGES, {account: account for account in SEED_ACCOUNTS}, False
    )
    expected = [(node, hops, label) for node, (label, _, hops) in labels.items()]
    assert_rows_equal(social.friend_crawl_depth(spark, data), expected)


def test_favourite_game_label_propagation(spark, data, both_sizes):
    favourites = {f"c{i}": i % 4 for i in range(0, 60, 5)} | {"c0": 8, "loner": 9}
    labels = compute_expected_labels(UNDIRECTED_EDGES, favourites, True)
    expected = [
        (node, label, hops, support) for node, (label, support, hops) in labels.items()
    ]
    assert_rows_equal(social.friend_taste_spread(spark, data), expected)


def test_majority_vote_counts_each_neighbour_once_across_hops(spark):
    rng = Random(3)
    edges = [
        (offset + rng.randrange(5), offset + rng.randrange(10))
        for offset in range(0, 35, 5)
        for _ in range(30)
    ]
    seeds = {0: 2, 1: 1, 2: 2, 3: 3, 4: 3}
    input_dfs = create_df(spark, "src INT, dst INT", edges), create_df(
        spark, "node INT, label INT", seeds.items()
    )
    expected = [
        (node, *state)
        for node, state in compute_expected_labels(set(edges), seeds, True).items()
    ]
    assert_rows_equal(graph.propagate_labels(*input_dfs, True), expected)


def test_label_propagation_traverses_long_chain_without_revisiting_nodes(spark):
    edges_df = create_df(
        spark,
        "src INT, dst INT",
        [(src, dst) for src in range(100) for dst in (src + 1, src // 2)],
    )
    labels_df = graph.propagate_labels(
        edges_df, create_df(spark, "node INT, label INT", [(0, 7)]), False
    )
    assert_rows_equal(
        labels_df.select("node", "label", "hops"),
        [(node, 7, node) for node in range(101)],
    )


def compute_expected_page_rank(iterations):
    out_degree = Counter(owner for owner, _ in EDGES)
    num_nodes = len(ACCOUNTS)
    scores = dict.fromkeys(ACCOUNTS, 1 / num_nodes)
    for _ in range(iterations):
        contributions = dict.fromkeys(
            ACCOUNTS,
            sum(scores[node] for node in ACCOUNTS if not out_degree[node]) / num_nodes,
        )
        for owner, friend in EDGES:
            contributions[friend] += scores[owner] / out_degree[owner]
        scores = {
            account: 0.15 / num_nodes + 0.85 * contributions[account]
            for account in ACCOUNTS
        }
    in_degree = Counter(friend for _, friend in EDGES)
    return [(account, score, in_degree[account]) for account, score in scores.items()]


def test_page_rank(spark, data):
    assert_rows_equal(
        social.friend_influence_rank(spark, data), compute_expected_page_rank(20)
    )


def test_page_rank_with_hot_key_splitting(spark, data, as_if_large):
    assert_rows_equal(
        social.friend_influence_rank(spark, data, iterations=3),
        compute_expected_page_rank(3),
    )


def test_approx_audience_is_exact_for_small_graph(spark, data, both_sizes):
    players = defaultdict(set)
    for row in LIBRARIES:
        for game in row["games"]:
            if game["appid"] is not None and game["playtime_forever"]:
                players[game["appid"]].add(row["steamid"])
    expected = [
        (game, len(ids), len({owner for owner, friend in EDGES if friend in ids}))
        for game, ids in players.items()
    ]
    assert collect_sorted_rows(social.approx_game_audience(spark, data)) == sorted(
        expected
    )
