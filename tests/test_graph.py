"""Mention graph: relational parts against DuckDB, iterative parts against brute force."""

import time
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same
from tests.test_reports import hand_tables
from vigia.operators import graph as G
from vigia.operators.communities import communities, community_modularity
from vigia.plans import graph as P
from vigia.plans.communities import COMMUNITY_TOPIC_PROFILE_SQL, topic_communities, topic_profile
from vigia.sources.store import store_report
from vigia.sources.tables import read_table


@pytest.mark.parametrize(
    "name",
    [
        "handle_index", "mention_edges", "in_degrees", "out_degrees", "influencer_degrees",
        "influenced_degrees", "mention_reciprocity", "graph_vertices", "property_graph_vertices",
        "influence_vs_reach", "co_mentioned_pairs", "degree_report_lines", "mention_triangles",
        "mention_components", "mention_hops_from_top_author",
    ],
)
def test_against_sql(spark, folder, duck, name):
    assert_same(getattr(P, "run_" + name)(spark, folder), duck, getattr(P, name.upper() + "_SQL"))


def test_rankings_in_order(spark, folder, duck):
    for name in ("top_influencers", "top_influenced"):
        got = [tuple(r) for r in getattr(P, "run_" + name)(spark, folder).collect()]
        assert got == [tuple(r) for r in duck.sql(getattr(P, name.upper() + "_SQL")).fetchall()]


def test_hand_fixture_edges_and_degrees(spark):
    tweets, users = hand_tables(spark)
    edges = G.mention_edges(tweets, G.handle_index(users), with_text=False)
    assert Counter(map(tuple, edges.collect())) == Counter({(1, 2): 3, (2, 2): 1, (9, 1): 2})
    top = P.top_influencers(edges, users).collect()
    assert [tuple(r) for r in top] == [("bia", 4), ("bia_new", 4), ("Ana", 2)]
    top = P.top_influenced(edges, users).collect()
    assert [tuple(r) for r in top] == [("Ana", 3), ("bia", 1), ("bia_new", 1)]
    ins = sum(r["in_degree"] for r in G.in_degrees(edges).collect())
    outs = sum(r["out_degree"] for r in G.out_degrees(edges).collect())
    assert ins == outs == edges.count()


# A small graph with two components, a triangle, a square, a self-loop,
# parallel edges and a dangling vertex.
ARCS = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 6), (6, 7), (7, 8), (8, 5), (1, 2), (9, 5)]


def _edges(spark):
    return spark.createDataFrame(ARCS, "src bigint, dst bigint")


def _undirected():
    adj = {}
    for a, b in ARCS:
        adj.setdefault(a, set())
        adj.setdefault(b, set())
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def test_components(spark):
    got = {r["id"]: (r["component_id"], r["component_size"]) for r in G.connected_components(_edges(spark)).collect()}
    adj = _undirected()
    for v in adj:
        seen, queue = {v}, deque([v])
        while queue:
            for u in adj[queue.popleft()]:
                if u not in seen:
                    seen.add(u)
                    queue.append(u)
        assert got[v] == (min(seen), len(seen))


def test_triangles(spark):
    got = {r["id"]: r["triangles"] for r in G.triangles(_edges(spark)).collect()}
    adj = _undirected()
    want = {v: sum(1 for x in adj[v] for y in adj[v] if x < y and y in adj[x]) for v in adj if adj[v]}
    assert got == want
    assert sum(got.values()) % 3 == 0


def test_pagerank(spark):
    got = {r["id"]: r["rank"] for r in G.pagerank(_edges(spark), tolerance=1e-12).collect()}
    pairs = {(a, b) for a, b in ARCS if a != b}
    nodes = sorted({x for p in pairs for x in p})
    n = len(nodes)
    out = {v: [b for a, b in pairs if a == v] for v in nodes}
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for v in nodes:
            for u in out[v]:
                new[u] += 0.85 * rank[v] / len(out[v])
        rank = new
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[v]) < 1e-8


def test_hops(spark):
    got = {r["id"]: r["hops"] for r in G.reachable_hops(_edges(spark), 9).collect()}
    assert got == {9: 0, 5: 1, 6: 2, 7: 3, 8: 4}


def test_long_chain_is_one_component(spark):
    ids = [*range(2, 1001), 1]
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "src bigint, dst bigint")
    assert {tuple(r)[1:] for r in G.connected_components(chain).collect()} == {(1, 1000)}


def _communities(spark, pairs):
    groups = {}
    for r in communities(spark.createDataFrame(pairs, "src bigint, dst bigint")).collect():
        groups.setdefault(r["community_id"], set()).add(r["id"])
        assert r["community_size"] >= len(groups[r["community_id"]])
    assert all(min(members) == name for name, members in groups.items())
    return sorted(map(sorted, groups.values()))


def test_communities(spark):
    assert _communities(spark, []) == _communities(spark, [(1, 1), (2, None)]) == []
    assert _communities(spark, [(1, 2), (2, 1), (1, 2)]) == [[1, 2]]
    assert _communities(spark, [(9, 1), (9, 2), (9, 3), (9, 4)]) == [[1, 2, 3, 4, 9]]
    dense = [(a + s, b + s) for s in (0, 10) for a in range(1, 6) for b in range(1, a)]
    assert _communities(spark, [*dense, (5, 11)]) == [[1, 2, 3, 4, 5], [11, 12, 13, 14, 15]]


def _plain_modularity(links):
    """Modularity after moving one vertex, then one community, at a time until no move helps."""
    weights, degree = {}, Counter()
    for a, b in links:
        weights.setdefault(a, Counter())[b] += 1
        weights.setdefault(b, Counter())[a] += 1
        degree.update((a, b))
    ends, place, inner = 2 * len(links), {v: v for v in weights}, Counter()
    while True:
        label, total, moved, moving = {v: v for v in weights}, Counter(degree), False, True
        while moving:
            moving = False
            for v in sorted(weights):
                to = Counter()
                for u, w in weights[v].items():
                    to[label[u]] += w
                total[label[v]] -= degree[v]
                best = max([label[v], *sorted(to)], key=lambda c: to[c] * ends - degree[v] * total[c])
                moving |= best != label[v]
                label[v] = best
                total[best] += degree[v]
            moved |= moving
        if not moved:
            return sum(inner.values()) / ends - sum((d / ends) ** 2 for d in degree.values())
        place = {v: label[c] for v, c in place.items()}
        smaller, insides, degrees = {}, Counter(), Counter()
        for v, near in weights.items():
            degrees[label[v]] += degree[v]
            insides[label[v]] += inner[v]
            smaller.setdefault(label[v], Counter())
            for u, w in near.items():
                if label[u] == label[v]:
                    insides[label[v]] += w
                else:
                    smaller[label[v]][label[u]] += w
        weights, inner, degree = smaller, insides, degrees


def test_communities_are_nearly_as_good_as_sequential_ones(spark, folder):
    """On the mention graph, and in bounded time; their shares of modularity add up."""
    edges = P.mention_graph(spark, folder)[0].select("src", "dst").distinct().cache()
    began = time.monotonic()
    members = communities(edges).cache()
    rows = community_modularity(edges, members).collect()
    assert time.monotonic() - began < 180
    links = {(min(r), max(r)) for r in edges.collect() if r[0] != r[1]}
    assert sum(r["degree_sum"] for r in rows) == 2 * len(links)
    assert sum(r["community_size"] for r in rows) == len({v for link in links for v in link}) == members.count()
    assert sum(r["modularity"] for r in rows) > 0.95 * _plain_modularity(sorted(links))


def test_topic_profile(spark, folder, duck):
    tweets = read_table(spark, folder, "tweets")
    circles = tweets.where("user_id % 3 > 0").select(F.col("user_id").alias("id"), (F.col("user_id") % 5).alias("community_id")).distinct()
    members = circles.toPandas()
    duck.register("members", members)
    assert_same(topic_profile(tweets, circles), duck, COMMUNITY_TOPIC_PROFILE_SQL)


def test_communities_keep_vertices_off_the_driver(spark, monkeypatch):
    """No sweep broadcasts a table of vertices, even one that is small enough."""
    plans = []

    def store(df, path):
        plans.append(df._jdf.queryExecution().toString())
        return store_report(df, path)

    monkeypatch.setattr("vigia.operators.communities.store_report", store)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4)], "src bigint, dst bigint")
    members = communities(edges)
    for df in (members, community_modularity(edges, members)):
        plans.append(df._jdf.queryExecution().toString())
    assert len(plans) > 4 and not [p for p in plans if "BroadcastHashJoin" in p]


def broadcasts(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_handle_lookup_keeps_mentions_off_the_driver(spark):
    """Mentions are not broadcast, even if they are few enough."""
    tweets, users = hand_tables(spark)
    index = G.handle_index(users)
    assert not broadcasts(G.mention_edges(tweets, index)) and not broadcasts(G.co_mentioned_pairs(tweets, index))


def test_topics_keep_members_off_the_driver(spark):
    """Members of communities are not broadcast, even if they are few enough."""
    tweets, users = hand_tables(spark)
    members = users.select("id", F.lit(1).alias("community_id")).distinct()
    assert not broadcasts(topic_profile(tweets, members)) and not broadcasts(topic_communities(tweets, users))


def test_topic_communities(spark):
    tweets, users = hand_tables(spark)
    got = {r["id"]: (r["screen_name"], r["posts"], r["mentions"], r["community_size"]) for r in topic_communities(tweets, users).collect()}
    edges = G.mention_edges(tweets, G.handle_index(users), with_text=False).collect()
    authors = {r["user_id"]: set() for r in tweets.collect()}
    for r in tweets.collect():
        authors[r["user_id"]].add(r["id"])
    linked = {v for a, b in edges if a != b for v in (a, b)}
    assert set(got) == linked
    for v, (_, posts, mentions, _) in got.items():
        assert posts == len(authors.get(v, ())) and mentions == sum(1 for a, b in edges if b == v != a)
