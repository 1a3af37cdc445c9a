"""The mention graph as two DataFrames, and the operators over it.

Vertices are user ids; an edge runs from a post's author to each user the
post mentions by handle. Nothing is collected into the driver: the handle
lookup is a shuffled join (adaptive execution splits a hot handle's partition),
and iterative algorithms keep their state in DataFrames whose lineage is cut
by checkpoints in the shared folder.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.text import handle_of, mention_handles
from vigia.schemas import USER_COLUMNS
from vigia.session import shared_dir


def shuffled(table: DataFrame) -> DataFrame:
    """Keep a table that grows with the users or posts from being broadcast in a join.

    A broadcast passes through the driver unpacked, many times the size by which
    Spark judges it small.
    """
    return table.hint("merge")


def handle_index(users: DataFrame) -> DataFrame:
    """One row per '@' + lower(screen_name); the largest id wins a shared handle."""
    named = users.where(F.col("id").isNotNull() & F.col("screen_name").isNotNull())
    return named.groupBy(handle_of("screen_name").alias("handle")).agg(F.max("id").alias("id"))


def mention_edges(tweets: DataFrame, index: DataFrame, with_text: bool = True) -> DataFrame:
    """One edge per resolved mention token: (src = author, dst = mentioned id[, text]).

    Repeated posts, repeated mentions and self-mentions all give edges.
    """
    cols = ["user_id"] + (["text"] if with_text else [])
    mentions = tweets.where(F.col("user_id").isNotNull() & F.col("text").isNotNull()).select(
        *cols, F.explode(mention_handles("text")).alias("handle")
    )
    joined = mentions.join(shuffled(index), "handle")
    out = [F.col("user_id").alias("src"), F.col("id").alias("dst")] + ([F.col("text")] if with_text else [])
    return joined.select(*out)


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def label_degrees(degrees: DataFrame, users: DataFrame, degree_col: str) -> DataFrame:
    """Distinct (screen_name, degree) over every users row of each id."""
    names = users.where(F.col("id").isNotNull()).select("id", "screen_name").distinct()
    joined = degrees.join(names, "id")
    return joined.select("screen_name", F.col(degree_col).alias("degree")).distinct()


def graph_vertices(users: DataFrame) -> DataFrame:
    """One deterministic row per id: the largest statuses_count, then the greatest other columns.

    Struct ordering compares fields in order with nulls lowest, so one max
    over a struct picks the row with partial aggregation on every partition.
    """
    rest = [c for c in USER_COLUMNS if c not in ("id", "statuses_count")]
    keyed = users.where(F.col("id").isNotNull())
    best = keyed.groupBy("id").agg(F.max(F.struct("statuses_count", *rest)).alias("v"))
    return best.select("id", *[F.col("v")[c].alias(c) for c in USER_COLUMNS if c != "id"])


def property_graph_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex rows plus a default vertex ('John Doe') for each endpoint without a user row."""
    endpoints = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    missing = endpoints.join(vertices.select("id"), "id", "left_anti")
    defaults = missing.select(
        "id",
        F.lit("John Doe").alias("name"),
        F.lit("").alias("screen_name"),
        F.lit(0).alias("statuses_count"),
        F.lit(0).alias("followers_count"),
        F.lit(False).alias("verified"),
        F.lit(True).alias("is_default"),
    )
    known = vertices.select(
        "id", "name", "screen_name", "statuses_count", "followers_count", "verified", F.lit(False).alias("is_default")
    )
    return known.unionByName(defaults)


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected links (a < b) without self-loops."""
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    )
    return pairs.distinct()


def both_directions(links: DataFrame, *columns: str) -> DataFrame:
    """Each undirected link (a, b) as the two arcs (v, u), with any further ``columns``."""
    return links.select(F.col("a").alias("v"), F.col("b").alias("u"), *columns).union(
        links.select(F.col("b").alias("v"), F.col("a").alias("u"), *columns)
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Pairs a < b with edges both ways, with the edge count of each direction."""
    counts = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a_id"), F.greatest("src", "dst").alias("b_id"))
        .agg(
            F.count_if(F.col("src") < F.col("dst")).alias("a_to_b"),
            F.count_if(F.col("src") > F.col("dst")).alias("b_to_a"),
        )
    )
    return counts.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def co_mentioned_pairs(tweets: DataFrame, index: DataFrame) -> DataFrame:
    """Pairs of distinct ids resolved in the same post, counted over posts.

    Each post's resolved ids are gathered per row (bounded by the post's
    length), so the pairs are the output itself, never a group's cross product.
    """
    numbered = tweets.where(F.col("text").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), "text"
    )
    keyed = numbered.select("row", F.explode(mention_handles("text")).alias("handle"))
    resolved = keyed.join(shuffled(index), "handle").groupBy("row").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    pairs = resolved.select(
        F.explode(
            F.flatten(
                F.transform(
                    "ids",
                    lambda a, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("a_id"), b.alias("b_id"))),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a_id").alias("a_id"), F.col("p.b_id").alias("b_id")).agg(F.count(F.lit(1)).alias("posts"))


def component_labels(edges: DataFrame) -> DataFrame:
    """For every endpoint the smallest id reachable when direction is ignored.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC
    2014): each vertex hands its larger, then its smaller neighbours to the
    smallest vertex it knows, until every component is a star around its
    smallest id. The number of rounds grows with the logarithm of the graph's
    size, not with its longest path, and the loop ends only when a round
    changes nothing. Each round is checkpointed. Links to a null id are ignored.
    """
    shared_dir(edges.sparkSession)
    links = (
        edges.where("src != dst")
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
        arcs = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
        least = arcs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = arcs.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("m"))
        moved = large.join(roots, "high").where("low != m").select("low", "m")
        links = moved.union(roots.select("high", "m")).toDF("high", "low").distinct().checkpoint()
    ends = links.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    return ends.union(links.select("low", "low").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every endpoint, with its size; a vertex linked only to itself is its own."""
    alone = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    labels = alone.join(component_labels(edges), "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("id", "component_id", "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, max_iterations: int = 200) -> DataFrame:
    """PageRank over distinct (src, dst) pairs without self-loops, dangling mass spread evenly.

    Each round computes r'(v) = d * sum(rank(u) / outdeg(u)); since ranks sum
    to 1, the teleport and dangling terms add the same constant
    (1 - sum r') / N to every vertex, found with one scalar aggregate. The
    loop stops when the L1 change bound falls below ``tolerance``.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    outdeg = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = pairs.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w")).checkpoint()
    vertices = pairs.select(F.col("src").alias("id")).union(pairs.select(F.col("dst").alias("id"))).distinct().checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    ranks = vertices.select("id", F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("part"))
    for _ in range(max_iterations):
        contrib = (
            weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(damping) * F.sum(F.col("rank") * F.col("w"))).alias("new_part"))
        )
        nxt = ranks.join(contrib, "id", "left").select(
            "id", F.coalesce("new_part", F.lit(0.0)).alias("new_part"), F.col("part").alias("old_part"), "rank"
        ).checkpoint()
        total, moved = nxt.agg(F.sum("new_part"), F.sum(F.abs(F.col("new_part") - F.col("old_part")))).first()
        const = (1.0 - total) / n
        ranks = nxt.select("id", (F.col("new_part") + F.lit(const)).alias("rank"), F.col("new_part").alias("part"))
        if moved < tolerance:
            return ranks.select("id", "rank")
    raise RuntimeError(f"ranks still move by {moved} after {max_iterations} rounds; raise max_iterations or the tolerance")


def reachable_hops(edges: DataFrame, source_id: int) -> DataFrame:
    """Breadth-first search: fewest directed hops from ``source_id`` to every reachable id."""
    spark = edges.sparkSession
    arcs = edges.select("src", "dst").distinct().checkpoint()
    reached = spark.createDataFrame([(int(source_id), 0)], "id bigint, hops int")
    frontier = reached
    for hop in itertools.count(1):
        nxt = (
            arcs.join(frontier.select(F.col("id").alias("src")), "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached, "id", "left_anti")
            .select("id", F.lit(hop).alias("hops"))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    return reached


def triangles(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph.

    Links are oriented from the lower to the higher (degree, id) endpoint, so
    every vertex keeps at most about sqrt(2m) outgoing links; wedges are built
    only from those and closed by a join with the links (the node-iterator++
    method of Suri and Vassilvitskii, WWW 2011), which bounds the work at
    O(m^1.5) even around hub vertices.
    """
    links = simple_undirected(edges).checkpoint()
    arcs = both_directions(links)
    degree = arcs.groupBy("v").agg(F.count(F.lit(1)).alias("deg"))
    ranked = links.join(degree.select(F.col("v").alias("a"), F.col("deg").alias("da")), "a").join(
        degree.select(F.col("v").alias("b"), F.col("deg").alias("db")), "b"
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
    ).checkpoint()
    wedges = oriented.alias("x").join(oriented.alias("y"), F.col("x.lo") == F.col("y.lo")).where(
        F.col("x.hi") < F.col("y.hi")
    ).select(F.col("x.lo").alias("p"), F.col("x.hi").alias("q"), F.col("y.hi").alias("r"))
    closing = links.select(F.col("a").alias("s"), F.col("b").alias("t"))
    found = wedges.join(
        closing, (F.least("q", "r") == F.col("s")) & (F.greatest("q", "r") == F.col("t"))
    ).select("p", "q", "r")
    per_vertex = (
        found.select(F.explode(F.array("p", "q", "r")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    )
    all_vertices = arcs.select(F.col("v").alias("id")).distinct()
    return all_vertices.join(per_vertex, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
