"""Communities of a graph by growing modularity, level by level.

Vertices move between communities in sweeps. In a sweep every vertex finds the
neighbouring community that raises modularity most and goes there. After the
first sweep, only half of the vertices, dealt anew each time, may go, so that
neighbours do not swap places for ever. Once a sweep gains little, each community
becomes one vertex of a smaller graph, on which whole communities move. At last
the vertices of the first graph may move once more.

One sweep is one Spark job. It sums links by vertex and community before any of
them must meet in one task, so a hub's links are spread over all tasks. Sums are
of whole numbers, so the result does not depend on the order of rows. Tables of
vertices are joined by shuffling: broadcast in every sweep, they would all pass
through the driver, unpacked from files that are far smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vigia.operators.graph import both_directions, shuffled, simple_undirected
from vigia.session import run_dir
from vigia.sources.store import store_report


def _kept(df: DataFrame) -> DataFrame:
    return store_report(df, run_dir(df.sparkSession, "communities"))


def _swept(arcs: DataFrame, labels: DataFrame, ends: int) -> tuple[DataFrame, float]:
    """The labels after one sweep, and the modularity of those before it, links inside vertices left out.

    ``arcs`` holds each link from both sides (v, u, w) with the degree k of v;
    ``labels`` gives each vertex v its community c and numbers the sweep. With
    ``ends`` link ends in the whole graph, joining c is worth
    ends * (links to c) - k * (degrees in c).
    """
    totals = labels.groupBy("c").agg(F.sum("k").alias("total"))
    placed = labels.join(shuffled(totals), "c").withColumn("alone", F.col("k") == F.col("total"))
    target = placed.select(F.col("v").alias("u"), "c", "sweep", "total", "alone")
    options = (
        arcs.join(shuffled(target), "u")
        .select("v", "c", "k", "sweep", "total", "alone", "w", F.lit(False).alias("own"))
        .union(placed.select("v", "c", "k", "sweep", "total", "alone", F.lit(0).cast("bigint"), F.lit(True)))
        .groupBy("v", "c")
        .agg(F.sum("w").alias("w"), *[F.max(name).alias(name) for name in ("k", "sweep", "total", "alone", "own")])
    )
    others = F.when(F.col("own"), F.col("total") - F.col("k")).otherwise(F.col("total"))
    worth = F.col("w") * F.lit(float(ends)) - F.col("k") * others.cast("double")
    chosen = options.groupBy("v").agg(
        F.max("k").alias("k"),
        F.max("sweep").alias("sweep"),
        F.max(F.when(F.col("own"), F.struct("c", "alone", "w", "total"))).alias("own"),
        F.max(F.struct(worth.alias("worth"), "own", (-F.col("c")).alias("c"), "alone")).alias("best"),
    )
    best = -F.col("best.c")
    # Of two single vertices that want to join each other, one stays.
    stays = F.col("own.alone") & F.col("best.alone") & (best > F.col("own.c"))
    moves = ((F.col("sweep") == 0) | (F.xxhash64("v", "sweep") % 2 == 0)) & ~stays
    seen = Observation()
    squares = F.col("k").cast("decimal(19,0)") * F.col("own.total")
    chosen = chosen.observe(seen, F.sum("own.w").alias("inner"), F.sum(squares).alias("squares"))
    after = _kept(
        chosen.select("v", F.when(moves, best).otherwise(F.col("own.c")).alias("c"), "k", (F.col("sweep") + 1).alias("sweep"))
    )
    return after, seen.get["inner"] / ends - float(seen.get["squares"]) / ends**2


def _settled(arcs: DataFrame, labels: DataFrame, ends: int, least_gain: float) -> tuple[DataFrame, float]:
    """Sweep until one sweep gains less than ``least_gain``; the best labels and their modularity."""
    found: list[tuple[float, DataFrame]] = []
    while len(found) < 2 or found[-1][0] >= max(quality for quality, _ in found[:-1]) + least_gain:
        after, quality = _swept(arcs, labels, ends)
        found.append((quality, labels))
        labels = after
    quality, labels = max(found, key=lambda pair: pair[0])
    return labels, quality


def communities(edges: DataFrame, least_gain: float = 0.005) -> DataFrame:
    """Communities of the simple undirected graph of ``edges`` (src, dst).

    Sweeps over one graph end when one raises modularity by less than
    ``least_gain``, and smaller graphs follow while they raise it by half of
    that; the last sweeps over the first graph go on to a tenth. A lower value
    takes more sweeps for slightly better communities.

    Returns ``id``, ``community_id`` (its smallest member) and
    ``community_size`` for every vertex with a link to another one. Repeated and
    reversed edges count once, edges from a vertex to itself or with a null end
    not at all.
    """
    links = simple_undirected(edges).select("a", "b", F.lit(1).cast("bigint").alias("w"))
    sides = both_directions(links, "w")
    labels = _kept(sides.groupBy("v").agg(F.sum("w").alias("k")).select("v", F.col("v").alias("c"), "k", F.lit(0).alias("sweep")))
    first = arcs = _kept(sides.join(shuffled(labels.select("v", "k")), "v"))
    ends = arcs.count()
    members, best, inside = labels.select("v", "c"), -1.0, 0.0
    while ends:
        labels, quality = _settled(arcs, labels, ends, least_gain)
        if quality + inside < best + least_gain / 2:
            break
        best = quality + inside
        place = labels.select("v", "c")
        members = _kept(members.withColumnRenamed("c", "at").join(shuffled(place.toDF("at", "c")), "at").select("v", "c"))
        labels = _kept(labels.groupBy("c").agg(F.sum("k").alias("k")).select(F.col("c").alias("v"), "c", "k", F.lit(0).alias("sweep")))
        joined = arcs.select("v", "u", "w").join(shuffled(place.toDF("v", "a")), "v").join(shuffled(place.toDF("u", "b")), "u").where("a != b")
        joined = joined.groupBy(F.col("a").alias("v"), F.col("b").alias("u")).agg(F.sum("w").alias("w"))
        arcs = _kept(joined.join(shuffled(labels.select("v", "k")), "v"))
        inside = 1 - (arcs.agg(F.sum("w")).first()[0] or 0) / ends
    if ends:
        degrees = first.select("v", "k").distinct()
        start = _kept(members.join(shuffled(degrees), "v").select("v", "c", "k", F.lit(1).alias("sweep")))
        members = _settled(first, start, ends, least_gain / 10)[0]
    groups = members.groupBy("c").agg(F.min("v").alias("community_id"), F.count(F.lit(1)).alias("community_size"))
    return members.join(shuffled(groups), "c").select(F.col("v").alias("id"), "community_id", "community_size")


def community_modularity(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Size, inner links, sum of degrees and share of modularity of each community."""
    links = simple_undirected(edges)
    m = float(links.count())
    label = members.select("id", "community_id")
    named = links.join(shuffled(label.toDF("a", "ca")), "a").join(shuffled(label.toDF("b", "cb")), "b")
    inner = named.where("ca = cb").groupBy(F.col("ca").alias("community_id")).agg(F.count(F.lit(1)).alias("inner_links"))
    ends = named.select(F.explode(F.array("ca", "cb")).alias("community_id")).groupBy("community_id").agg(F.count(F.lit(1)).alias("degree_sum"))
    sizes = members.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    links_in = F.coalesce("inner_links", F.lit(0))
    return sizes.join(shuffled(ends), "community_id").join(shuffled(inner), "community_id", "left").select(
        "community_id", "community_size", links_in.alias("inner_links"), "degree_sum",
        (links_in / m - F.pow(F.col("degree_sum") / (2 * m), F.lit(2.0))).alias("modularity"),
    )
