"""The mention-graph program and the analyses built on the same graph.

The original program ranks users by how often they are mentioned
(influencers) and by how many resolved mentions they make (influenced). Its
degrees are labelled with every screen name logged for an id and reduced to
distinct (screen_name, degree) pairs, so a renamed user is listed under each
name. The same edges feed reciprocity, co-mentions, PageRank, components,
reachability and triangles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigia.operators import graph as G
from vigia.plans.reports import top_k
from vigia.session import run_dir, shared_dir
from vigia.sources.tables import read_table


def mention_graph(spark: SparkSession, folder: str, with_text: bool = False) -> tuple[DataFrame, DataFrame]:
    tweets = read_table(spark, folder, "tweets")
    users = read_table(spark, folder, "users")
    return G.mention_edges(tweets, G.handle_index(users), with_text=with_text), users


def top_influencers(edges: DataFrame, users: DataFrame, k: int | None = 10) -> DataFrame:
    labelled = G.label_degrees(G.in_degrees(edges), users, "in_degree")
    return top_k(labelled, k, F.desc("degree"), F.asc_nulls_last("screen_name"))


def top_influenced(edges: DataFrame, users: DataFrame, k: int | None = 10) -> DataFrame:
    labelled = G.label_degrees(G.out_degrees(edges), users, "out_degree")
    return top_k(labelled, k, F.desc("degree"), F.asc_nulls_last("screen_name"))


def degree_lines(influencers: DataFrame, influenced: DataFrame) -> DataFrame:
    """The two rankings as labelled lines: '<name> influences <n>' and '<name> is influencied by <n>'.

    Both inputs are already limited rankings, so numbering them with a
    global row_number touches only their few rows.
    """

    def ranked(df: DataFrame, section: str, verb: str) -> DataFrame:
        order = Window.orderBy(F.desc("degree"), F.asc_nulls_last("screen_name"))
        name = F.coalesce(F.col("screen_name"), F.lit("null"))
        return df.select(
            F.lit(section).alias("section"),
            F.row_number().over(order).alias("rank"),
            F.concat(name, F.lit(verb), F.col("degree").cast("string")).alias("line"),
        )

    return ranked(influencers, "influencers", " influences ").unionByName(
        ranked(influenced, "influenced", " is influencied by ")
    )


# The spelling 'influencied' is the graph program's own report wording.
def run_degree_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    edges, users = mention_graph(spark, folder)
    edges = edges.checkpoint()
    return degree_lines(top_influencers(edges, users), top_influenced(edges, users))


_INDEX_SQL = """
idx AS (SELECT '@' || lower(screen_name) AS handle, max(id) AS id FROM users
        WHERE id IS NOT NULL AND screen_name IS NOT NULL GROUP BY 1),
tok AS (SELECT user_id AS src, text, unnest(string_split(text, ' ')) AS t FROM tweets
        WHERE user_id IS NOT NULL AND text IS NOT NULL),
edges AS (SELECT tok.src, idx.id AS dst, tok.text FROM tok
          JOIN idx ON idx.handle = replace(lower(tok.t), ':', '') WHERE starts_with(tok.t, '@'))
"""

HANDLE_INDEX_SQL = "WITH " + _INDEX_SQL + " SELECT handle, id FROM idx"
MENTION_EDGES_SQL = "WITH " + _INDEX_SQL + " SELECT src, dst, text FROM edges"
IN_DEGREES_SQL = "WITH " + _INDEX_SQL + " SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"
OUT_DEGREES_SQL = "WITH " + _INDEX_SQL + " SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src"
_LABEL_SQL = """
SELECT DISTINCT u.screen_name, d.degree
FROM (SELECT {end} AS id, count(*) AS degree FROM edges GROUP BY {end}) d
JOIN (SELECT DISTINCT id, screen_name FROM users) u ON u.id = d.id
"""
INFLUENCER_DEGREES_SQL = "WITH " + _INDEX_SQL + _LABEL_SQL.format(end="dst")
INFLUENCED_DEGREES_SQL = "WITH " + _INDEX_SQL + _LABEL_SQL.format(end="src")
TOP_INFLUENCERS_SQL = INFLUENCER_DEGREES_SQL + " ORDER BY degree DESC, screen_name ASC NULLS LAST LIMIT 10"
TOP_INFLUENCED_SQL = INFLUENCED_DEGREES_SQL + " ORDER BY degree DESC, screen_name ASC NULLS LAST LIMIT 10"
MENTION_RECIPROCITY_SQL = "WITH " + _INDEX_SQL + """
SELECT least(src, dst) AS a_id, greatest(src, dst) AS b_id,
       count(*) FILTER (WHERE src < dst) AS a_to_b, count(*) FILTER (WHERE src > dst) AS b_to_a
FROM edges WHERE src <> dst GROUP BY 1, 2
HAVING count(*) FILTER (WHERE src < dst) > 0 AND count(*) FILTER (WHERE src > dst) > 0
"""
GRAPH_VERTICES_SQL = """
SELECT id, name, screen_name, location, url, description, verified, followers_count, friends_count,
       listed_count, favourites_count, statuses_count, created_at, utc_offset, time_zone, geo_enabled,
       lang, profile_image_url_https
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY statuses_count DESC NULLS LAST,
        name DESC NULLS LAST, screen_name DESC NULLS LAST, location DESC NULLS LAST, url DESC NULLS LAST,
        description DESC NULLS LAST, verified DESC NULLS LAST, followers_count DESC NULLS LAST,
        friends_count DESC NULLS LAST, listed_count DESC NULLS LAST, favourites_count DESC NULLS LAST,
        created_at DESC NULLS LAST, utc_offset DESC NULLS LAST, time_zone DESC NULLS LAST,
        geo_enabled DESC NULLS LAST, lang DESC NULLS LAST, profile_image_url_https DESC NULLS LAST) AS rn
      FROM users WHERE id IS NOT NULL) v
WHERE rn = 1
"""
PROPERTY_GRAPH_VERTICES_SQL = "WITH " + _INDEX_SQL + f""",
v AS ({GRAPH_VERTICES_SQL}),
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT id, name, screen_name, statuses_count, followers_count, verified, false AS is_default FROM v
UNION ALL
SELECT id, 'John Doe', '', 0, 0, false, true FROM ends WHERE id NOT IN (SELECT id FROM v)
"""
INFLUENCE_VS_REACH_SQL = "WITH " + _INDEX_SQL + f""",
v AS ({GRAPH_VERTICES_SQL}),
d AS (SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst)
SELECT d.id, v.screen_name, d.in_degree, v.followers_count,
       CASE WHEN v.followers_count IS NULL OR v.followers_count = 0 THEN NULL
            ELSE d.in_degree * 1000.0 / v.followers_count END AS mentions_per_1k_followers
FROM d LEFT JOIN v ON v.id = d.id
"""
DEGREE_REPORT_LINES_SQL = f"""
SELECT 'influencers' AS section,
       CAST(row_number() OVER (ORDER BY degree DESC, screen_name ASC NULLS LAST) AS INTEGER) AS rank,
       coalesce(screen_name, 'null') || ' influences ' || CAST(degree AS VARCHAR) AS line
FROM ({TOP_INFLUENCERS_SQL}) i
UNION ALL
SELECT 'influenced' AS section,
       CAST(row_number() OVER (ORDER BY degree DESC, screen_name ASC NULLS LAST) AS INTEGER) AS rank,
       coalesce(screen_name, 'null') || ' is influencied by ' || CAST(degree AS VARCHAR) AS line
FROM ({TOP_INFLUENCED_SQL}) o
"""
_LINKS_SQL = """,
l AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst)
"""
MENTION_TRIANGLES_SQL = "WITH " + _INDEX_SQL + _LINKS_SQL + """,
v AS (SELECT a AS id FROM l UNION SELECT b FROM l),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM l x JOIN l y ON x.a = y.a AND x.b < y.b
      JOIN l z ON z.a = x.b AND z.b = y.b),
c AS (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t)
SELECT v.id, count(c.id) AS triangles FROM v LEFT JOIN c ON c.id = v.id GROUP BY v.id
"""
MENTION_COMPONENTS_SQL = "WITH RECURSIVE " + _INDEX_SQL + _LINKS_SQL + """,
arcs AS (SELECT a, b FROM l UNION ALL SELECT b, a FROM l),
v AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
r(id, reach) AS (SELECT id, id FROM v UNION SELECT r.id, arcs.b FROM r JOIN arcs ON arcs.a = r.reach),
c AS (SELECT id, min(reach) AS component_id FROM r GROUP BY id)
SELECT id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c
"""
MENTION_HOPS_FROM_TOP_AUTHOR_SQL = "WITH RECURSIVE " + _INDEX_SQL + """,
top AS (SELECT user_id FROM tweets WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
n AS (SELECT count(*) AS k FROM (SELECT src FROM edges UNION SELECT dst FROM edges) x),
arcs AS (SELECT DISTINCT src, dst FROM edges),
r(id, hops) AS (SELECT user_id, 0 FROM top
                UNION SELECT arcs.dst, r.hops + 1 FROM r JOIN arcs ON arcs.src = r.id WHERE r.hops < (SELECT k FROM n))
SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY id
"""
CO_MENTIONED_PAIRS_SQL = """
WITH idx AS (SELECT '@' || lower(screen_name) AS handle, max(id) AS id FROM users
             WHERE id IS NOT NULL AND screen_name IS NOT NULL GROUP BY 1),
rows_ AS (SELECT row_number() OVER () AS r, text FROM tweets WHERE text IS NOT NULL),
tok AS (SELECT r, unnest(string_split(text, ' ')) AS t FROM rows_),
res AS (SELECT DISTINCT tok.r, idx.id FROM tok JOIN idx ON idx.handle = replace(lower(tok.t), ':', '')
        WHERE starts_with(tok.t, '@'))
SELECT x.id AS a_id, y.id AS b_id, count(*) AS posts FROM res x JOIN res y ON x.r = y.r AND x.id < y.id
GROUP BY 1, 2
"""


def run_handle_index(spark: SparkSession, folder: str) -> DataFrame:
    return G.handle_index(read_table(spark, folder, "users"))


def run_mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    return mention_graph(spark, folder, with_text=True)[0]


def run_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.in_degrees(mention_graph(spark, folder)[0])


def run_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.out_degrees(mention_graph(spark, folder)[0])


def run_influencer_degrees(spark: SparkSession, folder: str) -> DataFrame:
    edges, users = mention_graph(spark, folder)
    return G.label_degrees(G.in_degrees(edges), users, "in_degree")


def run_influenced_degrees(spark: SparkSession, folder: str) -> DataFrame:
    edges, users = mention_graph(spark, folder)
    return G.label_degrees(G.out_degrees(edges), users, "out_degree")


def run_top_influencers(spark: SparkSession, folder: str) -> DataFrame:
    return top_influencers(*mention_graph(spark, folder))


def run_top_influenced(spark: SparkSession, folder: str) -> DataFrame:
    return top_influenced(*mention_graph(spark, folder))


def run_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return G.graph_vertices(read_table(spark, folder, "users"))


def run_property_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Complete vertex set; the vertices and the edges are written as two tables."""
    edges, users = mention_graph(spark, folder, with_text=True)
    out = run_dir(spark, "property_graph")
    edges.write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    G.property_graph_vertices(G.graph_vertices(users), edges).write.parquet(f"{out}/vertices")
    return spark.read.parquet(f"{out}/vertices")


def run_influence_vs_reach(spark: SparkSession, folder: str) -> DataFrame:
    edges, users = mention_graph(spark, folder)
    vertices = G.graph_vertices(users).select("id", "screen_name", "followers_count")
    joined = G.in_degrees(edges).join(vertices, "id", "left")
    ratio = F.when(F.col("followers_count").isNull() | (F.col("followers_count") == 0), F.lit(None)).otherwise(
        F.col("in_degree") * 1000.0 / F.col("followers_count")
    )
    return joined.select("id", "screen_name", "in_degree", "followers_count", ratio.alias("mentions_per_1k_followers"))


def run_mention_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    return G.reciprocity(mention_graph(spark, folder)[0])


def run_co_mentioned_pairs(spark: SparkSession, folder: str) -> DataFrame:
    tweets = read_table(spark, folder, "tweets")
    return G.co_mentioned_pairs(tweets, G.handle_index(read_table(spark, folder, "users")))


def run_mention_components(spark: SparkSession, folder: str) -> DataFrame:
    _edges_df = mention_graph(spark, folder)[0]
    shared_dir(spark)
    return G.connected_components(_edges_df)


def run_mention_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return G.pagerank(mention_graph(spark, folder)[0])


def run_mention_hops_from_top_author(spark: SparkSession, folder: str) -> DataFrame:
    """Hops from the author with the most posts (ties to the smallest id)."""
    shared_dir(spark)
    tweets = read_table(spark, folder, "tweets")
    busiest = (
        tweets.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_id"))
        .first()
    )
    edges = mention_graph(spark, folder)[0]
    if busiest is None:
        return spark.createDataFrame([], "id bigint, hops int")
    return G.reachable_hops(edges, busiest["user_id"])


def run_mention_triangles(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return G.triangles(mention_graph(spark, folder)[0])
