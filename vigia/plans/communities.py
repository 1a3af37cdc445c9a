"""Communities of users who mention each other, and what they post about.

The mention graph's communities show in which circles the collected topic is
discussed: how real each circle is, which lexicon entries its members use, and
who they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigia.functions.text import lexicon_phrases_in, padded_words
from vigia.operators import graph
from vigia.operators.communities import communities, community_modularity
from vigia.plans.graph import mention_graph
from vigia.session import run_dir
from vigia.sources.store import store_report
from vigia.sources.tables import read_table


def topic_profile(tweets: DataFrame, members: DataFrame) -> DataFrame:
    """How many posts of each community hold each lexicon entry as whole words.

    A post is a distinct (user_id, id); a post with several entries counts for
    each. ``share`` is the part of all the community's posts. Posts are counted
    per author before they meet the ``members`` (id, community_id), so a busy
    author is one row in that join.
    """
    written = tweets.where("user_id IS NOT NULL").select("user_id", "id", padded_words("text").alias("words"))
    # The empty term stands for the post itself.
    terms = F.concat(F.array(F.lit("")), F.coalesce(lexicon_phrases_in("words"), F.array()))
    posts = written.select("user_id", "id", F.explode(terms).alias("term")).distinct()
    by_author = posts.groupBy(F.col("user_id").alias("id"), "term").agg(F.count(F.lit(1)).alias("posts"))
    counts = by_author.join(graph.shuffled(members.select("id", "community_id")), "id").groupBy("community_id", "term").agg(F.sum("posts").alias("posts"))
    every = F.max(F.when(F.col("term") == "", F.col("posts"))).over(Window.partitionBy("community_id"))
    return counts.withColumn("share", F.col("posts") / every).where("term != ''").select("community_id", "term", "posts", "share")


COMMUNITY_TOPIC_PROFILE_SQL = """
WITH post AS (SELECT m.community_id, t.user_id, t.id,
                     ' ' || regexp_replace(lower(t.text), '[^\\p{L}\\p{M}\\p{N}_]+', ' ', 'g') || ' ' AS words
              FROM tweets t JOIN members m ON m.id = t.user_id),
every AS (SELECT community_id, count(*) AS posts FROM (SELECT DISTINCT community_id, user_id, id FROM post) p GROUP BY 1),
term AS (SELECT unnest(['maria da penha', 'assédio', 'feminicídio', 'violência doméstica', 'violência sexual',
                        'violência familiar', 'estupro', 'assedio', 'feminicidio', 'violencia domestica',
                        'violencia sexual', 'violencia familiar']) AS term),
hit AS (SELECT DISTINCT community_id, term, user_id, id FROM post JOIN term ON contains(words, ' ' || term || ' '))
SELECT hit.community_id, term, count(*) AS posts, count(*) / any_value(every.posts) AS share
FROM hit JOIN every ON every.community_id = hit.community_id GROUP BY 1, 2
"""


def topic_communities(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Every user of the mention graph with their community, name, posts and mentions by others.

    The name is that of the user's vertex row, null if the author log lacks the
    user. ``posts`` counts distinct post ids. ``mentions`` counts every mention
    in every row.
    """
    spark = tweets.sparkSession
    edges = store_report(graph.mention_edges(tweets, graph.handle_index(users), with_text=False), run_dir(spark, "mentions"))
    names = graph.graph_vertices(users).select("id", "screen_name")
    posts = tweets.select("user_id", "id").distinct().groupBy("user_id").agg(F.count("id").alias("posts")).withColumnRenamed("user_id", "id")
    mentions = graph.in_degrees(edges.where("src != dst")).withColumnRenamed("in_degree", "mentions")
    joined = communities(edges)
    for more in (names, posts, mentions):
        joined = joined.join(graph.shuffled(more), "id", "left")
    return joined.select(
        "id", "community_id", "community_size", "screen_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("posts", "mentions")]
    )


def _stored_edges(spark: SparkSession, folder: str) -> DataFrame:
    return store_report(mention_graph(spark, folder)[0], run_dir(spark, "mentions"))


def run_mention_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of users who mention each other."""
    return communities(mention_graph(spark, folder)[0])


def run_community_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """How well each community of the mention graph stands apart from the rest."""
    edges = _stored_edges(spark, folder)
    return community_modularity(edges, communities(edges))


def run_community_topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which lexicon entries each community posts about, and how much."""
    return topic_profile(read_table(spark, folder, "tweets"), communities(mention_graph(spark, folder)[0]))
