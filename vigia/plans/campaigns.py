"""Signs of coordinated behaviour: crowds that mention one user at once, and accounts that spread the same posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.text import mention_handles
from vigia.functions.time import parse_post_time
from vigia.operators.graph import handle_index
from vigia.plans.graph import HANDLE_INDEX_SQL
from vigia.plans.posts import POST_EVENT_TIMES_SQL
from vigia.sources.tables import read_table

_DAY = 86_400


def timed_mentions(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (id, author, post, at): who mentioned which other user in which post, in seconds since 1970."""
    posts = tweets.where("user_id IS NOT NULL").select(
        F.col("user_id").alias("author"), F.col("id").alias("post"), F.unix_seconds(parse_post_time("created_at")).alias("at"),
        F.explode(F.array_distinct(mention_handles("text"))).alias("handle"),
    )
    found = posts.where("at IS NOT NULL").join(handle_index(users), "handle")
    return found.where("id <> author").select("id", "author", "post", "at").distinct()


def mention_pile_ons(tweets: DataFrame, users: DataFrame, seconds: int = 3600) -> DataFrame:
    """For each mentioned user, the hour in which the most different people mentioned them.

    An hour may begin at any second. An author belongs to all hours that begin
    in the 3600 seconds up to one of their mentions; a mention adds those since
    the author's previous one, so that nobody counts twice. A running sum of
    these stretches gives the authors of every hour. Stretches are cut at
    midnight and summed by second before they are sorted, so the group of a user
    whom everybody mentions holds at most the seconds of one day.
    Of several such hours the earliest counts, from its first mention on.
    """
    if not 0 < seconds <= _DAY:
        raise ValueError("the span must be positive and at most a day")
    mentions = timed_mentions(tweets, users)
    previous = F.lag("at").over(Window.partitionBy("id", "author").orderBy("at"))
    first = F.greatest(F.col("at") - seconds, F.coalesce(previous, F.col("at") - seconds)) + 1
    stretches = mentions.select("id", "author", "at").distinct().select("id", "at", first.alias("first"))

    day = F.col("at") - F.pmod("at", F.lit(_DAY))

    def change(day: Column, second: Column, by: int, seen: bool = False) -> Column:
        return F.struct(day.alias("day"), second.alias("second"), F.lit(by).alias("by"), F.lit(seen).alias("seen"))

    # A stretch that begins before midnight needs no end on that day: the day's sum stops there.
    early = F.when(F.col("first") < day, change(day - _DAY, F.col("first"), 1))
    changes = F.array(early, change(day, F.greatest("first", day), 1), change(day, F.col("at"), 0, True), change(day, F.col("at") + 1, -1))
    rows = stretches.select("id", F.explode(F.array_compact(changes)).alias("c"))
    summed = rows.groupBy("id", "c.day", "c.second").agg(F.sum("c.by").alias("by"), F.max("c.seen").alias("seen"))
    running = F.sum("by").over(Window.partitionBy("id", "day").orderBy("second"))
    hours = summed.select("id", "second", "seen", running.alias("authors")).where("seen")
    top = hours.groupBy("id").agg(F.max(F.struct("authors", (-F.col("second")).alias("earliest"))).alias("top"))
    top = top.select("id", (-F.col("top.earliest")).alias("start"), "top.authors")

    inside = mentions.join(top, "id").where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + seconds))
    posts = inside.groupBy("id", "start", "authors").agg(F.count_distinct("post").alias("posts"))
    return posts.select("id", F.timestamp_seconds("start").alias("start"), "authors", "posts")


MENTION_PILE_ONS_SQL = f"""
WITH h AS ({HANDLE_INDEX_SQL}), times AS ({POST_EVENT_TIMES_SQL}),
w AS (SELECT DISTINCT id AS post, user_id AS author, created_at, unnest(string_split(text, ' ')) AS word FROM tweets),
m AS (SELECT DISTINCT h.id, w.author, w.post, t.ts
      FROM w JOIN h ON h.handle = replace(lower(w.word), ':', '')
      JOIN (SELECT DISTINCT created_at, ts FROM times) t ON t.created_at = w.created_at
      WHERE w.word LIKE '@%' AND h.id <> w.author AND t.ts IS NOT NULL),
s AS (SELECT a.id, a.ts AS start, count(DISTINCT b.author) AS authors, count(DISTINCT b.post) AS posts
      FROM (SELECT DISTINCT id, ts FROM m) a JOIN m b ON b.id = a.id AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 1 HOUR
      GROUP BY ALL)
SELECT id, start, authors, posts FROM s QUALIFY row_number() OVER (PARTITION BY id ORDER BY authors DESC, start) = 1
"""


def run_mention_pile_ons(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour of mentions of each user."""
    return mention_pile_ons(read_table(spark, folder, "tweets"), read_table(spark, folder, "users"))


def coordinated_spreaders(tweets: DataFrame, at_least: int = 2, wide: int = 200) -> DataFrame:
    """Pairs of users who have retweeted ``at_least`` (two or more) of the same posts.

    Users of one post are paired only if it has at most ``wide`` of them. Two
    users who share no such post must share two widely spread ones, so they are
    paired where two of these meet: no crowd of a single post is ever squared.
    Each pair's widely spread posts are then counted from both users' own lists.
    """
    if at_least < 2:
        raise ValueError("pairs must share two posts or more")
    spread = tweets.where("user_id IS NOT NULL AND retweeted_status_id >= 1 AND NOT retweeted_status_id <=> id").select(
        F.col("user_id").alias("user"), F.col("retweeted_status_id").alias("post")
    ).distinct()
    crowds = spread.groupBy("post").agg((F.count(F.lit(1)) > wide).alias("is_wide"))
    spread = spread.join(crowds, "post")
    users = spread.groupBy("user").agg(F.count(F.lit(1)).alias("posts"), F.sort_array(F.collect_list(F.when(F.col("is_wide"), F.col("post")))).alias("wide"))

    few = spread.where("NOT is_wide").select("post", "user")
    near = _pairs(few, ["post"]).groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("n"))
    first = users.where(F.size("wide") > 1).select("user", "wide", F.posexplode("wide").alias("at", "post"))
    both = first.select("user", "post", F.explode(F.slice("wide", F.col("at") + 2, F.size("wide"))).alias("other"))
    far = _pairs(both, ["post", "other"]).distinct().withColumn("n", F.lit(0).cast("bigint"))
    pairs = near.unionByName(far).groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))

    for side in ("a", "b"):
        pairs = pairs.join(users.select(F.col("user").alias(f"{side}_id"), F.col("posts").alias(f"{side}_posts"), F.col("wide").alias(f"{side}_wide")), f"{side}_id")
    shared = F.col("n") + F.size(F.array_intersect("a_wide", "b_wide"))
    found = pairs.select("a_id", "b_id", shared.alias("shared"), (F.col("a_posts") + F.col("b_posts")).alias("total"))
    return found.where(F.col("shared") >= at_least).select("a_id", "b_id", "shared", (F.col("shared") / (F.col("total") - F.col("shared"))).alias("similarity"))


def _pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Users who meet in the same keys, the smaller id first."""
    a, b = (rows.select(*keys, F.col("user").alias(name)) for name in ("a_id", "b_id"))
    return a.join(b, keys).where("a_id < b_id").select("a_id", "b_id")


COORDINATED_SPREADERS_SQL = """
WITH s AS (SELECT DISTINCT user_id AS u, retweeted_status_id AS p FROM tweets
           WHERE user_id IS NOT NULL AND retweeted_status_id >= 1 AND retweeted_status_id IS DISTINCT FROM id),
n AS (SELECT u, count(*) AS n FROM s GROUP BY u),
c AS (SELECT a.u AS a_id, b.u AS b_id, count(*) AS shared FROM s a JOIN s b ON a.p = b.p AND a.u < b.u GROUP BY ALL HAVING count(*) >= 2)
SELECT a_id, b_id, shared, shared / (a.n + b.n - shared) AS similarity FROM c JOIN n a ON a.u = a_id JOIN n b ON b.u = b_id
"""


def run_coordinated_spreaders(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts that have spread at least two of the same posts."""
    return coordinated_spreaders(read_table(spark, folder, "tweets"))
