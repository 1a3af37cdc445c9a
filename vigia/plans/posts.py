"""Analyses of the collected posts and the place log.

Collected posts carry their creation time in three textual forms, repeat
whole rows when batches were replayed, and point to places through an
observation log whose spellings drift. These analyses parse times, validate
and quarantine rows, count posts per hour and country, profile authors by
kind of post, and settle the place log into a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.time import parse_post_time, post_time_text, utc_hour_start
from vigia.session import run_dir
from vigia.sources.store import store_report
from vigia.sources.tables import read_table

_TS3 = """
CASE
  WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) \\S{3} \\d{2} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4} \\d{4}$')
    THEN timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))
  WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) \\S{3} \\d{2} \\d{2}:\\d{2}:\\d{2} BRT \\d{4}$')
    THEN timezone('UTC', try_strptime(replace(substr(created_at, 5), ' BRT ', ' -0300 '), '%b %d %H:%M:%S %z %Y'))
  WHEN regexp_matches(created_at, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$')
    THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')
END
"""


# ------------------------------------------------------------ event times

def post_event_times(tweets: DataFrame) -> DataFrame:
    """Every post row with its creation instant (null when the text is in no known form)."""
    return tweets.select("id", "created_at", parse_post_time("created_at").alias("ts"))


POST_EVENT_TIMES_SQL = f"SELECT id, created_at, {_TS3} AS ts FROM tweets"


def run_post_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return post_event_times(read_table(spark, folder, "tweets"))


def hourly_volume_by_date(tweets: DataFrame) -> DataFrame:
    """Posts per UTC hour (date and hour), repeats counted, rows without a time skipped."""
    timed = tweets.select(parse_post_time("created_at").alias("ts")).where(F.col("ts").isNotNull())
    return timed.groupBy(utc_hour_start("ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("posts"))


HOURLY_VOLUME_BY_DATE_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS posts
FROM (SELECT {_TS3} AS ts FROM tweets) t WHERE ts IS NOT NULL GROUP BY 1
"""


def run_hourly_volume_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_volume_by_date(read_table(spark, folder, "tweets"))


def uniform_post_times(tweets: DataFrame) -> DataFrame:
    """Every row with its creation time in the feed's own form, in UTC; null where it cannot be read.

    Reports that read only that form then count posts written on a local clock too.
    """
    return tweets.withColumn("created_at", post_time_text(parse_post_time("created_at"))).select(*tweets.columns)


UNIFORM_POST_TIMES_SQL = f"""
SELECT * REPLACE (strftime(timezone('UTC', {_TS3}), '%a %b %d %H:%M:%S +0000 %Y') AS created_at) FROM tweets
"""


def run_uniform_post_times(spark: SparkSession, folder: str) -> DataFrame:
    """The collected posts with uniform times, written as a table that the reports can read."""
    return store_report(uniform_post_times(read_table(spark, folder, "tweets")), run_dir(spark, "uniform_post_times"))


# ------------------------------------------------------------- validation

def failure_reason() -> F.Column:
    """The first rule a post row breaks, or null when it passes."""
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("user_id").isNull(), F.lit("null_author"))
        .when(parse_post_time("created_at").isNull(), F.lit("bad_time"))
        .when(F.col("text").isNull(), F.lit("null_text"))
    )


def validate_tweets(tweets: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Check every row once and store them below ``out``, divided into clean rows and, with their reason, failing ones."""
    checked = tweets.withColumn("reason", failure_reason()).withColumn("clean", F.col("reason").isNull())
    checked.write.partitionBy("clean").parquet(out)
    stored = tweets.sparkSession.read.schema(checked.schema).parquet(out)
    return stored.where("clean").select(*tweets.columns), stored.where("NOT clean").select("id", "user_id", "created_at", "reason")


VALIDATE_COLLECTED_TWEETS_SQL = f"""
SELECT id, user_id, created_at, reason FROM (
  SELECT *, CASE WHEN id IS NULL THEN 'null_id' WHEN user_id IS NULL THEN 'null_author'
                 WHEN ({_TS3}) IS NULL THEN 'bad_time' WHEN text IS NULL THEN 'null_text' END AS reason
  FROM tweets) t
WHERE reason IS NOT NULL
"""


def run_validate_collected_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return validate_tweets(read_table(spark, folder, "tweets"), run_dir(spark, "validate_tweets"))[1]


# ---------------------------------------------------------- amplification

def amplified_authors(tweets: DataFrame) -> DataFrame:
    """Per author, the retweets and quotes of their posts and how many authors made them.

    A post is a distinct id, its author the largest user id in its rows. Links
    between posts are reduced to distinct pairs before authors are looked up, so
    repeated rows change nothing and a replay costs no second lookup.
    """
    posts = tweets.where("id IS NOT NULL").groupBy("id").agg(F.max("user_id").alias("author"))
    links = F.array(
        *[F.struct(F.lit(column == "quoted_status_id").alias("quote"), F.col(column).alias("spread")) for column in ("retweeted_status_id", "quoted_status_id")]
    )
    pairs = tweets.select("id", F.explode(links).alias("link")).select("id", "link.*").where("spread >= 1 AND spread != id").distinct()
    spreaders = posts.select("id", F.col("author").alias("spreader"))
    found = pairs.join(posts.where("author IS NOT NULL").toDF("spread", "user_id"), "spread").join(spreaders, "id")
    return found.groupBy("user_id").agg(
        F.count_if(~F.col("quote")).alias("retweets"), F.count_if("quote").alias("quotes"), F.count_distinct("spreader").alias("spreaders")
    )


AMPLIFIED_AUTHORS_SQL = """
WITH post AS (SELECT id, max(user_id) AS author FROM tweets WHERE id IS NOT NULL GROUP BY id),
link AS (SELECT id, retweeted_status_id AS spread, false AS quote FROM tweets
         UNION SELECT id, quoted_status_id, true FROM tweets)
SELECT o.author AS user_id, count(*) FILTER (WHERE NOT quote) AS retweets, count(*) FILTER (WHERE quote) AS quotes,
       count(DISTINCT s.author) AS spreaders
FROM link JOIN post o ON o.id = link.spread JOIN post s ON s.id = link.id
WHERE link.spread >= 1 AND link.spread <> link.id AND o.author IS NOT NULL GROUP BY 1
"""


def run_amplified_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Whose collected posts others spread."""
    return amplified_authors(read_table(spark, folder, "tweets"))


# ------------------------------------------------------------- profiles

def post_kind_by_author(tweets: DataFrame) -> DataFrame:
    """Distinct posts per author by kind: retweets, quotes and replies."""
    keyed = tweets.where(F.col("user_id").isNotNull() & F.col("id").isNotNull())
    one = keyed.groupBy("user_id", "id").agg(
        F.max(F.col("retweeted_status_id").isNotNull()).alias("rt"),
        F.max(F.coalesce(F.col("is_quote_status"), F.lit(False))).alias("quote"),
        F.max(
            F.col("in_reply_to_status_id_str").isNotNull()
            & (F.col("in_reply_to_status_id_str") != "")
            & (F.col("in_reply_to_status_id_str") != "-1")
        ).alias("reply"),
    )
    return one.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("rt").alias("retweets"),
        F.count_if("quote").alias("quotes"),
        F.count_if("reply").alias("replies"),
    )


POST_KIND_BY_AUTHOR_SQL = """
WITH one AS (
  SELECT user_id, id, bool_or(retweeted_status_id IS NOT NULL) AS rt, bool_or(coalesce(is_quote_status, false)) AS q,
         bool_or(coalesce(in_reply_to_status_id_str NOT IN ('', '-1'), false)) AS r
  FROM tweets WHERE user_id IS NOT NULL AND id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, count(*) AS posts, count(*) FILTER (WHERE rt) AS retweets, count(*) FILTER (WHERE q) AS quotes,
       count(*) FILTER (WHERE r) AS replies
FROM one GROUP BY user_id
"""


def run_post_kind_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return post_kind_by_author(read_table(spark, folder, "tweets"))


def approx_retweet_quantiles(tweets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per language: exact row count and approximate 50th, 90th and 99th percentiles of retweets.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most 1 / ``accuracy`` of the group size.
    """
    rows = tweets.where(F.col("retweet_count").isNotNull())
    q = F.percentile_approx("retweet_count", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return agg.select("lang", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def run_approx_retweet_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_retweet_quantiles(read_table(spark, folder, "tweets"))


# -------------------------------------------------------------- places

_PLACE_ATTRIBUTES = ("name", "place_type", "country", "country_code", "full_name")


def place_dimension(places: DataFrame) -> DataFrame:
    """One row per place id, each attribute settled by its most frequent value (ties to the smallest).

    Votes are counted per (id, attribute, value) with partial aggregation, so
    a place observed in a third of all rows costs one row per spelling.
    """
    keyed = places.where(F.col("id").isNotNull())
    votes = keyed.select(
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in _PLACE_ATTRIBUTES])
        ).alias("kv"),
    ).where(F.col("kv.value").isNotNull())
    tallies = votes.groupBy("id", F.col("kv.attr").alias("attr"), F.col("kv.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # Most votes first, then the smallest value: maximise (n, reversed value order).
    best = tallies.groupBy("id", "attr").agg(F.min(F.struct((-F.col("n")).alias("neg"), "value")).alias("b"))
    settled = best.groupBy("id").pivot("attr", list(_PLACE_ATTRIBUTES)).agg(F.first("b.value"))
    stats = keyed.groupBy("id").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("country").cast("int").alias("country_names")
    )
    return stats.join(settled, "id", "left").select("id", *_PLACE_ATTRIBUTES, "observations", "country_names")


PLACE_DIMENSION_SQL = """
WITH v AS (
  SELECT id, a.attr, a.value FROM places,
  LATERAL (SELECT unnest([{'attr': 'name', 'value': name}, {'attr': 'place_type', 'value': place_type},
                          {'attr': 'country', 'value': country}, {'attr': 'country_code', 'value': country_code},
                          {'attr': 'full_name', 'value': full_name}], recursive := true)) a
  WHERE id IS NOT NULL AND a.value IS NOT NULL),
t AS (SELECT id, attr, value, count(*) AS n FROM v GROUP BY ALL),
b AS (SELECT id, attr, arg_min(value, (-n, value)) AS value FROM t GROUP BY id, attr),
s AS (SELECT id, count(*) AS observations, CAST(count(DISTINCT country) AS INTEGER) AS country_names
      FROM places WHERE id IS NOT NULL GROUP BY id)
SELECT s.id,
  max(value) FILTER (WHERE attr = 'name') AS name, max(value) FILTER (WHERE attr = 'place_type') AS place_type,
  max(value) FILTER (WHERE attr = 'country') AS country, max(value) FILTER (WHERE attr = 'country_code') AS country_code,
  max(value) FILTER (WHERE attr = 'full_name') AS full_name, s.observations, s.country_names
FROM s LEFT JOIN b ON b.id = s.id GROUP BY s.id, s.observations, s.country_names
"""


def run_place_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return place_dimension(read_table(spark, folder, "places"))


def country_volume(tweets: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct placed posts per country code of the settled place dimension (null when unknown)."""
    placed = tweets.where(F.col("id").isNotNull() & F.col("place_id").isNotNull()).select(
        "id", F.col("place_id").alias("pid")
    )
    dim = place_dimension(places).select(F.col("id").alias("pid"), "country_code")
    joined = placed.join(dim, "pid", "left")
    return joined.groupBy("country_code").agg(F.count_distinct("id").alias("posts"))


COUNTRY_VOLUME_SQL = f"""
WITH d AS ({PLACE_DIMENSION_SQL})
SELECT d.country_code, count(DISTINCT t.id) AS posts
FROM tweets t LEFT JOIN d ON d.id = t.place_id
WHERE t.id IS NOT NULL AND t.place_id IS NOT NULL GROUP BY 1
"""


def run_country_volume(spark: SparkSession, folder: str) -> DataFrame:
    return country_volume(read_table(spark, folder, "tweets"), read_table(spark, folder, "places"))
