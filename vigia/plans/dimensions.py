"""Incrementally maintained tables: the post table and the author dimension.

Replayed exports repeat posts, and the stream keeps observing authors with
drifting attributes. Both tables are merged batch by batch into a
:class:`~vigia.operators.upsert.KeyedTable`, whose greatest-row rule makes the
result independent of batch boundaries and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.time import parse_offset_time
from vigia.operators.upsert import KeyedTable
from vigia.schemas import TWEET_COLUMNS

COLLECTED_POSTS_UPSERT_SQL = """
SELECT id, text, created_at, in_reply_to_status_id_str, in_reply_to_user_id_str, in_reply_to_screen_name, user_id,
       place_id, quoted_status_id, is_quote_status, retweeted_status_id, retweet_count, favorite_count, lang
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retweet_count DESC NULLS LAST,
        favorite_count DESC NULLS LAST, text DESC NULLS LAST, created_at DESC NULLS LAST,
        in_reply_to_status_id_str DESC NULLS LAST, in_reply_to_user_id_str DESC NULLS LAST,
        in_reply_to_screen_name DESC NULLS LAST, user_id DESC NULLS LAST, place_id DESC NULLS LAST,
        quoted_status_id DESC NULLS LAST, is_quote_status DESC NULLS LAST, retweeted_status_id DESC NULLS LAST,
        lang DESC NULLS LAST) AS rn
      FROM tweets WHERE id IS NOT NULL) t
WHERE rn = 1
"""

SNAPSHOT_COLUMNS = ("id", "screen_name", "name", "followers_count", "statuses_count", "verified", "last_seen")


def post_table(spark: SparkSession, path: str) -> KeyedTable:
    """Posts keyed by id; the copy with most retweets, then favourites, then greatest other columns wins."""
    return KeyedTable(spark, path, "id", ["retweet_count", "favorite_count"])


def merge_posts(table: KeyedTable, batch_id: int, tweets: DataFrame) -> None:
    table.merge(batch_id, tweets.select(*TWEET_COLUMNS))


def read_posts(table: KeyedTable) -> DataFrame:
    return table.read().select(*TWEET_COLUMNS)


def snapshot_rows(statuses: DataFrame) -> DataFrame:
    """Author observations of timed statuses, with the status id that breaks time ties."""
    timed = statuses.select("id", "user", parse_offset_time("created_at").alias("ts"))
    timed = timed.where(F.col("user").isNotNull() & F.col("ts").isNotNull())
    return timed.select(
        F.col("user.id").alias("id"),
        F.col("ts").alias("last_seen"),
        F.col("id").alias("status_id"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.name").alias("name"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.statuses_count").alias("statuses_count"),
        F.col("user.verified").alias("verified"),
    )


def snapshot_table(spark: SparkSession, path: str) -> KeyedTable:
    """Authors keyed by user id; the latest observation (then the larger status id) wins."""
    return KeyedTable(spark, path, "id", ["last_seen", "status_id"])


def merge_snapshots(table: KeyedTable, batch_id: int, statuses: DataFrame) -> None:
    table.merge(batch_id, snapshot_rows(statuses))


def read_snapshots(table: KeyedTable) -> DataFrame:
    return table.read().select(*SNAPSHOT_COLUMNS)
