"""Flattening nested statuses into the collector's three entities.

These are stateless projections, so the same functions serve the batch
reports and the streaming collector.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.text import lexicon_phrases_in, matches_lexicon, padded_words
from vigia.schemas import LEXICON, PLACE_COLUMNS, USER_COLUMNS


def matching(statuses: DataFrame, terms: Iterable[str] = LEXICON, phrases: bool = False) -> DataFrame:
    """Statuses whose text has a space-separated token equal to a lexicon entry.

    With ``phrases``, those that hold all words of an entry in a row, whatever
    punctuation surrounds them; only so can entries of several words match.
    """
    if phrases:
        # As an array's element the words are made once per row. Spark would copy a column into each comparison of the filter.
        return statuses.where(F.exists(F.array(padded_words("text")), lambda words: F.size(lexicon_phrases_in(words, tuple(terms))) > 0))
    return statuses.where(matches_lexicon("text", tuple(terms)))


def flatten_tweets(statuses: DataFrame) -> DataFrame:
    """Status rows as flat post rows in the declared 14-column order."""
    return statuses.select(
        "id",
        "text",
        "created_at",
        F.col("in_reply_to_status_id").cast("string").alias("in_reply_to_status_id_str"),
        F.col("in_reply_to_user_id").cast("string").alias("in_reply_to_user_id_str"),
        "in_reply_to_screen_name",
        F.col("user.id").alias("user_id"),
        F.col("place.id").alias("place_id"),
        "quoted_status_id",
        F.col("quoted_status").isNotNull().alias("is_quote_status"),
        F.col("retweeted_status.id").alias("retweeted_status_id"),
        "retweet_count",
        "favorite_count",
        "lang",
    )


def flatten_users(statuses: DataFrame) -> DataFrame:
    """The author snapshot of every status that has one, without deduplication."""
    return statuses.where(F.col("user").isNotNull()).select(*[F.col("user." + c).alias(c) for c in USER_COLUMNS])


def flatten_places(statuses: DataFrame) -> DataFrame:
    """The place of every status that has one, without deduplication."""
    return statuses.where(F.col("place").isNotNull()).select(*[F.col("place." + c).alias(c) for c in PLACE_COLUMNS])
