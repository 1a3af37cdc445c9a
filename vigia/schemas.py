"""Declared schemas of the collected entities and the default topic lexicon.

The collector writes three flat entities (posts, authors, places) from one
nested status record. Their column order is part of the exchange format: the
delimited exports are positional, so these StructTypes are the single place
where that order is stated.
"""

from pyspark.sql import types as T

# The topic lexicon: five single words and seven phrases, each with and
# without accents, exactly as the collector matches them.
LEXICON = (
    "maria da penha",
    "assédio",
    "feminicídio",
    "violência doméstica",
    "violência sexual",
    "violência familiar",
    "estupro",
    "assedio",
    "feminicidio",
    "violencia domestica",
    "violencia sexual",
    "violencia familiar",
)

TWEET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("in_reply_to_status_id_str", T.StringType()),
        T.StructField("in_reply_to_user_id_str", T.StringType()),
        T.StructField("in_reply_to_screen_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("place_id", T.StringType()),
        T.StructField("quoted_status_id", T.LongType()),
        T.StructField("is_quote_status", T.BooleanType()),
        T.StructField("retweeted_status_id", T.LongType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("lang", T.StringType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("friends_count", T.IntegerType()),
        T.StructField("listed_count", T.IntegerType()),
        T.StructField("favourites_count", T.IntegerType()),
        T.StructField("statuses_count", T.IntegerType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("utc_offset", T.IntegerType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("geo_enabled", T.BooleanType()),
        T.StructField("lang", T.StringType()),
        T.StructField("profile_image_url_https", T.StringType()),
    ]
)

PLACE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("full_name", T.StringType()),
    ]
)

_ID_STRUCT = T.StructType([T.StructField("id", T.LongType())])

# The nested record delivered by the status stream.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField("in_reply_to_user_id", T.LongType()),
        T.StructField("in_reply_to_screen_name", T.StringType()),
        T.StructField("user", USER_SCHEMA),
        T.StructField("place", PLACE_SCHEMA),
        T.StructField("quoted_status_id", T.LongType()),
        T.StructField("quoted_status", _ID_STRUCT),
        T.StructField("retweeted_status", _ID_STRUCT),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TWEET_COLUMNS = tuple(f.name for f in TWEET_SCHEMA.fields)
USER_COLUMNS = tuple(f.name for f in USER_SCHEMA.fields)
PLACE_COLUMNS = tuple(f.name for f in PLACE_SCHEMA.fields)
