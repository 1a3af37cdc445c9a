"""The collector: keep lexicon-matching statuses and write posts, authors and places.

One filtered micro-batch feeds three outputs. Each batch is persisted once,
written as one folder per entity and batch id, then released. Progress lives
in the checkpoint; a replayed batch (after a failure between or during the
three writes) rewrites the same three folders with the same rows, so the
written tables never hold a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigia.operators.entities import flatten_places, flatten_tweets, flatten_users, matching
from vigia.schemas import LEXICON, PLACE_COLUMNS, USER_COLUMNS
from vigia.streaming.source import decode_feed, status_stream, write_batch

ENTITIES = ("tweets", "users", "places")

_MATCH = (
    "list_has_any(string_split(lower(text), ' '), ['maria da penha', 'assédio', 'feminicídio', "
    "'violência doméstica', 'violência sexual', 'violência familiar', 'estupro', 'assedio', 'feminicidio', "
    "'violencia domestica', 'violencia sexual', 'violencia familiar'])"
)

COLLECT_MATCHING_STATUSES_SQL = f"""
SELECT id, text, created_at, CAST(in_reply_to_status_id AS VARCHAR) AS in_reply_to_status_id_str,
       CAST(in_reply_to_user_id AS VARCHAR) AS in_reply_to_user_id_str, in_reply_to_screen_name,
       "user".id AS user_id, place.id AS place_id, quoted_status_id, quoted_status IS NOT NULL AS is_quote_status,
       retweeted_status.id AS retweeted_status_id, retweet_count, favorite_count, lang
FROM statuses WHERE {_MATCH}
"""

_PHRASE_MATCH = """
list_bool_or(list_transform(['maria da penha', 'assédio', 'feminicídio', 'violência doméstica', 'violência sexual',
    'violência familiar', 'estupro', 'assedio', 'feminicidio', 'violencia domestica', 'violencia sexual', 'violencia familiar'],
    lambda term: contains(' ' || regexp_replace(lower(text), '[^\\p{L}\\p{M}\\p{N}_]+', ' ', 'g') || ' ', ' ' || term || ' ')))
"""
COLLECT_BY_PHRASE_SQL = COLLECT_MATCHING_STATUSES_SQL.replace(_MATCH, _PHRASE_MATCH)

#: With a notice for every id that is a multiple of 50.
COLLECTOR_DELETIONS_SQL = f"""
WITH gone AS (SELECT DISTINCT id FROM statuses WHERE id % 50 = 0)
SELECT * FROM ({COLLECT_MATCHING_STATUSES_SQL}) c
WHERE id NOT IN (FROM gone) AND (retweeted_status_id IS NULL OR retweeted_status_id NOT IN (FROM gone))
"""

COLLECTED_USERS_SQL = (
    "SELECT "
    + ", ".join(f'"user".{c} AS {c}' for c in USER_COLUMNS)
    + f' FROM statuses WHERE {_MATCH} AND "user" IS NOT NULL'
)

COLLECTED_PLACES_SQL = (
    "SELECT " + ", ".join(f"place.{c} AS {c}" for c in PLACE_COLUMNS) + f" FROM statuses WHERE {_MATCH} AND place IS NOT NULL"
)

COLLECTOR_RESTART_SQL = f"""
SELECT id, text, created_at, "user".id AS user_id, place.id AS place_id, retweeted_status.id AS retweeted_status_id, lang
FROM statuses WHERE {_MATCH}
"""


def collector_batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function writing the three entity folders of a matching batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(flatten_tweets(batch), f"{out}/tweets", batch_id)
            write_batch(flatten_users(batch), f"{out}/users", batch_id)
            write_batch(flatten_places(batch), f"{out}/places", batch_id)
        finally:
            batch.unpersist()

    return write


def start_collector(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    terms: Iterable[str] = LEXICON,
    trigger: str | None = "30 seconds",
    max_files_per_trigger: int | None = None,
    writer: Callable[[DataFrame, int], None] | None = None,
    phrases: bool = False,
) -> StreamingQuery:
    """Start the collector over a stream of statuses, or the status files landing in the folder ``source``.

    ``phrases`` collects by whole words, so that entries of several words match.
    ``trigger`` is a processing-time interval; ``None`` processes what is
    available now and stops.
    """
    kept = matching(status_stream(spark, source, max_files_per_trigger), tuple(terms), phrases)
    stream = kept.writeStream.foreachBatch(writer or collector_batch_writer(out)).option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if trigger is None else stream.trigger(processingTime=trigger)
    return stream.start()


def start_feed_collector(
    payloads: DataFrame,
    out: str,
    checkpoint: str,
    terms: Iterable[str] = LEXICON,
    trigger: str | None = "30 seconds",
    phrases: bool = False,
) -> StreamingQuery:
    """Start the collector over a stream of the live feed's JSON messages (column ``value``).

    Besides the three entities of matching statuses, every batch writes the ids
    of deletion notices (``deletions``) and the messages that cannot be read
    (``quarantine``), unchanged.
    """
    write_entities = collector_batch_writer(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_entities(matching(batch.where("status IS NOT NULL").select("status.*"), tuple(terms), phrases), batch_id)
            write_batch(batch.where("deleted_id IS NOT NULL").select(F.col("deleted_id").alias("id")), f"{out}/deletions", batch_id)
            write_batch(batch.where("unreadable IS NOT NULL").select(F.col("unreadable").alias("message")), f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    stream = decode_feed(payloads).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if trigger is None else stream.trigger(processingTime=trigger)
    return stream.start()


def without_deleted(posts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Collected posts without those that a notice names and without their retweets, which repeat the deleted text.

    Replies and quotes stay. Notices and posts may come in any order and repeat.
    """
    gone = deletions.select(F.col("id").alias("gone")).where("gone IS NOT NULL").distinct()
    kept = posts.join(gone, F.col("id") == F.col("gone"), "left_anti")
    return kept.join(gone, F.col("retweeted_status_id") == F.col("gone"), "left_anti")


def read_collected(spark: SparkSession, out: str, entity: str) -> DataFrame:
    """All rows the collector wrote for ``entity``, across batches."""
    return spark.read.parquet(f"{out}/{entity}").drop("batch_id")


def output_folders(spark: SparkSession, out: str) -> DataFrame:
    """The collector's folders: one row per entity and batch, with its row count."""
    frames = [
        spark.read.parquet(f"{out}/{e}").groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(e).alias("entity"), "batch_id", "rows"
        )
        for e in ENTITIES
    ]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
