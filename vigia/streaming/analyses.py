"""Stateful analyses of the status stream.

* trending hashtags: counts per second leave the state when the watermark
  passes them (append mode); each micro-batch adds them up to the sliding
  windows that they complete and ranks those;
* running author volume and hourly matches: update-mode aggregations keyed
  so that a replay changes nothing, written as an update log whose newest
  row per key is the current value;
* deduplicated statuses: first arrival of each id, to an exactly-once file sink;
* author sessions: session windows over each author's distinct statuses,
  complete mode, so a row counts however late it arrives.

Every query keeps its offsets and state in its checkpoint folder and resumes
from it after a stop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigia.functions.text import hashtags, matches_lexicon
from vigia.functions.time import parse_offset_time, utc_hour_start
from vigia.operators.windows import pane_of, rank_in_window, windows_of_panes
from vigia.schemas import LEXICON
from vigia.streaming.source import read_batches, read_latest, status_stream, write_batch

_EVENT_TS = (
    "CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) \\S{3} \\d{2} \\d{2}:\\d{2}:\\d{2} "
    "[+-]\\d{4} \\d{4}$') THEN timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) END"
)
_MATCH = (
    "list_has_any(string_split(lower(text), ' '), ['maria da penha', 'assédio', 'feminicídio', "
    "'violência doméstica', 'violência sexual', 'violência familiar', 'estupro', 'assedio', 'feminicidio', "
    "'violencia domestica', 'violencia sexual', 'violencia familiar'])"
)

STREAM_AUTHOR_VOLUME_SQL = f"""
SELECT "user".id AS user_id, arg_max({{'n': "user".screen_name}}, (received_at, id)).n AS screen_name,
       count(DISTINCT id) AS statuses
FROM statuses WHERE id IS NOT NULL AND {_MATCH} AND "user".id IS NOT NULL GROUP BY 1
"""

STREAM_HOURLY_MATCHES_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT id) AS statuses
FROM (SELECT *, {_EVENT_TS} AS ts FROM statuses) s
WHERE id IS NOT NULL AND {_MATCH} AND ts IS NOT NULL GROUP BY 1
"""

STREAM_DEDUP_STATUSES_SQL = """
SELECT id, timezone('UTC', f.r) AS received_at, f.c AS created_at, f.u AS user_id, f.t AS text FROM (
  SELECT id, arg_min({'r': received_at, 'c': created_at, 'u': "user".id, 't': text}, received_at) AS f
  FROM statuses WHERE id IS NOT NULL GROUP BY id) d
"""

AUTHOR_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT id, "user".id AS user_id, ts FROM (SELECT *, {_EVENT_TS} AS ts FROM statuses) s
           WHERE ts IS NOT NULL AND "user".id IS NOT NULL AND id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, id)),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(DISTINCT id) AS statuses
FROM n GROUP BY user_id, sid
"""


def _start(df: DataFrame, mode: str, checkpoint: str, trigger: str | None, batch_fn=None, path=None) -> StreamingQuery:
    stream = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if trigger is None else stream.trigger(processingTime=trigger)
    if batch_fn is not None:
        return stream.foreachBatch(batch_fn).start()
    return stream.format("parquet").start(path)


# ------------------------------------------------------------ trending

def closed_panes(statuses: DataFrame, time_col: Column, lateness: str, slide_seconds: int) -> DataFrame:
    """Streaming (pane, hashtag, n): occurrences per slide-sized pane, given out once the watermark passes the pane.

    State holds one counter per pane and hashtag. Each status also counts under
    a null hashtag, so that statuses without hashtags close panes too.
    """
    timed = statuses.select(time_col.alias("ts"), "text").where(F.col("ts").isNotNull())
    tags = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(hashtags("text"), F.array()))
    rows = timed.select(F.timestamp_seconds(pane_of(F.col("ts"), slide_seconds)).alias("at"), F.explode(tags).alias("hashtag"))
    counts = rows.withWatermark("at", lateness).groupBy("at", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.unix_seconds("at").alias("pane"), "hashtag", "n")


def start_trending(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    lateness: str,
    length_seconds: int = 300,
    slide_seconds: int = 1,
    k: int = 10,
    by_arrival: bool = False,
    trigger: str | None = "1 second",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Rank the top ``k`` hashtags of every sliding window, writing each window once, when it is complete.

    A pane is closed when the watermark (latest event time minus ``lateness``)
    passes it; Spark drops what comes later, so ``lateness`` must exceed the
    largest arrival delay for every row to count. A window is complete when its
    last pane, or a later one, is closed. Windows reach back into panes closed
    by earlier batches, so each batch hands the panes of the last window length
    on to the next (``recent``), and its work depends on its own rows only.
    """
    if length_seconds % slide_seconds:
        raise ValueError("the window length must be a whole multiple of the slide")
    statuses = status_stream(spark, source, max_files_per_trigger)
    time_col = F.col("received_at") if by_arrival else parse_offset_time("created_at")
    recent = f"{out}/recent"

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        panes, done = batch.persist(), None
        try:
            if batch_id > 0:
                before = batch.sparkSession.read.schema(batch.schema).parquet(f"{recent}/batch_id={batch_id - 1}")
                done = before.agg(F.max("pane")).first()[0]
                panes = panes.unionByName(before)
            last = panes.agg(F.max("pane")).first()[0]
            write_batch(panes.where(F.col("pane") > (last or 0) - length_seconds), recent, batch_id)
            counts = windows_of_panes(panes.where("hashtag IS NOT NULL"), length_seconds, slide_seconds)
            last_pane = F.unix_seconds("window_end") - slide_seconds
            complete = counts.where((last_pane <= F.lit(last)) & (last_pane > F.lit(done) if done is not None else F.lit(True)))
            write_batch(rank_in_window(complete, k), f"{out}/windows", batch_id)
        finally:
            batch.unpersist()

    return _start(closed_panes(statuses, time_col, lateness, slide_seconds), "append", checkpoint, trigger, rank_batch)


def read_trending(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/windows").select("window_start", "window_end", "hashtag", "count", "rank")


# ----------------------------------------------------- running aggregates

def start_author_volume(
    spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, terms: Iterable[str] = LEXICON,
    trigger: str | None = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running distinct matching statuses per author, with the latest screen name.

    State is keyed by (author, status id) and keeps the latest observation of
    that pair, so a replay changes nothing and every author's row count is its
    number of distinct statuses; the per-author totals are a partial-aggregated
    roll-up of that log (:func:`read_author_volume`), never one growing set
    per author.
    """
    statuses = status_stream(spark, source, max_files_per_trigger)
    kept = statuses.where(F.col("id").isNotNull() & F.col("user.id").isNotNull() & matches_lexicon("text", tuple(terms)))
    pairs = kept.groupBy(F.col("user.id").alias("user_id"), "id").agg(
        F.max(F.struct("received_at", "id", F.col("user.screen_name").alias("screen_name"))).alias("last")
    )
    rows = pairs.select("user_id", "id", "last")
    return _start(rows, "update", checkpoint, trigger, lambda b, i: write_batch(b, out, i))


def read_author_volume(spark: SparkSession, out: str) -> DataFrame:
    pairs = read_latest(spark, out, ["user_id", "id"])
    totals = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("statuses"), F.max("last").alias("last"))
    return totals.select("user_id", F.col("last.screen_name").alias("screen_name"), "statuses")


def start_hourly_matches(
    spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, terms: Iterable[str] = LEXICON,
    trigger: str | None = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of distinct matching statuses per UTC hour of event time."""
    statuses = status_stream(spark, source, max_files_per_trigger)
    kept = statuses.where(F.col("id").isNotNull() & matches_lexicon("text", tuple(terms)))
    timed = kept.select("id", utc_hour_start(parse_offset_time("created_at")).alias("hour_start")).where(
        F.col("hour_start").isNotNull()
    )
    rows = timed.dropDuplicates(["hour_start", "id"]).groupBy("hour_start").agg(F.count(F.lit(1)).alias("statuses"))
    return _start(rows, "update", checkpoint, trigger, lambda b, i: write_batch(b, out, i))


def read_hourly_matches(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["hour_start"]).select("hour_start", "statuses")


# -------------------------------------------------------- deduplication

def start_dedup(
    spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
    trigger: str | None = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The first arrival of every status id, written once.

    State keeps the first copy of each id with the times of the first and the
    latest batch that held it. An id is new, and written, while the two agree; a
    batch repeated after a failure keeps its time. So a batch costs its own rows,
    whatever was written before, and a restarted query writes no id twice.
    """
    statuses = status_stream(spark, source, max_files_per_trigger).where(F.col("id").isNotNull())
    copy = F.struct(F.col("received_at").isNull().alias("late"), "received_at", "created_at", F.col("user.id").alias("user_id"), "text")
    held = statuses.select("id", copy.alias("copy"), F.current_timestamp().alias("batch_at"))
    first = held.groupBy("id").agg(F.min("copy").alias("copy"), F.min("batch_at").alias("since"), F.max("batch_at").alias("latest"))

    def write_new(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("since = latest").select("id", "copy.received_at", "copy.created_at", "copy.user_id", "copy.text"), out, batch_id)

    return _start(first, "update", checkpoint, trigger, write_new)


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).drop("batch_id")


# ------------------------------------------------------------- sessions

def start_sessions(
    spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, gap_seconds: int = 1800,
    trigger: str | None = "30 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Activity sessions per author: a silence of ``gap_seconds`` or more starts a new session.

    Spark's session window joins events whose distance is at most the gap, so
    the window uses the gap less one microsecond (a distance of exactly the gap
    then splits) and the microsecond is added back to the session end, which
    is the last event time plus the gap. Complete mode keeps every session in
    state, so a late status still joins or merges the sessions around it; each
    batch writes the full table.
    """
    statuses = status_stream(spark, source, max_files_per_trigger)
    timed = statuses.select("id", F.col("user.id").alias("user_id"), parse_offset_time("created_at").alias("ts"))
    timed = timed.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("id").isNotNull())
    window_gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    # A session holds few statuses, so its ids can be kept to count each once.
    sessions = timed.groupBy("user_id", F.session_window("ts", window_gap).alias("s")).agg(
        F.size(F.collect_set("id")).cast("bigint").alias("statuses")
    )
    rows = sessions.select(
        "user_id",
        F.col("s.start").alias("session_start"),
        (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "statuses",
    )
    return _start(rows, "complete", checkpoint, trigger, lambda b, i: write_batch(b, out, i))


def read_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The full session table written by the latest batch."""
    log = read_batches(spark, out)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
