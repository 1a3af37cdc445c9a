"""Batch analyses of the raw status stream.

The stream delivers nested statuses in arrival order, with replays (whole
repeated rows), late arrivals, renamed authors and one viral post. These
analyses read it as a static table: duplicates, author snapshots and renames,
lateness, lexicon match rates and terms, languages, hashtags (counts, first
use, co-occurrence, bursts, sliding windows), retweet cascades, reply threads
and approximate statistics.

Event time is ``created_at`` in its numeric-offset form; rows where it does
not parse are skipped where an analysis needs a time. Whenever "each distinct
id counts once", counting is a distinct count or a per-id reduction that
Spark aggregates partially before shuffling, so a hot author, hashtag or
retweeted post never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.text import hashtags, lexicon_phrases_in, matches_lexicon, mention_handles, padded_words, tokens
from vigia.functions.time import parse_offset_time, utc_day, utc_hour_start
from vigia.operators import entities
from vigia.operators.threads import reply_threads
from vigia.operators.windows import hashtag_occurrences, rank_in_window, window_counts
from vigia.plans.reports import top_authors
from vigia.schemas import LEXICON
from vigia.session import shared_dir
from vigia.sources.tables import read_statuses

_TS = "try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')"
_VALID = r"regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) \S{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$')"
# Event time in DuckDB for the check SQL: the parsed instant as UTC wall time.
EVENT_TS_SQL = f"CASE WHEN {_VALID} THEN timezone('UTC', try_cast({_TS} AS TIMESTAMPTZ)) END"
_LEXICON_SQL = (
    "['maria da penha', 'assédio', 'feminicídio', 'violência doméstica', 'violência sexual', "
    "'violência familiar', 'estupro', 'assedio', 'feminicidio', 'violencia domestica', "
    "'violencia sexual', 'violencia familiar']"
)
_MATCH_SQL = f"list_has_any(string_split(lower(text), ' '), {_LEXICON_SQL})"


def with_event_time(statuses: DataFrame) -> DataFrame:
    return statuses.withColumn("ts", parse_offset_time("created_at"))


def _statuses(spark: SparkSession, folder: str) -> DataFrame:
    return read_statuses(spark, folder)


# --------------------------------------------------------------- duplicates

def duplicate_status_report(statuses: DataFrame) -> DataFrame:
    """Ids seen in two or more rows: their row count and number of distinct row versions.

    Only ids that repeat are carried into the whole-row comparison, so the
    wide shuffle covers the replays rather than the whole stream.
    """
    repeated = statuses.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = repeated.where(F.col("copies") >= 2)
    rows = statuses.join(repeated.select("id"), "id", "left_semi")
    versions = rows.groupBy(*statuses.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(per_id, "id").select("id", "copies", "versions")


DUPLICATE_STATUS_REPORT_SQL = """
SELECT id, sum(c) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS c FROM statuses GROUP BY ALL) v
WHERE id IS NOT NULL GROUP BY id HAVING sum(c) >= 2
"""


def run_duplicate_status_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_status_report(_statuses(spark, folder))


# ------------------------------------------------------------ author views

def user_latest_snapshot(statuses: DataFrame) -> DataFrame:
    """Each author's attributes from their latest status (event time, then larger status id)."""
    timed = with_event_time(statuses).where(F.col("user").isNotNull() & F.col("ts").isNotNull())
    latest = timed.groupBy(F.col("user.id").alias("id")).agg(
        F.max(
            F.struct(
                "ts",
                F.col("id").alias("status_id"),
                F.col("user.screen_name").alias("screen_name"),
                F.col("user.name").alias("name"),
                F.col("user.followers_count").alias("followers_count"),
                F.col("user.statuses_count").alias("statuses_count"),
                F.col("user.verified").alias("verified"),
            )
        ).alias("s")
    )
    return latest.select(
        "id", "s.screen_name", "s.name", "s.followers_count", "s.statuses_count", "s.verified",
        F.col("s.ts").alias("last_seen"),
    )


USER_LATEST_SNAPSHOT_SQL = f"""
SELECT id, screen_name, name, followers_count, statuses_count, verified, last_seen FROM (
  SELECT s."user".id AS id, s."user".screen_name AS screen_name, s."user".name AS name,
         s."user".followers_count AS followers_count, s."user".statuses_count AS statuses_count,
         s."user".verified AS verified, ts AS last_seen,
         row_number() OVER (PARTITION BY s."user".id ORDER BY ts DESC, s.id DESC,
            s."user".screen_name DESC, s."user".name DESC, s."user".followers_count DESC,
            s."user".statuses_count DESC, s."user".verified DESC) AS rn
  FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s
  WHERE s."user" IS NOT NULL AND ts IS NOT NULL) v
WHERE rn = 1
"""


def run_user_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return user_latest_snapshot(_statuses(spark, folder))


def screen_name_history(statuses: DataFrame) -> DataFrame:
    """Every (user id, screen name) seen, with first and last event time and distinct statuses."""
    timed = with_event_time(statuses).where(F.col("user.id").isNotNull() & F.col("ts").isNotNull())
    return timed.groupBy(F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name")).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count_distinct("id").alias("statuses")
    )


SCREEN_NAME_HISTORY_SQL = f"""
SELECT "user".id AS user_id, "user".screen_name AS screen_name, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT id) AS statuses
FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s
WHERE "user" IS NOT NULL AND "user".id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""


def run_screen_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return screen_name_history(_statuses(spark, folder))


def author_daily_activity(statuses: DataFrame) -> DataFrame:
    """Distinct statuses per author and UTC day, and how many matched the lexicon."""
    timed = with_event_time(statuses).where(F.col("user").isNotNull() & F.col("ts").isNotNull())
    return timed.groupBy(F.col("user.id").alias("user_id"), utc_day("ts").alias("day")).agg(
        F.count_distinct("id").alias("statuses"),
        F.count_distinct(F.when(matches_lexicon("text"), F.col("id"))).alias("matching"),
    )


AUTHOR_DAILY_ACTIVITY_SQL = f"""
SELECT "user".id AS user_id, CAST(ts AS DATE) AS day, count(DISTINCT id) AS statuses,
       count(DISTINCT CASE WHEN {_MATCH_SQL} THEN id END) AS matching
FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s
WHERE "user" IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""


def run_author_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return author_daily_activity(_statuses(spark, folder))


# ------------------------------------------------------------------ timing

def late_statuses(statuses: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Rows that arrived more than ``threshold_seconds`` after creation, with the delay."""
    timed = with_event_time(statuses).where(F.col("ts").isNotNull() & F.col("received_at").isNotNull())
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("bigint")
    return timed.select("id", F.col("ts").alias("event_time"), "received_at", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > threshold_seconds
    )


LATE_STATUSES_SQL = f"""
SELECT id, ts AS event_time, timezone('UTC', received_at) AS received_at,
       CAST(floor((epoch_us(timezone('UTC', received_at)) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s
WHERE ts IS NOT NULL AND received_at IS NOT NULL
  AND floor((epoch_us(timezone('UTC', received_at)) - epoch_us(ts)) / 1000000) > 600
"""


def run_late_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return late_statuses(_statuses(spark, folder))


def _first_arrivals(statuses: DataFrame, *cols) -> DataFrame:
    """One row per id (the first by received_at) carrying ``cols``; rows without event time skipped."""
    timed = with_event_time(statuses).where(F.col("ts").isNotNull() & F.col("id").isNotNull())
    first = timed.groupBy("id").agg(F.min(F.struct("received_at", *cols)).alias("f"))
    return first.select("id", *[F.col("f." + c).alias(c) for c in cols])


def match_rate_by_hour(statuses: DataFrame) -> DataFrame:
    """Per UTC hour of event time: distinct statuses, matching ones, and the share."""
    keyed = statuses.withColumn("hit", F.coalesce(matches_lexicon("text"), F.lit(False)))
    keyed = keyed.withColumn("hour_start", utc_hour_start(parse_offset_time("created_at")))
    first = _first_arrivals(keyed, "hour_start", "hit")
    per_hour = first.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("statuses"), F.count_if("hit").alias("matching")
    )
    return per_hour.withColumn("share", F.col("matching") / F.col("statuses"))


MATCH_RATE_BY_HOUR_SQL = f"""
WITH g AS (
  SELECT id, arg_min({{'h': date_trunc('hour', ts), 'm': coalesce({_MATCH_SQL}, false)}}, received_at) AS f
  FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s
  WHERE ts IS NOT NULL AND id IS NOT NULL GROUP BY id)
SELECT f.h AS hour_start, count(*) AS statuses, count(*) FILTER (WHERE f.m) AS matching,
       count(*) FILTER (WHERE f.m) / count(*) AS share
FROM g GROUP BY f.h
"""


def run_match_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return match_rate_by_hour(_statuses(spark, folder))


def language_mix_by_day(statuses: DataFrame) -> DataFrame:
    """Distinct statuses per UTC day and declared language, with the share of the day."""
    keyed = statuses.withColumn("day", utc_day(parse_offset_time("created_at")))
    first = _first_arrivals(keyed, "day", "lang")
    per_lang = first.groupBy("day", "lang").agg(F.count(F.lit(1)).alias("statuses"))
    day_total = F.sum("statuses").over(Window.partitionBy("day"))
    return per_lang.withColumn("share", F.col("statuses") / day_total)


LANGUAGE_MIX_BY_DAY_SQL = f"""
WITH g AS (
  SELECT id, arg_min({{'d': CAST(ts AS DATE), 'l': lang}}, received_at) AS f
  FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s
  WHERE ts IS NOT NULL AND id IS NOT NULL GROUP BY id)
SELECT f.d AS day, f.l AS lang, count(*) AS statuses, count(*) / sum(count(*)) OVER (PARTITION BY f.d) AS share
FROM g GROUP BY f.d, f.l
"""


def run_language_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return language_mix_by_day(_statuses(spark, folder))


# ----------------------------------------------------------------- lexicon

def lexicon_phrase_matches(statuses: DataFrame) -> DataFrame:
    """Distinct ids whose text holds a lexicon entry as whole words, with the entries found."""
    padded = statuses.where(F.col("id").isNotNull()).select("id", padded_words("text").alias("p"))
    found = padded.select("id", F.explode(lexicon_phrases_in("p")).alias("term"))
    return found.groupBy("id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def lexicon_term_daily(statuses: DataFrame) -> DataFrame:
    """Distinct statuses per UTC day mentioning each lexicon entry as whole words."""
    timed = with_event_time(statuses).where(F.col("ts").isNotNull())
    padded = timed.select("id", utc_day("ts").alias("day"), padded_words("text").alias("p"))
    found = padded.select("id", "day", F.explode(lexicon_phrases_in("p")).alias("term"))
    return found.groupBy("day", "term").agg(F.count_distinct("id").alias("statuses"))


_PHRASES_SQL = f"""
p AS (SELECT id, ts, ' ' || regexp_replace(lower(text), '[^\\p{{L}}\\p{{M}}\\p{{N}}_]+', ' ', 'g') || ' ' AS w
      FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s WHERE id IS NOT NULL AND text IS NOT NULL),
t AS (SELECT unnest({_LEXICON_SQL}) AS term),
m AS (SELECT DISTINCT p.id, p.ts, t.term FROM p JOIN t ON contains(p.w, ' ' || t.term || ' '))
"""
LEXICON_PHRASE_MATCHES_SQL = "WITH " + _PHRASES_SQL + """
SELECT id, list_sort(list(DISTINCT term)) AS terms FROM m GROUP BY id
"""
LEXICON_TERM_DAILY_SQL = "WITH " + _PHRASES_SQL + """
SELECT CAST(ts AS DATE) AS day, term, count(DISTINCT id) AS statuses FROM m WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def run_lexicon_phrase_matches(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon_phrase_matches(_statuses(spark, folder))


def run_lexicon_term_daily(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon_term_daily(_statuses(spark, folder))


def lexicon_rule_coverage(statuses: DataFrame, terms: tuple[str, ...] = LEXICON) -> DataFrame:
    """Distinct statuses per lexicon entry by the token rule and by whole words, and what the first misses.

    Every entry has a row, also one that no status holds. An id that matches by
    token in one of its rows is not missed.
    """
    texts = statuses.where("id IS NOT NULL").select("id", tokens(F.lower("text")).alias("tokens"), padded_words("text").alias("words"))
    entries = [F.struct(F.lit(t).alias("term"), F.array_contains("tokens", t).alias("token"), F.contains("words", F.lit(f" {t} ")).alias("word")) for t in terms]
    found = texts.select("id", F.explode(F.array(*entries)).alias("e")).select("id", "e.*").where("token OR word")
    per_id = found.groupBy("term", "id").agg(F.max("token").alias("token"))
    counts = per_id.groupBy("term").agg(F.count_if("token").alias("token_statuses"), F.count(F.lit(1)).alias("word_statuses"))
    every = statuses.sparkSession.createDataFrame([(t,) for t in terms], "term string").join(counts, "term", "left")
    every = every.select("term", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("token_statuses", "word_statuses")])
    return every.withColumn("missed", F.col("word_statuses") - F.col("token_statuses"))


LEXICON_RULE_COVERAGE_SQL = "WITH " + _PHRASES_SQL + f""",
k AS (SELECT DISTINCT id, term FROM (SELECT id, unnest(string_split(lower(text), ' ')) AS term FROM statuses WHERE id IS NOT NULL) x
      WHERE list_contains({_LEXICON_SQL}, term))
SELECT t.term, count(DISTINCT k.id) AS token_statuses, count(DISTINCT m.id) AS word_statuses,
       count(DISTINCT m.id) FILTER (WHERE k.id IS NULL) AS missed
FROM t LEFT JOIN m ON m.term = t.term LEFT JOIN k ON k.term = t.term AND k.id = m.id GROUP BY t.term
"""


def run_lexicon_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon_rule_coverage(_statuses(spark, folder))


# ---------------------------------------------------------------- hashtags

def hashtag_counts(statuses: DataFrame) -> DataFrame:
    """Every hashtag occurrence counted, repeats and replays included."""
    tags = statuses.select(F.explode(hashtags("text")).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


HASHTAG_COUNTS_SQL = """
SELECT t AS hashtag, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS t FROM statuses WHERE text IS NOT NULL) x
WHERE starts_with(t, '#') GROUP BY t
"""


def run_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_counts(_statuses(spark, folder))


def hashtag_first_seen(statuses: DataFrame) -> DataFrame:
    """First use of each hashtag (time, smallest status id at that time, its author) and its spread."""
    timed = with_event_time(statuses).where(F.col("ts").isNotNull())
    tags = timed.select("ts", "id", F.col("user.id").alias("user_id"), F.explode(hashtags("text")).alias("hashtag"))
    agg = tags.groupBy("hashtag").agg(
        F.min(F.struct("ts", "id", "user_id")).alias("first"),
        F.count_distinct("id").alias("statuses"),
        F.count_distinct("user_id").alias("users"),
    )
    return agg.select(
        "hashtag",
        F.col("first.ts").alias("first_at"),
        F.col("first.id").alias("first_id"),
        F.col("first.user_id").alias("first_user_id"),
        "statuses",
        "users",
    )


HASHTAG_FIRST_SEEN_SQL = f"""
WITH t AS (
  SELECT ts, id, "user".id AS user_id, unnest(string_split(text, ' ')) AS tok
  FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s WHERE ts IS NOT NULL AND text IS NOT NULL),
h AS (SELECT * FROM t WHERE starts_with(tok, '#'))
SELECT tok AS hashtag, min(ts) AS first_at,
       arg_min({{'i': id, 'u': user_id}}, (ts, id)).i AS first_id, arg_min({{'i': id, 'u': user_id}}, (ts, id)).u AS first_user_id,
       count(DISTINCT id) AS statuses, count(DISTINCT user_id) AS users
FROM h GROUP BY tok
"""


def run_hashtag_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_first_seen(_statuses(spark, folder))


def hashtag_cooccurrence(statuses: DataFrame) -> DataFrame:
    """Pairs of different hashtags used in the same status, counted over distinct ids.

    Each status's hashtag set is bounded by its text, so the pairs of a set
    are the output itself rather than a cross product of a group.
    """
    tags = statuses.where(F.col("id").isNotNull()).select("id", F.explode(hashtags("text")).alias("t"))
    sets = tags.groupBy("id").agg(F.array_sort(F.collect_set("t")).alias("tags"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "tags",
                    lambda a, i: F.transform(
                        F.slice("tags", i + 2, F.size("tags")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("statuses")
    )


HASHTAG_COOCCURRENCE_SQL = """
WITH t AS (SELECT DISTINCT id, tok FROM (SELECT id, unnest(string_split(text, ' ')) AS tok
           FROM statuses WHERE id IS NOT NULL AND text IS NOT NULL) x WHERE starts_with(tok, '#'))
SELECT a.tok AS tag_a, b.tok AS tag_b, count(*) AS statuses
FROM t a JOIN t b ON a.id = b.id AND a.tok < b.tok GROUP BY 1, 2
"""


def run_hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_cooccurrence(_statuses(spark, folder))


def emerging_hashtags(statuses: DataFrame, min_count: int = 20, ratio: float = 3.0) -> DataFrame:
    """Hours where a hashtag's count reaches ``min_count`` and ``ratio`` times its previous-day mean.

    Counts are reduced to one row per (hashtag, hour) before the range
    window, so even the hottest hashtag has only one row per hour there.
    """
    occ = hashtag_occurrences(statuses, parse_offset_time("created_at"))
    hourly = occ.groupBy("hashtag", utc_hour_start("ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("count"))
    epoch = F.unix_seconds("hour_start")
    prior = Window.partitionBy("hashtag").orderBy(epoch).rangeBetween(-24 * 3600, -3600)
    with_base = hourly.withColumn("baseline", F.coalesce(F.sum("count").over(prior), F.lit(0)) / F.lit(24.0))
    return with_base.where((F.col("count") >= min_count) & (F.col("count") >= F.lit(ratio) * F.col("baseline"))).select(
        "hour_start", "hashtag", "count", "baseline"
    )


EMERGING_HASHTAGS_SQL = f"""
WITH h AS (
  SELECT date_trunc('hour', ts) AS hour_start, tok AS hashtag, count(*) AS count
  FROM (SELECT ts, unnest(string_split(text, ' ')) AS tok
        FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s WHERE ts IS NOT NULL AND text IS NOT NULL) x
  WHERE starts_with(tok, '#') GROUP BY 1, 2),
b AS (
  SELECT h.hour_start, h.hashtag, h.count,
         coalesce((SELECT sum(p.count) FROM h p WHERE p.hashtag = h.hashtag
                   AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR AND p.hour_start < h.hour_start), 0) / 24.0 AS baseline
  FROM h)
SELECT hour_start, hashtag, count, baseline FROM b WHERE count >= 20 AND count >= 3 * baseline
"""


def run_emerging_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return emerging_hashtags(_statuses(spark, folder))


def window_hashtag_counts(statuses: DataFrame, length_seconds: int = 300, slide_seconds: int = 1) -> DataFrame:
    return window_counts(hashtag_occurrences(statuses, parse_offset_time("created_at")), length_seconds, slide_seconds)


def run_window_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return window_hashtag_counts(_statuses(spark, folder))


def run_window_top_hashtags_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten hashtags per one-day window sliding by six hours."""
    return rank_in_window(window_hashtag_counts(_statuses(spark, folder), 86400, 21600))


def run_trending_hashtags_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten hashtags per five-minute window sliding by one second, by event time."""
    return rank_in_window(window_hashtag_counts(_statuses(spark, folder)))


def run_trending_hashtags_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten hashtags per five-minute window sliding by one second, by arrival time."""
    occ = hashtag_occurrences(_statuses(spark, folder), F.col("received_at"))
    return rank_in_window(window_counts(occ))


WINDOW_TOP_HASHTAGS_BATCH_SQL = f"""
WITH o AS (
  SELECT ts, tok AS hashtag FROM (SELECT ts, unnest(string_split(text, ' ')) AS tok
    FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s WHERE ts IS NOT NULL AND text IS NOT NULL) x
  WHERE starts_with(tok, '#')),
w AS (
  SELECT to_timestamp((floor(epoch(ts) / 21600) - k) * 21600) AS window_start, hashtag
  FROM o, range(0, 4) r(k)),
c AS (SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, hashtag, count(*) AS count FROM w GROUP BY 1, 3)
SELECT * FROM (SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, hashtag, count,
  CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS INTEGER) AS rank FROM c) r
WHERE rank <= 10
"""


_WINDOWS_SQL = """
WITH o AS (
  SELECT {time} AS ts, tok AS hashtag FROM (SELECT *, unnest(string_split(text, ' ')) AS tok FROM
    (SELECT *, {event} AS ts0 FROM statuses) s WHERE text IS NOT NULL) x
  WHERE starts_with(tok, '#') AND {time} IS NOT NULL),
w AS (SELECT CAST(epoch(ts) AS BIGINT) - k AS s, hashtag FROM o, range(0, 300) r(k)),
c AS (SELECT s, hashtag, count(*) AS count FROM w GROUP BY ALL)
"""
_COUNTS_SELECT = """
SELECT timezone('UTC', to_timestamp(s)) AS window_start, timezone('UTC', to_timestamp(s + 300)) AS window_end,
       hashtag, count {rank} FROM c
"""
WINDOW_HASHTAG_COUNTS_SQL = _WINDOWS_SQL.format(time="ts0", event=EVENT_TS_SQL) + _COUNTS_SELECT.format(rank="")
TRENDING_HASHTAGS_SQL = (
    _WINDOWS_SQL.format(time="ts0", event=EVENT_TS_SQL)
    + "SELECT * FROM ("
    + _COUNTS_SELECT.format(rank=", CAST(row_number() OVER (PARTITION BY s ORDER BY count DESC, hashtag) AS INTEGER) AS rank")
    + ") r WHERE rank <= 10"
)
TRENDING_HASHTAGS_ARRIVAL_SQL = (
    _WINDOWS_SQL.format(time="date_trunc('second', timezone('UTC', received_at))", event="NULL")
    + "SELECT * FROM ("
    + _COUNTS_SELECT.format(rank=", CAST(row_number() OVER (PARTITION BY s ORDER BY count DESC, hashtag) AS INTEGER) AS rank")
    + ") r WHERE rank <= 10"
)


# -------------------------------------------------------------- cascades

def retweet_cascades(statuses: DataFrame) -> DataFrame:
    """Per retweeted status: distinct retweets, distinct retweeting users, first and last event time."""
    rts = with_event_time(statuses).where(F.col("retweeted_status").isNotNull() & F.col("id").isNotNull())
    return rts.groupBy(F.col("retweeted_status.id").alias("original_id")).agg(
        F.count_distinct("id").alias("retweets"),
        F.count_distinct("user.id").alias("users"),
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
    )


RETWEET_CASCADES_SQL = f"""
SELECT retweeted_status.id AS original_id, count(DISTINCT id) AS retweets, count(DISTINCT "user".id) AS users,
       min(ts) AS first_at, max(ts) AS last_at
FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM statuses) s
WHERE retweeted_status IS NOT NULL AND id IS NOT NULL GROUP BY 1
"""


def run_retweet_cascades(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_cascades(_statuses(spark, folder))


# ---------------------------------------------------------- approximations

def approx_distinct_authors_per_hour(statuses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per UTC hour (relative s.d. ``rsd``)."""
    timed = with_event_time(statuses).where(F.col("ts").isNotNull() & F.col("user").isNotNull())
    return timed.groupBy(utc_hour_start("ts").alias("hour_start")).agg(
        F.approx_count_distinct("user.id", rsd).alias("authors")
    )


def approx_distinct_handles_per_day(statuses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct mentioned handles per UTC day, resolved or not."""
    timed = with_event_time(statuses).where(F.col("ts").isNotNull())
    handles = timed.select(utc_day("ts").alias("day"), F.explode(mention_handles("text")).alias("handle"))
    return handles.groupBy("day").agg(F.approx_count_distinct("handle", rsd).alias("handles"))


def approx_top_hashtags(statuses: DataFrame, support: float = 0.001) -> DataFrame:
    """Hashtags holding about ``support`` of all occurrences or more, with estimated counts.

    One frequent-items sketch per task, merged at the end: memory does not grow
    with the number of distinct hashtags. The sketch is sized so that counts
    are within a tenth of the support, and hashtags from that much below the
    threshold on are reported.
    """
    found = statuses.select(F.explode(hashtags("text")).alias("hashtag"))
    most = int(1 / (0.9 * support)) + 1
    tracked = 1 << int(4 * 10 / support).bit_length()
    sketch = F.expr(f"approx_top_k(hashtag, {most}, {tracked})")
    top = found.agg(sketch.alias("top"), F.count("hashtag").alias("total")).select("total", F.inline("top"))
    return top.where(F.col("count") >= F.col("total") * (0.9 * support)).select(F.col("item").alias("hashtag"), F.col("count").alias("est_count"))


def run_approx_distinct_authors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_authors_per_hour(_statuses(spark, folder))


def run_approx_distinct_handles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_handles_per_day(_statuses(spark, folder))


def run_approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_hashtags(_statuses(spark, folder))


# ----------------------------------------------------- collected from stream

def run_collected_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship author report over the posts and authors the collector keeps."""
    kept = entities.matching(_statuses(spark, folder))
    return top_authors(entities.flatten_tweets(kept), entities.flatten_users(kept))


COLLECTED_TOP_AUTHORS_SQL = f"""
WITH m AS (SELECT * FROM statuses WHERE {_MATCH_SQL}),
u AS (SELECT DISTINCT "user".id AS id, "user".screen_name AS screen_name FROM m WHERE "user" IS NOT NULL)
SELECT u.screen_name, count(*) AS qty FROM u JOIN m ON m."user".id = u.id
GROUP BY 1 ORDER BY qty DESC, screen_name ASC NULLS LAST LIMIT 10
"""


# ------------------------------------------------------------ reply threads

def run_reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Root, size and depth of every reply thread with at least one reply."""
    shared_dir(spark)
    return reply_threads(_statuses(spark, folder))


REPLY_THREADS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT id FROM statuses WHERE id IS NOT NULL),
par AS (SELECT id AS v, max(in_reply_to_status_id) AS p FROM statuses WHERE id IS NOT NULL GROUP BY id),
links AS (SELECT v, p FROM par WHERE p > 0 AND p IN (SELECT id FROM ids)),
walk(v, a, d) AS (
  SELECT id, id, 0 FROM ids
  UNION ALL
  SELECT w.v, l.p, w.d + 1 FROM walk w JOIN links l ON l.v = w.a WHERE w.d < 100000)
SELECT root_id, count(*) AS size, CAST(max(d) AS INTEGER) AS depth
FROM (SELECT v, arg_max(a, d) AS root_id, max(d) AS d FROM walk GROUP BY v) r
GROUP BY root_id HAVING count(*) > 1
"""
