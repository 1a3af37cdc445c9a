"""Reports over collected posts and their author log.

These are the four original reports (busiest hours, tweeting authors, volume
per author, common expressions) and the full tables behind them. Each report
is a function from DataFrames to a DataFrame; the ``run_*`` functions read the
tables from a folder, and those whose result is a stored table write it in
full under the shared folder before returning it.

Scale notes. Volume per author counts posts by ``user_id`` before joining the
distinct (id, screen_name) pairs, so the join sees one row per author rather
than one per post, and the partial aggregation absorbs a hot author. Document
frequency counts distinct (term, post) pairs; the first shuffle is keyed by
both, so a hot term spreads over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.text import ASCII_WORD, UNICODE_WORD, word_list, word_ngrams
from vigia.functions.time import written_hour
from vigia.session import run_dir
from vigia.sources.store import store_report
from vigia.sources.tables import read_table


def top_k(df: DataFrame, k: int | None, *order) -> DataFrame:
    """The first ``k`` rows in the given total order; all rows, ordered, when k is None."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


# ---------------------------------------------------------------- hourly volume

def hourly_volume(tweets: DataFrame) -> DataFrame:
    """Posts per hour of the day as written, all dates pooled.

    The unmatched hours form one null group whose count is 0, because the
    count skips null hours.
    """
    hours = tweets.select(written_hour("created_at").alias("hour"))
    return hours.groupBy("hour").agg(F.count("hour").alias("cnt"))


def busiest_hours(tweets: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` hours with the most posts, ties by hour ascending, null last."""
    return top_k(hourly_volume(tweets), k, F.desc("cnt"), F.asc_nulls_last("hour"))


HOURLY_VOLUME_SQL = r"""
SELECT hour, count(hour) AS cnt
FROM (SELECT TRY_CAST(regexp_extract(created_at,
        '(\S{3}) (\S{3}) (\S{2}) (\S{2}):(\S{2}):(\S{2}) (\S{5})', 4) AS INTEGER) AS hour
      FROM tweets)
GROUP BY hour
"""

BUSIEST_HOURS_SQL = f"""
SELECT hour, cnt FROM ({HOURLY_VOLUME_SQL}) v
ORDER BY cnt DESC, hour ASC NULLS LAST LIMIT 10
"""


def run_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return store_report(hourly_volume(read_table(spark, folder, "tweets")), run_dir(spark, "hourly_volume"))


def run_busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_hours(read_table(spark, folder, "tweets"))


# ------------------------------------------------------------- tweeting authors

def tweeting_authors(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (id, name, screen_name) of logged users who wrote at least one post."""
    authors = tweets.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    identities = users.select("id", "name", "screen_name").distinct()
    return identities.join(authors, "id", "left_semi")


def first_authors_of(identities: DataFrame, k: int | None = 10) -> DataFrame:
    """The first ``k`` identities ordered by id, name, screen_name, nulls last."""
    return top_k(identities, k, F.asc_nulls_last("id"), F.asc_nulls_last("name"), F.asc_nulls_last("screen_name"))


def first_authors(tweets: DataFrame, users: DataFrame, k: int | None = 10) -> DataFrame:
    """The first ``k`` author identities ordered by id, name, screen_name, nulls last."""
    return first_authors_of(tweeting_authors(tweets, users), k)


TWEETING_AUTHORS_SQL = """
SELECT DISTINCT id, name, screen_name FROM users
WHERE id IN (SELECT user_id FROM tweets WHERE user_id IS NOT NULL)
"""

FIRST_AUTHORS_SQL = f"""
SELECT * FROM ({TWEETING_AUTHORS_SQL}) a
ORDER BY id ASC NULLS LAST, name ASC NULLS LAST, screen_name ASC NULLS LAST LIMIT 10
"""


def run_tweeting_authors(spark: SparkSession, folder: str) -> DataFrame:
    result = tweeting_authors(read_table(spark, folder, "tweets"), read_table(spark, folder, "users"))
    return store_report(result, run_dir(spark, "tweeting_authors"))


def run_first_authors(spark: SparkSession, folder: str) -> DataFrame:
    return first_authors(read_table(spark, folder, "tweets"), read_table(spark, folder, "users"))


# ---------------------------------------------------------------- author volume

def author_volume(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Posts per screen name, crediting every name an author id was logged under.

    A renamed id counts fully under each name; ids sharing one name add up.
    """
    per_author = tweets.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    names = users.where(F.col("id").isNotNull()).select("id", "screen_name").distinct()
    joined = names.join(per_author, names["id"] == per_author["user_id"])
    return joined.groupBy("screen_name").agg(F.sum("n").alias("qty"))


def top_authors(tweets: DataFrame, users: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` screen names with the most posts, ties by name ascending, null last."""
    return top_k(author_volume(tweets, users), k, F.desc("qty"), F.asc_nulls_last("screen_name"))


AUTHOR_VOLUME_SQL = """
SELECT u.screen_name, count(*) AS qty
FROM (SELECT DISTINCT id, screen_name FROM users) u
JOIN tweets t ON t.user_id = u.id
GROUP BY u.screen_name
"""

TOP_AUTHORS_SQL = f"""
SELECT * FROM ({AUTHOR_VOLUME_SQL}) v ORDER BY qty DESC, screen_name ASC NULLS LAST LIMIT 10
"""


def run_author_volume(spark: SparkSession, folder: str) -> DataFrame:
    result = author_volume(read_table(spark, folder, "tweets"), read_table(spark, folder, "users"))
    return store_report(result, run_dir(spark, "author_volume"))


def run_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    return top_authors(read_table(spark, folder, "tweets"), read_table(spark, folder, "users"))


# ----------------------------------------------------------- common expressions

def term_document_frequency(tweets: DataFrame, longer_than: int = 0, most_words: int = 2, word: str = ASCII_WORD) -> DataFrame:
    """Distinct non-null post ids containing each run of one to ``most_words`` words.

    ``word`` is the pattern of a word; ``UNICODE_WORD`` keeps accented words whole.
    """
    texts = tweets.where(F.col("id").isNotNull() & F.col("text").isNotNull()).select("id", "text")
    words = texts.select("id", word_list("text", word).alias("w"))
    terms = words.select("id", F.explode(word_ngrams("w", longer_than, most_words)).alias("ngram"))
    return terms.groupBy("ngram").agg(F.count_distinct("id").alias("docs"))


def common_expressions(
    tweets: DataFrame, longer_than: int = 6, more_than: int = 20, most_words: int = 2, word: str = ASCII_WORD
) -> DataFrame:
    """Terms longer than ``longer_than`` characters used by more than ``more_than`` posts."""
    freq = term_document_frequency(tweets, longer_than, most_words, word)
    return freq.where(F.col("docs") > more_than).select("ngram", F.col("docs").alias("count"))


def top_common_expressions(tweets: DataFrame, k: int | None = 10, longer_than: int = 6, more_than: int = 20) -> DataFrame:
    return top_k(common_expressions(tweets, longer_than, more_than), k, F.desc("count"), F.asc("ngram"))


_TERMS_SQL = """
WITH w AS (
  SELECT id, regexp_extract_all(lower(text), '[A-Za-z0-9_]+') AS ws
  FROM tweets WHERE id IS NOT NULL AND text IS NOT NULL),
t AS (
  SELECT id, unnest(list_concat(ws, list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1]))) AS ngram
  FROM w)
"""

TERM_DOCUMENT_FREQUENCY_SQL = _TERMS_SQL + """
SELECT ngram, count(DISTINCT id) AS docs FROM t GROUP BY ngram
"""

COMMON_EXPRESSIONS_SQL = _TERMS_SQL + """
SELECT ngram, count(DISTINCT id) AS count FROM t
WHERE length(ngram) > 6 GROUP BY ngram HAVING count(DISTINCT id) > 20
"""

TOP_COMMON_EXPRESSIONS_SQL = f"""
SELECT * FROM ({COMMON_EXPRESSIONS_SQL}) c ORDER BY count DESC, ngram ASC LIMIT 10
"""


def run_term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return term_document_frequency(read_table(spark, folder, "tweets"))


def run_common_expressions(spark: SparkSession, folder: str) -> DataFrame:
    result = common_expressions(read_table(spark, folder, "tweets"))
    return store_report(result, run_dir(spark, "common_expressions"))


def run_top_common_expressions(spark: SparkSession, folder: str) -> DataFrame:
    return top_common_expressions(read_table(spark, folder, "tweets"))


ACCENTED_EXPRESSIONS_SQL = """
WITH w AS (SELECT id, regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}_]+') AS ws FROM tweets WHERE id IS NOT NULL AND text IS NOT NULL),
t AS (SELECT id, unnest(list_concat(ws, list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1]),
                                    list_transform(range(1, len(ws) - 1), lambda i: ws[i] || ' ' || ws[i + 1] || ' ' || ws[i + 2]))) AS ngram FROM w)
SELECT ngram, count(DISTINCT id) AS count FROM t WHERE length(ngram) > 6 GROUP BY ngram HAVING count(DISTINCT id) > 20
"""


def run_accented_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Common expressions of up to three words, accented words whole."""
    return common_expressions(read_table(spark, folder, "tweets"), most_words=3, word=UNICODE_WORD)
