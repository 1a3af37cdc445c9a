"""Reading the collector's exports, and the original programs end to end.

The ``run_*`` functions read the tables of raw lines; the ``*_job``
functions take folders of exported text files, as the original reports and
graph program did, and store their full tables before printing the top rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import graph as G
from vigia.plans import graph as graph_plans
from vigia.plans import reports
from vigia.schemas import PLACE_SCHEMA, TWEET_SCHEMA, USER_SCHEMA
from vigia.session import run_dir, shared_dir
from vigia.sources.archive import archive_lines, archive_summary
from vigia.sources.delimited import read_delimited, write_delimited
from vigia.sources.lines import lenient_scan, read_export_lines, strict_parse
from vigia.sources.store import store_report
from vigia.sources.tables import read_table


def _strict_sql(table: str, schema) -> tuple[str, str]:
    """(accepted rows, rejected lines) of the strict rules, as DuckDB SQL over ``table``."""
    n = len(schema.fields)
    values, checks = [], []
    for i, f in enumerate(schema.fields, start=1):
        raw = f"f[{i}]"
        if f.dataType.simpleString() == "string":
            values.append(f"{raw} AS {f.name}")
            continue
        trimmed = f"regexp_replace({raw}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
        if f.dataType.simpleString() == "boolean":
            values.append(f"CASE WHEN {trimmed} = '' THEN false ELSE lower({trimmed}) = 'true' END AS {f.name}")
            checks.append(f"({trimmed} = '' OR lower({trimmed}) IN ('true', 'false'))")
        else:
            sql_type = "BIGINT" if f.dataType.simpleString() == "bigint" else "INTEGER"
            cast = f"TRY_CAST({trimmed} AS {sql_type})"
            values.append(f"CASE WHEN {trimmed} = '' THEN 0 ELSE {cast} END::{sql_type} AS {f.name}")
            checks.append(f"({trimmed} = '' OR (regexp_full_match({trimmed}, '[+-]?[0-9]+') AND {cast} IS NOT NULL))")
    split = f"""(SELECT path, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM {table})"""
    reason = f"CASE WHEN len(f) < {n} THEN 'short' WHEN NOT ({' AND '.join(checks)}) THEN 'bad_value' END"
    accepted = f"SELECT {', '.join(values)} FROM {split} s WHERE ({reason}) IS NULL"
    rejected = f"SELECT path, line, reason FROM (SELECT path, line, {reason} AS reason FROM {split} s) r WHERE reason IS NOT NULL"
    return accepted, rejected


INGEST_TWEETS_STRICT_SQL, TWEET_LINE_REJECTS_SQL = _strict_sql("tweet_lines", TWEET_SCHEMA)
INGEST_USERS_STRICT_SQL, USER_LINE_REJECTS_SQL = _strict_sql("user_lines", USER_SCHEMA)
DELIMITED_ROUNDTRIP_SQL = "SELECT * FROM tweets"
PLACES_CSV_ROUNDTRIP_SQL = "SELECT * FROM places"


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name).select("path", "line")


def run_scan_tweets_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return lenient_scan(_lines(spark, folder, "tweet_lines"), TWEET_SCHEMA)


def run_scan_users_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return lenient_scan(_lines(spark, folder, "user_lines"), USER_SCHEMA)


def ingest_to_tables(lines: DataFrame, schema, out: str) -> tuple[DataFrame, DataFrame]:
    """Strictly parse ``lines`` once and store them, divided into accepted rows and rejects."""
    parsed = strict_parse(lines, schema).withColumn("accepted", F.col("reason").isNull())
    # Only a rejected line keeps its text.
    parsed = parsed.withColumns({c: F.when(~F.col("accepted"), F.col(c)) for c in lines.columns})
    parsed.write.partitionBy("accepted").parquet(out)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(out)
    return stored.where("accepted").select(*schema.names), stored.where("NOT accepted").select(*lines.columns, "reason")


def run_ingest_tweets_strict(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_to_tables(_lines(spark, folder, "tweet_lines"), TWEET_SCHEMA, run_dir(spark, "ingest_tweets"))[0]


def run_tweet_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_to_tables(_lines(spark, folder, "tweet_lines"), TWEET_SCHEMA, run_dir(spark, "ingest_tweets"))[1]


def run_ingest_users_strict(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_to_tables(_lines(spark, folder, "user_lines"), USER_SCHEMA, run_dir(spark, "ingest_users"))[0]


def run_user_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_to_tables(_lines(spark, folder, "user_lines"), USER_SCHEMA, run_dir(spark, "ingest_users"))[1]


DAILY_EXPORT_ARCHIVE_SQL = f"""
WITH b AS (SELECT *, TRY_CAST(nullif(regexp_extract(path, '(^|/)[^/]+-([0-9]+)/[^/]+$', 2), '') AS BIGINT) AS ms FROM tweet_lines),
r AS (SELECT path, count(*) AS rejected FROM ({TWEET_LINE_REJECTS_SQL}) x GROUP BY path),
p AS (SELECT path, any_value(ms) AS ms, count(*) AS lines FROM b GROUP BY path)
SELECT CAST(epoch_ms(ms) AS DATE) AS day, count(DISTINCT ms) AS batches, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(lines) - coalesce(sum(rejected), 0) AS BIGINT) AS accepted, CAST(coalesce(sum(rejected), 0) AS BIGINT) AS rejected
FROM p LEFT JOIN r ON r.path = p.path GROUP BY 1
"""


def run_daily_export_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the exported posts by day and account for every line."""
    archive = run_dir(spark, "archive")
    archive_lines(_lines(spark, folder, "tweet_lines"), archive)
    return archive_summary(spark, archive)


def run_delimited_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the posts as comma-separated text and read them back with the posts schema."""
    out = run_dir(spark, "delimited_roundtrip")
    write_delimited(read_table(spark, folder, "tweets"), out)
    return read_delimited(spark, out, TWEET_SCHEMA)


def run_places_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the place log as fully quoted lines and scan it back as seven strings."""
    out = run_dir(spark, "places_roundtrip")
    write_delimited(read_table(spark, folder, "places"), out, quote_all=True)
    return read_delimited(spark, out, PLACE_SCHEMA)


# ------------------------------------------------------ the programs end to end

def hourly_report_job(spark: SparkSession, tweet_export: str, k: int = 10) -> DataFrame:
    """Scan exported post files, store the full hourly table, return the ``k`` busiest hours."""
    tweets = lenient_scan(read_export_lines(spark, tweet_export), TWEET_SCHEMA)
    stored = store_report(reports.hourly_volume(tweets), run_dir(spark, "hourly_report"))
    return reports.top_k(stored, k, *_by("cnt", "hour"))


def authors_report_job(spark: SparkSession, tweet_export: str, user_export: str, k: int = 10) -> DataFrame:
    """Scan exported files, store every distinct author identity, return the first ``k``."""
    tweets = lenient_scan(read_export_lines(spark, tweet_export), TWEET_SCHEMA)
    users = lenient_scan(read_export_lines(spark, user_export), USER_SCHEMA)
    stored = store_report(reports.tweeting_authors(tweets, users), run_dir(spark, "authors_report"))
    return reports.first_authors_of(stored, k)


def author_volume_job(spark: SparkSession, tweet_export: str, user_export: str, k: int = 10) -> DataFrame:
    """Scan exported files, store posts per screen name, return the ``k`` largest."""
    tweets = lenient_scan(read_export_lines(spark, tweet_export), TWEET_SCHEMA)
    users = lenient_scan(read_export_lines(spark, user_export), USER_SCHEMA)
    stored = store_report(reports.author_volume(tweets, users), run_dir(spark, "author_volume_report"))
    return reports.top_k(stored, k, *_by("qty", "screen_name"))


def expressions_report_job(spark: SparkSession, tweet_export: str, k: int = 10) -> DataFrame:
    """Scan exported post files, store the common expressions, return the ``k`` most used."""
    tweets = lenient_scan(read_export_lines(spark, tweet_export), TWEET_SCHEMA)
    stored = store_report(reports.common_expressions(tweets), run_dir(spark, "expressions_report"))
    return reports.top_k(stored, k, *_by("count", "ngram"))


def influence_graph_job(spark: SparkSession, tweet_export: str, user_export: str, k: int = 10) -> DataFrame:
    """Strictly parse both exports (keeping rejects), build the mention graph, return both rankings as lines."""
    out = run_dir(spark, "influence_graph")
    shared_dir(spark)
    users, _ = ingest_to_tables(read_export_lines(spark, user_export), USER_SCHEMA, f"{out}/users")
    tweets, _ = ingest_to_tables(read_export_lines(spark, tweet_export), TWEET_SCHEMA, f"{out}/tweets")
    edges = G.mention_edges(tweets, G.handle_index(users), with_text=False).checkpoint()
    return graph_plans.degree_lines(
        graph_plans.top_influencers(edges, users, k), graph_plans.top_influenced(edges, users, k)
    )


def _by(count_col: str, key_col: str):
    return F.desc(count_col), F.asc_nulls_last(key_col)
