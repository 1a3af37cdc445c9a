"""The four original reports and the full tables behind them, against DuckDB."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.conftest import assert_same
from vigia.functions.text import UNICODE_WORD
from vigia.functions.time import parse_offset_time, post_time_text
from vigia.plans import reports as R
from vigia.schemas import TWEET_SCHEMA, USER_SCHEMA


def test_hourly_volume(spark, folder, duck):
    assert_same(R.run_hourly_volume(spark, folder), duck, R.HOURLY_VOLUME_SQL)


def test_busiest_hours_order(spark, folder, duck):
    got = [tuple(r) for r in R.run_busiest_hours(spark, folder).collect()]
    want = duck.sql(R.BUSIEST_HOURS_SQL).fetchall()
    assert got == [tuple(r) for r in want]


def test_author_reports(spark, folder, duck):
    assert_same(R.run_author_volume(spark, folder), duck, R.AUTHOR_VOLUME_SQL)
    assert_same(R.run_tweeting_authors(spark, folder), duck, R.TWEETING_AUTHORS_SQL)
    got = [tuple(r) for r in R.run_top_authors(spark, folder).collect()]
    assert got == [tuple(r) for r in duck.sql(R.TOP_AUTHORS_SQL).fetchall()]
    got = [tuple(r) for r in R.run_first_authors(spark, folder).collect()]
    assert got == [tuple(r) for r in duck.sql(R.FIRST_AUTHORS_SQL).fetchall()]


def test_expressions(spark, folder, duck):
    assert_same(R.run_term_document_frequency(spark, folder), duck, R.TERM_DOCUMENT_FREQUENCY_SQL)
    assert_same(R.run_common_expressions(spark, folder), duck, R.COMMON_EXPRESSIONS_SQL)
    got = [tuple(r) for r in R.run_top_common_expressions(spark, folder).collect()]
    assert got == [tuple(r) for r in duck.sql(R.TOP_COMMON_EXPRESSIONS_SQL).fetchall()]


def _tweet(id, user_id, time, text):
    values = {f.name: None for f in TWEET_SCHEMA.fields}
    values.update(id=id, user_id=user_id, text=text, created_at=f"Wed Mar 08 {time} 2017")
    return Row(**values)


def hand_tables(spark):
    users = [(1, "Ana", "Ana"), (1, "Ana", "Ana"), (2, "Bia", "bia"), (2, "Bia", "bia_new"), (3, "Caio", "caio"), (4, "Duda", "duda")]
    user_rows = []
    for id, name, screen in users:
        values = {f.name: None for f in USER_SCHEMA.fields}
        values.update(id=id, name=name, screen_name=screen, statuses_count=1)
        user_rows.append(Row(**values))
    tweets = [
        _tweet(10, 1, "14:05:09 +0000", "RT @bia: Assédio nunca mais #8M"),
        _tweet(11, 1, "14:07:00 +0000", "@BIA @bia_new @ghost violência doméstica #8M #8m"),
        _tweet(12, 2, "14:11:00 +0000", "@bia @caio! estupro! nunca mais #"),
        _tweet(13, 9, "15:00:00 +0000", "@ana estupro nunca mais #8M #8M"),
        _tweet(13, 9, "15:00:00 +0000", "@ana estupro nunca mais #8M #8M"),
        _tweet(14, 3, "15:00:00 BRT", "oi"),
    ]
    return spark.createDataFrame(tweets, TWEET_SCHEMA), spark.createDataFrame(user_rows, USER_SCHEMA)


def test_hand_fixture(spark):
    tweets, users = hand_tables(spark)
    assert sorted(map(tuple, R.hourly_volume(tweets).collect()), key=repr) == sorted([(14, 3), (15, 2), (None, 0)], key=repr)
    assert sorted(map(tuple, R.author_volume(tweets, users).collect())) == [("Ana", 2), ("bia", 1), ("bia_new", 1), ("caio", 1)]
    assert sorted(map(tuple, R.tweeting_authors(tweets, users).collect())) == [
        (1, "Ana", "Ana"), (2, "Bia", "bia"), (2, "Bia", "bia_new"), (3, "Caio", "caio")]
    got = {tuple(r) for r in R.common_expressions(tweets, longer_than=6, more_than=1).collect()}
    assert got == {("nunca mais", 3), ("estupro", 2), ("estupro nunca", 2), ("mais 8m", 2)}


def test_expressions_of_three_accented_words(spark):
    posts = spark.createDataFrame([(1, "Não é não, não"), (2, "é não não")], "id bigint, text string")
    got = {r["ngram"]: r["docs"] for r in R.term_document_frequency(posts, most_words=3, word=UNICODE_WORD).collect()}
    assert got == {"não": 2, "é": 2, "não é": 1, "é não": 2, "não não": 2, "não é não": 1, "é não não": 2}


def test_written_post_times_read_back(spark):
    times = spark.range(5).select(F.timestamp_seconds(F.lit(1772719509) + F.col("id") * 7_654_321).alias("ts"))
    written = times.select("ts", post_time_text("ts").alias("text"))
    assert written.where(~parse_offset_time("text").eqNullSafe(F.col("ts"))).count() == 0
    assert written.orderBy("ts").first()["text"] == "Thu Mar 05 14:05:09 +0000 2026"
