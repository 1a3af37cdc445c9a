"""Status-stream and post analyses against DuckDB, exact counts and window laws."""

import collections

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same
from vigia.functions.text import hashtags, mention_handles
from vigia.functions.time import parse_offset_time
from vigia.operators.windows import hashtag_occurrences, rank_in_window, window_counts
from vigia.plans import posts as P
from vigia.plans import statuses as S
from vigia.sources.tables import read_statuses, read_table

STATUS_SQL = [
    "duplicate_status_report", "user_latest_snapshot", "screen_name_history", "author_daily_activity",
    "late_statuses", "match_rate_by_hour", "language_mix_by_day", "hashtag_counts", "hashtag_first_seen",
    "hashtag_cooccurrence", "emerging_hashtags", "retweet_cascades", "window_top_hashtags_batch",
    "lexicon_phrase_matches", "lexicon_term_daily", "reply_threads",
]
POST_SQL = ["post_event_times", "hourly_volume_by_date", "validate_collected_tweets", "post_kind_by_author",
            "place_dimension", "country_volume"]


@pytest.mark.parametrize("name", STATUS_SQL)
def test_status_analyses(spark, folder, duck, name):
    assert_same(getattr(S, "run_" + name)(spark, folder), duck, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", POST_SQL)
def test_post_analyses(spark, folder, duck, name):
    assert_same(getattr(P, "run_" + name)(spark, folder), duck, getattr(P, name.upper() + "_SQL"))


def test_collected_top_authors_order(spark, folder, duck):
    got = [tuple(r) for r in S.run_collected_top_authors(spark, folder).collect()]
    assert got == [tuple(r) for r in duck.sql(S.COLLECTED_TOP_AUTHORS_SQL).fetchall()]


def test_approx_distinct_within_5_percent(spark, folder):
    st = S.with_event_time(read_statuses(spark, folder))
    est = {r[0]: r[1] for r in S.run_approx_distinct_authors_per_hour(spark, folder).collect()}
    exact = st.where(F.col("ts").isNotNull() & F.col("user").isNotNull()).groupBy(
        F.date_trunc("hour", "ts")).agg(F.count_distinct("user.id")).collect()
    assert set(est) == {r[0] for r in exact}
    for hour, n in exact:
        assert abs(est[hour] - n) <= 0.05 * n
    est = {r[0]: r[1] for r in S.run_approx_distinct_handles_per_day(spark, folder).collect()}
    exact = st.where(F.col("ts").isNotNull()).select(F.to_date("ts").alias("d"), F.explode(mention_handles("text")).alias("h"))
    for d, n in exact.groupBy("d").agg(F.count_distinct("h")).collect():
        assert abs(est[d] - n) <= 0.05 * n


def test_heavy_hitters(spark, folder):
    counts = collections.Counter()
    for r in read_statuses(spark, folder).select("text").collect():
        if r[0] is not None:
            counts.update(t for t in r[0].split(" ") if t.startswith("#"))
    total = sum(counts.values())
    got = {r[0]: r[1] for r in S.run_approx_top_hashtags(spark, folder).collect()}
    for tag, n in counts.items():
        if n >= total / 1000:
            assert tag in got
        if n < total / 1000 - total / 5000:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= total / 5000


def test_retweet_quantiles_rank_error(spark, folder):
    rows = read_table(spark, folder, "tweets").where(F.col("retweet_count").isNotNull()).select("lang", "retweet_count").collect()
    groups = collections.defaultdict(list)
    for lang, v in rows:
        groups[lang].append(v)
    for r in P.run_approx_retweet_quantiles(spark, folder).collect():
        values = sorted(groups[r["lang"]])
        n = len(values)
        assert r["posts"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = q * n
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert got in values and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_window_law_and_ranks(spark):
    # made-up statuses: tags inside and across five-minute windows
    rows = [
        (10, "RT @bia: Assédio nunca mais #8M", "Wed Mar 08 14:05:09 +0000 2017"),
        (11, "@BIA violência doméstica #8M #8m", "Wed Mar 08 14:07:00 +0000 2017"),
        (12, "@bia estupro! nunca mais #", "Wed Mar 08 14:11:00 +0000 2017"),
        (13, "no time #x", "not a date"),
    ]
    df = spark.createDataFrame(rows, "id bigint, text string, created_at string")
    occ = hashtag_occurrences(df, parse_offset_time("created_at"))
    counts = window_counts(occ)
    assert counts.agg(F.sum("count")).first()[0] == 300 * occ.count()
    got = {(r["window_end"].strftime("%H:%M:%S"), r["hashtag"]): r["count"] for r in counts.collect()}
    assert got[("14:07:00", "#8M")] == 1 and ("14:07:00", "#8m") not in got
    assert got[("14:07:01", "#8M")] == 2 and got[("14:07:01", "#8m")] == 1
    assert got[("14:10:10", "#8M")] == 1
    assert got[("14:11:01", "#")] == 1 and got[("14:11:01", "#8M")] == 1
    assert counts.count() == 1011
    top1 = rank_in_window(counts, 1).where(F.col("window_end") == F.lit("2017-03-08 14:07:01").cast("timestamp")).collect()
    assert [(r["hashtag"], r["rank"]) for r in top1] == [("#8M", 1)]


def test_hashtag_rule(spark):
    # made-up text covering case, punctuation, bare '#' and repeats
    df = spark.createDataFrame([("#8M #8m #8M! # #8M\t#x",)], "text string")
    got = df.select(hashtags("text")).first()[0]
    assert got == ["#8M", "#8m", "#8M!", "#", "#8M\t#x"]
