"""Pile-ons, coordinated accounts and lexicon candidates, against DuckDB and made-up posts."""

from tests.conftest import assert_same, rows
from vigia.plans import campaigns, subjects
from vigia.sources.tables import read_table


def test_against_sql(spark, folder, duck):
    assert_same(campaigns.run_mention_pile_ons(spark, folder), duck, campaigns.MENTION_PILE_ONS_SQL)
    assert_same(subjects.run_lexicon_candidates(spark, folder), duck, subjects.LEXICON_CANDIDATES_SQL)


def test_widely_spread_posts_count_like_others(spark, folder, duck):
    """The pairs are the same whether no post, some or all count as widely spread."""
    tweets = read_table(spark, folder, "tweets")
    for wide in (0, 3, 10**6):
        assert_same(campaigns.coordinated_spreaders(tweets, wide=wide), duck, campaigns.COORDINATED_SPREADERS_SQL)


def test_pile_on_over_midnight(spark):
    """An hour may span midnight, ends before its 3600th second, and counts each author once."""
    # made-up posts: (id, author, time, text)
    posts = [
        (1, 11, "2026-03-05T23:30:00Z", "@ana oi"), (2, 12, "2026-03-06T00:10:00Z", "@ana"), (3, 12, "2026-03-06T00:20:00Z", "oi @Ana: @ana"),
        (4, 13, "2026-03-06T00:29:59Z", "@ana"), (5, 14, "2026-03-06T00:30:00Z", "@ana"), (6, 1, "2026-03-06T00:11:00Z", "@ana"),
        (7, 15, None, "@ana"),
    ]
    tweets = spark.createDataFrame(posts, "id bigint, user_id bigint, created_at string, text string")
    users = spark.createDataFrame([(1, "Ana")], "id bigint, screen_name string")
    got = campaigns.mention_pile_ons(tweets, users).selectExpr("id", "date_format(start, 'dd HH:mm')", "authors", "posts")
    assert rows(got.collect()) == [(1, "05 23:30", 3, 4)]
    got = campaigns.mention_pile_ons(tweets.where("id = 0"), users)
    assert got.count() == 0
