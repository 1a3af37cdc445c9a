"""Batch queries on the small tables with nulls, repeated rows and repeated keys, against DuckDB."""

import os

import duckdb
import pytest

from tests.conftest import TABLES, assert_same
from vigia.plans import campaigns, graph, ingest, posts, reports, statuses, subjects

CASES = [
    (reports, ["hourly_volume", "author_volume", "accented_expressions", "tweeting_authors", "term_document_frequency", "common_expressions"]),
    (graph, ["handle_index", "mention_edges", "in_degrees", "out_degrees", "influencer_degrees", "graph_vertices",
             "property_graph_vertices", "mention_reciprocity", "co_mentioned_pairs", "mention_triangles"]),
    (statuses, ["duplicate_status_report", "user_latest_snapshot", "screen_name_history", "match_rate_by_hour",
                "language_mix_by_day", "hashtag_first_seen", "hashtag_cooccurrence", "retweet_cascades",
                "lexicon_phrase_matches", "lexicon_rule_coverage", "reply_threads"]),
    (posts, ["post_event_times", "uniform_post_times", "amplified_authors", "validate_collected_tweets",
             "post_kind_by_author", "place_dimension", "country_volume"]),
    (ingest, ["ingest_tweets_strict", "daily_export_archive", "user_line_rejects", "delimited_roundtrip"]),
    (campaigns, ["mention_pile_ons", "coordinated_spreaders"]),
    (subjects, ["lexicon_candidates"]),
]


@pytest.fixture(scope="module")
def odd_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("module,name", [(m, n) for m, names in CASES for n in names], ids=lambda x: getattr(x, "__name__", x))
def test_odd_rows(spark, odd_folder, odd_duck, module, name):
    assert_same(getattr(module, "run_" + name)(spark, odd_folder), odd_duck, getattr(module, name.upper() + "_SQL"))
