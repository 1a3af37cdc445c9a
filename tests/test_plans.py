"""Physical plans: no Python evaluation or Cartesian product, pruned and filtered scans."""

import contextlib
import io

import pytest

from vigia.plans import graph, posts, reports, statuses


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


RELATIONAL = [
    reports.run_busiest_hours, reports.run_first_authors, reports.run_top_authors, reports.run_top_common_expressions,
    graph.run_top_influencers, graph.run_top_influenced, graph.run_co_mentioned_pairs, graph.run_mention_reciprocity,
    graph.run_graph_vertices, statuses.run_hashtag_cooccurrence, statuses.run_emerging_hashtags,
    statuses.run_window_top_hashtags_batch, statuses.run_trending_hashtags_arrival, statuses.run_lexicon_term_daily,
    statuses.run_duplicate_status_report, statuses.run_retweet_cascades, posts.run_country_volume,
    posts.run_place_dimension, posts.run_post_kind_by_author,
]


@pytest.mark.parametrize("run", RELATIONAL, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, folder, run):
    text = plan_text(run(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text


def test_scans_read_only_needed_columns(spark, folder):
    text = plan_text(reports.run_top_authors(spark, folder))
    assert "ReadSchema: struct<user_id:bigint>" in text
    assert "ReadSchema: struct<id:bigint,screen_name:string>" in text
    assert "PushedFilters: [IsNotNull(user_id)]" in text
    text = plan_text(statuses.run_hashtag_counts(spark, folder))
    assert "ReadSchema: struct<text:string>" in text
    assert "TakeOrderedAndProject" in plan_text(graph.run_top_influencers(spark, folder))
