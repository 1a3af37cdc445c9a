"""Command line: run a report on a folder of tables and print its rows.

    python -m vigia top_authors /data/tables
    python -m vigia degree_report_lines /data/tables --rows 20

The folder holds one Parquet dataset per table (tweets.parquet,
users.parquet, statuses.parquet, ...). Set spark.checkpoint.dir (for
example with spark-submit --conf) to a shared folder when running on a
cluster; reports that store their full table write it there.
"""

from __future__ import annotations

import argparse

from vigia.plans import graph, posts, reports, statuses
from vigia.session import build_session

REPORTS = {
    "busiest_hours": reports.run_busiest_hours,
    "hourly_volume": reports.run_hourly_volume,
    "tweeting_authors": reports.run_tweeting_authors,
    "first_authors": reports.run_first_authors,
    "author_volume": reports.run_author_volume,
    "top_authors": reports.run_top_authors,
    "common_expressions": reports.run_common_expressions,
    "top_common_expressions": reports.run_top_common_expressions,
    "top_influencers": graph.run_top_influencers,
    "top_influenced": graph.run_top_influenced,
    "degree_report_lines": graph.run_degree_report_lines,
    "hashtag_counts": statuses.run_hashtag_counts,
    "trending_hashtags": statuses.run_trending_hashtags_batch,
    "window_top_hashtags": statuses.run_window_top_hashtags_batch,
    "country_volume": posts.run_country_volume,
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="vigia", description="Run a vigia report and print it.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("folder", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--rows", type=int, default=10, help="rows to print")
    parser.add_argument("--master", help="Spark master; by default the one given to spark-submit")
    args = parser.parse_args()
    spark = build_session(args.master)
    REPORTS[args.report](spark, args.folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
