"""Raw export lines: both readers against plain-Python parsers written from the rules, and the jobs."""

import collections
import re

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import assert_same
from vigia.plans import graph as graph_plans
from vigia.plans import ingest, reports
from vigia.schemas import TWEET_SCHEMA, USER_SCHEMA
from vigia.session import run_dir
from vigia.sources.archive import archive_lines, archive_summary, archived_posts, archived_rejects
from vigia.sources.lines import lenient_scan, strict_ingest
from vigia.sources.tables import read_table


def py_fields(line):
    """Sequential field splitter following the quoting rules, one character at a time."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed:
                k = line.find(",", j)
                k = n if k < 0 else k
                buf.append(line[j:k])
                j = k
            fields.append("".join(buf))
            i = j
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return fields


def _py_number(s, bits):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def py_value(raw, dtype, strict=False):
    if isinstance(dtype, T.StringType):
        return raw
    if strict:
        raw = raw.strip("".join(chr(c) for c in range(0x21)))
        if raw == "":
            return False if isinstance(dtype, T.BooleanType) else 0
    if isinstance(dtype, T.BooleanType):
        return {"true": True, "false": False}.get(raw.lower()) if raw is not None else None
    return _py_number(raw, 64 if isinstance(dtype, T.LongType) else 32)


def py_lenient(line, schema):
    f = py_fields(line)
    out = []
    for i, field in enumerate(schema.fields):
        raw = f[i] if i < len(f) and f[i] != "" else None
        out.append(py_value(raw, field.dataType))
    return tuple(out)


def py_strict(line, schema):
    f = line.split(",")
    while f and f[-1] == "":
        f.pop()
    if len(f) < len(schema.fields):
        return None, "short"
    out = []
    for raw, field in zip(f, schema.fields):
        v = py_value(raw, field.dataType, strict=True)
        if v is None:
            return None, "bad_value"
        out.append(v)
    return tuple(out), None


def test_field_splitter_examples():
    assert py_fields('a,"b, c",d') == ["a", "b, c", "d"]
    assert py_fields('"x""y"z,"open, rest') == ['x"yz', "open, rest"]
    assert py_fields("a,,") == ["a", "", ""]


def _compare_lenient(spark, folder, table, schema):
    lines = read_table(spark, folder, table)
    got = collections.Counter(map(tuple, lenient_scan(lines, schema).collect()))
    want = collections.Counter(py_lenient(r["line"], schema) for r in lines.collect() if r["line"] != "")
    assert got == want


def test_lenient_tweets(spark, folder):
    _compare_lenient(spark, folder, "tweet_lines", TWEET_SCHEMA)


def test_lenient_users(spark, folder):
    _compare_lenient(spark, folder, "user_lines", USER_SCHEMA)


def _compare_strict(spark, folder, table, schema):
    lines = read_table(spark, folder, table)
    accepted, rejected = strict_ingest(lines, schema)
    want_ok, want_bad = collections.Counter(), collections.Counter()
    for r in lines.collect():
        row, reason = py_strict(r["line"], schema)
        if reason is None:
            want_ok[row] += 1
        else:
            want_bad[(r["path"], r["line"], reason)] += 1
    assert collections.Counter(map(tuple, accepted.collect())) == want_ok
    assert collections.Counter(map(tuple, rejected.collect())) == want_bad
    assert accepted.count() + rejected.count() == lines.count()


def test_strict_tweets(spark, folder):
    _compare_strict(spark, folder, "tweet_lines", TWEET_SCHEMA)


def test_strict_users(spark, folder):
    _compare_strict(spark, folder, "user_lines", USER_SCHEMA)


def test_raw_line_fixture(spark):
    d = "Wed Mar 08 14:05:09 +0000 2017"
    lines = [
        f"1,hi,{d},,,,7,,,false,,0,0,pt",
        f",hi,{d},,,,,,,,,,,pt",
        f"3,hi,{d},,,,7,,,false,,0,0,",
        f"4,hi,{d},-1,-1,null,7,null,-1,false,null,0,0,pt",
        f'5,"a, b",{d},,,,7,,,false,,0,0,pt',
        f"6,hi,{d},,,,7,,,yes,,0,0,pt",
        f"7,hi,{d},,,,7,,,TRUE,,0,0,pt,extra",
    ]
    df = spark.createDataFrame([("f", x) for x in lines], "path string, line string")
    accepted, rejected = strict_ingest(df, TWEET_SCHEMA)
    assert sorted(r["id"] for r in accepted.collect()) == [0, 1, 7]
    assert {r["line"][0]: r["reason"] for r in rejected.collect()} == {"3": "short", "4": "bad_value", "5": "bad_value", "6": "bad_value"}
    scanned = {r["id"]: r for r in lenient_scan(df, TWEET_SCHEMA).collect()}
    assert len(lenient_scan(df, TWEET_SCHEMA).collect()) == 7
    assert scanned[5]["text"] == "a, b" and scanned[6]["is_quote_status"] is None
    assert scanned[3]["lang"] is None and scanned[7]["is_quote_status"] is True


def _export(spark, folder, table):
    out = run_dir(spark, "test-export")
    read_table(spark, folder, table).select("line").write.text(out)
    return out


def test_jobs_match_table_reports(spark, folder):
    tweet_lines = read_table(spark, folder, "tweet_lines")
    user_lines = read_table(spark, folder, "user_lines")
    tweets = lenient_scan(tweet_lines, TWEET_SCHEMA)
    users = lenient_scan(user_lines, USER_SCHEMA)
    t_out, u_out = _export(spark, folder, "tweet_lines"), _export(spark, folder, "user_lines")
    assert ingest.hourly_report_job(spark, t_out).collect() == reports.busiest_hours(tweets).collect()
    assert ingest.author_volume_job(spark, t_out, u_out).collect() == reports.top_authors(tweets, users).collect()
    assert ingest.authors_report_job(spark, t_out, u_out).collect() == reports.first_authors(tweets, users).collect()
    assert ingest.expressions_report_job(spark, t_out).collect() == reports.top_common_expressions(tweets).collect()
    strict_users, _ = strict_ingest(user_lines, USER_SCHEMA)
    strict_tweets, _ = strict_ingest(tweet_lines, TWEET_SCHEMA)
    from vigia.operators import graph as G

    edges = G.mention_edges(strict_tweets, G.handle_index(strict_users), with_text=False)
    want = graph_plans.degree_lines(graph_plans.top_influencers(edges, strict_users), graph_plans.top_influenced(edges, strict_users))
    got = ingest.influence_graph_job(spark, t_out, u_out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_roundtrips(spark, folder):
    for run, table in ((ingest.run_delimited_roundtrip, "tweets"), (ingest.run_places_csv_roundtrip, "places")):
        back = collections.Counter(map(tuple, run(spark, folder).collect()))
        assert back == collections.Counter(map(tuple, read_table(spark, folder, table).collect()))


def test_roundtrip_odd_strings(spark):
    from vigia.sources.delimited import read_delimited, write_delimited

    # made-up rows with every awkward string the format must carry
    rows = [
        (1, 'a, "b"\nc\\d  ', "", None, "null", " x ", None, "é \U0001F600", -1, True, None, 0, 0, "\t"),
        (1, 'a, "b"\nc\\d  ', "", None, "null", " x ", None, "é \U0001F600", -1, True, None, 0, 0, "\t"),
        (None, "", '""', "\\N", ",", '"', 7, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, TWEET_SCHEMA)
    for quote_all in (False, True):
        out = run_dir(spark, "test-roundtrip")
        write_delimited(df, out, quote_all=quote_all)
        back = read_delimited(spark, out, TWEET_SCHEMA)
        assert collections.Counter(map(tuple, back.collect())) == collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "name",
    ["ingest_tweets_strict", "tweet_line_rejects", "ingest_users_strict", "user_line_rejects",
     "delimited_roundtrip", "places_csv_roundtrip"],
)
def test_against_sql(spark, folder, duck, name):
    assert_same(getattr(ingest, "run_" + name)(spark, folder), duck, getattr(ingest, name.upper() + "_SQL"))


def test_stored_ingest_keeps_every_line_once(spark):
    # Made-up lines: one complete, one short.
    lines = spark.createDataFrame([("a", "1,x,y,2,3,z,4,p,5,true,6,7,8,pt"), ("b", "1,2")], "path string, line string")
    accepted, rejected = ingest.ingest_to_tables(lines, TWEET_SCHEMA, run_dir(spark, "test-ingest"))
    assert [(r["id"], r["lang"]) for r in accepted.collect()] == [(1, "pt")]
    assert [tuple(r) for r in rejected.collect()] == [("b", "1,2", "short")]
    none, _ = ingest.ingest_to_tables(lines.limit(0), TWEET_SCHEMA, run_dir(spark, "test-ingest"))
    assert none.collect() == []


def test_archiving_a_day_again_replaces_only_that_day(spark):
    """Made-up lines of two days and of a file without a batch time."""
    good = ",".join(["1", "text", "x", "-1", "-1", "n", "7", "p", "-1", "false", "0", "0", "0", "pt"])
    first, second = 1_772_700_000_000, 1_772_700_000_000 + 86_400_000
    rows = [(f"tweets.csv-{first}/part-0", good), (f"tweets.csv-{first}/part-1", "1,short"), (f"tweets.csv-{second}/part-0", good), ("notes.txt", good)]
    archive = run_dir(spark, "test-archive")
    archive_lines(spark.createDataFrame(rows, "path string, line string"), archive)
    counts = lambda: {str(r["day"]): tuple(r)[1:] for r in archive_summary(spark, archive).collect()}
    assert counts() == {"2026-03-05": (1, 2, 1, 1), "2026-03-06": (1, 1, 1, 0), "None": (0, 1, 1, 0)}
    assert [tuple(r)[1:] for r in archived_rejects(spark, archive).collect()] == [(first, "1,short", "short")]
    again = [(f"tweets.csv-{first + 30_000}/part-0", "1,short")] * 3
    archive_lines(spark.createDataFrame(again, "path string, line string"), archive)
    assert counts() == {"2026-03-05": (1, 3, 0, 3), "2026-03-06": (1, 1, 1, 0), "None": (0, 1, 1, 0)}
    posts = archived_posts(spark, archive)
    assert posts.columns == [*TWEET_SCHEMA.names, "day"] and [r["user_id"] for r in posts.collect()] == [7, 7]
