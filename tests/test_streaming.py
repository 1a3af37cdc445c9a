"""Streams, keyed upserts, reply threads and the classifier, on small inputs built here."""

import collections
import random

import pytest
from pyspark.sql import Observation, Row
from pyspark.sql import functions as F

from vigia.operators import entities
from vigia.operators.threads import reply_parents, reply_threads
from vigia.operators.upsert import KeyedTable
from vigia.operators.windows import hashtag_occurrences, rank_in_window, window_counts
from vigia.functions.time import parse_offset_time
from vigia.plans import classifier, dimensions
from vigia.schemas import STATUS_SCHEMA, USER_COLUMNS
from vigia.session import run_dir
from vigia.sources.tables import read_statuses
from vigia.streaming import analyses, collector
from vigia.streaming.source import decode_statuses, write_batch

DAY = "Thu Mar 05"


def _user(uid, name):
    values = {c: None for c in USER_COLUMNS}
    values.update(id=uid, name=name.title(), screen_name=name, statuses_count=1, verified=False)
    return Row(**values)


def status(id, text, clock, uid=1, name="ana", received=None, place=None):
    """A made-up status created at ``clock`` on 5 March 2026 UTC."""
    return (
        id, text, f"{DAY} {clock} +0000 2026", -1, -1, None,
        None if uid is None else _user(uid, name), place, -1, None, None, 0, 0, "pt",
        None,
    )


def land(spark, batches, extra=None):
    """Write each list of statuses as one file, in order; returns the glob the stream reads."""
    folder = run_dir(spark, "test-landing")
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, STATUS_SCHEMA)
        if extra is not None:
            df = extra(df, i)
        df.coalesce(1).write.parquet(f"{folder}/part-{i:04d}")
    return f"{folder}/*/*.parquet"


def _with_arrival(df, i):
    return df.withColumn("received_at", F.to_timestamp(F.lit(f"2026-03-05 23:00:0{i}")))


# made-up statuses; the lexicon words mark which ones the collector keeps
BATCHES = [
    [status(1, "assédio nunca mais #8M", "10:00:00"), status(2, "oi", "10:00:05", uid=None)],
    [status(3, "estupro #8M #8m", "10:02:00", uid=2, name="bia", place=Row(id="00a1", name="Vila", place_type="city",
                                                                          url="u", country="Brasil", country_code="BR",
                                                                          full_name="Vila, SP")),
     status(3, "estupro #8M #8m", "10:02:00", uid=2, name="bia"), status(4, "estupro! #", "10:03:00")],
    [status(5, "feminicídio", "10:40:00", uid=2, name="bia_new"), status(6, "", "10:41:00"), status(7, None, "10:42:00")],
]


def test_collector_matches_batch_and_survives_a_crash(spark):
    source = land(spark, BATCHES, _with_arrival)
    out, ckpt = run_dir(spark, "test-collector"), run_dir(spark, "test-collector-ckpt")
    normal = collector.collector_batch_writer(out)

    def crash_in_second_batch(batch, batch_id):
        if batch_id == 1:
            write_batch(entities.flatten_tweets(batch), f"{out}/tweets", batch_id)
            raise RuntimeError("made-up crash while writing")
        normal(batch, batch_id)

    q = collector.start_collector(spark, source, out, ckpt, trigger=None, max_files_per_trigger=1, writer=crash_in_second_batch)
    with pytest.raises(Exception):
        q.awaitTermination()
    collector.start_collector(spark, source, out, ckpt, trigger=None, max_files_per_trigger=1).awaitTermination()
    kept = entities.matching(spark.read.parquet(source.rsplit("/", 2)[0] + "/*/*.parquet"))
    for name, flatten in (("tweets", entities.flatten_tweets), ("users", entities.flatten_users), ("places", entities.flatten_places)):
        got = collections.Counter(map(tuple, collector.read_collected(spark, out, name).collect()))
        want = collections.Counter(map(tuple, flatten(kept).collect()))
        assert got == want, name
    ids = sorted(r["id"] for r in collector.read_collected(spark, out, "tweets").collect())
    assert ids == [1, 3, 3, 5]


@pytest.mark.parametrize("lateness", ["1 second", "1 day"])
def test_trending_stream_equals_batch(spark, lateness):
    """With little lateness, windows reach back into earlier batches."""
    # The second of two much later statuses completes all windows before the first.
    closing = [status(98, "", "00:00:00"), status(99, "", "00:00:00")]
    source = land(spark, BATCHES + [closing], lambda df, i: _with_arrival(df, i).withColumn(
        "created_at", F.when(F.col("id") >= 98, F.concat(F.lit("Thu Jan 01 00:00:00 +0000 20"), F.col("id").cast("string"))).otherwise(F.col("created_at"))))
    out, ckpt = run_dir(spark, "test-trending"), run_dir(spark, "test-trending-ckpt")
    analyses.start_trending(spark, source, out, ckpt, lateness, trigger=None, max_files_per_trigger=1).awaitTermination()
    got = collections.Counter(map(tuple, analyses.read_trending(spark, out).collect()))
    statuses = spark.createDataFrame([r for b in BATCHES for r in b], STATUS_SCHEMA)
    want = rank_in_window(window_counts(hashtag_occurrences(statuses, parse_offset_time("created_at"))))
    assert got == collections.Counter(map(tuple, want.collect()))
    assert sum(got.values()) > 0


def test_sessions_split_at_exactly_the_gap(spark):
    rows = [
        status(1, "a", "10:00:00"), status(2, "b", "10:29:59"), status(3, "c", "10:59:59"),
        status(3, "c", "10:59:59"), status(4, "d", "12:00:00", uid=2, name="bia"), status(5, "e", "12:00:00", uid=None),
    ]
    source = land(spark, [rows[:3], rows[3:]], _with_arrival)
    out, ckpt = run_dir(spark, "test-sessions"), run_dir(spark, "test-sessions-ckpt")
    analyses.start_sessions(spark, source, out, ckpt, trigger=None, max_files_per_trigger=1).awaitTermination()
    got = sorted((r["user_id"], r["session_start"].strftime("%H:%M:%S"), r["session_end"].strftime("%H:%M:%S"), r["statuses"])
                 for r in analyses.read_sessions(spark, out).collect())
    assert got == [(1, "10:00:00", "10:59:59", 2), (1, "10:59:59", "11:29:59", 1), (2, "12:00:00", "12:30:00", 1)]


def test_dedup_keeps_first_arrival(spark):
    rows = [status(1, "first", "10:00:00"), status(2, "x", "10:01:00")]
    replay = [status(1, "replayed", "10:00:00"), status(3, "y", "10:02:00")]
    source = land(spark, [rows, replay], _with_arrival)
    out, ckpt = run_dir(spark, "test-dedup"), run_dir(spark, "test-dedup-ckpt")
    analyses.start_dedup(spark, source, out, ckpt, trigger=None, max_files_per_trigger=1).awaitTermination()
    got = sorted((r["id"], r["text"]) for r in analyses.read_dedup(spark, out).collect())
    assert got == [(1, "first"), (2, "x"), (3, "y")]
    # A restart reads nothing again and writes no id twice.
    analyses.start_dedup(spark, source, out, ckpt, trigger=None, max_files_per_trigger=1).awaitTermination()
    assert analyses.read_dedup(spark, out).count() == 3


def test_running_author_volume_counts_replays_once(spark):
    source = land(spark, BATCHES, _with_arrival)
    out, ckpt = run_dir(spark, "test-volume"), run_dir(spark, "test-volume-ckpt")
    analyses.start_author_volume(spark, source, out, ckpt, trigger=None, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, analyses.read_author_volume(spark, out).collect()))
    assert got == [(1, "ana", 1), (2, "bia_new", 2)]


@pytest.mark.parametrize("start,read", [
    (analyses.start_author_volume, analyses.read_author_volume),
    (analyses.start_hourly_matches, analyses.read_hourly_matches),
    (analyses.start_dedup, analyses.read_dedup),
    (analyses.start_sessions, analyses.read_sessions),
])
def test_state_survives_a_restart(spark, start, read):
    """A query stopped between files and started again ends as one that ran through."""
    # made-up statuses: the last file repeats an id, joins an open session and adds an author
    files = [
        [status(1, "estupro", "10:00:00"), status(2, "assédio", "10:10:00")],
        [status(3, "estupro", "10:50:00"), status(4, "oi", "11:05:00", uid=2, name="bia")],
        [status(2, "assédio", "10:10:00"), status(5, "estupro", "10:30:00"), status(6, "feminicídio", "12:00:00", uid=3, name="eva")],
    ]

    def run(source, out, checkpoint):
        start(spark, source, out, checkpoint, trigger=None, max_files_per_trigger=1).awaitTermination()
        return sorted(map(tuple, read(spark, out).collect()), key=repr)

    through = run(land(spark, files, _with_arrival), run_dir(spark, "test-through"), run_dir(spark, "test-through-ckpt"))
    source, out, checkpoint = land(spark, files[:2], _with_arrival), run_dir(spark, "test-restart"), run_dir(spark, "test-restart-ckpt")
    before = run(source, out, checkpoint)
    late = _with_arrival(spark.createDataFrame(files[2], STATUS_SCHEMA), 2)
    late.coalesce(1).write.parquet(source.replace("/*/*.parquet", "/part-0002"))
    after = run(source, out, checkpoint)
    assert before != after == through


def test_keyed_table_is_order_free_and_idempotent(spark):
    rows = [(k, v, f"r{k}-{v}") for k in range(20) for v in range(3)] + [(None, 9, "no key")]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "k bigint, v int, s string")
    want = {(k, 2, f"r{k}-2") for k in range(20)}
    for split in (2, 5):
        table = KeyedTable(spark, run_dir(spark, "test-keyed"), "k", ["v"])
        parts = [df.where(F.pmod(F.coalesce("k", F.lit(0)) + F.col("v"), F.lit(split)) == i) for i in range(split)]
        for i, part in enumerate(parts):
            table.merge(i, part)
            table.merge(i, part)
        assert {tuple(r) for r in table.read().collect()} == want
        assert table.versions() == list(range(split))


def test_keyed_table_recovers_from_a_stopped_merge(spark):
    rows = spark.createDataFrame([(1, 5), (2, 5)], "k bigint, v int")
    table = KeyedTable(spark, run_dir(spark, "test-keyed-stopped"), "k", ["v"])
    table.merge(0, rows.limit(0))
    table.merge(0, rows)
    assert table.read().count() == 0
    # What a merge leaves behind when it is stopped before it is recorded.
    rows.withColumn("part", F.lit(3)).write.partitionBy("part").parquet(f"{table.path}/rows/batch=1")
    assert table.read().count() == 0
    table.merge(1, rows)
    table.merge(2, spark.createDataFrame([(2, 9)], "k bigint, v int"))
    assert sorted(map(tuple, table.read().collect())) == [(1, 5), (2, 9)]


def test_session_counts_an_id_with_two_creation_times_once(spark):
    source = land(spark, [[status(1, "a", "10:00:00"), status(1, "a", "10:05:00"), status(2, "b", "10:06:00")]], _with_arrival)
    out, ckpt = run_dir(spark, "test-sessions-ids"), run_dir(spark, "test-sessions-ids-ckpt")
    analyses.start_sessions(spark, source, out, ckpt, trigger=None).awaitTermination()
    assert [r["statuses"] for r in analyses.read_sessions(spark, out).collect()] == [2]


def test_snapshot_merge_equals_latest(spark, folder):
    from vigia.plans.statuses import user_latest_snapshot

    statuses = read_statuses(spark, folder)
    table = dimensions.snapshot_table(spark, run_dir(spark, "test-snapshots"))
    for i, part in enumerate(statuses.randomSplit([1.0, 1.0, 1.0], seed=3)):
        dimensions.merge_snapshots(table, i, part)
    got = collections.Counter(map(tuple, dimensions.read_snapshots(table).collect()))
    assert got == collections.Counter(map(tuple, user_latest_snapshot(statuses).collect()))


def _brute_threads(links):
    out = collections.defaultdict(lambda: [0, 0])
    for v in links:
        path, seen, x = [v], {v}, v
        while links.get(x) is not None and links[x] not in seen:
            x = links[x]
            path.append(x)
            seen.add(x)
        if links.get(x) is not None:
            cycle = path[path.index(links[x]):]
            root = min(cycle)
            depth = path.index(root) if root in path else None
        else:
            root, depth = x, len(path) - 1
        out[root][0] += 1
        out[root][1] = max(out[root][1], depth)
    return {r: tuple(v) for r, v in out.items() if v[0] > 1}


def test_reply_threads_against_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for v in range(1, 200):
        parent = rng.choice([-1, rng.randrange(1, v + 1) if v > 1 else -1, rng.randrange(1, 260)])
        rows.append((v, parent))
        if rng.random() < 0.1:
            rows.append((v, -1))
    rows += [(300, 302), (301, 300), (302, 301), (303, 301), (304, 304)]
    df = spark.createDataFrame(rows, "id bigint, in_reply_to_status_id bigint")
    ids = {r[0] for r in rows}
    best = {}
    for v, p in rows:
        best[v] = max(best.get(v, p), p)
    links = {v: (p if p > 0 and p in ids else None) for v, p in best.items()}
    got = {r["root_id"]: (r["size"], r["depth"]) for r in reply_threads(df).collect()}
    assert got == _brute_threads(links)


def test_only_replies_take_part_in_the_rounds(spark):
    rows = [(i, 1 if i in (2, 3) else -1) for i in range(1, 50)] + [(60, 999)]
    links = reply_parents(spark.createDataFrame(rows, "id long, in_reply_to_status_id long"))
    assert sorted(map(tuple, links.collect())) == [(2, 1), (3, 1)]


def test_classifier_held_out_accuracy(spark, folder):
    scored = classifier.run_topic_post_classifier(spark, folder)
    test = scored.where(F.col("split") == "test")
    accuracy = test.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy > 0.9
    assert scored.select("id").distinct().count() == scored.count()


def test_classifier_scores_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    rows = [(i, "estupro na rua" if i % 2 else "bom dia rua", float(i % 2), "test" if i < 4 else "train") for i in range(20)]
    posts = spark.createDataFrame(rows, "id long, text string, label double, split string")
    scored = classifier.score_posts(classifier.train_topic_model(posts), posts).collect()
    assert len(scored) == 20 and all(r["label"] == r["predicted"] for r in scored)


def test_collector_takes_json_payloads_and_phrases(spark):
    # Made-up payloads: a status with a phrase, one without a topic word, a deletion notice and a broken line.
    payloads = [
        '{"id": 1, "text": "Violência  doméstica, denuncie!", "user": {"id": 7, "screen_name": "ana"}, "extra": {"a": 1}}',
        '{"id": 2, "text": "bom dia"}', '{"delete": {"status": {"id": 3}}}', '{"id": 4, "text": "estup',
    ]
    folder, out, ckpt = (run_dir(spark, f"test-json{part}") for part in ("", "-out", "-ckpt"))
    spark.createDataFrame([(p,) for p in payloads], "value string").write.text(folder)
    statuses = decode_statuses(spark.readStream.text(folder))
    assert statuses.schema.names == STATUS_SCHEMA.names
    collector.start_collector(spark, statuses, out, ckpt, trigger=None, phrases=True).awaitTermination()
    posts = collector.read_collected(spark, out, "tweets").collect()
    assert [(r["id"], r["user_id"], r["in_reply_to_status_id_str"], r["quoted_status_id"]) for r in posts] == [(1, 7, "-1", -1)]
    assert [r["screen_name"] for r in collector.read_collected(spark, out, "users").collect()] == ["ana"]


def test_phrase_rule_makes_the_words_once_per_row(spark, capsys):
    statuses = spark.range(1).select("id", F.col("id").cast("string").alias("text")).repartition(1)
    entities.matching(statuses, phrases=True).explain()
    assert capsys.readouterr().out.count("regexp_replace") == 1


def test_feed_has_three_exits(spark):
    # Made-up messages: two statuses, a deletion notice, a torn status, a number out of range, a limit notice and a blank line.
    messages = [
        '{"id": 1152921504606846977, "text": "estupro \\n \\"é\\" 🤦", "source": "web"}', '{"id": 2, "text": "bom dia"}',
        '{"delete": {"status": {"id": 1152921504606846977}}}', '{"id": 4, "text": "estup', '{"id": 5, "text": "estupro", "retweet_count": 99999999999}',
        '{"limit": {"track": 5}}', "",
    ]
    folder, out, ckpt = (run_dir(spark, f"test-feed{part}") for part in ("", "-out", "-ckpt"))
    spark.createDataFrame([(m,) for m in messages], "value string").coalesce(1).write.text(folder)
    for _ in range(2):
        collector.start_feed_collector(spark.readStream.text(folder), out, ckpt, trigger=None).awaitTermination()
    posts = collector.read_collected(spark, out, "tweets")
    assert [(r["id"], r["text"]) for r in posts.collect()] == [(1152921504606846977, 'estupro \n "é" 🤦')]
    deletions = collector.read_collected(spark, out, "deletions")
    assert [r["id"] for r in deletions.collect()] == [1152921504606846977]
    assert sorted(r["message"] for r in collector.read_collected(spark, out, "quarantine").collect()) == sorted(messages[3:])
    assert collector.without_deleted(posts, deletions).count() == 0


def test_deletions_take_retweets_along(spark):
    posts = spark.createDataFrame([(1, None), (1, None), (2, 1), (3, 9), (None, None), (4, None)], "id bigint, retweeted_status_id bigint")
    deletions = spark.createDataFrame([(1,), (1,), (None,), (77,)], "id bigint")
    assert sorted(map(tuple, collector.without_deleted(posts, deletions).collect()), key=repr) == [(3, 9), (4, None), (None, None)]
