"""Similarity join of texts by the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one class and take part once, through the
row with the smallest id. Classes that can be similar are brought together by
min-hash keys; inside each such bucket a T-occurrence search finds the links:
a set of s shingles needs at least T shared shingles with a partner, so the
longest inverted lists are set aside, the short ones are merged and counted,
and only sets that can still reach T are probed in the long lists by binary
search. Links join classes to groups, so a pair already joined through others
is not compared again, and what leaves a bucket is a spanning forest of its
links rather than all its pairs.

Two sets of similarity t miss each other in one key with probability 1 - t*t.
The number of keys is chosen from the threshold so that a link escapes all of
them with a probability under one in a billion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_and_text, map_whole_groups, read_documents, small_enough, stored
from vigia.llm.shingles import mix, shingle_sets
from vigia.operators.graph import component_labels

MISS_PROBABILITY = 1e-9
BUCKET_BLOCK = 4096
BROADCAST_ROWS = 500_000


def _key_count(similarity: float) -> int:
    return max(1, math.ceil(math.log(MISS_PROBABILITY) / math.log(max(1 - similarity**2, 1e-9))))


def _minhash_keys(sets: list[np.ndarray], keys: int) -> np.ndarray:
    """One row per set (all non-empty) and one column per key, each from two min-hashes."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets)
    salts = mix(np.arange(1, 2 * keys + 1, dtype=np.uint64)) | np.uint64(1)
    least = [np.minimum.reduceat(mix(values * salt), starts) for salt in salts]
    return np.stack([mix(a * np.uint64(3) + b + np.uint64(k)) for k, (a, b) in enumerate(zip(least[::2], least[1::2], strict=True))], 1).view(np.int64)


def _signatures(docs: DataFrame, words: int, keys: int) -> DataFrame:
    """Per text: its number of shingles, a 128-bit hash of the set, and its keys."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                sets = shingle_sets(part["text"].tolist(), words)
                full = [k for k, s in enumerate(sets) if len(s)]
                out = pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets]})
                high, low, rows = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64), [[]] * len(sets)
                if full:
                    signed = _minhash_keys([sets[k] for k in full], keys)
                    for k, row in zip(full, signed, strict=True):
                        high[k] = mix(sets[k]).sum(dtype=np.uint64).view(np.int64)
                        low[k] = mix(sets[k] ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).view(np.int64)
                        rows[k] = row
                out["set_high"], out["set_low"], out["keys"] = high, low, rows
                yield out

    schema = "doc_id bigint, n_shingles bigint, set_high bigint, set_low bigint, keys array<bigint>"
    return id_and_text(docs).mapInPandas(sign, schema)


def _buckets(classes: DataFrame) -> DataFrame:
    """For each class that shares a key with another: the buckets it goes to.

    Keys shared by exactly the same classes would repeat the same search, so
    one of them is kept. A bucket of more than ``BUCKET_BLOCK`` classes is
    dealt over blocks, and each pair of blocks is a bucket of its own: every
    pair of classes still meets, and no task holds more than two blocks.
    """
    rows = classes.select("class_id", F.explode("keys").alias("key"))
    shared = (
        rows.groupBy("key")
        .agg(F.count("*").alias("size"), F.sum(F.xxhash64("class_id").cast("decimal(38,0)")).alias("members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("size") / BUCKET_BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("class_id", F.lit(1)), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("key", F.least(block, other), F.greatest(block, other)),
    )
    return rows.join(shared, "key").select("class_id", F.explode(F.when(F.col("blocks") == 1, F.array("key")).otherwise(pairs)).alias("bucket")).groupBy("class_id").agg(F.collect_set("bucket").alias("buckets"))


class _Groups:
    """Which members of a bucket are joined so far."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.label[a], self.label[b]))
        self.label[self.label == high] = low


def linked_members(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among the sets, as pairs of positions.

    Two sets link when 100 * shared >= percent * united.
    """
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    firsts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    names, ends = tokens[firsts], np.append(firsts[1:], len(tokens))
    groups, links = _Groups(len(sets)), []
    for q in range(1, len(sets)):
        needed = -(-percent * int(sizes[q]) // 100)
        at = np.searchsorted(names, sets[q])
        at = at[np.argsort(ends[at] - firsts[at], kind="stable")]
        n_long = min(needed - 1, len(at) // 2 + needed // 2)
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        merged = np.concatenate([owners[firsts[k] : ends[k]] for k in short])
        counts = np.bincount(merged[merged < q], minlength=q)
        for c in np.argsort(-counts, kind="stable"):
            if counts[c] < max(needed - n_long, 1):
                break
            if groups.label[c] == groups.label[q] or min(sizes[c], sizes[q]) * 100 < percent * max(sizes[c], sizes[q]):
                continue
            shared = int(counts[c]) + _held_in(sets[c], names[long])
            if 100 * shared >= percent * (int(sizes[c]) + int(sizes[q]) - shared):
                groups.join(int(c), q)
                links.append((int(c), q))
    return links


def _held_in(members: np.ndarray, probes: np.ndarray) -> int:
    """How many probes a sorted set holds, by binary search."""
    at = np.minimum(np.searchsorted(members, probes), len(members) - 1)
    return int((members[at] == probes).sum())


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Join texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``class_id`` (smallest id with the same set) and ``component_id`` (smallest
    id reachable by links, itself included). Null and empty texts
    have no shingles and link with nothing. Repeated ids give repeated rows; a
    null id takes part in no group and is its own null component. Other columns
    are ignored.
    """
    keys = _key_count(percent / 100)
    signed = stored(_signatures(docs, words, keys), "shingle-signatures")
    members = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = members.groupBy("set_high", "set_low", "n_shingles").agg(F.min(F.struct("doc_id", "keys")).alias("first"))
    classes = classes.select("set_high", "set_low", F.col("first.doc_id").alias("class_id"), F.col("first.keys").alias("keys"))
    # Few texts have a possible partner; while their number allows, no other text is moved.
    routed = small_enough(stored(_buckets(classes), "shingle-buckets"), BROADCAST_ROWS)

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 200):
                part = frame.iloc[at : at + 200]
                sets = [s.tobytes() for s in shingle_sets(part["text"].tolist(), words)]
                out = pd.DataFrame({"bucket": part["buckets"].to_numpy(), "class_id": part["class_id"].to_numpy(), "shingles": sets})
                yield out.explode("bucket").astype({"bucket": "int64"})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, bucket in rows.groupby("bucket", sort=False):
            bucket = bucket.drop_duplicates("class_id").sort_values("class_id")
            if len(bucket) > 1:
                ids = bucket["class_id"].to_numpy()
                sets = [np.frombuffer(s, np.uint64) for s in bucket["shingles"]]
                links += [(ids[a], ids[b]) for a, b in linked_members(sets, percent)]
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    texts = id_and_text(docs).join(routed, F.col("doc_id") == F.col("class_id")).select("class_id", "buckets", "text")
    sets = texts.mapInPandas(spread, "bucket bigint, class_id bigint, shingles binary")
    links = stored(map_whole_groups(sets, "bucket", search, "src bigint, dst bigint").distinct(), "shingle-links")
    labels = component_labels(links).withColumnRenamed("id", "class_id")
    named = classes.select("set_high", "set_low", "class_id").join(labels, "class_id", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "set_high", "set_low").join(named, ["set_high", "set_low"], "left").select(
        "doc_id",
        "n_shingles",
        own.alias("class_id"),
        F.coalesce("component_id", own).alias("component_id"),
    )


def run_similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 90 % of their three-word shingles."""
    return similar_groups(read_documents(spark, folder), words=3, percent=90)
