"""Removal of byte passages that occur more than once in a corpus.

A repeated passage need not be looked for in every suffix of the corpus. Each
``length``-byte string has one anchor: its piece of ``ANCHOR`` bytes with the
smallest hash. Equal strings have equal anchors, so strings whose anchor occurs
once are unique, and the surroundings of all other anchors are the only text
that has to be indexed. Equal surroundings are counted before they are moved;
each different one goes, with the others of its anchor, into a suffix array
built by induced sorting, whose common prefixes tell which strings repeat.

A common passage can stand in millions of different surroundings. The strings of
such an anchor are divided by where it lies in them: equal strings have it at
the same place, and those that have it within ``step`` bytes of one place share
``length - step + 1`` bytes, which become their new, rarer anchor. The last step
is 1, where an anchor is the whole string, so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_and_text, map_whole_groups, read_documents, stored
from vigia.llm.shingles import byte_sums, mix
from vigia.llm.suffix_array import repeats_before, suffix_array

ANCHOR = 48
SEGMENT = 1 << 19
SEPARATOR = b"\xff"
PLACE_BITS = np.uint64(20)
SHARD_BYTES = 1 << 21
STEPS = (32, 8, 1)
NAMES = ["anchor", "context", "start", "starts", "row"]
ANCHORED = "anchor bigint, context bigint, start bigint, starts int, row bigint"


def _least_hashes(sums: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Hashes of all pieces of ``ANCHOR`` bytes; the low bits hold the place, so that ties go left."""
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * factors[: len(sums) - ANCHOR])
    return (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)


def anchored_strings(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group the starts of all ``length``-byte strings of ``data`` by their anchor.

    Returns, for each run of neighbouring starts with one anchor: the anchor's
    hash, a hash of all the strings' bytes and the anchor's place in them, the
    first start, and the number of starts.
    """
    sums, factors = byte_sums(data)
    least = _least_hashes(sums, factors)
    window, width = length - ANCHOR + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    places = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(places, prepend=-1))
    starts = np.diff(np.append(firsts, len(places)))
    anchors = places[firsts]
    keys = mix((sums[anchors + ANCHOR] - sums[anchors]) * factors[anchors])
    return keys.view(np.int64), _context(sums, factors, anchors, firsts, starts, length), firsts, starts


def _context(sums: np.ndarray, factors: np.ndarray, anchors: np.ndarray, firsts: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the bytes of each run of strings and of the anchor's place in them."""
    content = (sums[firsts + starts + length - 1] - sums[firsts]) * factors[firsts]
    return mix(content + mix((anchors - firsts).astype(np.uint64) * np.uint64(4096) + starts.astype(np.uint64))).view(np.int64)


def divided_strings(data: np.ndarray, length: int, step: int) -> tuple[np.ndarray, ...]:
    """Divide the strings of one run, ``data``, by the anchor's place in them; returned as by ``anchored_strings``."""
    sums, factors = byte_sums(data)
    anchor = int(_least_hashes(sums, factors).argmin())
    part = (anchor - np.arange(len(data) - length + 1)) // step
    firsts = np.flatnonzero(np.diff(part, prepend=-1))
    starts = np.diff(np.append(firsts, len(part)))
    part = part[firsts]
    # All strings of a part hold these bytes, wherever they begin.
    shared = anchor - part * step
    keys = mix((sums[shared + length - step + 1] - sums[shared]) * factors[shared] + mix(part * 4096 + step))
    return keys.view(np.int64), _context(sums, factors, shared, firsts, starts, length), firsts, starts


def _joined(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(NAMES, map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _all_anchored(texts: DataFrame, length: int) -> DataFrame:
    def anchor(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, size = [], 0
            for row, text in zip(frame["row"], frame["text"], strict=True):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                for at in range(0, len(data) - length + 1, SEGMENT):
                    anchors, contexts, starts, counts = anchored_strings(data[at : at + SEGMENT + length - 1], length)
                    found.append((anchors, contexts, starts + at, counts, np.full(len(anchors), row)))
                size += len(data)
                if found and size > 1 << 22:
                    yield _joined(found)
                    found, size = [], 0
            if found:
                yield _joined(found)

    return texts.mapInPandas(anchor, ANCHORED)


def _divided(texts: DataFrame, crowded: DataFrame, length: int, step: int) -> DataFrame:
    """The strings of ``crowded`` rows under the rarer anchors of ``step``."""

    def divide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text, asked in zip(frame["row"], frame["text"], frame["asked"], strict=True):
                data, found = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), []
                for a in asked:
                    anchors, contexts, starts, counts = divided_strings(data[a["start"] : a["start"] + a["starts"] + length - 1], length, step)
                    found.append((anchors, contexts, starts + a["start"], counts, np.full(len(anchors), row)))
                yield _joined(found)

    asked = crowded.groupBy("row").agg(F.collect_set(F.struct("start", "starts")).alias("asked"))
    return texts.join(asked, "row").select("row", "text", "asked").mapInPandas(divide, ANCHORED)


def _shared(texts: DataFrame, anchored: DataFrame, length: int, crowd: int, steps: tuple[int, ...]) -> DataFrame:
    """Strings whose anchor occurs again, none with more than ``crowd`` different surroundings."""
    # Stored, so that both sides of the join are shuffled for it and a frequent anchor can be split.
    repeated = anchored.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor", (F.col("n") > crowd).alias("frequent"))
    shared = stored(anchored.join(stored(repeated, "repeated-anchors"), "anchor"), "shared-anchors")
    found = shared.select(*NAMES)
    if not steps:
        return found
    surroundings = shared.filter("frequent").select("anchor", "context").distinct().groupBy("anchor").count()
    crowded = stored(surroundings.filter(F.col("count") > crowd).select("anchor"), "crowded-anchors")
    if crowded.isEmpty():
        return found
    divided = stored(_divided(texts, found.join(crowded, "anchor", "left_semi"), length, steps[0]), "divided-strings")
    return found.join(crowded, "anchor", "left_anti").unionByName(_shared(texts, divided, length, crowd, steps[1:]))


def _contexts(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Cut the asked-for surroundings out of each text."""
    for frame in frames:
        rows = []
        for text, asked in zip(frame["text"], frame["asked"], strict=True):
            data = text.encode("utf-8", "surrogatepass")
            rows += [(a["anchor"], a["context"], a["copies"], data[a["start"] : a["start"] + a["starts"] + length - 1]) for a in asked]
        yield pd.DataFrame(rows, columns=["anchor", "context", "copies", "data"])


def _runs(flags: np.ndarray) -> list[int]:
    """Starts and ends of the true runs, in turn."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()


def _repeated_in(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """For each context: runs of starts, within it, of strings that occur again."""
    rows = rows.drop_duplicates(["anchor", "context"]).sort_values("anchor", ignore_index=True)
    sizes = rows["data"].str.len().to_numpy()
    # Whole anchors fill shards of about SHARD_BYTES.
    filled = np.cumsum(sizes + 1) // SHARD_BYTES
    shard = pd.Series(filled).groupby(rows["anchor"].to_numpy()).transform("min").to_numpy()
    out = []
    for _, part in rows.groupby(shard, sort=False):
        data = np.frombuffer(SEPARATOR.join(part["data"]) + SEPARATOR, np.uint8)
        heads = np.cumsum([0, *(part["data"].str.len() + 1)])[:-1]
        counts = part["data"].str.len().to_numpy() - length + 1
        edges = np.zeros(len(data) + 1, np.int64)
        edges[heads] += 1
        edges[heads + counts] -= 1
        starts = np.cumsum(edges[:-1]) > 0
        found = repeats_before(data, suffix_array(data, length), starts, length)
        for head, count, copies in zip(heads, counts, part["copies"], strict=True):
            out.append([0, int(count)] if copies > 1 else _runs(found[head : head + count]))
    return rows[["context"]].assign(runs=out)


def without_repeats(docs: DataFrame, length: int = 200, crowd: int = 10_000) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    "Elsewhere" is any other place of any document, itself included; all
    occurrences go, the first as well. Returns one row per document:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (start and end of each
    removed run, in turn) and ``kept``, the remaining bytes. Null texts are
    empty; shorter texts stay whole. Repeated rows are copies of each other.
    Other columns are ignored. Anchors with more than ``crowd`` different
    surroundings are divided, which changes the work but not the result.
    """
    texts = id_and_text(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    anchored = stored(_all_anchored(texts.select("row", "text"), length), "anchored-strings")
    shared = _shared(texts.select("row", "text"), anchored, length, crowd, tuple(s for s in STEPS if s < length - ANCHOR))

    one = F.struct("row", "start", "starts")
    contexts = shared.groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.min(one).alias("one"))
    asked = contexts.groupBy("one.row").agg(F.collect_list(F.struct("anchor", "context", "copies", "one.start", "one.starts")).alias("asked"))
    cut = texts.select("row", "text").join(asked, "row").select("text", "asked")
    cut = cut.mapInPandas(lambda frames: _contexts(frames, length), "anchor bigint, context bigint, copies bigint, data binary")
    repeated = map_whole_groups(cut, "anchor", lambda rows: _repeated_in(rows, length), "context bigint, runs array<int>")
    repeated = stored(repeated.filter("size(runs) > 0"), "repeated-strings")
    places = shared.join(repeated, "context").groupBy("row").agg(F.collect_list(F.struct("start", "runs")).alias("found"))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, found in zip(frame["doc_id"], frame["text"], frame["found"], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                edges = np.zeros(len(data) + 1, np.int64)
                for place in found if found is not None else ():
                    runs = np.asarray(place["runs"]) + place["start"]
                    np.add.at(edges, runs[::2], 1)
                    np.add.at(edges, runs[1::2] + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
                rows.append((doc_id, len(data), len(data) - len(kept), _runs(gone), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<int>, kept binary"
    return texts.join(places, "row", "left").select("doc_id", "text", "found").mapInPandas(remove, schema)


def run_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once strings of 200 bytes that occur again are removed."""
    return without_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", (F.size("removed") / 2).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
