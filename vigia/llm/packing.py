"""Packing tokenized documents into sequences of a fixed length, wasting little.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit;
then its smallest piece gives way to two unpacked pieces that fill the gap more
tightly. The plan needs only how many pieces there are of each length, so it is
made on that histogram: a filling found once is used for as many sequences as
the counts allow. Each piece then finds its place from its length and its rank
among pieces of that length, without any sorting of documents.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigia.llm.frames import id_and_text, read_documents, small_enough, stored

DOCUMENT_END = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Written out in a text, this is one token; its id follows those of the ranks.
MARKER = "<|endoftext|>"
# White space in such amounts exhausts the stack of the split pattern, so it is cut out where the pattern would.
_SPACE = r"[^\S\x1c-\x1f]"
LONG_SPACE = re.compile(rf"{_SPACE}{{100000,}}(?={_SPACE}|{re.escape(MARKER)}|\Z)")


@lru_cache(maxsize=1)
def _encodings(ranks_path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The vocabulary with its split pattern, and one that takes a text as a single part."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={MARKER: len(ranks)})
    return split, tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, ranks_path: str) -> list[int]:
    split, whole = _encodings(ranks_path)
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        ids += split.encode(text[at : space.start()], allowed_special="all") + whole.encode_ordinary(space[0])
        at = space.end()
    return ids + split.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int) -> DataFrame:
    """Tokenize each text, end it with id 0 and cut what exceeds ``capacity``.

    ``ranks_path`` names a byte-level BPE vocabulary in tiktoken's rank format.
    All pieces of a long document but the first are full. ``ids`` holds
    little-endian unsigned 32-bit values. ``task`` and ``rank`` number the
    pieces of one length within the task that made them.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, task = Counter(), TaskContext.get().partitionId()
        for frame in frames:
            for at in range(0, len(frame), 200):
                part, rows = frame.iloc[at : at + 200], []
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    ids = np.array([*token_ids(text, ranks_path), DOCUMENT_END], "<u4")
                    first = (len(ids) - 1) % capacity + 1
                    bounds = [0, *range(first, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                        rows.append((doc_id, piece, start, end - start, task, seen[end - start], ids[start:end].tobytes()))
                        seen[end - start] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "task", "rank", "ids"])

    schema = "doc_id bigint, piece int, start bigint, length bigint, task int, rank bigint, ids binary"
    return id_and_text(docs).mapInPandas(cut, schema)


def best_two_fit(counts: np.ndarray) -> pd.DataFrame:
    """Plan sequences for ``counts[n]`` pieces of each length n up to the capacity.

    Returns rows (length, first_rank, copies, sequences, first_sequence,
    offset): the pieces of that length from ``first_rank`` on fill ``sequences``
    sequences, ``copies`` in each from ``offset`` on.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    used, plan, sequence = np.zeros(capacity + 1, np.int64), [], 0
    lengths = np.arange(capacity + 1)

    def longest_up_to() -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    while (top := int(longest_up_to()[-1])) > 0:
        filling, gap = Counter(), capacity
        fits = longest_up_to()
        while (n := int(fits[gap])) > 0:
            times = int(min(left[n], gap // n))
            filling[n] += times
            left[n] -= times
            gap -= n * times
            fits = longest_up_to()
        if gap and len(filling) + max(filling.values()) > 2:
            smallest = min(filling)
            room = gap + smallest
            first = lengths[1:room][left[1:room] > 0]
            second = fits[room - first]
            same = (second == first) & (left[first] < 2)
            second[same] = fits[first[same] - 1]
            totals = np.where(second > 0, first + second, 0)
            if len(totals) and totals.max() > smallest:
                k = int(totals.argmax())
                for n, change in ((smallest, -1), (int(first[k]), 1), (int(second[k]), 1)):
                    filling[n] += change
                    left[n] -= change
        filling = {n: c for n, c in sorted(filling.items(), reverse=True) if c}
        repeats = 1 + min(int(left[n]) // c for n, c in filling.items())
        offset = 0
        for n, c in filling.items():
            left[n] -= c * (repeats - 1)
            plan.append((n, int(used[n]), c, repeats, sequence, offset))
            used[n] += c * repeats
            offset += n * c
        sequence += repeats
    return pd.DataFrame(plan, columns=["length", "first_rank", "copies", "sequences", "first_sequence", "offset"], dtype="int64")


def packed_pieces(docs: DataFrame, ranks_path: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as it can.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's
    ids before it), ``length``, ``ids``, ``sequence_id`` and ``offset``. A null
    or empty text is the single id 0. Repeated rows and null ids are packed
    like any others. Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, ranks_path, capacity), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = n
    plan = best_two_fit(counts).sort_values(["length", "first_rank"], ignore_index=True)
    plan_columns = {name: plan[name].to_numpy() for name in plan}

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # One sorted number for (length, rank) finds the plan's row.
        width = int(counts.max()) + 1
        at = np.searchsorted(plan_columns["length"] * width + plan_columns["first_rank"], length * width + rank, "right") - 1
        row = {name: values[at] for name, values in plan_columns.items()}
        sequence, copy = np.divmod(rank.to_numpy() - row["first_rank"], row["copies"])
        return pd.DataFrame({"sequence_id": row["first_sequence"] + sequence, "offset": row["offset"] + copy * row["length"]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    firsts = small_enough(stored(firsts, "first-ranks"), 1_000_000)
    placed = pieces.join(firsts, ["length", "task"]).withColumn("place", place("length", F.col("first") + F.col("rank")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def run_packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packed_pieces(read_documents(spark, folder), path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
