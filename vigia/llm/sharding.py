"""Balanced shards that keep equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, each
go to the shard with the fewest bytes so far, taken from a heap. Only groups
large enough to matter alone are scheduled one by one, and there can be few of
them; the many small ones are first gathered by hash into parcels, so what the
heap sees has a fixed bound whatever the number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigia.llm.frames import id_and_text, read_documents, stored

PARCELS_PER_SHARD = 256
ROWS_PER_SLOT_BLOCK = 10_000


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(parcel, shard) for (parcel, size) pairs: largest first, to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for parcel, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed.append((parcel, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus 8; a null text counts as
    empty. Equal texts share a shard, so a text that alone exceeds a shard's
    share makes that shard larger. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``law`` (always ``bytes``), ``shard``, ``slot`` (0, 1, ...
    within the shard) and ``grown_shard`` (null: this law moves rows when a
    shard is added). Repeated rows and null ids get slots of their own.
    """
    parcels = shards * PARCELS_PER_SHARD
    rows = stored(
        id_and_text(docs).select(
            "doc_id",
            (F.octet_length("text") + 8).cast("bigint").alias("size"),
            F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
            F.xxhash64("text").alias("text_hash"),
        ),
        "sized-documents",
    )
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    # At most ``parcels`` groups can reach this size, so the list is bounded.
    large = groups.filter(F.col("size") * parcels >= (total or 0)).select("text_hash", F.col("text_hash").alias("own"))
    large = stored(large, "large-groups")
    keyed = rows.join(F.broadcast(large), "text_hash", "left").withColumn(
        "parcel", F.coalesce("own", F.pmod("text_hash", F.lit(parcels)))
    )
    sizes = [tuple(r) for r in keyed.groupBy("parcel").agg(F.sum("size")).collect()]
    places = rows.sparkSession.createDataFrame(least_loaded(sizes, shards), "parcel bigint, shard int")
    blocks = max(1, count // (shards * ROWS_PER_SLOT_BLOCK))
    placed = keyed.join(F.broadcast(places), "parcel").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "block")
        .agg(F.count("*").alias("rows"))
        .select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_hash")
    return placed.withColumn("place", F.row_number().over(within)).join(starts, ["shard", "block"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_slot") + F.col("place") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return balanced_shards(read_documents(spark, folder))
