"""The status stream as a Structured Streaming source, and update-log readers.

Statuses come from any streaming DataFrame, or land as Parquet files in a
folder; the file source picks them up in order, ``max_files_per_trigger`` at a
time, and records its progress in the query's checkpoint, so a restarted query
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.schemas import STATUS_SCHEMA


def status_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of nested statuses: ``source`` itself, or the Parquet files landing in that folder."""
    if not isinstance(source, str):
        return source
    reader = spark.readStream.schema(STATUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def decode_feed(payloads: DataFrame, column: str = "value") -> DataFrame:
    """The live feed's JSON messages, one per row, as text or bytes, each sent one of three ways.

    ``status`` holds a nested status, ``deleted_id`` the status that a deletion
    notice names, and ``unreadable`` a message, unchanged, that is neither:
    broken JSON, a value of the wrong type, or another kind of notice. In a
    status, missing reply and quote ids become -1, and a missing arrival time
    that of its micro-batch. Fields that are not declared are ignored.
    """
    notice = T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])
    extra = [T.StructField("delete", notice), T.StructField("_broken", T.StringType())]
    message = F.col(column).cast("string")
    options = {"columnNameOfCorruptRecord": "_broken"}
    parsed = payloads.select(message.alias("message"), F.from_json(message, T.StructType([*STATUS_SCHEMA.fields, *extra]), options).alias("m"))
    absent = {c: F.coalesce(f"m.{c}", F.lit(-1)) for c in ("in_reply_to_status_id", "in_reply_to_user_id", "quoted_status_id")}
    absent["received_at"] = F.coalesce("m.received_at", F.current_timestamp())
    status = F.struct(*[absent.get(c, F.col(f"m.{c}")).alias(c) for c in STATUS_SCHEMA.names])
    whole = F.col("m._broken").isNull()
    sent = parsed.select(
        "message", F.when(whole & F.col("m.id").isNotNull(), status).alias("status"), F.when(whole, F.col("m.delete.status.id")).alias("deleted_id")
    )
    neither = F.col("status").isNull() & F.col("deleted_id").isNull()
    return sent.select("status", "deleted_id", F.when(neither, F.col("message")).alias("unreadable"))


def decode_statuses(payloads: DataFrame, column: str = "value") -> DataFrame:
    """Only the statuses of :func:`decode_feed`."""
    return decode_feed(payloads, column).where("status IS NOT NULL").select("status.*")


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the folder ``batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    """Every row written by :func:`write_batch`, with its ``batch_id``."""
    return spark.read.parquet(out)


def read_latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest row per key of an update log written by :func:`write_batch`.

    Update-mode aggregations emit the current value of every key they change,
    so the row from the highest batch is the key's final value.
    """
    log = read_batches(spark, out)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col("v." + c).alias(c) for c in values])
