"""The archive of exported posts: one typed table divided by day.

The collector leaves a folder of text files every half minute. The archive
gathers their lines by the UTC day of their batch, typed where the strict rules
accept them and whole, with the reason, where they do not. Both kinds lie in the
same division, so archiving a day again replaces all of it and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions.time import utc_day
from vigia.schemas import TWEET_SCHEMA
from vigia.sources.lines import strict_parse

#: The end of a batch in milliseconds stands between the folder's name and the file's.
BATCH_PATH = r"(?:^|/)[^/]+-([0-9]+)/[^/]+$"
ARCHIVE_SCHEMA = T.StructType(
    [
        *TWEET_SCHEMA.fields,
        T.StructField("batch_ms", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)


def archive_lines(lines: DataFrame, archive: str) -> None:
    """Add exported lines (path, line) to ``archive``; the days that they belong to are replaced.

    So ``lines`` must hold all lines of its days. Lines whose path names no
    batch have a null day of their own. A day's rows are spread over as many
    files as their size asks for.
    """
    batch = F.nullif(F.regexp_extract("path", BATCH_PATH, 1), F.lit("")).try_cast("bigint")
    parsed = strict_parse(lines.select("line", batch.alias("batch_ms")), TWEET_SCHEMA)
    accepted = F.col("reason").isNull()
    values = {f.name: F.when(accepted, F.col(f.name)) for f in TWEET_SCHEMA.fields}
    parsed = parsed.withColumns({**values, "line": F.when(~accepted, F.col("line")), "day": utc_day(F.timestamp_millis("batch_ms"))})
    rows = parsed.select(*ARCHIVE_SCHEMA.names).hint("rebalance", "day")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)


def archived_posts(spark: SparkSession, archive: str) -> DataFrame:
    """The accepted posts with their day; a filter on the day reads only its files."""
    return read_archive(spark, archive).where("reason IS NULL").select(*TWEET_SCHEMA.names, "day")


def archived_rejects(spark: SparkSession, archive: str) -> DataFrame:
    return read_archive(spark, archive).where("reason IS NOT NULL").select("day", "batch_ms", "line", "reason")


def archive_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Batches, lines, and accepted and rejected lines of each archived day."""
    return read_archive(spark, archive).groupBy("day").agg(
        F.count_distinct("batch_ms").alias("batches"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
