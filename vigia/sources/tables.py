"""Loading the working tables from a folder of Parquet files.

Each entity is one Parquet dataset named ``<name>.parquet`` in a folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.schemas import PLACE_SCHEMA, STATUS_SCHEMA, TWEET_SCHEMA, USER_SCHEMA

_DECLARED = {
    "tweets": TWEET_SCHEMA,
    "users": USER_SCHEMA,
    "places": PLACE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; the declared entities keep their declared column order."""
    df = spark.read.parquet(table_path(folder, name))
    schema = _DECLARED.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """The status stream as a static table, with the declared nested layout."""
    df = spark.read.parquet(table_path(folder, "statuses"))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in STATUS_SCHEMA.fields])
