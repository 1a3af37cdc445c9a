"""Stored report folders.

A report is computed in full, written as a folder and read back, so the
printed top-k and the stored table come from the same data and the stored
copy cuts the lineage for anything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_report(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` in full to ``path`` and return the stored rows."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)
