"""Frame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.session import run_dir
from vigia.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, a null text read as empty; other columns cannot clash."""
    return docs.select(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Later steps then reread the file instead of repeating the work, and a lost
    executor costs only its own tasks.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_whole_groups(
    df: DataFrame, key: str, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Call ``func`` on frames that hold only complete groups of ``key``.

    Rows are shuffled by the key and sorted inside each partition. One call
    sees all groups that end in a batch, so millions of small groups cost no
    more than the rows they hold; memory is one batch and the group that spans
    it.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            keys = frame[key].to_numpy()
            if held and held[-1][key].iloc[-1] == keys[0] == keys[-1]:
                held.append(frame)
                continue
            first_of_last = int(np.argmax(keys == keys[-1]))
            whole = [*held, frame.iloc[:first_of_last]]
            held = [frame.iloc[first_of_last:]]
            if sum(map(len, whole)):
                yield func(pd.concat(whole, ignore_index=True))
        if held:
            yield func(pd.concat(held, ignore_index=True))

    return df.repartition(F.col(key)).sortWithinPartitions(key).mapInPandas(batches, schema)


def small_enough(df: DataFrame, rows: int) -> DataFrame:
    """Mark a stored frame for broadcast if it has at most ``rows`` rows; else it is joined by shuffling."""
    return F.broadcast(df) if df.count() <= rows else df
