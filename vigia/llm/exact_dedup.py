"""Exact duplicates of texts, with frequent texts settled before any shuffle.

A text copied into a large share of all rows would send them to one task. A
Misra-Gries summary over the digests finds every digest that can be that
frequent; their groups are counted exactly and their few winners are broadcast,
so these rows are decided where they lie. All other digests are grouped by an
ordinary shuffle in which no group can be large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_and_text, read_documents, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Values of ``column`` that may fill more than 2/(counters+1) of the rows.

    Each task keeps at most ``counters`` Misra-Gries counters; summaries add up.
    A value's summed counter falls short of its count by at most
    rows/(counters+1), so every such value is found, and at most ``counters``
    values are returned.
    """

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = pd.Series(dtype="int64"), 0
        for frame in frames:
            rows += len(frame)
            held = held.add(frame[column].value_counts(), fill_value=0)
            if len(held) > counters:
                held = held - held.nlargest(counters + 1).iloc[-1]
                held = held[held > 0]
        yield pd.DataFrame({"value": held.index.astype(str), "counter": held.to_numpy("int64"), "rows": 0})
        yield pd.DataFrame({"value": [None], "counter": [0], "rows": [rows]})

    summary = df.select(column).mapInPandas(summarise, "value string, counter bigint, rows bigint")
    added = summary.groupBy("value").agg(F.sum("counter").alias("counter"), F.sum("rows").alias("rows"))
    added = stored(added, "frequent-values")
    rows = added.filter("value IS NULL").agg(F.sum("rows")).first()[0] or 0
    return added.filter(F.col("value").isNotNull() & (F.col("counter") > rows / (counters + 1))).select(F.col("value").alias(column))


def _first_choice() -> Column:
    """Orders copies: most code points, then smallest id, null ids last."""
    return F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id")


def exact_duplicates(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """Group texts that are equal when white space (space, 9 to 13) is left out.

    Returns one row per document: ``doc_id``, ``keep_id`` (the copy that stays:
    most code points, then smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. A null text is empty, and
    empty texts are copies of each other. Rows that repeat an id and its text
    share one decision; a null id is kept only when its group has no other.
    Other columns are ignored.
    """
    bare = F.translate("text", WHITE_SPACE, "")
    digests = stored(
        id_and_text(docs).select("doc_id", F.length("text").alias("length"), F.sha2(bare, 256).alias("text_sha256")), "digests"
    )
    frequent = frequent_values(digests, "text_sha256", counters)
    choice = [F.min(_first_choice()).alias("best"), F.count("*").alias("group_size")]
    winners = stored(digests.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(*choice), "frequent-winners")
    marked = digests.join(F.broadcast(winners), "text_sha256")
    # Groups are counted where they lie and joined back, so that even the largest of them can be split.
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    rest = rest.join(rest.groupBy("text_sha256").agg(*choice), "text_sha256")
    return marked.unionByName(rest).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        "text_sha256",
    )


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each equal text stays, for every document."""
    return exact_duplicates(read_documents(spark, folder))
