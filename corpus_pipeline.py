"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns as they were; the last returns packed pieces instead. ``run``
writes every stage's result to the shared folder and goes on from there, so a
lost executor or a restart never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm import decontamination, exact_dedup, jaccard_join, packing, quality_classifier
from vigia.llm.frames import read_documents, stored
from vigia.sources.tables import table_path


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``; a null id can be kept too."""
    kept = kept.select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    net = quality_classifier.fit_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.filter(quality_classifier.quality_score(net) >= quality_classifier.ACCEPT)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _only(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group linked by similar shingles."""
    return _only(docs, jaccard_join.similar_groups(docs).filter("doc_id <=> component_id"))


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return _only(docs, decontamination.contaminated_documents(docs, items).filter("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return packing.packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("similarity join", keep_dissimilar),
    ("benchmark decontamination", keep_clean),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
