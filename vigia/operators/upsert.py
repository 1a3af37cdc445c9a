"""Keyed tables merged batch by batch.

A keyed table keeps one row per key, chosen by a total order over the rows
("the newest observation", "the most retweeted copy"). Because the choice is
a maximum, merging is associative, commutative and idempotent: the final
table does not depend on how the input was split into batches, in what order
they came, or whether one was applied twice.

Rows are divided by a hash of their key. A merge writes new versions of only
the parts that its batch touches, then records in one small file which version
of each part is current. Readers follow that record, so a merge stopped at any
point changes nothing, and its next attempt replaces what it left behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_greatest(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the greatest by ``order`` then the remaining columns, nulls lowest."""
    rest = [c for c in rows.columns if c != key and c not in order]
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_b"))
    return best.select(key, *[F.col("_b." + c).alias(c) for c in rows.columns if c != key]).select(*rows.columns)


class KeyedTable:
    """A table at ``path`` holding one row per ``key``, merged from batches identified by integers."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str], parts: int = 64):
        self.spark, self.path, self.key, self.order, self.parts = spark, path.rstrip("/"), key, list(order), parts

    def _record(self) -> dict[int, tuple[dict[int, int], StructType]]:
        """For each merged batch: the version of every part after it, and the table's schema."""
        try:
            rows = self.spark.read.schema("versions map<int,int>, columns string, batch int").parquet(f"{self.path}/merged").collect()
        except AnalysisException:
            return {}
        return {r["batch"]: (r["versions"], StructType.fromDDL(r["columns"])) for r in rows}

    def versions(self) -> list[int]:
        """Ids of the batches merged so far."""
        return sorted(self._record())

    def _rows(self, versions: dict[int, int], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/rows/batch={batch}/part={part}" for part, batch in versions.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, batch_id: int, batch: DataFrame) -> None:
        """Merge ``batch`` as version ``batch_id``; a batch already merged changes nothing."""
        record = self._record()
        if batch_id in record:
            return
        if record and batch_id < max(record):
            raise ValueError(f"batch {batch_id} comes after batch {max(record)} was merged")
        versions, schema = record[max(record)] if record else ({}, batch.schema)
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        touched = [r[0] for r in batch.where(F.col(self.key).isNotNull()).select(part).distinct().collect()]
        if touched:
            current = self._rows({p: b for p, b in versions.items() if p in touched}, schema)
            rows = keep_greatest(current.unionByName(batch), self.key, self.order)
            rows.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/rows/batch={batch_id}")
        versions = versions | dict.fromkeys(touched, batch_id)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        row = self.spark.createDataFrame([(versions, columns)], "versions map<int,int>, columns string")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/merged/batch={batch_id}")

    def read(self) -> DataFrame:
        record = self._record()
        if not record:
            raise ValueError(f"nothing merged into {self.path} yet")
        return self._rows(*record[max(record)])
