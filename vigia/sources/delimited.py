"""Comma-separated text as the exchange format between the collector and the reports.

Strings are always quoted, with a doubled quote inside, so commas, quotes,
line breaks and outer spaces survive; a null is written as an unquoted empty
field and the empty string as a quoted empty field, so the two stay apart.
On reading, an unquoted empty field becomes a private marker that is then
read as null, while a quoted empty field stays the empty string; only a
string equal to the marker itself (two control characters) could be
mistaken for null. Files are written in parallel, one per task; reading them back needs
``multiLine`` because a quoted field may hold a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Stands for an unquoted empty field while reading; never written.
NULL_MARKER = "\u0000\u0001"

READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def quoted_line(df: DataFrame) -> DataFrame:
    """Each row as one line with every non-null string quoted and nulls left as empty fields."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return df.select(F.concat_ws(",", *parts).alias("value"))


def write_delimited(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write ``df`` as headerless comma-separated UTF-8 text files under ``path``.

    With ``quote_all`` every non-null string is quoted (the writer's own
    quote-all mode would also quote nulls and lose them).
    """
    if quote_all:
        quoted_line(df).write.mode("errorifexists").text(path)
    else:
        df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_delimited` with a declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
