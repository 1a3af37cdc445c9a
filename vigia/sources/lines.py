"""Raw comma-joined export lines: the lenient scan and the strict ingest.

The collector wrote posts and authors as comma-joined text lines. Two
readers exist for them:

* the lenient scan (the reports' reader) honours double-quoted fields, fills
  the declared columns by position and turns missing or unreadable values
  into nulls, keeping every non-empty line;
* the strict ingest (the graph program's reader) splits at every comma,
  drops trailing empty fields, defaults blank numbers to 0 and blank flags to
  false, and rejects a line that is short or holds a bad value. Rejected
  lines are kept in a rejects table with their reason.

Both are column expressions over a DataFrame of lines (regular expressions
and array functions inside the JVM), so they scale with the input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.schemas import TWEET_SCHEMA, USER_SCHEMA

# One field of a quoted line: a quoted field runs to its closing quote (a
# doubled quote is one quote) and keeps the text after it up to the next
# comma; an unclosed quote takes the rest of the line; any other field runs
# to the next comma. Possessive quantifiers keep matching linear on long text.
_FIELD = r'(?<=^|,)(?:"(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
_AFTER_CLOSE = r'^"(?:[^"]++|"")*+"(.*)$'
_INTEGER = r"^[+-]?[0-9]+$"
# Characters String.trim removes: U+0000 to U+0020 at either end.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _unquote(field: Column) -> Column:
    body = F.replace(F.regexp_extract(field, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), F.concat(body, F.regexp_extract(field, _AFTER_CLOSE, 1))).otherwise(field)
    return F.when(value != "", value)


def _lenient_value(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return field
    if isinstance(dtype, T.BooleanType):
        low = F.lower(field)
        return F.when(low.isin("true", "false"), low == "true")
    return F.when(field.rlike(_INTEGER), field.try_cast(dtype))


def lenient_scan(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Every non-empty line as one row of ``schema``; missing or unreadable fields are null."""
    fields = F.regexp_extract_all(F.col(line_col), F.lit(_FIELD), 0)
    parsed = lines.where(F.col(line_col) != "").select(fields.alias("_f"))
    cols = [
        _lenient_value(_unquote(F.get(F.col("_f"), i)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)
    ]
    return parsed.select(*cols)


def _strict_check(field: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, valid) for a numeric or boolean field under the strict rules."""
    trimmed = F.regexp_replace(field, _EDGE_CONTROL, "")
    blank = trimmed == ""
    if isinstance(dtype, T.BooleanType):
        low = F.lower(trimmed)
        value = F.when(blank, F.lit(False)).otherwise(low == "true")
        valid = blank | low.isin("true", "false")
        return value, valid
    number = F.when(trimmed.rlike(_INTEGER), trimmed.try_cast(dtype))
    value = F.when(blank, F.lit(0).cast(dtype)).otherwise(number)
    return value, blank | number.isNotNull()


def strict_parse(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Every line with its typed fields, ``reason`` (null, 'short' or 'bad_value') and the original columns."""
    n = len(schema.fields)
    fields = F.split(F.regexp_replace(F.col(line_col), ",+$", ""), ",", -1)
    staged = lines.select("*", fields.alias("_f"))
    values, checks = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        if isinstance(f.dataType, T.StringType):
            values.append(raw.alias(f.name))
        else:
            value, valid = _strict_check(raw, f.dataType)
            values.append(value.alias(f.name))
            checks.append(valid)
    all_valid = checks[0]
    for c in checks[1:]:
        all_valid = all_valid & c
    reason = F.when(F.size("_f") < n, F.lit("short")).when(~all_valid, F.lit("bad_value"))
    originals = [c for c in lines.columns]
    return staged.select(*originals, *values, reason.alias("reason"))


def strict_ingest(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected lines with reason); together they are every line once."""
    parsed = strict_parse(lines, schema, line_col)
    accepted = parsed.where(F.col("reason").isNull()).select(*[f.name for f in schema.fields])
    rejected = parsed.where(F.col("reason").isNotNull()).select(*[c for c in lines.columns], "reason")
    return accepted, rejected


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every text file below ``folder``, with the file each came from."""
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    return text.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def scan_tweet_lines(lines: DataFrame) -> DataFrame:
    return lenient_scan(lines, TWEET_SCHEMA)


def scan_user_lines(lines: DataFrame) -> DataFrame:
    return lenient_scan(lines, USER_SCHEMA)
