"""Documents that contain passages of benchmark items.

A prefix-filtered set join over word shingles. Each window of an item is the
set of its shingles; since all of them must occur, its rarest shingle in the
corpus is the only one worth looking up. Where a document holds that shingle,
its position fixes where the window would start, which must lie inside the
document; the window's other shingles are then verified at their exact places.
Everything is DataFrame expressions and joins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import id_and_text, read_documents, small_enough, stored
from vigia.sources.tables import table_path

SHINGLE_WORDS = 5
BROADCAST_ROWS = 1_000_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def letter_words(text: str | Column) -> Column:
    """Words of letters and digits, A to Z in lower case; characters past 127 count as letters."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    def inner(parts: Column) -> Column:
        # Only the first and the last part can be empty.
        before, after = (F.get(parts, at) == "" for at in (F.lit(0), F.size(parts) - 1))
        count = F.size(parts) - before.cast("int") - after.cast("int")
        return F.slice(parts, before.cast("int") + 1, F.greatest(count, F.lit(0)))

    return F.get(F.transform(F.array(F.split(lower, BETWEEN_WORDS)), inner), F.lit(0))


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none if there are fewer words."""
    run = lambda _, i: F.xxhash64(*[F.get(words, i + j) for j in range(size)])
    return F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(0))), run)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Each distinct window of the items: its hash, length, shingle size and the items that hold it."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), letter_words(F.coalesce("text", F.lit(""))).alias("words"))
    words = words.filter("item_id IS NOT NULL AND size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    cut = words.select("item_id", "length", "words", starts.alias("start")).select(
        "item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("words")
    )
    return (
        cut.groupBy("words", "length")
        .agg(F.collect_set("item_id").alias("items"))
        .select(F.xxhash64("words").alias("window"), "length", "words", F.least(F.col("length"), F.lit(SHINGLE_WORDS)).alias("shingle_size"), "items")
    )


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Mark documents whose words lie in windows of ``window`` item words.

    A shorter item is one window. Returns one row per document: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (sorted ids, as strings, of items with occurring windows) and
    ``contaminated`` (a hit, and at least ``percent`` of the words hit). Null
    and empty texts have no words; items without id or words are left out.
    Repeated rows get equal results. Other columns are ignored.
    """
    windows = stored(item_windows(items, window), "item-windows")
    sizes = sorted(r[0] for r in windows.select("shingle_size").distinct().collect()) or [SHINGLE_WORDS]
    by_size = F.coalesce(*[F.when(F.col("shingle_size") == n, _shingles("words", n)) for n in sizes])
    parts = stored(windows.select("window", "length", F.posexplode(by_size).alias("at", "shingle")), "item-shingles")

    texts = id_and_text(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    words = texts.select("row", letter_words("text").alias("words"))
    known = parts.select("shingle", F.lit(True).alias("known")).distinct()
    known = small_enough(stored(known, "item-vocabulary"), BROADCAST_ROWS)
    # Each text also sends one row at place -1, which carries its number of words.
    runs = F.concat(*[F.transform(_shingles("words", n), lambda s, i: F.struct(i.alias("place"), s.alias("shingle"))) for n in sizes])
    first = F.array(F.struct(F.lit(-1).alias("place"), F.col("row").alias("shingle")))
    sent = words.select("row", F.size("words").alias("n_words"), F.inline(F.concat(first, runs)))
    sent = sent.join(known, "shingle", "left").filter("known OR place = -1").drop("known")
    sent = stored(sent.distinct(), "shared-shingles")
    places = sent.filter("place >= 0")

    frequency = places.groupBy("shingle").agg(F.count("*").alias("uses"))
    # A window with a shingle that no document holds cannot occur.
    rarest = (
        parts.join(frequency, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", "at")).alias("rarest"), F.count("*").alias("needed"))
        .filter("rarest.uses > 0")
        .select("window", "length", "needed", "rarest.shingle", "rarest.at")
    )
    candidates = (
        places.join(rarest, "shingle")
        .select("row", "window", "length", "needed", "n_words", (F.col("place") - F.col("at")).alias("start"))
        .filter("start >= 0 AND start + length <= n_words")
    )
    expected = candidates.join(parts.select("window", "at", "shingle"), "window").withColumn("place", F.col("start") + F.col("at"))
    occurring = (
        expected.join(places.select("row", "place", "shingle"), ["row", "place", "shingle"])
        .groupBy("row", "window", "start", "length", "needed")
        .agg(F.count("*").alias("verified"))
        .filter("verified = needed")
    )
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "length")), lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)))
    hits = (
        occurring.join(windows.select("window", "items"), "window")
        .groupBy("row")
        .agg(F.size(F.array_distinct(covered)).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    counted = sent.filter("place = -1").select("row", F.col("n_words").cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return texts.select("doc_id", "row").join(counted, "row").join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * percent)).alias("contaminated"),
    )


def run_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding 13-word passages of the benchmark, with a digest of the items found."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return contaminated_documents(read_documents(spark, folder), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
