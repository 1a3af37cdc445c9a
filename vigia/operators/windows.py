"""Sliding-window hashtag counts and per-window rankings.

A 300-second window sliding by one second puts every occurrence into 300
windows. Occurrences are first counted per (hashtag, slide-sized pane), which
folds repeats within a slide; the pane counts then become start and end
events whose running sum is the count of every window, and ranking keeps the
top rows of each window with a window-group limit before sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.text import hashtags


def hashtag_occurrences(statuses: DataFrame, time_col: Column) -> DataFrame:
    """One row per hashtag occurrence: (ts, hashtag); rows without a time are skipped."""
    timed = statuses.select(time_col.alias("ts"), "text").where(F.col("ts").isNotNull() & F.col("text").isNotNull())
    return timed.select("ts", F.explode(hashtags("text")).alias("hashtag"))


def pane_of(ts: Column, slide_seconds: int) -> Column:
    """The start, in epoch seconds, of the slide-sized pane that holds ``ts``."""
    epoch = F.unix_seconds(ts)
    return epoch - F.pmod(epoch, F.lit(slide_seconds))


def window_counts(
    occurrences: DataFrame, length_seconds: int = 300, slide_seconds: int = 1, bucket_seconds: int = 86400
) -> DataFrame:
    """(window_start, window_end, hashtag, count) for every window holding the hashtag.

    Windows are [start, start + length) with starts on whole multiples of the
    slide since the epoch; ``length_seconds`` must be a multiple of
    ``slide_seconds``. Occurrences are counted per (hashtag, pane) first.
    """
    pane = pane_of(F.col("ts"), slide_seconds).alias("pane")
    panes = occurrences.groupBy(pane, "hashtag").agg(F.count(F.lit(1)).alias("n"))
    return windows_of_panes(panes, length_seconds, slide_seconds, bucket_seconds)


def windows_of_panes(panes: DataFrame, length_seconds: int, slide_seconds: int, bucket_seconds: int = 86400) -> DataFrame:
    """:func:`window_counts` from counts ``n`` per (pane, hashtag).

    A pane of n occurrences adds n to every window start in [pane - length + slide,
    pane]. That range is cut at bucket boundaries (a day by default) and each
    piece becomes a +n event at its first start and a -n event after its
    last. A running sum over each (hashtag, bucket), ordered by start, is the
    count on every interval between events, and only then is each interval
    expanded into its window rows. A group never holds more than two events
    per pane of its bucket, however hot the hashtag, and the exploded rows are
    never shuffled.
    """
    if length_seconds % slide_seconds:
        raise ValueError("the window length must be a whole multiple of the slide")
    bucket = max(bucket_seconds, length_seconds)
    bucket -= bucket % slide_seconds
    span = length_seconds - slide_seconds
    first, last = F.col("pane") - F.lit(span), F.col("pane")
    pieces = panes.select(
        "hashtag",
        "n",
        first.alias("lo"),
        last.alias("hi"),
        F.explode(F.sequence(F.floor(first / bucket), F.floor(last / bucket))).alias("b"),
    )
    piece_lo = F.greatest("lo", F.col("b") * bucket)
    piece_hi = F.least("hi", (F.col("b") + 1) * bucket - slide_seconds)
    events = pieces.select(
        "hashtag",
        "b",
        F.explode(
            F.array(
                F.struct(piece_lo.alias("s"), F.col("n").alias("delta")),
                F.struct((piece_hi + slide_seconds).alias("s"), (-F.col("n")).alias("delta")),
            )
        ).alias("e"),
    )
    merged = events.groupBy("hashtag", "b", F.col("e.s").alias("s")).agg(F.sum("e.delta").alias("delta"))
    order = Window.partitionBy("hashtag", "b").orderBy("s")
    runs = merged.select(
        "hashtag",
        "s",
        F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
        F.lead("s").over(order).alias("next_s"),
    ).where((F.col("count") > 0) & F.col("next_s").isNotNull())
    starts = runs.select(
        "hashtag", "count", F.explode(F.sequence("s", F.col("next_s") - slide_seconds, F.lit(slide_seconds))).alias("start")
    )
    return starts.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + F.lit(length_seconds)).alias("window_end"),
        "hashtag",
        "count",
    )


def rank_in_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1..k per window by count descending, ties by hashtag ascending."""
    order = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc("hashtag"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k)
