"""Creation-time expressions.

Posts carry their creation time as text. The collector wrote three forms:
'Thu Mar 05 14:05:09 +0000 2026' (numeric offset), the same with the zone name
'BRT' (UTC-03:00), and ISO 'yyyy-MM-ddTHH:mm:ssZ'. Spark cannot parse the
weekday field, so the weekday is checked as a token and the rest parsed.
All derived hours and days are computed from epoch seconds, so they are UTC
whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter weekday names, as the collector writes them.
_WEEKDAY = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
# The pattern of the original hourly report; group 4 is the hour.
PIG_DATE_PATTERN = r"(\S{3}) (\S{3}) (\S{2}) (\S{2}):(\S{2}):(\S{2}) (\S{5})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset_time(created_at: Column | str) -> Column:
    """'EEE MMM dd HH:mm:ss Z yyyy' with a numeric offset, else null."""
    c = _col(created_at)
    rest = F.substring(c, 5, 64)
    parsed = F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(c.rlike(_WEEKDAY + r"\S{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"), parsed)


def parse_post_time(created_at: Column | str) -> Column:
    """Any of the three collector forms; null for anything else."""
    c = _col(created_at)
    brt = F.when(
        c.rlike(_WEEKDAY + r"\S{3} \d{2} \d{2}:\d{2}:\d{2} BRT \d{4}$"),
        F.try_to_timestamp(F.regexp_replace(F.substring(c, 5, 64), " BRT ", " -0300 "), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )
    iso = F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
    return F.coalesce(parse_offset_time(c), brt, iso)


def post_time_text(ts: Column | str) -> Column:
    """A timestamp as the collector writes it, in UTC: 'Thu Mar 05 14:05:09 +0000 2026'."""
    day, second = utc_day(ts), F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))
    hour, minute = F.floor(second / 3600), F.floor(second / 60) % 60
    date, year = F.date_format(day, "EEE MMM dd"), F.date_format(day, "yyyy")
    return F.when(_col(ts).isNotNull(), F.format_string("%s %02d:%02d:%02d +0000 %s", date, hour, minute, second % 60, year))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def written_hour(created_at: Column | str) -> Column:
    """The hour as written (no zone shift): group 4 of the report pattern at its first match.

    Null when nothing matches or the group is not an integer, so local-clock
    dates written with a three-letter zone give null.
    """
    c = _col(created_at)
    return F.when(c.rlike(PIG_DATE_PATTERN), F.regexp_extract(c, PIG_DATE_PATTERN, 4)).try_cast("int")
