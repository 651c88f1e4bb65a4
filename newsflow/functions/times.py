"""Time parsing and bucketing.

All functions assume a UTC session (see ``newsflow.session.use_utc``): a
zoneless text time means UTC, and hour and day buckets are UTC clock buckets.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted publication-time layouts: ISO-8601 with "Z" or a +hh:mm/-hh:mm
# offset, and the two zoneless forms (taken as UTC). Anything else is null.
PUBLISHED_AT_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
)

# Layout of the ingestion time the scoring job stores, with microseconds.
INGESTION_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Layout of a published_at value written into a news message.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# The first second of the year 10000.
END_OF_TIME = 253_402_300_800


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """Text to a UTC timestamp; offsets are converted, bad text gives null.

    ``try_to_timestamp`` never raises, so junk such as ``N/A``, empty text
    or an impossible date like February 30 becomes null even under ANSI mode.
    """
    c = _col(text)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in PUBLISHED_AT_PATTERNS])


def parse_ingestion(text: Column | str) -> Column:
    """The stored ingestion time (microsecond text, UTC) as a timestamp."""
    c = _col(text)
    return F.coalesce(F.try_to_timestamp(c, F.lit(INGESTION_PATTERN)), parse_utc(c))


def event_time(published: Column | str, ingested: Column | str) -> Column:
    """Publication time when known, else ingestion time."""
    return F.coalesce(_col(published), _col(ingested))


def floor_hour(ts: Column | str) -> Column:
    """The UTC clock hour holding ``ts``."""
    return F.date_trunc("hour", _col(ts))


def epoch_to_iso(seconds: Column | str) -> Column:
    """Epoch seconds to ``yyyy-MM-ddTHH:mm:ssZ`` text in UTC, whole seconds."""
    return F.date_format(F.timestamp_seconds(_col(seconds).cast("long")), MESSAGE_TIME_FORMAT)


def from_epoch(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp; null if missing, NaN or outside the years 1970 to 9999."""
    c = _col(seconds)
    return F.when((c >= 0) & (c < END_OF_TIME), F.timestamp_seconds(c))


def ts_literal(t: datetime) -> Column:
    """A timestamp literal for a naive UTC ``datetime``."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def window_start(as_of: datetime, span: timedelta) -> datetime:
    """The inclusive lower edge of a trailing window."""
    return as_of - span


def hour_of(t: datetime) -> datetime:
    """The clock hour holding ``t``."""
    return t.replace(minute=0, second=0, microsecond=0)
