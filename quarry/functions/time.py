"""Epoch seconds to local text and back, independent of the session zone.

The project shows times in a fixed UTC+8 offset. Text is built from whole-day
arithmetic on the epoch (``date_from_unix_date``), so the result does not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The project's display offset: UTC+8, in seconds.
LOCAL_OFFSET_SECONDS = 8 * 3600
LOCAL_OFFSET_TEXT = "+08:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def epoch_local_date(c, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Calendar date of an epoch second at a fixed offset."""
    shifted = _col(c).cast("long") + offset_seconds
    return F.date_from_unix_date(F.floor(shifted / 86400).cast("int"))


def epoch_text(c, offset_seconds: int = LOCAL_OFFSET_SECONDS, suffix: str | None = None,
               millis: Column | None = None) -> Column:
    """'YYYY-MM-DD HH:MM:SS' at a fixed offset (optionally ',mmm' and a suffix).

    Null stays null.
    """
    shifted = _col(c).cast("long") + offset_seconds
    secs = F.pmod(shifted, F.lit(86400))
    parts = [epoch_local_date(c, offset_seconds).cast("string"), F.lit(" "),
             _two(F.floor(secs / 3600)), F.lit(":"), _two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
             F.lit(":"), _two(F.pmod(secs, F.lit(60)))]
    if millis is not None:
        parts += [F.lit(","), F.lpad(millis.cast("string"), 3, "0")]
    if suffix:
        parts += [F.lit(" " + suffix)]
    text = F.concat(*parts)
    return F.when(_col(c).isNotNull(), text)


def local_text_to_epoch(c, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' at a fixed offset back to epoch seconds."""
    text = _col(c)
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    h = F.substring(text, 12, 2).try_cast("long")
    m = F.substring(text, 15, 2).try_cast("long")
    s = F.substring(text, 18, 2).try_cast("long")
    return F.unix_date(day).cast("long") * 86400 + h * 3600 + m * 60 + s - offset_seconds


def format_epoch(c, tz: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds shown in a named zone (daylight saving applies).

    Uses ``from_utc_timestamp``; the text is right when the session zone is UTC.
    """
    return F.date_format(F.from_utc_timestamp(F.timestamp_seconds(_col(c)), tz), fmt)


def parse_time(c, fmt: str, tz: str = "UTC") -> Column:
    """Text in a zone to epoch seconds; unparseable text gives null."""
    ts = F.try_to_timestamp(_col(c), F.lit(fmt))
    return F.unix_seconds(F.to_utc_timestamp(ts, tz))
