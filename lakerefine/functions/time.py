"""Time parsing and zone-free conversions.

All results are ``timestamp_ntz`` or ``date`` built without the session time zone, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` the cluster uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakerefine.functions.text import ColumnOrName, as_col, case_when, str_concat, str_prefix

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_SECONDS_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_YMD_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.expr(_EPOCH)


def parse_seconds(c: ColumnOrName, hour_clock: int = 24) -> Column:
    """Read the first 19 characters as ``yyyy-MM-dd HH:mm:ss`` into ``timestamp_ntz``.

    Fractions and zone offsets after the 19th character are ignored; anything else that
    does not match, or is not a real time, gives NULL. ``hour_clock=12`` reads the hour on
    a 12-hour clock without an AM/PM marker, as older silver tables did: hours 01-11 keep
    their value, 12 becomes 00, and 00 and 13-23 give NULL.
    """
    text = str_prefix(c, 19)
    shaped = text.rlike(_SECONDS_TEXT)
    if hour_clock == 24:
        return case_when(shaped, text.try_cast("timestamp_ntz"))
    if hour_clock != 12:
        raise ValueError("hour_clock must be 24 or 12")
    hour = F.substring(text, 12, 2)
    as_midnight = F.concat(F.substring(text, 1, 11), F.lit("00"), F.substring(text, 14, 6))
    return (
        F.when(shaped & hour.isin("01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11"),
               text.try_cast("timestamp_ntz"))
        .when(shaped & (hour == "12"), as_midnight.try_cast("timestamp_ntz"))
    )


def parse_ymd(year: Column, month: Column, day: Column) -> Column:
    """A date from text parts that must have 4, 2 and 2 digits and form a real date."""
    return ymd_text_to_date(str_concat(year, F.lit("-"), month, F.lit("-"), day))


def ymd_text_to_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text (exactly 4, 2 and 2 digits) to a date; NULL otherwise.

    The shape is checked on the first ten characters only after the length is known to
    be ten, so the cast runs on well-formed text alone.
    """
    return F.when((F.length(text) == 10) & text.rlike(_YMD_TEXT), text.try_cast("date"))


def utc_wall_clock(ts: ColumnOrName) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock time (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_col(ts)), epoch_ntz())


def ntz_epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), as_col(ts))


def to_local_wall_clock(utc_ntz: ColumnOrName, zone: str) -> Column:
    """UTC wall-clock time to wall-clock time in ``zone``, with the zone's historical
    offsets (daylight saving included)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), as_col(utc_ntz))


def parse_iso_instant(c: ColumnOrName) -> Column:
    """ISO-8601 text such as ``2021-06-01T01:48:04.163Z`` to its UTC wall-clock time.

    Text without a zone is read as UTC. Unreadable text gives NULL.
    """
    text = F.trim(as_col(c))
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$")
    has_zone = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(shaped, utc_wall_clock(zoned.try_cast("timestamp")))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime``/``date`` or ISO text, without the
    session time zone."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def parse_timestamp(c: ColumnOrName, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to ``timestamp_ntz`` with a Spark datetime pattern; NULL when it does not
    parse. Wall-clock values in a daylight-saving gap of the session zone shift; prefer
    :func:`parse_seconds` for the capture-time format."""
    return F.try_to_timestamp(as_col(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date with a Spark datetime pattern; NULL when it does not parse."""
    return F.try_to_date(as_col(c), fmt)
