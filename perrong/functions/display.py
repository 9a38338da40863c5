"""Time, rounding and label rules of the departures dashboard.

Every function returns a Spark column expression, so the rules run inside
whole-stage code generation with no Python UDF.  Time handling never goes
through the session time zone: wall times are parsed as TIMESTAMP_NTZ and
zones are applied explicitly with ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time forms the feed uses: local wall time, UTC with a
# trailing Z, or an explicit +HH:MM / -HH:MM offset.
LOCAL_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
ZULU_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
OFFSET_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]([01]\d|2[0-3]):[0-5]\d\z"

# All forms that are shown: seconds and their fraction may be missing, and an
# offset may lack its colon or its minutes.
SHOWN_FORM = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2})?(?:[.,]\d+)?(?:(Z)|([+-]\d{2})(?::?(\d{2}))?)?$"


def full_form(text: Column) -> Column:
    """``text`` with seconds, no fraction and a +HH:MM offset; other forms stay as they are."""
    part = lambda i: F.regexp_extract(text, SHOWN_FORM, i)
    or_zero = lambda i, zero: F.when(part(i) == "", F.lit(zero)).otherwise(part(i))
    offset = F.when(part(4) == "", part(3)).otherwise(F.concat(part(4), F.lit(":"), or_zero(5, "00")))
    return F.when(text.rlike(SHOWN_FORM), F.concat(part(1), or_zero(2, ":00"), offset)).otherwise(text)



def round2(x: Column) -> Column:
    """Round a double to 2 decimals like Python's ``round(x, 2)``.

    Python rounds the exact binary value, ties to even, so 107/40 gives 2.67.
    Spark's ``round`` and ``bround`` start from the shortest decimal text of
    the double and give 2.68; ``format_number`` with a pattern rounds the
    binary value itself.
    """
    return F.call_function("format_number", x, F.lit("0.00")).cast("double")


def wall_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of the leading ``YYYY-MM-DDTHH:MM:SS`` of ``text``, else null."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def ntz_seconds(ntz: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ read as UTC.

    The wall time is written out and parsed back with an explicit +00:00
    offset, so no step depends on the session time zone (NTZ arithmetic
    such as ``timestampdiff`` moves wall times that fall into a
    daylight-saving gap of the session zone).
    """
    text = F.concat(ntz.cast("string"), F.lit("+00:00"))
    return F.unix_seconds(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def offset_seconds(text: Column) -> Column:
    """UTC offset written at the end of ``text`` in seconds: Z is 0, else +-HH:MM."""
    sign = F.when(F.substring(text, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(text, 21, 2).try_cast("int")
    mm = F.substring(text, 24, 2).try_cast("int")
    return F.when(text.rlike(ZULU_FORM), F.lit(0)).when(
        text.rlike(OFFSET_FORM), sign * (hh * 3600 + mm * 60)
    )


def offset_zone(text: Column) -> Column:
    """Zone id of the offset written at the end of ``text``: UTC for Z, else +-HH:MM."""
    return F.when(text.rlike(ZULU_FORM), F.lit("UTC")).when(
        text.rlike(OFFSET_FORM), F.substring(text, 20, 6)
    )


def instant_seconds(text: Column, local_tz: str | Column) -> Column:
    """Epoch seconds of an ISO time: wall time in ``local_tz``, Z, or +-HH:MM.

    Text of any other form gives null.
    """
    tz = F.lit(local_tz) if isinstance(local_tz, str) else local_tz
    wall = wall_time(text)
    local = ntz_seconds(F.convert_timezone(tz, F.lit("UTC"), wall))
    shifted = ntz_seconds(wall) - offset_seconds(text)
    return F.when(text.rlike(LOCAL_FORM), local).when(
        text.rlike(ZULU_FORM) | text.rlike(OFFSET_FORM), shifted
    )


def clock_label(text: Column, display_tz: str = "Europe/Stockholm") -> Column:
    """The dashboard's time cell: ``HH:mm:ss``, ``-`` or ``Invalid Date``.

    Null or empty text gives ``-``.  Text without offset shows its clock time
    as written; text with Z or an offset shows the instant's clock time in
    ``display_tz``; anything else shows ``Invalid Date``.
    """
    text = full_form(text)
    wall = wall_time(text)
    as_written = F.substring(wall.cast("string"), 12, 8)
    shown = F.convert_timezone(offset_zone(text), F.lit(display_tz), wall)
    zoned = F.substring(shown.cast("string"), 12, 8)
    return (
        F.when(text.isNull() | (text == ""), F.lit("-"))
        .when(text.rlike(LOCAL_FORM) & wall.isNotNull(), as_written)
        .when((text.rlike(ZULU_FORM) | text.rlike(OFFSET_FORM)) & wall.isNotNull(), zoned)
        .otherwise(F.lit("Invalid Date"))
    )


def delay_label(delay: Column) -> Column:
    """``-`` for null, ``+30s`` when late, ``-20s`` when early, ``On time`` for 0."""
    return (
        F.when(delay.isNull(), F.lit("-"))
        .when(delay > 0, F.concat(F.lit("+"), delay.cast("string"), F.lit("s")))
        .when(delay < 0, F.concat(delay.cast("string"), F.lit("s")))
        .otherwise(F.lit("On time"))
    )


def delay_class(delay: Column) -> Column:
    """CSS class of the delay cell: ``delay-positive``, ``delay-negative`` or null."""
    return F.when(delay > 0, F.lit("delay-positive")).when(
        delay < 0, F.lit("delay-negative")
    )


def placeholder(text: Column) -> Column:
    """The value, or ``-`` when it is null or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit("-"))


def delay_class_name(delay: Column) -> Column:
    """Delay class of a departure: late, early, on_time or unknown."""
    return (
        F.when(delay.isNull(), F.lit("unknown"))
        .when(delay > 0, F.lit("late"))
        .when(delay < 0, F.lit("early"))
        .otherwise(F.lit("on_time"))
    )
