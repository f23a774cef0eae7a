"""Scalar Column expressions shared by the builders.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Times are handled as UTC: epoch seconds become ``timestamp_ntz`` wall-clock values by
adding seconds to the NTZ epoch, which makes every result independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The NTZ epoch: adding seconds to it gives the UTC wall clock of an epoch value.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Wide decimal used to read numeric text leniently before truncating to integers.
_WIDE_DECIMAL = "decimal(38,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(sec, offset_hours: int = 0) -> Column:
    """Epoch seconds to the UTC wall clock (``timestamp_ntz``), optionally shifted by a
    fixed number of hours. Null stays null."""
    s = _col(sec).cast("bigint")
    if offset_hours:
        s = s + F.lit(offset_hours * 3600)
    return F.timestamp_add("SECOND", s, F.expr(EPOCH_NTZ))


def local_clock(sec, offset_hours: int = 1, zone: str | None = None) -> Column:
    """Kick-off style clock: the UTC wall clock plus a fixed hour offset, or, when a
    zone is given, the true local wall clock in that zone."""
    if zone is None:
        return epoch_to_timestamp(sec, offset_hours)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_timestamp(sec))


def epoch_to_date(sec) -> Column:
    """UTC calendar date of epoch seconds, never shifted."""
    return epoch_to_timestamp(sec).cast("date")


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to whole-second UTC wall clock (integer division by 1000)."""
    return epoch_to_timestamp(F.floor(_col(ms) / F.lit(1000)))


def event_clock(kickoff_sec, minute, extra, offset_hours: int = 1) -> Column:
    """Clock time of a match event: kick-off + 60 x (minute + extra) seconds, plus the
    display offset. A null extra counts as 0; a null minute or kick-off gives null.
    The half-time break is ignored, so 45+2 equals 47."""
    secs = _col(kickoff_sec).cast("bigint") + F.lit(60) * (
        _col(minute).cast("bigint") + F.coalesce(_col(extra).cast("bigint"), F.lit(0))
    )
    return epoch_to_timestamp(secs, offset_hours)


def year_to_date(year) -> Column:
    """Founding year to 1 January of that year."""
    return F.make_date(_col(year).cast("int"), F.lit(1), F.lit(1))


def lenient_int(c) -> Column:
    """Text or number to int: read as a decimal, truncated toward zero; empty text,
    junk and out-of-range values give null ('4.0' -> 4, '-4.9' -> -4)."""
    return _col(c).try_cast(_WIDE_DECIMAL).try_cast("int")


def lenient_bigint(c) -> Column:
    """As :func:`lenient_int`, to a 64-bit integer."""
    return _col(c).try_cast(_WIDE_DECIMAL).try_cast("bigint")


def lenient_decimal(c, precision: int = 18, scale: int = 6) -> Column:
    """Text to a fractional number; junk gives null."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def null_if_sentinel(c, token: str = "–") -> Column:
    """Null when the value equals a placeholder (the rating dash by default)."""
    return F.nullif(_col(c), F.lit(token))


def base_rating(c) -> Column:
    """Position rating 'base+bonus' to its base: the first two characters as an
    integer ('88+2' -> 88, '9+2' -> null, '100' -> 10)."""
    return lenient_int(F.substring(_col(c), 1, 2))


def suffix_id(c) -> Column:
    """Integer after the last underscore; null when there is none or it is not all
    digits ('Ana_Reyes_42' -> 42, 'Ana_Reyes' -> null)."""
    digits = F.regexp_extract(_col(c), r"_([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def iso_to_timestamp(c) -> Column:
    """ISO text such as '2024-01-01T12:00:00Z' to a UTC wall-clock ``timestamp_ntz``
    ('T' and 'Z' dropped); unparsable text gives null."""
    cleaned = F.trim(F.regexp_replace(F.regexp_replace(_col(c), "T", " "), "Z", ""))
    return cleaned.try_cast("timestamp_ntz")


def match_outcome(home_goals, away_goals) -> tuple[Column, Column, Column]:
    """Result text and points per side from the two scores: ('HOME WIN', 3, 0),
    ('DRAW', 1, 1) or ('AWAY WIN', 0, 3); all null when either score is null."""
    h, a = _col(home_goals), _col(away_goals)
    result = (
        F.when(h > a, F.lit("HOME WIN")).when(h == a, F.lit("DRAW")).when(h < a, F.lit("AWAY WIN"))
    )
    home_pts = F.when(h > a, F.lit(3)).when(h == a, F.lit(1)).when(h < a, F.lit(0))
    away_pts = F.when(h > a, F.lit(0)).when(h == a, F.lit(1)).when(h < a, F.lit(3))
    return result, home_pts, away_pts


def hash_key(*cols) -> Column:
    """Lower-case hex MD5 of the values' text joined with no separator; null if any
    value is null."""
    return F.md5(F.concat(*[_col(c).cast("string") for c in cols]))


def date_parts(ts) -> dict[str, Column]:
    """Calendar parts of a timestamp: hour, day of month, ISO week, month, year and
    weekday with Sunday = 0 through Saturday = 6."""
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": F.dayofweek(t) - F.lit(1),
    }
