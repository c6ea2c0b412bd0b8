"""Time expressions on wall-clock (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp.

    Built from calendar parts (day number, hour, minute, seconds with their
    fraction), so no time zone is ever involved: a wall-clock time on a
    daylight-saving change day counts like any other.
    """
    t = _col(ts).cast("timestamp_ntz")
    days = F.unix_date(F.to_date(t)).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    return (days * 86_400_000_000 + F.hour(t).cast("long") * 3_600_000_000
            + F.minute(t).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long"))


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01, the fraction dropped (floored)."""
    return F.floor(epoch_micros(ts) / 1_000_000).cast("long")


def whole_seconds_between(start, end) -> Column:
    """Whole seconds of ``end`` minus whole seconds of ``start``.

    Fractions are dropped from each time first, so 00:00:00.9 to
    00:00:01.1 is one second.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def truncate(ts, unit: str) -> Column:
    """Cut a wall-clock timestamp down to a whole second, minute or hour.

    Done on microseconds since 1970 and by subtracting the remainder, so the
    result never depends on the session's time zone (no daylight-saving gaps).
    """
    micros = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}[unit]
    rest = F.pmod(epoch_micros(ts), F.lit(micros))
    return _col(ts).cast("timestamp_ntz") - F.make_dt_interval(secs=(rest / F.lit(1_000_000.0)).cast("decimal(18,6)"))


def to_second(ts) -> Column:
    """The timestamp cut to its whole second, still zone-less."""
    return truncate(ts, "second")


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal from a naive ``datetime`` (no zone involved)."""
    return F.expr(f"TIMESTAMP_NTZ'{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def time_key(ts) -> Column:
    """``yyyyMMddHHmmss`` key of the second a timestamp falls in."""
    return F.date_format(_col(ts), "yyyyMMddHHmmss")


def month_label(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(label) -> Column:
    """First instant of a ``yyyy-MM`` month label."""
    return F.to_timestamp_ntz(F.concat(_col(label), F.lit("-01 00:00:00")))


def calendar_parts(ts) -> dict[str, Column]:
    """Year to second, weekday (1 = Sunday .. 7 = Saturday) and quarter."""
    ts = _col(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "second": F.second(ts),
        "weekday": F.dayofweek(ts),
        "quarter": F.quarter(ts),
    }
