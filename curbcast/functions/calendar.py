"""Calendar parts, periodic (harmonic) features and slot labels.

Timestamps are wall-clock ``timestamp_ntz`` values, so none of these depend
on the session time zone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.config import HARMONIC_PLAN, HARMONICS, SLOT_FIRST_MINUTE, SLOT_MINUTES, SLOTS_PER_DAY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(ts, include_year: bool = True) -> dict[str, Column]:
    """Split a timestamp into ``yr, mon, day, dow, doy, hr, min``.

    ``dow`` counts Monday as 0 and Sunday as 6 (Spark's ``weekday``), not
    ``dayofweek``, where Sunday is 1.
    """
    t = _col(ts)
    parts = {
        "mon": F.month(t),
        "day": F.dayofmonth(t),
        "dow": F.weekday(t),
        "doy": F.dayofyear(t),
        "hr": F.hour(t),
        "min": F.minute(t),
    }
    if include_year:
        parts = {"yr": F.year(t), **parts}
    return parts


def periodic_feature(x, period: float, fn: Callable[[Column], Column] = F.sin, harmonic: int = 1) -> Column:
    """``fn(2 pi h x / period)``: one harmonic of a periodic calendar value."""
    return fn(F.lit(2.0 * math.pi * harmonic) * _col(x).cast("double") / F.lit(float(period)))


def harmonic_columns(
    values: dict[str, Column],
    plan: Iterable[tuple[str, float]] = HARMONIC_PLAN,
    harmonics: Iterable[int] = HARMONICS,
) -> dict[str, Column]:
    """Sine and cosine harmonics of calendar parts.

    For each planned column ``c`` with period ``P`` and harmonic ``h``,
    ``sin_c_h = sin(2 pi h c / P)`` and ``cos_c_h = cos(2 pi h c / P)``.
    Per column the sines come first, then the cosines.
    """
    harmonics = list(harmonics)
    out: dict[str, Column] = {}
    for column, period in plan:
        for name, fn in (("sin", F.sin), ("cos", F.cos)):
            for h in harmonics:
                out[f"{name}_{column}_{h}"] = periodic_feature(values[column], period, fn, h)
    return out


def harmonic_features(ts, plan=HARMONIC_PLAN, harmonics=HARMONICS) -> dict[str, Column]:
    """Harmonics of a timestamp's calendar parts, keyed by column name."""
    return harmonic_columns(calendar_parts(ts, include_year=False), plan, harmonics)


def hhmm(hour, minute) -> Column:
    """'HH:MM' from hour and minute.

    Built from the numbers rather than ``date_format`` so that the label never
    passes through a time zone.
    """
    return F.format_string("%02d:%02d", _col(hour), _col(minute))


def slot_label(ts) -> Column:
    """A slot's wall-clock time as 'HH:MM'."""
    t = _col(ts)
    return hhmm(F.hour(t), F.minute(t))


def day_slots(date_col, first_minute: int = SLOT_FIRST_MINUTE, step: int = SLOT_MINUTES, n: int = SLOTS_PER_DAY) -> Column:
    """Array of ``n`` slot timestamps of a date, ``step`` minutes apart."""
    start = F.to_timestamp_ntz(_col(date_col).cast("string")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(first_minute)
    )
    last = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit((n - 1) * step))
    return F.sequence(start, last, F.expr(f"INTERVAL {step} MINUTES"))


def minutes_of_day(ts) -> Column:
    t = _col(ts)
    return F.hour(t) * 60 + F.minute(t)


def grid_position(hour, minute, first_minute: int = SLOT_FIRST_MINUTE, step: int = SLOT_MINUTES) -> Column:
    """Position of a time on the slot grid, fractional when off the grid."""
    return (_col(hour) * 60 + _col(minute) - F.lit(first_minute)).cast("double") / F.lit(float(step))
