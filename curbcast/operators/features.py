"""Model rows: calendar harmonics, weather, capacity and the label."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.config import HARMONIC_COLUMNS, HARMONIC_PLAN, HARMONICS, SLOT_FIRST_MINUTE, SLOT_MINUTES, SLOTS_PER_DAY, WEATHER_MEASURES
from curbcast.functions.calendar import calendar_parts, day_slots, harmonic_features, slot_label
from curbcast.operators.readings import with_open_spots


def with_calendar_parts(df: DataFrame, ts: str = "occupancydatetime", include_year: bool = True) -> DataFrame:
    """Add ``yr, mon, day, dow, doy, hr, min`` of a timestamp column."""
    return df.withColumns(calendar_parts(ts, include_year))


def with_harmonics(df: DataFrame, ts: str = "occupancydatetime", plan=HARMONIC_PLAN, harmonics=HARMONICS) -> DataFrame:
    """Add the sine and cosine harmonics of a timestamp's calendar parts.

    One ``select`` of native expressions: rows cannot be misaligned, and the
    stage stays inside generated code.
    """
    return df.withColumns(harmonic_features(ts, plan, harmonics))


def training_rows(history: DataFrame) -> DataFrame:
    """Turn 5-minute station buckets with weather into model rows.

    Adds ``year``, the 16 harmonics, ``space_count`` (the bucket's capacity),
    ``open_spots`` (capacity minus paid, not clipped) and ``available``
    (paid below capacity).  Weather nulls are kept.
    """
    feats = harmonic_features("occupancydatetime")
    return with_open_spots(history).select(
        "station_id",
        "occupancydatetime",
        F.year("occupancydatetime").alias("year"),
        *[c.alias(n) for n, c in feats.items()],
        *WEATHER_MEASURES,
        F.col("parkingspacecount").alias("space_count"),
        "open_spots",
        "available",
    )


def slot_grid(dates: DataFrame, date_col: str = "target_date",
              first_minute: int = SLOT_FIRST_MINUTE, step: int = SLOT_MINUTES, n: int = SLOTS_PER_DAY) -> DataFrame:
    """The ``n`` forecast slots of every distinct date, with index and label."""
    d = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    return d.select(
        date_col, F.posexplode(day_slots(date_col, first_minute, step, n)).alias("slot_index", "slot")
    ).select(date_col, F.col("slot_index").cast("int"), "slot", slot_label("slot").alias("slot_label"))


# Harmonics of the time of day; the others are the same in all slots of a date.
TIME_HARMONICS = tuple(name for name in HARMONIC_COLUMNS if name.split("_")[1] in ("hr", "min"))


def day_harmonics(date_col: str) -> dict[str, Column]:
    """The harmonics that are the same in all slots of a date."""
    return {name: c for name, c in harmonic_features(date_col).items() if name not in TIME_HARMONICS}


def slot_labels() -> list[str]:
    """'HH:MM' of the forecast slots of any day."""
    minutes = range(SLOT_FIRST_MINUTE, SLOT_FIRST_MINUTE + SLOTS_PER_DAY * SLOT_MINUTES, SLOT_MINUTES)
    return [f"{m // 60:02d}:{m % 60:02d}" for m in minutes]


def slot_harmonics() -> list[dict[str, float]]:
    """The harmonics of the time of day for each forecast slot."""
    periods = dict(HARMONIC_PLAN)

    def harmonic(name: str, label: str) -> float:
        fn, part, h = name.split("_")
        value = int(label[:2] if part == "hr" else label[3:])
        return getattr(math, fn)(2.0 * math.pi * int(h) * value / periods[part])

    return [{name: harmonic(name, label) for name in TIME_HARMONICS} for label in slot_labels()]


def timed_slots() -> Column:
    """The forecast slots of any day as one constant array: index, label and harmonics of the time of day."""
    slots = (
        f"named_struct('slot_index', {i}, 'slot_label', '{label}', "
        + ", ".join(f"'{name}', {value!r}D" for name, value in harmonics.items()) + ")"
        for i, (label, harmonics) in enumerate(zip(slot_labels(), slot_harmonics()))
    )
    return F.expr(f"array({', '.join(slots)})")
